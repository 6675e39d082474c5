"""The title catalog's history: every version of each title, kept as new dumps arrive.

The kept table has one folder per merged dump. It holds the versions that the
dump closed, which never change again, and all versions open after it. A merge
therefore reads and writes one catalog, however long the history is. A dump
counts once its line is in the table's log. A merge that failed half-way has no
line; it is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.sources.titles import COLUMNS

VERSIONS = ", ".join(f"{name} string" for name in COLUMNS) + ", valid_from int, valid_to int, is_open boolean"
LOG = "dump int, folder string"


def _merged_dumps(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of every merged dump, in order."""
    try:
        log = spark.read.schema(LOG).parquet(f"{table}/log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = []
    return {row.dump: row.folder for row in sorted(log)}


def _versions(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], VERSIONS)
    # Reading each folder by name keeps those of failed merges out.
    parts = [spark.read.schema(VERSIONS).parquet(folder) for folder in folders]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def merge_title_dump(titles: DataFrame, dump: int, table: str) -> None:
    """Merge the catalog dump number ``dump`` into the history kept at ``table``.

    A row that wasn't in the dump before opens a version, and a row that is
    gone closes its own; a changed title does both. Columns are compared exactly,
    nulls with nulls. A dump that was merged before changes nothing. Dumps come
    in ascending order; an older one raises ``ValueError``.
    """
    spark = titles.sparkSession
    merged = _merged_dumps(spark, table)
    if dump in merged:
        return
    if merged and dump < max(merged):
        raise ValueError(f"dump {dump} comes before dump {max(merged)}, which is merged already")
    before = _versions(spark, list(merged.values())[-1:]).where("is_open").select(*COLUMNS, "valid_from", F.lit(False).alias("now"))
    rows = before.union(titles.select(*COLUMNS, F.lit(None).cast("int"), F.lit(True)))
    rows = rows.groupBy(*COLUMNS).agg(F.max("valid_from").alias("valid_from"), F.max("now").alias("is_open"))
    versions = rows.select(
        *COLUMNS,
        F.coalesce("valid_from", F.lit(dump)).alias("valid_from"),
        F.when(~F.col("is_open"), F.lit(dump)).alias("valid_to"),
        "is_open",
    )
    folder = f"{table}/dumps/{dump}-{uuid.uuid4().hex[:12]}"
    versions.write.partitionBy("is_open").parquet(folder)
    spark.createDataFrame([(dump, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def read_title_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per version: the nine columns, ``valid_from`` and ``valid_to`` (null while open)."""
    folders = list(_merged_dumps(spark, table).values())
    versions = _versions(spark, folders).where("NOT is_open").union(_versions(spark, folders[-1:]).where("is_open"))
    return versions.drop("is_open")


def titles_as_of(history: DataFrame, dump: int) -> DataFrame:
    """The catalog exactly as it was in dump number ``dump``."""
    held = (F.col("valid_from") <= dump) & (F.col("valid_to").isNull() | (F.col("valid_to") > dump))
    return history.where(held).select(*COLUMNS)
