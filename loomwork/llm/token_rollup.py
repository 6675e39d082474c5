"""Token totals by source, language and tokenizer version, kept current by signed batches.

A batch holds changes: inserted documents count up, deleted ones down, and a
revised count is the old one down and the new one up. A commit writes the
batch's sums to a folder named by the batch, replacing what an earlier attempt
left there, so repeating a commit changes nothing. Totals add up the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents: :data:`KEYS` and ``n_tokens`` become signed counts."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again."""
    return inserts(counts).select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``, whatever key has changed."""
    return deletes(before).unionByName(inserts(after))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the rollup in ``folder``, once however often it is called."""
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals by :data:`KEYS`; groups whose documents are all gone are left out. Nulls are keys of their own."""
    batches = spark.read.schema(TOTALS).parquet(f"{folder}/batch=*")
    sums = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 OR tokens <> 0")
