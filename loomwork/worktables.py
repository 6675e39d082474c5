"""Intermediate tables of a computation, kept in the session's shared work folder.

A table that several steps read is written once, so its plan runs once and its
files survive the loss of the executor that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import new_work_folder


class WorkTables:
    """Saved tables of one computation, removed as soon as no later step reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as Parquet to a new shared folder and return the written table."""
        folder = new_work_folder(self._spark, name)
        df.write.parquet(folder)
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._folders.append((table, folder))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of ``tables`` that this object saved; other tables are left alone."""
        self._remove([entry for entry in self._folders if any(entry[0] is table for table in tables)])

    def keep_only(self, *tables: DataFrame) -> None:
        """Remove the files of all tables that this object saved but ``tables``."""
        self._remove([entry for entry in self._folders if not any(entry[0] is table for table in tables)])

    def _remove(self, entries: list[tuple[DataFrame, str]]) -> None:
        for entry in entries:
            self._folders.remove(entry)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(entry[1])
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
