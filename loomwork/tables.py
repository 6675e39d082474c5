"""Access to the input tables kept as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so filters and
column selections downstream reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLES = "title_basics"
WORD_LISTS = "word_lists"
RETAIL = "retail_lines"
PAPERS = "papers"
MATRIX_LINES = "matrix_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
