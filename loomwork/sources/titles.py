"""Title catalog dumps: tab-separated text with one header line per file.

Fields are neither quoted nor escaped, so quoting is switched off: a title that
starts with an unbalanced double quote is ordinary text and cannot swallow
the fields after it. Empty fields stay empty strings, and the missing-value
marker ``\\N`` stays literal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COLUMNS = [
    "tconst",
    "title_type",
    "primary_title",
    "original_title",
    "is_adult",
    "start_year",
    "end_year",
    "runtime_minutes",
    "genres",
]

SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in COLUMNS])

# Never produced by a text field; keeps the reader from turning any value into null.
_NO_NULL_MARKER = "\u0000\u0001"


def scan_titles_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read title catalog files into the nine text columns."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.schema(SCHEMA)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", _NO_NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(paths)
    )
