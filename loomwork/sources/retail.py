"""Yearly retail export files: quoted CSV with a header line.

The files are read as text columns under a declared schema, never inferred.
Spark skips only the first line of each file as the header, so copies of the
header line that appear inside a file (concatenated exports) are filtered
out explicitly. Numbers are then cast under strict rules: a value that does
not parse fails the job instead of turning into a null. The period is the
name of the file a line came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwork.functions.text import path_text

# Header names of the export files, in file order, and the columns they become.
CSV_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in COLUMNS])

LINE_COLUMNS = COLUMNS + ["period"]

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# '<period>.csv', or a part file inside a folder named '<period>.csv'.
PERIOD_FROM_PATH = r"(?:^|/)([^/]+)\.csv(?:/[^/]*)?$"


def period_of_file() -> Column:
    """The period that the name of a line's file states."""
    return F.regexp_extract(path_text(F.col("_metadata.file_path")), PERIOD_FROM_PATH, 1)


def scan_periods(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The distinct ``period`` of the files, also of those with nothing but a header. No file is opened."""
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths)).where("length > 0")
    return files.select(period_of_file().alias("period")).distinct()


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job when ``raw`` is empty or does not parse."""
    message = F.concat(F.lit(f"bad {what}: '"), F.coalesce(raw, F.lit("")), F.lit("'"))
    return F.when(raw.isNull() | parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def scan_retail_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read retail export CSV files into typed lines with their period."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(paths)
    )
    header_again = F.lit(True)
    for name, title in zip(COLUMNS, CSV_HEADER):
        header_again = header_again & (F.col(name) == F.lit(title))
    data = raw.where(~F.coalesce(header_again, F.lit(False)))
    quantity = F.col("quantity")
    price = F.col("price")
    date = F.col("invoice_date")
    return data.select(
        F.col("invoice"),
        F.col("stock_code"),
        F.nullif(F.col("description"), F.lit("")).alias("description"),
        _strict(quantity, F.trim(quantity).try_cast("bigint"), "quantity").alias("quantity"),
        _strict(date, F.to_timestamp_ntz(date, F.lit(DATE_FORMAT)), "invoice date").alias(
            "invoice_date"
        ),
        _strict(price, F.trim(price).try_cast("decimal(18,3)"), "price").alias("price"),
        F.nullif(F.col("customer_id"), F.lit("")).alias("customer_id"),
        F.col("country"),
        period_of_file().alias("period"),
    )
