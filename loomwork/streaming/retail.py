"""Per-file customer revenue kept current over a stream of retail lines.

The stream is aggregated by ``(period, customer_id)`` in update mode; Spark
keeps the running decimal sums in its checkpointed state store, so a stopped
query restarts from its checkpoint without losing or recounting a line. Each
micro-batch's changed rows go to a :class:`KeyedResultTable`. The top customers
per period are ranked from that table when they are read, on the exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomwork.operators import retail as ops
from loomwork.operators.ranking import top_k_per_group
from loomwork.streaming.results import KeyedResultTable

LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price decimal(18,3), customer_id string, country string, period string"
)

REVENUE_SCHEMA = f"period string, customer_id string, revenue {ops.REVENUE_TYPE}"


def revenue_table(out: str) -> KeyedResultTable:
    return KeyedResultTable(f"{out}/revenue", ["period", "customer_id"], ["revenue"], REVENUE_SCHEMA)


def top_customers_of(table: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(table, ["period"], [F.col("revenue").desc(), F.col("customer_id")], k)
    return ranked.select("period", "rank", "customer_id", F.col("revenue").cast("double").alias("revenue"))


def start_customer_revenue_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the Parquet files under ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    sums = ops.exact_revenue_by(ops.known_customer_lines(lines), ["period", "customer_id"])
    write = revenue_table(out).write_batch
    writer = sums.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_revenue(spark: SparkSession, out: str) -> DataFrame:
    return revenue_table(out).read(spark).withColumn("revenue", F.col("revenue").cast("double"))


def current_top_customers(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    return top_customers_of(revenue_table(out).read(spark), k)
