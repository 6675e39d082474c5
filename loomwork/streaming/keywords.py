"""Running keyword counts over a stream of title catalog rows.

Catalog rows arrive as Parquet files; the word lists are a fixed lookup read
once. Keywords are extracted per row exactly as in the batch job and counted
in update mode with checkpointed state; changed counts go to a
:class:`KeyedResultTable` per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomwork.operators import keywords as ops
from loomwork.sources.titles import SCHEMA as TITLE_SCHEMA
from loomwork.streaming.results import KeyedResultTable

COUNT_SCHEMA = "keyword string, n bigint"


def count_table(out: str) -> KeyedResultTable:
    return KeyedResultTable(f"{out}/counts", ["keyword"], ["n"], COUNT_SCHEMA)


def start_keyword_count_stream(
    spark: SparkSession,
    source: str,
    word_lists: DataFrame,
    out: str,
    checkpoint: str,
    types: Sequence[str] = ops.MOVIES_AND_SHORTS,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting keywords of the catalog rows under ``source``."""
    reader = spark.readStream.schema(TITLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    titles = ops.filter_title_type(reader.parquet(source), types)
    lexicon = ops.load_lexicon(word_lists)
    if not lexicon.inlined:
        raise ValueError("streaming keyword counts need word lists small enough to inline")
    keywords = ops.title_keywords(titles, lexicon)
    counts = keywords.groupBy("keyword").agg(F.count("*").alias("n"))
    table = count_table(out)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    return count_table(out).read(spark)
