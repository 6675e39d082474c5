"""Exact duplicates against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by digest. A batch of documents is reduced to one row per digest first,
so a text that fills a third of the batch is one row by then. An anti-join
with the index, which needs no shuffle of the index, finds the new digests,
and only those are appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.storage import saved
from loomwork.session import new_work_folder

BUCKETS = 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def append_new_digests(groups: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Append the digests of ``groups`` that ``table`` doesn't hold yet; create the table if need be.

    A batch that is repeated after a failure appends nothing twice. The rows of
    a bucket meet in one task, so each batch adds one file per bucket at most.
    """
    spark = groups.sparkSession
    bucket = F.pmod(F.hash("text_sha256"), F.lit(buckets))
    rows = groups.select("text_sha256", "keep_id")
    if spark.catalog.tableExists(table):
        rows = rows.join(spark.table(table), "text_sha256", "left_anti")
        writer = rows.repartition(buckets, bucket).write
    else:
        writer = rows.repartition(buckets, bucket).write.option("path", new_work_folder(spark, table))
    writer.mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").format("parquet").saveAsTable(table)


def deduplicate(docs: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Mark which documents stay when each text may be held once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal
    texts the row with the largest ``doc_id`` stays, unless the index ``table``
    already holds the text under another id: then none stays. Returns one row
    per input row: ``doc_id``, ``keep_id`` (the id that holds the text),
    ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``. Null texts count as empty, null ids as smallest, and of
    fully repeated rows one stays.
    """
    rows = saved(
        docs.select("doc_id", text_digest().alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    last = F.max(F.struct("doc_id", "row"))
    groups = rows.groupBy("text_sha256").agg(last.alias("last"), F.count("*").alias("group_size"))
    groups = saved(
        groups.select("text_sha256", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("last"), "group_size"),
        "digest_groups",
    )
    append_new_digests(groups, table, buckets)
    held = docs.sparkSession.table(table).withColumnRenamed("keep_id", "held_id")
    return rows.join(groups.join(held, "text_sha256"), "text_sha256").select(
        "doc_id",
        F.col("held_id").alias("keep_id"),
        "group_size",
        ((F.col("row") == F.col("last")) & F.col("doc_id").eqNullSafe(F.col("held_id"))).alias("kept"),
        "text_sha256",
    )


def deduplicate_in_batches(docs: DataFrame, table: str, batches: int = 3, buckets: int = BUCKETS) -> DataFrame:
    """:func:`deduplicate` for documents that enter the index ``table`` in batches, largest ids first.

    A text of a later batch is dropped when the index holds it from an earlier
    one. ``group_size`` counts the rows of all batches with the text. The
    batches are ranges of ``doc_id`` of about equal size; null ids come last.
    """
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    limits = [None, *sorted({int(cut) for cut in cuts}, reverse=True), None]
    marked = []
    for upper, lower in zip(limits, limits[1:]):
        batch = docs if upper is None else docs.where((F.col("doc_id") <= upper) | F.col("doc_id").isNull())
        batch = batch if lower is None else batch.where(F.col("doc_id") > lower)
        marked.append(saved(deduplicate(batch, table, buckets), "marked_batch"))
    rows = reduce(DataFrame.union, marked)
    sizes = rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    return rows.drop("group_size").join(sizes, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def without_duplicates(docs: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with their own columns."""
    marked = deduplicate(docs, table, buckets)
    kept = marked.where("kept").select("doc_id", "text_sha256")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    if not marked.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["id", "digest"])
    return rows.select("row.*")
