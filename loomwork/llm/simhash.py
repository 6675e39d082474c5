"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; each says whether more than half of a document's
shingle hashes have that bit set. Two documents are linked when their
fingerprints differ in at most :data:`DISTANCE` bits.

Links are found by joins on equal keys, never by comparing all pairs. Each
fingerprint is cut into :data:`SEGMENTS` segments, few enough that two linked
fingerprints have a segment that differs in one bit at most. Every segment is
indexed once per bit with that bit left out. Linked fingerprints therefore share
a key, and a comparison of the whole fingerprints confirms the link.

Many different fingerprints can share a segment, as when thousands of near
copies differ elsewhere. A key with more than :data:`CROWDED` of them isn't
joined. Its fingerprints are indexed by all whole fingerprints at a distance of
at most one instead. Two linked fingerprints always share such a neighbour, and
all that share one are linked, so each needs a single link to the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.operators.components import connected_groups
from loomwork.worktables import WorkTables

DISTANCE = 2
SEGMENTS = 2
CROWDED = 16
SEED = 42

_BITS = 64 // SEGMENTS
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Shingle hashes whose bits are counted at once.
_HASHES = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of a text's shingles, repeats included, as a signed 64-bit number; 0 without words."""
    found = text.translate(_LOWER).split()  # Splits bytes at the six ASCII white-space characters.
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(islice(found, k, None) for k in range(min(words, len(found))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones, total = np.zeros(64, np.int64), 0
    while (block := np.fromiter(islice(hashes, _HASHES), np.uint64)).size:
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``print`` of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", words)
                      for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints, pa.int64())], ["doc_id", "print"]
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, print long")


def _segment_keys(value: Column) -> Column:
    """One key per segment and bit: the segment without that bit, marked with its place."""
    keys = []
    for segment in range(SEGMENTS):
        part = F.shiftrightunsigned(value, segment * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1))
        for bit in range(_BITS):
            rest = part.bitwiseAND(F.lit(~(1 << bit)))
            keys.append(rest.bitwiseOR(F.lit((segment * _BITS + bit) << _BITS)))
    return F.array(*keys)


def _neighbours(value: Column) -> Column:
    """The fingerprint and all that differ from it in one bit."""
    flips = [0, *((1 << bit) if bit < 63 else -(1 << 63) for bit in range(64))]
    return F.array(*(value.bitwiseXOR(F.lit(flip)) for flip in flips))


def _links(prints: DataFrame, work: WorkTables) -> DataFrame:
    """Links between distinct fingerprints that connect the same ones as all links do.

    Each fingerprint has 64 keys and 65 neighbours. Spark takes such tables for as small as the one they come from, so
    the joins name their strategy: neither table is ever sent to every task.
    """
    index = prints.select(F.explode(_segment_keys(F.col("print"))).alias("key"), "print")
    shared = index.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    index = work.save(index.join(shared.hint("merge"), "key"), "segments")

    small = index.where(F.col("size") <= CROWDED)
    pairs = (
        small.select("key", F.col("print").alias("a"))
        .join(small.select("key", F.col("print").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))
        .select("a", "b")
    )
    crowded = index.where(F.col("size") > CROWDED).select("print").distinct()
    near = crowded.select(F.explode(_neighbours(F.col("print"))).alias("centre"), "print")
    first = near.groupBy("centre").agg(F.min("print").alias("a"), F.max("print").alias("last")).where("a < last")
    stars = near.join(first.hint("merge"), "centre").where("a < print").select("a", F.col("print").alias("b"))
    links = work.save(pairs.union(stars).distinct(), "links")
    work.drop(index)
    return links


def simhash_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group documents connected by fingerprints that differ in at most two bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z lower-cased. A
    text with fewer than ``words`` words has one shingle, all of them; a null
    or wordless text has the fingerprint zero and is linked like any other.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id`` (the smallest ``doc_id`` reachable, itself
    included). Repeated rows are in one group. Null ids are left out when the
    smallest is taken.
    """
    work = WorkTables(docs.sparkSession)
    printed = work.save(fingerprints(docs, words), "fingerprints")
    nodes = work.save(printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "nodes")
    links = _links(nodes.select("print"), work)
    groups = connected_groups(links, work).withColumnRenamed("id", "print")
    placed = nodes.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    placed = work.save(placed.join(least, "root").select("print", "component_id"), "groups")
    work.keep_only(printed, placed)
    return printed.join(placed, "print").select(
        "doc_id", F.format_string("%016x", "print").alias("fingerprint"), "component_id"
    )
