"""Near-duplicate groups of documents by SetSketch registers.

A document is the set of its distinct word shingles. Its sketch holds, for
each of :data:`REGISTERS` hash functions, the smallest hash of the set on an
exponentially spaced, truncated scale (a SetSketch register, Ertl 2021).
Sketches of two sets merge by taking the larger registers, and two registers
are equal with about the probability of the sets' Jaccard similarity. Bands of
registers therefore propose candidates, a likelihood estimate from all
registers and the two set sizes discards hopeless ones, and the full sets
decide every link.

Large groups stay cheap without leaving out a link between different sets:

* equal sets are one node of the link graph, named by a digest of the set;
* a small band bucket proposes all its pairs;
* nodes connected by large buckets form a family. A family is dealt into blocks
  of bounded size, and a block compares its full sets at once and returns only
  links that connect what all of its links connect. Nodes with many links then
  visit every block, which joins most of a large family. What is still apart
  from a family's largest group is compared with all of the family.

Full sets are taken from the texts once, for nodes with a possible link.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.shingles import blocks, mix, shingle_sets
from loomwork.operators.components import connected_groups
from loomwork.worktables import WorkTables

REGISTERS = 64
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1
# Chance of losing a pair exactly at the threshold because no band of it agrees.
MISS = 1e-5
# A candidate is dropped when its likelihood estimate is this many standard deviations below the threshold.
DEVIATIONS = 4.5
# Buckets up to this size propose all pairs; larger ones make families that are compared in blocks.
SMALL_BUCKET = 12
# Most sets, and most shingles of all sets, in a block.
BLOCK_NODES = 1500
BLOCK_SHINGLES = 1_000_000
# Nodes of each block that visit all blocks of their family: those with the most links.
VISITORS = 8

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**64, REGISTERS, dtype=np.uint64)

SKETCHES = "doc_id long, n_shingles long, node long, bands array<long>, registers binary"


def band_width(threshold: float) -> int:
    """The widest band for which a pair at ``threshold`` is missed with a chance of at most :data:`MISS`."""
    fits = [r for r in range(1, 9) if (1 - threshold**r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets of 64-bit hashes, one row per set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.empty((len(sets), REGISTERS), np.uint64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(flat * _FACTORS[i] + _OFFSETS[i], starts)
    # A uniform minimum becomes an exponential one; only its logarithm to the base is kept.
    waits = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)) + TOP // 2, 0, TOP).astype(np.uint16)


def jaccard_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from registers (one pair per row) and known set sizes.

    The three observations are how many registers of ``a`` are larger, smaller
    and equal. Their log-likelihood is concave in the similarity, so a
    bisection on its slope finds the maximum.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        # For a base near 1 register a is larger with probability u - v*j, and b with v - u*j.
        slope = (
            same / np.maximum(j, 1e-12)
            - more * v / np.maximum(u - v * j, 1e-12)
            - less * u / np.maximum(v - u * j, 1e-12)
        )
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _digest(members: np.ndarray) -> int:
    """A 64-bit name for a set of hashes; equal sets have equal names."""
    parts = np.array([np.add.reduce(members), np.bitwise_xor.reduce(mix(members)), len(members)], np.uint64)
    return int(mix(np.add.reduce(mix(parts + np.arange(3, dtype=np.uint64)), keepdims=True)).view(np.int64)[0])


def sketches(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Set size, node, band keys and registers of every document; nulls for an empty set."""
    width = band_width(threshold)
    bands = REGISTERS // width

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = _as_bytes(batch.column(1)), batch.column(0)
            for start, end in blocks(texts):
                sets = shingle_sets(texts[start:end], words)
                nodes, keys, rows = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    found = registers([sets[i] for i in full])
                    joined = np.zeros((len(full), bands), np.uint64)
                    for k in range(width):
                        joined = mix(joined * np.uint64(31) + found[:, k : width * bands : width])
                    joined = mix(joined + np.arange(bands, dtype=np.uint64)).view(np.int64)
                    for i, key, row in zip(full, joined.tolist(), found):
                        nodes[i], keys[i], rows[i] = _digest(sets[i]), key, row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, end - start).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(rows, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "node", "bands", "registers"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCHES)


def _promising(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose set sizes and register likelihood allow a link."""
    slack = DEVIATIONS * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b")
            ]
            sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            keep = jaccard_estimate(*sides, *sizes) >= threshold - slack
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def side(name: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(name),
            F.col("n_shingles").alias(f"size_{name}"),
            F.col("registers").alias(f"registers_{name}"),
        )

    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (threshold - 1e-9))
        .select("a", "b", "size_a", "size_b", "registers_a", "registers_b")
        .mapInArrow(likely, "a long, b long")
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and ``members``, the shingle set, of the documents whose ``doc_id`` is in ``wanted``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _as_bytes(batch.column(0))
            for start, end in blocks(texts):
                sets = [s for s in shingle_sets(texts[start:end], words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "members"],
                )

    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    # Repeated ids can bring in other texts and a text twice.
    return texts.select("text").mapInArrow(members, "node long, members binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold, compared in whole numbers."""
    ratio = Fraction(threshold).limit_denominator(10_000)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two)])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(ratio.denominator * common >= ratio.numerator * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("members").alias(f"set_{name}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(linked, "a long, b long")


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets of 64-bit hashes."""
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
    holders = np.diff(np.append(starts, len(members)))
    # Shingles held by the same sets count together.
    held_by = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), starts)
    _, first, weight = np.unique(held_by, return_index=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(first), 4096):
        some = first[at : at + 4096]
        column = np.repeat(np.arange(len(some)), holders[some])
        steps = np.arange(len(column)) - np.repeat(np.cumsum(holders[some]) - holders[some], holders[some])
        table = np.zeros((len(sets), len(some)), np.float32)
        table[owner[np.repeat(starts[some], holders[some]) + steps], column] = 1
        common += (table * weight[at : at + 4096].astype(np.float32)) @ table.T
    return common.astype(np.int64)


def _links_in_blocks(dealt: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect what all links within each block connect.

    Rows with ``a`` equal to ``b`` name the nodes with the most links.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)

    def compare(block: pa.Table) -> pa.Table:
        nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
        sets = [np.frombuffer(block["members"][i].as_buffer(), np.uint64) for i in first.tolist()]
        common, sizes = common_sizes(sets), np.array([len(s) for s in sets])
        linked = ratio.denominator * common >= ratio.numerator * (sizes[:, None] + sizes[None, :] - common)
        found, one, two = np.zeros(len(nodes), bool), [], []
        for start in range(len(nodes)):
            waiting = [] if found[start] else [start]
            found[start] = True
            while waiting:
                node = waiting.pop()
                new = np.flatnonzero(linked[node] & ~found)
                found[new] = True
                one.append(np.full(len(new), node))
                two.append(new)
                waiting.extend(new.tolist())
        busy = np.argsort(-linked.sum(1), kind="stable")[:VISITORS]
        one, two = (nodes[np.concatenate([*ends, busy])] for ends in (one, two))
        return pa.table({"a": one, "b": two})

    return dealt.select(*keys, "node", "members").groupBy(*keys).applyInArrow(compare, "a long, b long")


def _dealt(family: DataFrame, seed: int, name: str = "part") -> DataFrame:
    """``family`` with each node's part of its family, so that a part fits a block."""
    sizes = family.groupBy("family").agg(F.count("*").alias("nodes"), F.sum(F.length("members") / 8).alias("shingles"))
    parts = F.ceil(F.greatest(F.col("nodes") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES))
    sizes = sizes.select("family", parts.alias(f"{name}s"))
    return family.join(sizes, "family").withColumn(name, F.pmod(F.xxhash64("node", F.lit(seed)), F.col(f"{name}s")))


def _family_links(family: DataFrame, threshold: float, work: WorkTables) -> list[DataFrame]:
    """Links that connect what all links within each family connect; ``family`` has ``family``, ``node``, ``members``."""
    dealt = _dealt(family, 1)
    links = [work.save(_links_in_blocks(dealt, ["family", "part"], threshold), "family_links")]
    large = _dealt(family, 2).where("parts > 1")
    if large.isEmpty():
        return links

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    visitors = large.join(links[0].where("a = b").select(F.col("a").alias("node")).distinct(), "node", "left_semi")
    visited = large.select("family", "part", "node", "members").union(
        visitors.select("family", every("parts").alias("part"), "node", "members")
    )
    links.append(work.save(_links_in_blocks(visited, ["family", "part"], threshold), "family_links"))

    roots = connected_groups(links[0].union(links[1]), work).withColumnRenamed("id", "node")
    rooted = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = work.save(rooted, "rooted")
    groups = rooted.groupBy("family", "root").agg(F.count("*").alias("n"))
    main = groups.groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    apart = rooted.join(main, "family").where("root <> main").select("family", "node", "members", "part", "parts")
    if not apart.isEmpty():
        apart = work.save(_dealt(apart, 3, "row"), "apart")
        rows = apart.select("family", "rows").distinct()
        everybody = rooted.join(rows, "family").select("family", every("rows").alias("row"), "part", "node", "members")
        met = everybody.union(apart.select("family", "row", every("parts").alias("part"), "node", "members"))
        links.append(work.save(_links_in_blocks(met, ["family", "row", "part"], threshold), "family_links"))
    return links


def _links(docs: DataFrame, nodes: DataFrame, words: int, threshold: float, work: WorkTables) -> DataFrame:
    """Links that connect exactly the nodes connected by all links between bucket mates."""
    buckets = nodes.select(F.explode("bands").alias("band"), "node")
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    grouped = work.save(buckets.join(sizes, "band"), "buckets")
    small = grouped.where(F.col("size") <= SMALL_BUCKET)
    mates = small.select("band", F.col("node").alias("b"))
    pairs = small.select("band", F.col("node").alias("a")).join(mates, "band").where("a < b").select("a", "b")
    likely = work.save(_promising(pairs.distinct(), nodes, threshold), "candidates")
    large = grouped.where(F.col("size") > SMALL_BUCKET).select(F.col("first").alias("a"), F.col("node").alias("b"))
    families = work.save(connected_groups(large, work), "families")
    work.drop(grouped)

    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).union(families.select("id")).distinct()
    wanted = work.save(nodes.join(wanted, "node", "left_semi").select("doc_id"), "wanted")
    sets = work.save(_full_sets(docs, wanted, words), "sets")
    links = [work.save(_confirmed(likely, sets, threshold), "links")]
    family = families.select(F.col("id").alias("node"), F.col("root").alias("family")).join(sets, "node")
    links += _family_links(family, threshold, work)
    return work.save(reduce(DataFrame.union, links), "links")


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents connected by shingle-set similarities of ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable, itself included) and ``kept`` (true for that
    document). Null and wordless texts have an empty set and stand alone. Rows
    that repeat a ``doc_id`` are separate documents, grouped by their own
    texts. A null ``doc_id`` stands alone and is kept.
    """
    work = WorkTables(docs.sparkSession)
    sketched = work.save(sketches(docs, words, threshold), "sketches")
    linkable = sketched.where("node IS NOT NULL AND doc_id IS NOT NULL")
    # Any row of a node has the same set, so the one with the smallest id stands for all.
    nodes = linkable.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "registers"))
    )
    nodes = work.save(nodes, "nodes")
    slim = work.save(sketched.select("doc_id", "n_shingles", "node"), "documents")
    work.keep_only(nodes, slim)
    links = _links(docs, nodes, words, threshold, work)
    placed = work.save(nodes.select("node", "doc_id"), "placed")
    work.keep_only(links, placed, slim)
    groups = connected_groups(links, work).withColumnRenamed("id", "node")
    rooted = placed.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = work.save(rooted.join(least, "root").select("node", "component_id"), "components")
    work.keep_only(slim, found)
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        slim.join(found, "node", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )
