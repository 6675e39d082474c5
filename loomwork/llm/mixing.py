"""Mix documents so that every source contributes a target number of words.

Targets share a total by source weights, with a ceiling for each source. The
document rates come from entropy balancing: of all rates that meet the word
targets they are the closest to the documents' prior rates, which makes them
exponentially tilted priors. The tilt of each source solves a convex dual by
Newton steps whose sums are Spark aggregations. Rates then become whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.storage import saved

NEWTON_STEPS = 40
TOLERANCE = 1e-9
# Documents rounded together; larger sources are dealt into more groups.
ROUNDED_TOGETHER = 5000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than the six ASCII white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Word target of each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order,
    null last, get the ``weights`` in turn and share ``share`` times all words
    by them. A target stops at ``ceiling`` times the source's size; what is
    over goes to the others by weight until none is above its ceiling. So with
    sources ordered by how soon they fill up, the full ones come first, and one
    level of words per weight holds for the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    full = F.col("source_size") * F.lit(float(ceiling))
    everything = Window.partitionBy()
    soonest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    ranked = sizes.withColumn("weight", weight).withColumn("full", full).withColumn("fills_at", full / F.col("weight"))
    ranked = ranked.withColumn("level", level)
    first_open = F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", (-F.col("level")).alias("below")))
    ranked = ranked.withColumn("common", -F.min(first_open).over(everything)["below"])
    target = F.least("full", F.coalesce(F.col("common") * F.col("weight"), "full"))
    return ranked.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, prior: Column, ceiling: float) -> Column:
    """The prior rate with its odds against the ceiling tilted by ``exp(tilt)``."""
    part = prior / F.lit(float(ceiling))
    return F.lit(float(ceiling)) * part / (part + (1 - part) * F.exp(-tilt))


def balanced_rates(docs: DataFrame, targets: DataFrame, ceiling: float) -> DataFrame:
    """``docs`` (``source``, ``size``, ``prior``) with the ``rate`` that meets each source's ``target``.

    Minimises the relative entropy of word rates between 0 and ``ceiling`` to the
    priors. Newton steps run on word sums by source and prior, all sources at
    once; a source at its ceiling has that rate.
    """
    cells = docs.where("size > 0").groupBy("source", "prior").agg(F.sum("size").alias("words"))
    cells = saved(cells.join(targets, cells.source.eqNullSafe(targets.source)).drop(targets.source), "cells")
    mean = F.sum(F.col("prior") * F.col("words")) / F.sum("words") / ceiling
    wanted = F.first("target") / F.sum("words") / ceiling
    start = F.log(wanted / (1 - wanted)) - F.log(mean / (1 - mean))
    tilts = cells.groupBy("source").agg(F.when(wanted < 1 - 1e-12, start).alias("tilt"))
    for _ in range(NEWTON_STEPS):
        tilts = saved(tilts, "tilts")
        now = cells.join(tilts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        now = now.withColumn("rate", _rate(F.col("tilt"), F.col("prior"), ceiling))
        sums = now.groupBy("source").agg(
            F.first("tilt").alias("tilt"),
            (F.sum(F.col("words") * F.col("rate")) - F.first("target")).alias("excess"),
            F.sum(F.col("words") * F.col("rate") * (1 - F.col("rate") / ceiling)).alias("slope"),
            F.first("target").alias("target"),
        )
        sums = saved(sums, "newton")
        if sums.where(F.abs("excess") > TOLERANCE * F.col("target")).isEmpty():
            break
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.col("excess") / F.col("slope")))
        tilts = sums.select("source", (F.col("tilt") - step).alias("tilt"))
    else:
        raise RuntimeError(f"document rates miss the word targets after {NEWTON_STEPS} Newton steps")
    known = tilts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "right")
    known = known.select("_source", "source_size", "target", "tilt")
    rated = docs.join(known, docs.source.eqNullSafe(known._source)).drop("_source")
    rate = F.when(F.col("tilt").isNull(), F.lit(float(ceiling))).otherwise(_rate(F.col("tilt"), F.col("prior"), ceiling))
    return rated.withColumn("rate", rate).drop("tilt")


def whole_copies(rated: DataFrame) -> DataFrame:
    """``rated`` with ``copies``: the rate rounded down or up so that words add up.

    The documents of a source are dealt by hash into groups of bounded size.
    Within a group, from the longest document to the shortest, each rounds to
    the side that brings the words taken so far closer to the words due, so the
    error of a group is about one short document.
    """

    def round_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("content", "ascending")])
        copies, due = [], 0.0
        for size, rate in zip(table["size"].to_pylist(), table["rate"].to_pylist()):
            due += size * rate
            low = int(rate + 1e-9)
            taken = low + int(rate - low > 1e-9 and due - size * low > size / 2)
            due -= size * taken
            copies.append(taken)
        return table.drop_columns(["part"]).append_column("copies", pa.array(copies, pa.int64()))

    counts = rated.groupBy("source").agg(F.ceil(F.count("*") / ROUNDED_TOGETHER).alias("groups"))
    counts = counts.withColumnRenamed("source", "_source")
    dealt = rated.join(counts, rated.source.eqNullSafe(counts._source)).drop("_source")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "content"), F.col("groups"))).drop("groups")
    schema = dealt.drop("part").schema.add("copies", "long")
    return dealt.groupBy("source", "part").applyInArrow(round_group, schema)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """How many copies of each document a mix by source weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns per row ``doc_id``, ``content`` (a hash of the text),
    ``size`` in words, ``source_size``, ``target``, ``rate``, ``copies`` and
    ``taken`` (``copies * size``). Null texts have size 0. Null is a source of
    its own. No document is taken more than ``ceiling`` times, and the result
    depends only on the rows, not on their order or partitions.

    Equal texts share one prior rate, so a text with many copies isn't repeated
    as often as they are, as far as the source's target leaves a choice.
    """
    sized = saved(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("content"),
            word_count().alias("size"),
        ),
        "sizes",
    )
    repeated = saved(sized.groupBy("content").agg(F.count("*").alias("rows")).where("rows > 1"), "repeated_texts")
    prior = 1 / F.coalesce("rows", F.lit(1))
    weighed = sized.join(repeated, "content", "left").withColumn("prior", prior).drop("rows")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, ceiling), "targets")
    mixed = whole_copies(balanced_rates(saved(weighed, "weighed_sizes"), targets, ceiling))
    return mixed.select(
        "doc_id", "content", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    copies = mix_sources(docs, **options).groupBy("doc_id", "content").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(copies.where("copies > 0"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("content")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
