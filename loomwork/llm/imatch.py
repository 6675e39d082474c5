"""Document fingerprints from the terms in a band of document frequency.

Only terms that occur in neither too few nor too many documents describe a
text (I-Match). A text's fingerprint hashes its sorted distinct terms of that
lexicon, once as a whole and once for each of several random subsets of the
lexicon, so similar texts agree in some parts. Subsets come in three sizes:
short texts are described by the large ones, long texts by the small ones.

All work is done by built-in functions inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.storage import saved

# The lexicon: terms in at least and at most these shares of the documents. With a mean of d distinct
# terms per document it has at most d / LEAST_SHARE terms, however large the corpus.
LEAST_SHARE = 0.004
MOST_SHARE = 0.12
# The lexicon is looked up by the last bits of a term.
BUCKETS = 1024
SUBSETS = 12
SUBSET_SIZES = (8, 64, 512)
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def term_hashes(text: Column) -> Column:
    """64-bit hashes of the distinct lower-cased words, which stand for the terms from here on."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE)
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> DataFrame:
    """Terms of ``docs.text`` whose document frequency lies in the band: one row, ``terms``, with an array per bucket."""
    terms = docs.select(F.explode(term_hashes(F.col("text"))).alias("term"))
    n = docs.count()
    band = F.col("count").between(max(2.0, LEAST_SHARE * n), max(2.0, MOST_SHARE * n))
    known = terms.groupBy("term").count().where(band)
    filled = known.groupBy(_bucket(F.col("term")).alias("id")).agg(F.collect_list("term").alias("terms"))
    every = docs.sparkSession.range(BUCKETS).join(filled, "id", "left")
    return saved(every.agg(F.array_sort(F.collect_list(F.struct("id", "terms"))).alias("all")).select(F.col("all.terms")), "lexicon")


def _bucket(term: Column) -> Column:
    return term.bitwiseAND(BUCKETS - 1)


def with_fingerprint(docs: DataFrame, text: str, name: str, terms: DataFrame) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as array ``name``.

    Its parts are the hash of the whole lexicon part of the text, then one hash
    per subset, null where the text has no term of it. A text without lexicon
    terms is described by all its terms instead.
    """
    hashed = docs.withColumn("_terms", F.array_sort(term_hashes(F.col(text))))
    hashed = hashed.crossJoin(F.broadcast(terms.withColumnRenamed("terms", "_lexicon")))
    # One-element arrays bind a value once for all its uses.
    looked_up = F.array(F.struct(F.col("_terms").alias("every"), F.col("_lexicon").alias("lexicon")))

    def in_lexicon(own: Column) -> Column:
        return F.filter(own["every"], lambda h: F.array_contains(own["lexicon"][_bucket(h).cast("int")], h))

    known = F.transform(looked_up, lambda own: F.struct(own["every"].alias("every"), in_lexicon(own).alias("known")))
    named = F.transform(known, lambda own: F.when(F.size(own["known"]) > 0, own["known"]).otherwise(own["every"]))

    def of_size(own: Column, size: int) -> Column:
        """Hash of the terms in each of the random subsets with a share of 1/size of the lexicon."""

        def number(h: Column) -> Column:
            return F.pmod(F.shiftrightunsigned(h, size.bit_length()), F.lit(size))

        drawn = F.array(F.filter(own, lambda h: number(h) < SUBSETS))
        numbers = F.sequence(F.lit(0), F.lit(min(SUBSETS, size) - 1))
        subsets = F.transform(drawn, lambda d: F.transform(numbers, lambda k: F.filter(d, lambda h: number(h) == k)))
        return F.transform(subsets[0], lambda subset: F.when(F.size(subset) > 0, F.hash(subset)))

    def parts(own: Column) -> Column:
        return F.concat(F.array(F.hash(own)), *(of_size(own, size) for size in SUBSET_SIZES))

    return hashed.withColumn(name, F.transform(named, parts)[0]).drop("_terms", "_lexicon")


def likeness(one: Column, two: Column) -> Column:
    """Share of equal parts among the parts that either fingerprint has."""
    pairs = F.arrays_zip(one.alias("a"), two.alias("b"))
    present = F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.size(F.filter(present, lambda p: p["a"] == p["b"])) / F.size(present)


def as_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda h: F.coalesce(F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"), F.lit("-"))), "")


def with_next_text(docs: DataFrame, columns: list[str], per_range: int = 4000) -> DataFrame:
    """Each row of ``docs`` with ``next``: ``columns`` of the document with the next smaller ``doc_id``.

    The last document is followed by the first. Documents are dealt into
    ranges of ids, so no task sorts more than a range; each range is completed
    by the first row of the range after it. Null ids come last and equal ids in
    the order of their texts' hashes.
    """
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("_tie", F.xxhash64("text"))
    n = max(1, docs.count() // per_range)
    cuts = sorted({int(c) for c in keyed.approxQuantile("_key", [i / n for i in range(1, n)], 0.1 / n)}) if n > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("_key"))) if cuts else F.lit(0)
    keyed = keyed.withColumn("_range", place).withColumn("_edge", F.lit(0))
    row = F.struct(*(F.col(c) for c in keyed.columns if c not in ("_range", "_edge")))
    order = F.struct("_key", (-F.col("_tie")).alias("tie"))
    heads = keyed.groupBy("_range").agg(F.max_by(row, order).alias("row"))
    around = Window.orderBy(F.desc("_range"))
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The first row of a range closes the range before it; that of the first range closes the last.
    closes = F.coalesce(F.lag("_range").over(around), F.last("_range").over(whole))
    heads = heads.select(closes.alias("_range"), "row.*").withColumn("_edge", F.lit(1))
    ordered = Window.partitionBy("_range").orderBy("_edge", F.desc("_key"), "_tie")
    following = F.lead(F.struct(*columns)).over(ordered)
    joined = keyed.unionByName(heads).withColumn("next", following).where("_edge = 0")
    return joined.drop("_key", "_tie", "_range", "_edge")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text half overwritten by the next document, and compare.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    edited text has its last ``floor(n / 2)`` characters replaced by the first
    as many of the next document in descending ``doc_id``. Returns per row
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness (0 to 1) of the fingerprint to the
    edited text's (``near_edited``) and the next document's (``near_next``).
    Null texts count as empty; two texts without words are alike.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(docs)
    printed = with_fingerprint(docs, "text", "parts", terms)
    paired = with_next_text(printed, ["text", "parts"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    compared = paired.select(
        "doc_id", n.cast("long").alias("n_chars"), "parts", F.col("next.parts").alias("next_parts"), edited.alias("edited")
    )
    compared = with_fingerprint(compared, "edited", "edited_parts", terms)
    compared = saved(
        compared.select(
            "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "parts", "edited_parts", "next_parts"
        ),
        "fingerprints",
    )
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )
