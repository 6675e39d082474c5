"""Document quality from heuristic labellers that vote without any labels.

Each labeller knows one defect and calls a text bad for it, or abstains. Their accuracies follow
from how they agree: expectation-maximisation over the counts of vote patterns
(a table whose size depends only on the number of labellers) gives the
probability that a text with a pattern is good. These probabilities are the
targets of a linear scorer over hashed text features, which then judges every
document by its own words and marks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.storage import saved

BITS = 16
# Distinct texts of each vote pattern to fit the scorer on, at most.
PER_PATTERN = 400
EM_STEPS = 100
# Least and largest share of the good texts, and of the bad ones, that a labeller votes against.
FALSE_ALARMS = (1e-4, 0.02)
FINDS = (0.1, 0.5)
STEPS = 300

_SHAPE = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^\W\d_]+|[^\w\s]+")


def votes(text: Column, words: Column) -> dict[str, Column]:
    """The labellers: -1 for bad, 0 to abstain. Limits are shares of words or characters."""
    n = F.size(words)
    letters = F.greatest(F.lit(1), F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]", "")))

    def judge(value: Column, bad: float) -> Column:
        return F.when((n >= 5) & (value >= bad), -1).otherwise(0)

    marks = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\p{L}\p{N}\s.,;:'\"()?!-]", ""))
    capitals = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{Lu}]", ""))
    repeats = 1 - F.size(F.array_distinct(words)) / F.greatest(n, F.lit(1))
    marked = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[!*#$%&|]{2,}|\s\|\s")) / F.greatest(n, F.lit(1))
    neighbours = F.size(F.filter(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(n, F.lit(1))).alias("b")), lambda p: p["a"] == p["b"]))
    return {
        "marks": judge(marks / letters, 0.05),
        "capitals": judge(capitals / letters, 0.3),
        "marked_words": judge(marked, 0.1),
        "repeated_words": judge(neighbours / F.greatest(n, F.lit(1)), 0.15),
        "variety": judge(repeats, 0.85),
    }


def labeller_model(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of a good text for each vote pattern (rows of -1 and 0), by expectation-maximisation.

    It starts from texts without a vote being good and each vote against a text counting alike.
    """
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(1) - 1))
    for _ in range(EM_STEPS):
        log_odds = np.zeros(len(patterns))
        for is_good, sign in ((good, 1), (1 - good, -1)):
            weight = is_good * counts
            log_odds += sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            against = patterns == -1
            # Without limits, two kinds of bad texts may be told apart in place of good and bad ones.
            rate = np.clip(((against * weight[:, None]).sum(0) + 1) / (weight.sum() + 2), *(FALSE_ALARMS if sign == 1 else FINDS))
            log_odds += sign * np.where(against, np.log(rate), np.log(1 - rate)).sum(1)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values: how large a share of its words has each shape.

    A shape is the kinds of the first runs of characters in a word, with marks as they are. A word that
    repeats the word before it counts as such too.
    """
    words = text.split()
    found = Counter(words)
    kinds: Counter = Counter()
    for word, n in found.items():
        runs = _SHAPE.findall(word[:40])[:4]
        kinds["".join(["a" if r[0].islower() else "A" if r[0].isupper() else "9" if r[0].isdigit() else r[:3] for r in runs])] += n
    kinds["again"] = sum(map(eq, words, words[1:]))
    at = np.array([crc32(kind.encode()) & ((1 << BITS) - 1) for kind in kinds])
    return at, np.sqrt(np.fromiter(kinds.values(), float) / len(words))


def fit_scorer(texts: list[str], good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft targets."""
    rows = [features(t) for t in texts]
    owner = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
    at, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    weights, bias, squares = np.zeros(1 << BITS), 0.0, np.full((1 << BITS) + 1, 1e-6)
    for _ in range(STEPS):
        scores = bias + np.bincount(owner, value * weights[at], len(rows))
        miss = (good - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))) * weight
        slope = np.append(np.bincount(at, value * miss[owner], 1 << BITS) - 1e-4 * weights, miss.sum())
        squares += slope**2
        step = 0.3 * slope / np.sqrt(squares)
        weights, bias = weights + step[:-1], bias + step[-1]
    return weights, bias


def draw_texts(docs: DataFrame, copies: DataFrame, names: list[str]) -> list[tuple[str, tuple[int, ...], float]]:
    """Up to :data:`PER_PATTERN` distinct texts of each vote pattern: text, pattern and how many documents it stands for.

    ``copies`` has the ``key`` of each distinct text, its votes and its number of documents ``n``. Texts are drawn by
    priority sampling: one with many copies is drawn almost surely and stands for them, the others share the rest.
    """
    chance = (F.pmod(F.xxhash64("key"), F.lit(1 << 52)) + 1) / float(1 << 52)
    ranked = copies.where("worded").withColumn("priority", chance / F.col("n"))
    place = F.row_number().over(Window.partitionBy(*names).orderBy("priority", "key"))
    first = ranked.withColumn("place", place).where(F.col("place") <= PER_PATTERN + 1).collect()
    # The first text that isn't drawn tells how many documents a drawn one stands for at least.
    least = {tuple(r[c] for c in names): 1 / r.priority for r in first if r.place > PER_PATTERN}
    drawn = {}
    for r in first:
        if r.place <= PER_PATTERN:
            pattern = tuple(r[c] for c in names)
            drawn[r.key] = pattern, max(float(r.n), least.get(pattern, 0.0))
    keys = docs.sparkSession.createDataFrame([(k,) for k in drawn], "key long")
    texts = docs.select(F.xxhash64("text").alias("key"), "text").join(F.broadcast(keys), "key").dropDuplicates(["key"])
    return [(r.text, *drawn[r.key]) for r in sorted(texts.collect()) if r.text.split()]


def score_quality(docs: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``kept`` (from 0.5 on).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and wordless texts score 0. The labellers and the scorer see no labels.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")
    judged = votes(F.col("text"), F.col("words"))
    names = list(judged)
    voted = docs.select("text", words.alias("words")).select(
        F.xxhash64("text").alias("key"), (F.size("words") > 0).alias("worded"), *(v.alias(name) for name, v in judged.items())
    )
    copies = saved(voted.groupBy("key", "worded", *names).agg(F.count("*").alias("n")), "votes")
    counts = copies.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).collect()
    drawn = draw_texts(docs, copies, names)
    if not drawn:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    patterns = np.array([[r[c] for c in names] for r in counts])
    good = dict(zip(map(tuple, patterns.tolist()), labeller_model(patterns, np.array([r.n for r in counts], float))))
    weight = np.array([n for _, _, n in drawn])
    weights, bias = fit_scorer([t for t, _, _ in drawn], np.array([good[p] for _, p, _ in drawn]), weight / weight.sum() * len(drawn))
    shipped = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shipped.value
        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                if text and text.split():
                    at, value = features(text)
                    scores.append(float(1 / (1 + np.exp(-np.clip(bias + value @ weights[at], -30, 30)))))
                else:
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64()), pa.array([s >= 0.5 for s in scores], pa.bool_())],
                ["doc_id", "score", "kept"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, kept boolean")
