"""Word collocations by language, counted with stripes.

A stripe belongs to one prefix of words and counts the words that follow it.
Stripes of equal prefixes merge by adding their counters, and the merged table
answers everything the scores need: a phrase's count is the entry of its last
word, a word's count is its entry in the stripe of the empty prefix, and a
phrase is subsumed when an entry of its own stripe, or of a stripe that it
ends, comes close to its count.

A common prefix can be followed by most words there are. Stripes are therefore
cut into :data:`SLICES` by the hash of the following word. Slices merge in
Spark's hash aggregation, which spills, so no task holds a whole stripe.

The texts are read twice. The first pass counts words and pairs of words. A
longer phrase can only be frequent if all pairs in it are, so the second pass
skips phrases with a pair that is missing from a bit filter of fixed size.
Pairs that pass by chance are counted too and fall to the exact minimum count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.shingles import mix
from loomwork.operators.ranking import top_k_per_group
from loomwork.worktables import WorkTables

LONGEST = 4
SLICES = 32
# Bits of the filter of frequent pairs; it is sent to every task.
FILTER_BITS = 1 << 26
# Words counted together in a task before their stripes are passed on.
BLOCK_WORDS = 1 << 21
UNKNOWN = "und"

STRIPES = "lang string, prefix string, slice int, next string, counts array<long>"

# A-Z become small letters, a tab becomes a space, and all that ends a piece becomes a line feed.
_CHARACTERS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\x0d", bytes(range(97, 123)) + b" " + b"\n" * 9
)
# Stands between pieces; no UTF-8 text contains this byte.
_END = b"\xff"


class _Words:
    """Words of one language as numbers, the ends of pieces as number 0."""

    def __init__(self) -> None:
        self.texts: list[bytes] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        self.texts.append(text)
        self.size += len(text)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words, :data:`_END` first, and the number of each word in order."""
        text = b"\n".join(self.texts).translate(_CHARACTERS)
        words = text.replace(b"\n", b" \xff ").split()
        words.append(_END)
        numbers = {word: i for i, word in enumerate(dict.fromkeys([_END, *words]))}
        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.texts, self.size = [], 0
        return np.array(list(numbers), object), found


def _pair_bits(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's bit for each pair of words, given as places in ``hashes``."""
    return mix(hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]) % np.uint64(FILTER_BITS)


def _word_hashes(lang: str, words: list[bytes] | np.ndarray) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _stripes(lang: str, prefixes: list[bytes], words: np.ndarray, owner: np.ndarray, follower: np.ndarray,
             counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sliced stripes from entries given as prefix number, next word number and count."""
    slices = np.fromiter((xxhash.xxh32_intdigest(w) % SLICES for w in words), np.int64, len(words))
    stripe = owner * SLICES + slices[follower]
    order = np.argsort(stripe, kind="stable")
    stripe, follower, counts = stripe[order], follower[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], stripe[1:] != stripe[:-1]]))
    ends = np.append(starts[1:], len(stripe))
    nexts = words[follower].tolist()
    for at in range(0, len(starts), 50_000):
        low, high = starts[at : at + 50_000], ends[at : at + 50_000]
        owners, part = np.divmod(stripe[low], SLICES)
        offsets = np.append(low, high[-1]) - low[0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(low), pa.string()),
                pa.array([prefixes[i] for i in owners.tolist()], pa.binary()).cast(pa.string()),
                pa.array(part, pa.int32()),
                pa.array([b" ".join(nexts[s:e]) for s, e in zip(low.tolist(), high.tolist())], pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts[low[0] : high[-1]], pa.int64())),
            ],
            ["lang", "prefix", "slice", "next", "counts"],
        )


def _short_stripes(lang: str, words: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of the empty prefix (word counts) and of single words (pair counts)."""
    counts = np.bincount(found, minlength=len(words))
    if len(words) == 1:
        return
    each = np.arange(1, len(words))
    yield from _stripes(lang, [b""], words, np.zeros(len(each), np.int64), each, counts[1:])
    first, second = found[:-1], found[1:]
    inside = (first > 0) & (second > 0)
    pairs, counts = np.unique(first[inside] * len(words) + second[inside], return_counts=True)
    if len(pairs):
        yield from _stripes(lang, words.tolist(), words, *np.divmod(pairs, len(words)), counts)


def _long_stripes(frequent: np.ndarray) -> Callable[[str, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]:
    """Stripes of two and more words for phrases whose pairs all pass the filter ``frequent``."""

    def stripes(lang: str, words: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes(lang, words)
        bit = _pair_bits(hashes, found[:-1], found[1:])
        passes = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
        passes &= (found[:-1] > 0) & (found[1:] > 0)
        # Prefixes start at the places where all their pairs pass; they are numbered anew for each length.
        at = np.flatnonzero(passes)
        prefixes, owner = [], np.empty(0, np.int64)
        for length in range(2, LONGEST):
            if length == 2:
                pairs, owner = np.unique(found[at] * len(words) + found[at + 1], return_inverse=True)
                head, tail = np.divmod(pairs, len(words))
                prefixes = [words[a] + b" " + words[b] for a, b in zip(head.tolist(), tail.tolist())]
            else:
                phrases, owner = np.unique(owner * len(words) + found[at + length - 1], return_inverse=True)
                head, tail = np.divmod(phrases, len(words))
                prefixes = [prefixes[a] + b" " + words[b] for a, b in zip(head.tolist(), tail.tolist())]
            longer = at + length - 1 < len(passes)
            longer[longer] = passes[at[longer] + length - 1]
            at, owner = at[longer], owner[longer]
            if not len(at):
                return
            entries, counts = np.unique(owner * len(words) + found[at + length], return_counts=True)
            yield from _stripes(lang, prefixes, words, *np.divmod(entries, len(words)), counts)

    return stripes


def _counted(docs: DataFrame, stripes: Callable) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and the count ``a`` of every entry of the merged stripes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, _Words] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if text.is_valid:
                    waiting.setdefault(lang, _Words()).add(text.as_py())
                    size += len(text.as_buffer())
                if size >= BLOCK_WORDS * 6:
                    for name, held in waiting.items():
                        yield from stripes(name, *held.numbered())
                    waiting, size = {}, 0
        for name, held in waiting.items():
            yield from stripes(name, *held.numbered())

    local = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(scan, STRIPES)
    merged = local.repartition("lang", "prefix", "slice").select(
        "lang", "prefix", "slice", F.inline(F.arrays_zip(F.split("next", " ").alias("next"), F.col("counts").alias("a")))
    )
    return merged.groupBy("lang", "prefix", "slice", "next").agg(F.sum("a").alias("a")).drop("slice")


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The filter of all pairs in ``pairs``: :data:`FILTER_BITS` bits, joined in Spark word by word."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, one, two = (column.to_pylist() for column in batch.columns)
            hashes = np.empty(2 * len(langs), np.uint64)
            for i, (lang, a, b) in enumerate(zip(langs, one, two)):
                hashes[2 * i : 2 * i + 2] = _word_hashes(lang, [a.encode(), b.encode()])
            places = np.arange(0, 2 * len(langs), 2)
            bit = _pair_bits(hashes, places, places + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array((bit >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))],
                ["place", "bits"],
            )

    found = pairs.select("lang", "prefix", "next").mapInArrow(bits, "place long, bits long")
    joined = found.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    whole = np.zeros(FILTER_BITS // 64, np.int64)
    whole[joined["place"].to_numpy()] = joined["bits"].to_numpy()
    return whole.view(np.uint8)


def _words_between(phrase: Column, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(phrase, start, length), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """Every phrase of two or more words with its weakest cut."""
    words = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: F.struct(
            k.alias("k"), _words_between(words, 1, k).alias("left"), F.array_join(F.slice(words, k + 1, LONGEST), " ").alias("right")
        ),
    )
    counts = phrases.select("lang", "phrase", "a")
    cut = phrases.where(F.instr("phrase", " ") > 0).select("lang", "phrase", "a", F.inline(cuts))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, subsumed: int = 80) -> DataFrame:
    """The phrases of two to four words that hold together best in each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Null texts
    are empty and a null language is ``und``. A-Z are lower-cased, the marks
    ``. , ; : ! ?`` and line ends cut a text into pieces, and words are parted by
    spaces and tabs. Repeated rows count each time.

    Candidates occur ``least`` times. A candidate that is cut in two scores
    ``2,000,000 a / (l + r)``, rounded down, with ``a``, ``l`` and ``r`` the
    occurrences of the whole, the left and the right part; its weakest cut
    counts, the first of equal ones. A candidate is dropped when a longer one
    that contains it occurs at least ``subsumed`` percent as often. Returns the
    ``top`` phrases of each language by score, count and phrase: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. An empty table has no phrases.
    """
    work = WorkTables(docs.sparkSession)
    counted = work.save(_counted(docs, _short_stripes).where(f"a >= {least} OR prefix = ''"), "stripes")
    totals = counted.where("prefix = ''").groupBy("lang").agg(F.sum("a").alias("n"))
    short = counted.where(F.col("a") >= least)
    longer = _counted(docs, _long_stripes(_frequent_pairs(short.where("prefix <> ''"))))
    stripes = work.save(short.union(longer.where(F.col("a") >= least)), "stripes")

    phrases = stripes.select("lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "a")
    inside = stripes.where("prefix <> ''")
    # The most frequent phrase with one more word, at the end or at the start, is the most frequent that contains it.
    ending = F.concat_ws(" ", F.when(F.instr("prefix", " ") > 0, F.expr("substring(prefix, instr(prefix, ' ') + 1)")), "next")
    held = inside.select("lang", F.col("prefix").alias("phrase"), "a").union(inside.select("lang", ending.alias("phrase"), "a"))
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * subsumed, F.lit(False))
    kept = _scored(phrases).join(held, ["lang", "phrase"], "left").where(~covered).join(totals, "lang")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = top_k_per_group(kept, ["lang"], order, top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
