"""Toxic spans by a linear-chain conditional random field.

The chain runs over the words of a text and tags each as clean or toxic.
Its features are the word and its beginnings, so inflected forms
of a known stem are found too. Forward-backward gives each word's marginal
probability of being toxic; a document's score is that of its most toxic word,
and the words above one half are its offending spans.

Training data have one label per document. The words that stand out in toxic
documents, by the log-odds of a feature between toxic and clean documents,
become the labelled tokens from which the chain learns.
"""

from __future__ import annotations

import gc
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Toxic documents to learn from, at most, and clean ones for each of them. Those with the smallest hash of their id are taken.
SAMPLE = 1000
CLEAN_PER_TOXIC = 5
WINDOW = 48
WINDOWS = 4_000
FEATURE_BITS = 18
STEPS = 80
# Evidence that makes a word of a toxic document a toxic token: different words that it follows, and its log-odds.
LEAST_CONTEXTS = 5
LEAST_LOG_ODDS = 3.4
CACHED_WORDS = 400_000

_MASK = (1 << FEATURE_BITS) - 1
_EDGES = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()) + "«»„“”‘’¿¡…"
_WORD = re.compile(r"\S+")


def features(word: str) -> list[str]:
    """The word without surrounding marks and its beginnings of 3 to 6 letters."""
    core = word.strip(_EDGES)
    return [core + "$", *[core[:k] for k in range(3, min(len(core), 6) + 1)]]


def _slots(word: str) -> list[int]:
    return [crc32(f.encode()) & _MASK for f in features(word)]


def marginals(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word; rows of ``emission`` are separate chains.

    ``emission`` is the log-odds of the toxic tag from the word alone and
    ``transition[i, j]`` the score of tag ``j`` after tag ``i``.
    """
    own = np.exp(np.clip(emission.T, -30, 30))
    (cc, ct), (tc, tt) = np.exp(transition)
    # Odds of the toxic tag given the words up to this one, and given the words after it.
    before, after = np.empty_like(own), np.ones_like(own)
    before[0] = own[0]
    for t in range(1, len(own)):
        before[t] = own[t] * (ct + tt * before[t - 1]) / (cc + tc * before[t - 1])
        later = after[-t] * own[-t]
        after[-t - 1] = (tc + tt * later) / (cc + ct * later)
    odds = before * after
    return (odds / (1 + odds)).T


class SpanTagger:
    """A trained chain: a weight per hashed feature, a bias and tag transitions."""

    def __init__(self, weights: np.ndarray, bias: float, transition: np.ndarray):
        self.weights, self.bias, self.transition, self.cut = weights.tolist(), bias, transition, 0.0

    def emission(self, word: str) -> float:
        return self.bias + sum([self.weights[slot] for slot in _slots(word)])

    @classmethod
    def train(cls, texts: list[str], toxic: list[int]) -> SpanTagger:
        shared: dict[str, str] = {}
        words = [[shared.setdefault(w, w) for w in t.lower().split()] for t in texts]
        parts = {w: features(w) for ws, label in zip(words, toxic) if label for w in ws}
        follows: dict[str, set[str]] = {}
        for ws, label in zip(words, toxic):
            for before, w in zip(["", *ws], ws) if label else ():
                for f in parts[w]:
                    known = follows.setdefault(f, set())
                    if len(known) < LEAST_CONTEXTS:
                        known.add(before)
        # Only features of toxic documents can be evidence, so no others are counted.
        counted = {w: parts[w] if w in parts else [f for f in features(w) if f in follows] for w in shared}
        seen = (Counter(), Counter())
        for ws, label in zip(words, toxic):
            seen[label].update({f for w in set(ws) for f in counted[w]})
        n = [max(1, len(toxic) - sum(toxic)), max(1, sum(toxic))]

        def stands_out(feature: str) -> bool:
            odds = np.log((seen[1][feature] + 0.5) / n[1]) - np.log((seen[0][feature] + 0.5) / n[0])
            return odds >= LEAST_LOG_ODDS

        # In copies and near copies of a toxic text its rare words stand out too, but they follow the same words.
        evidence = {f for f, before in follows.items() if len(before) == LEAST_CONTEXTS and stands_out(f)}
        marked = {
            w for w, own in parts.items() if not evidence.isdisjoint(own) and (own[0] in evidence or not seen[0][own[0]])
        }
        rng = np.random.Generator(np.random.PCG64(5))
        chains, pure = [], []
        for at, (ws, label) in enumerate(zip(words, toxic)):
            for start in range(0, len(ws), WINDOW):
                found = label == 1 and not marked.isdisjoint(ws[start : start + WINDOW])
                (chains if found else pure).append((at, start))
        if not chains:
            return cls(np.zeros(_MASK + 1), -8.0, np.zeros((2, 2)))
        rows = []
        for places in (chains, pure):
            for at, start in (places[i] for i in rng.permutation(len(places))[:WINDOWS]):
                chain = words[at][start : start + WINDOW]
                rows.append((chain, [int(toxic[at] == 1 and w in marked) for w in chain]))
        del words, shared, parts, counted, follows, seen
        tagger = cls._fit(rows)
        tagger._calibrate(texts[::3], toxic[::3])
        return tagger

    def _calibrate(self, texts: list[str], toxic: list[int]) -> None:
        """Move the zero of the log-odds to where it parts the labelled documents best."""
        known: dict[str, float] = {}
        blocks = (texts[at : at + 500] for at in range(0, len(texts), 500))
        scores = np.array([score for block in blocks for score, _ in self.score(block, known)])
        odds, label = np.log((scores + 1e-9) / (1 - scores + 1e-9)), np.array(toxic)
        order = np.argsort(odds)
        odds, label = odds[order], label[order]
        errors = np.concatenate(([0], np.cumsum(label == 1))) + np.concatenate((np.cumsum((label == 0)[::-1])[::-1], [0]))
        best = np.flatnonzero(errors == errors.min())
        edges = np.concatenate(([odds[0]], (odds[1:] + odds[:-1]) / 2, [odds[-1]]))
        if 0 < label.sum() < len(label):
            self.cut = float(np.clip(edges[best].mean(), 0, 4))

    @classmethod
    def _fit(cls, rows: list[tuple[list[str], list[int]]]) -> SpanTagger:
        """Gradient ascent on the likelihood of the tags, by AdaGrad steps over all chains."""
        ids = {w: i for i, w in enumerate(dict.fromkeys(w for chain, _ in rows for w in chain))}
        slots = [_slots(w) for w in ids]
        owner = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
        slot = np.concatenate(slots)
        word = np.zeros((len(rows), WINDOW), np.int64)
        gold, real = np.zeros((2, len(rows), WINDOW))
        for r, (chain, tag) in enumerate(rows):
            word[r, : len(chain)] = [ids[w] for w in chain]
            gold[r, : len(chain)], real[r, : len(chain)] = tag, 1
        size = _MASK + 1
        weights, bias, squares, bias_square = np.zeros(size), -3.0, np.full(size, 1e-8), 1e-8
        # How often tags follow each other is known from the labelled tokens.
        pairs = np.ones((2, 2))
        both = real[:, 1:] > 0
        np.add.at(pairs, (gold[:, :-1][both].astype(int), gold[:, 1:][both].astype(int)), 1)
        transition = np.log(pairs / pairs.sum(1, keepdims=True))
        transition -= transition[:, :1]
        transition[0, 1], transition[1, 1] = 0.0, transition[1, 1] - transition[0, 1]
        for _ in range(STEPS):
            scores = bias + np.bincount(owner, weights[slot], len(slots))
            emission = np.where(real > 0, scores[word], -30.0)
            miss = (gold - marginals(emission, transition)) * real
            by_word = np.bincount(word.ravel(), miss.ravel(), len(slots))
            slope = np.bincount(slot, by_word[owner], size) - 0.05 * weights
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
            bias_square += by_word.sum() ** 2
            bias += 0.5 * by_word.sum() / np.sqrt(bias_square)
        return cls(weights, bias, transition)

    def score(self, texts: list[str], known: dict[str, float]) -> Iterator[tuple[float, list[dict]]]:
        """Score and offending spans of each text; ``known`` remembers the emissions of words."""
        words = [t.lower().split() for t in texts]
        new = set().union(*words) - known.keys()
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set().union(*words)
        known.update((w, self.emission(w)) for w in new)
        lengths = np.array([-(-len(w) // WINDOW) for w in words])
        flat = np.full((int(lengths.sum()), WINDOW), -30.0)
        row = 0
        for ws, chains in zip(words, lengths.tolist()):
            flat[row : row + chains].reshape(-1)[: len(ws)] = [known[w] for w in ws]
            row += chains
        toxic = marginals(flat, self.transition) if len(flat) else flat
        toxic = toxic / (toxic + (1 - toxic) * np.exp(self.cut))
        row = 0
        for text, ws, chains in zip(texts, words, lengths.tolist()):
            own = toxic[row : row + chains].reshape(-1)[: len(ws)]
            row += chains
            at = np.flatnonzero(own >= 0.5).tolist()
            spans = []
            if at:
                places = [m.span() for m in _WORD.finditer(text)]
                # Words and places differ only where a text holds separators that just one of the two splits at.
                spans = [{"start": places[i][0], "end": places[i][1]} for i in at if i < len(places)]
            yield (float(own.max()) if len(own) else 0.0), spans


def train_tagger(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SpanTagger:
    """Learn from at most ``sample`` toxic and ``CLEAN_PER_TOXIC * sample`` clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    Without any toxic example the tagger finds nothing toxic.
    """
    chosen = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((0, CLEAN_PER_TOXIC * sample), (1, sample))
    ]
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen[0].union(chosen[1]), "doc_id")
    rows = sorted(rows.select("doc_id", "text", "toxic").collect())
    return SpanTagger.train([r.text for r in rows], [r.toxic for r in rows])


def without_toxic(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """The rows of ``docs`` that score below one half, unchanged and in one pass."""
    shipped = docs.sparkSession.sparkContext.broadcast(tagger)
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shipped.value, {}
        gc.disable()
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            keep = [s < 0.5 for at in range(0, len(texts), 500) for s, _ in model.score(texts[at : at + 500], known)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Score every document with a trained tagger.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and
    ``spans`` (start and end character of each toxic word). Null and wordless
    texts score 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shipped.value, {}
        gc.disable()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start in range(0, len(texts), 500):
                scores, spans = zip(*model.score(texts[start : start + 500], known))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, 500).cast(pa.int64()),
                        pa.array(scores, pa.float64()),
                        pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ],
                    ["doc_id", "score", "predicted", "spans"],
                )

    schema = "doc_id long, score double, predicted int, spans array<struct<start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)
