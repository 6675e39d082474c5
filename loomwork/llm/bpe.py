"""Byte-pair encoding and decoding with a word-end vocabulary.

The distinct words of a block of texts are encoded together. An index maps
each adjacent symbol pair to all its positions in the block; merge rules are
applied in ascending rank to the whole list of a pair at once, and the pairs
that a merge creates join the lists of their own ranks. Texts are then put
together from their encoded words.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

BLOCK_CHARS = 4_000_000
CACHED_WORDS = 250_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
_SPACE = regex.compile(r"[\t-\r\x85\p{Z}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Vocabulary:
    """Symbols and ranked merge rules of a ``tokenizers`` JSON file with a word-end suffix."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        letters = byte_characters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.final = np.array([ids[c + end] for c in letters], np.int32)
        rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
        self.left = np.array([ids[a] for a, _ in rules], np.int64)
        self.right = np.array([ids[b] for _, b in rules], np.int64)
        self.merged = np.array([ids[a + b] for a, b in rules], np.int32)
        made = dict(zip(self.merged.tolist(), range(len(rules))))
        if any(max(made.get(a, -1), made.get(b, -1)) >= r for r, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist()))):
            raise ValueError("a merge rule comes before a rule that makes one of its parts")
        pairs = (self.left << 32) | self.right
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of symbols, -1 where there is none."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_of[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in order, and where each word starts among them."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words]) - 1
        symbol = self.inner[data]
        symbol[ends] = self.final[data[ends]]
        after = np.arange(1, len(data) + 1, dtype=np.int32)
        before = np.arange(-1, len(data) - 1, dtype=np.int32)
        after[ends] = -1
        before[np.concatenate(([0], ends[:-1] + 1))] = -1
        index: list[list[np.ndarray] | None] = [None] * len(self.merged)

        def enter(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            edges = [0, *cuts.tolist(), len(at)]
            for r, start, stop in zip(rank[edges[:-1]].tolist(), edges, edges[1:]):
                if index[r] is None:
                    index[r] = []
                index[r].append(at[start:stop])

        enter(np.flatnonzero(after >= 0).astype(np.int32))
        for rank, lists in enumerate(index):
            if lists is None:
                continue
            left, right = self.left[rank], self.right[rank]
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            index[rank] = None
            following = after[at]
            at = at[(symbol[at] == left) & (following >= 0) & (symbol[following] == right)]
            if left == right and len(at) > 1:
                at = self._apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            then = after[gone]
            after[at] = then
            has_next = then >= 0
            before[then[has_next]] = at[has_next]
            earlier = before[at]
            enter(np.concatenate((earlier[earlier >= 0], at[has_next])))
        live = symbol >= 0
        starts = np.concatenate(([0], np.cumsum(live)[ends]))
        return symbol[live], starts

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of equal symbols, the ones a pass from the left merges."""
        keep, taken = [], -1
        for position, following in zip(at.tolist(), after[at].tolist()):
            if position != taken:
                keep.append(position)
                taken = following
        return np.array(keep, at.dtype)


class TextCoder:
    """Encodes texts word by word, remembering words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.names = {i: str(i) for i in vocabulary.tokens}
        self.known: dict[str, tuple[str, str]] = {}
        self.sizes: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        for mark in self.vocabulary.special:
            if mark in text:
                text = text.replace(mark, f" {mark} ")
        return list(filter(None, _SPACE.split(text))) if _SEPARATORS.search(text) else text.split()

    @staticmethod
    def _pieces(word: str) -> list[bytes]:
        """Lower-cased parts of a word that merges don't cross."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
        # One character at a time, as a final sigma would otherwise depend on its place.
        word = "".join(c.lower() for c in word) if "Σ" in word else word.lower()
        return [word.encode()] if word.isalpha() else [p.encode() for p in _PIECES.findall(word)]

    def _coded(self, words: set[str]) -> tuple[list[str], list[list[int]], list[int], list[int]]:
        """Words, the numbers of their parts, the symbols of all distinct parts, and where each part's symbols start."""
        fresh = [w for w in words if w and w not in self.vocabulary.special]
        parts = [self._pieces(w) for w in fresh]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for pieces in parts for p in pieces))}
        symbols, starts = self.vocabulary.encode(list(distinct)) if distinct else (np.empty(0, int), np.zeros(1, int))
        return fresh, [[distinct[p] for p in pieces] for pieces in parts], symbols.tolist(), starts.tolist()

    def _learn(self, words: set[str]) -> None:
        special, tokens = self.vocabulary.special, self.vocabulary.tokens
        for mark in words & special.keys():
            self.known[mark] = (str(special[mark]), mark)
        fresh, parts, symbols, edges = self._coded(words)
        names = list(map(self.names.__getitem__, symbols))
        letters = list(map(tokens.__getitem__, symbols))
        coded = [(" ".join(names[a:b]), " ".join(letters[a:b])) for a, b in zip(edges, edges[1:])]
        for word, own in zip(fresh, parts):
            if len(own) == 1:
                self.known[word] = coded[own[0]]
            else:
                self.known[word] = tuple(" ".join([coded[p][side] for p in own]) for side in (0, 1))

    def count(self, texts: list[str]) -> Iterator[int]:
        """The number of ids of each text."""
        split = [self._words(t) for t in texts]
        new = set().union(*split) - self.sizes.keys()
        if len(self.sizes) + len(new) > CACHED_WORDS:
            self.sizes.clear()
            new = set().union(*split)
        self.sizes.update(dict.fromkeys(new & self.vocabulary.special.keys(), 1))
        fresh, parts, _, edges = self._coded(new)
        self.sizes.update(zip(fresh, [sum([edges[p + 1] - edges[p] for p in own]) for own in parts]))
        for words in split:
            yield sum(map(self.sizes.__getitem__, words))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids joined by spaces, and the decoded text."""
        split = [self._words(t) for t in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set().union(*split)
            self._learn(new)
        for words in split:
            if words:
                ids, decoded = zip(*map(self.known.__getitem__, words))
                yield " ".join(ids), " ".join(decoded)
            else:
                yield "", ""


def text_blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of up to ``limit`` characters together; a longer text alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``n_tokens``, and SHA-256 digests of the decimal ids
    joined by spaces (``ids_sha256``) and of the decoded text
    (``decoded_sha256``); ``with_ids`` adds the ids as an array and the decoded
    text. Null texts count as empty and have no tokens.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        # Millions of small strings are alive at once and none is in a cycle.
        gc.disable()
        for batch in batches:
            coder = coder or TextCoder(Vocabulary(shipped.value))
            ids, at = batch.column(0), 0
            for texts in text_blocks([t or "" for t in batch.column(1).to_pylist()]):
                counts, encoded, decoded, more = [], [], [], ([], [])
                for joined, text in coder.encode(texts):
                    counts.append(joined.count(" ") + 1 if joined else 0)
                    encoded.append(hashlib.sha256(joined.encode()).hexdigest())
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                    if with_ids:
                        more[0].append([int(i) for i in joined.split()])
                        more[1].append(text)
                columns = [ids.slice(at, len(texts)).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array(more[0], pa.list_(pa.int32())), pa.array(more[1], pa.string())]
                    names += ["ids", "decoded"]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema + ", ids array<int>, decoded string" * with_ids)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without ``text``, with the number of tokens of every text as ``n_tokens``; null texts have none.

    A column ``n_tokens`` that ``docs`` already has is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c not in ("text", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        gc.disable()
        for batch in batches:
            coder = coder or TextCoder(Vocabulary(shipped.value))
            texts = [t or "" for t in batch.column(0).to_pylist()]
            counts = [n for block in text_blocks(texts) for n in coder.count(block)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], [*others, "n_tokens"])

    shaped = docs.select("text", *others)
    return shaped.mapInArrow(count, shaped.drop("text").schema.add("n_tokens", "long"))
