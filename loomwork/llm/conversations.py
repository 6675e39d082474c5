"""Repair of conversation structure by the cheapest sequence of edits.

A well-formed conversation has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Each turn is kept
(K), given another role (R) or deleted (D), and empty turns can be inserted
(I). A dynamic program over the turns keeps, for each shape the repaired part
can end in, the cheapest edits so far.

The edits of all shapes are nodes of one persistent tree: a node adds one edit
to its parent, so equal beginnings are stored once. Every node knows its
ancestors at distances of powers of two and a rolling hash of its edits. Of
equally cheap edit sequences the first in ASCII order wins; two are compared by
searching their longest common prefix through the hashes, and equal hashes are
verified edit by edit.

Turns reach the program sorted, one after the other, and a running digest
stands for the repaired text. A conversation of any length therefore needs
memory for its undecided edits only, never for its texts. Its digest covers
the whole repaired conversation in order, so one task reads it from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETURNS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)

SPACE = r"\x20\x09-\x0D"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}

# What the repaired part ends in: nothing, a system turn, a user turn or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The user or assistant turn that may follow each ending.
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

_HASH_BASE, _HASH_PRIME = 1_000_003, 2**61 - 1
# Edits that all shapes agree on are written out when the tree has this many nodes.
_TREE_NODES = 1 << 14


class EditTree:
    """Edit sequences as linked nodes that share their beginnings; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.edit, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, edit: str) -> int:
        ancestors, node = [], parent
        while True:
            ancestors.append(node)
            if len(self.up[node]) < len(ancestors):
                break
            node = self.up[node][len(ancestors) - 1]
        self.edit.append(edit)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * _HASH_BASE + ord(edit)) % _HASH_PRIME)
        self.up.append(ancestors)
        return len(self.edit) - 1

    def start(self, node: int, depth: int) -> int:
        """The node of the first ``depth`` edits."""
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def edits(self, node: int, after: int = 0) -> str:
        """The edits of ``node`` that follow its ancestor ``after``."""
        found = []
        while node != after:
            found.append(self.edit[node])
            node = self.up[node][0]
        return "".join(reversed(found))

    def same(self, a: int, b: int) -> bool:
        """Whether two sequences of equal length are equal, compared back to their shared node."""
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def precedes(self, one: int, two: int) -> bool:
        """Whether the edits of ``one`` come before those of ``two`` in ASCII order."""
        depth = min(self.depth[one], self.depth[two])
        a, b = self.start(one, depth), self.start(two, depth)
        if self.hash[a] == self.hash[b] and self.same(a, b):
            return self.depth[one] < self.depth[two]
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                a, b = self.up[a][k], self.up[b][k]
        if not depth or self.edit[a] == self.edit[b] or not self.same(self.up[a][0], self.up[b][0]):
            return self.edits(one) < self.edits(two)  # Different edits had equal hashes.
        return self.edit[a] < self.edit[b]


class Repair:
    """The dynamic program over the turns of one conversation."""

    def __init__(self) -> None:
        self.tree, self.settled, self.limit = EditTree(), [], _TREE_NODES
        # For each ending: cost, node of the edits, running digest of the repaired turns.
        self.best = {EMPTY: (0, 0, hashlib.sha256())}
        self._insert()

    def _offer(self, best: dict, ending: int, cost: int, before: tuple, edit: str, turn: bytes | None) -> None:
        held = best.get(ending)
        if held and held[0] < cost:
            return
        node = self.tree.add(before[1], edit)
        if held and held[0] == cost and not self.tree.precedes(node, held[1]):
            return
        best[ending] = (cost, node, before[2], turn)

    def _digested(self, best: dict) -> dict:
        """``best`` with every newly written turn added to its digest."""
        done = {}
        for ending, (cost, node, digest, *turn) in best.items():
            if turn and turn[0] is not None:
                digest = digest.copy()
                digest.update(turn[0])
            done[ending] = (cost, node, digest)
        return done

    def _insert(self) -> None:
        for target in (USER, ASSISTANT):
            best = dict(self.best)
            for ending, held in self.best.items():
                if FOLLOWS[ending] == target:
                    self._offer(best, target, held[0] + INSERT, held, "I", _line(ROLES[target], "", ending))
            self.best = self._digested(best)

    def turn(self, role: str, text: str, unusable: bool, truncated: bool) -> None:
        """Take in the next turn; an ``unusable`` one has to be deleted."""
        best, extra = {}, TRUNCATED * truncated
        kind = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1])
        for ending, held in self.best.items():
            self._offer(best, ending, held[0] + DELETE, held, "D", None)
            if unusable:
                continue
            target = FOLLOWS[ending]
            if kind == target or (kind == SYSTEM and ending == EMPTY):
                self._offer(best, kind, held[0] + extra, held, "K", _line(role, text, ending))
            if kind != target:
                line = _line(ROLES[target], text, ending)
                self._offer(best, target, held[0] + RETYPE + extra, held, "R", line)
        self.best = self._digested(best)
        self._insert()
        if len(self.tree.edit) > self.limit:
            self._settle()

    def _settle(self) -> None:
        """Write out the edits that every ending shares and keep only the rest of the tree."""
        nodes = [held[1] for held in self.best.values()]
        depth = min(self.tree.depth[n] for n in nodes)
        shared = [self.tree.start(n, depth) for n in nodes]
        while len(set(shared)) > 1:
            depth -= 1
            shared = [self.tree.start(n, depth) for n in shared]
        self.settled.append(self.tree.edits(shared[0]))
        tree, best = EditTree(), {}
        for ending, (cost, node, digest) in self.best.items():
            moved = 0
            for edit in self.tree.edits(node, after=shared[0]):
                moved = tree.add(moved, edit)
            best[ending] = (cost, moved, digest)
        self.tree, self.best = tree, best
        self.limit = max(_TREE_NODES, 2 * len(tree.edit))

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and SHA-256 of the cheapest repair."""
        ends = [self.best[e] for e in (EMPTY, ASSISTANT) if e in self.best]
        cost = min(held[0] for held in ends)
        first, *others = [held for held in ends if held[0] == cost]
        for other in others:
            if self.tree.precedes(other[1], first[1]):
                first = other
        return cost, "".join(self.settled) + self.tree.edits(first[1]), first[2].hexdigest()


def _line(role: str, text: str, ending: int) -> bytes:
    return f"{'' if ending == EMPTY else chr(10)}{role}:{text}".encode()


class _Conversation:
    """Counts and repair of the conversation whose turns are arriving."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.last = self.before = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.before is not None and self.before + role[:1] not in LEGAL:
            self.illegal += 1
        self.before = role[:1]
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        self.repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return (
            self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result()
        )


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RETURNS.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in RETURNS.split(", ")]

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    current, done, size = None, [], 0
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.row())
                    size += len(done[-1][-2])
                current = _Conversation(conv_id)
            current.add(turn, role, text, fault)
            if len(done) >= 4096 or size > 1 << 22:
                yield written(done)
                done, size = [], 0
    if current:
        yield written([*done, current.row()])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A null role or text counts as one space. Turns are taken in the
    order of ``turn``, nulls first, then of role and text. Each turn has at most
    one fault: it is ``blank``, else a ``duplicate`` (its role and text came
    earlier in the conversation), else ``truncated`` (it doesn't end in ``.``,
    ``!`` or ``?``). Returns one row per ``conv_id``:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns with that fault;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost`` and ``audit``: the cheapest edits (K, R, D, I) in order. A new
      role costs 1, a deletion 2, an insertion 5, and so does leaving a
      truncated turn. Blank and repeated turns have to go;
    * ``repaired_sha256``: of the repaired ``role:text`` lines.

    Repeated rows are duplicates of each other. A table without rows gives none.
    """
    spoken = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    ordered = (
        spoken.repartition("conv_id")
        .withColumn("copy", F.row_number().over(earlier))
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", "fault")
    )
    return ordered.mapInArrow(_repaired, RETURNS)
