import hashlib
import itertools
import random
import re

from loomwork.llm import conversations as module
from loomwork.llm.conversations import repair_conversations


def every_repair(turns):
    """Cost, edits and lines of each way to repair faulty ``turns`` with up to two insertions in a row."""
    shape = re.compile("(s?(ua)+)?")

    def steps(role, text, fault):
        yield 2, "D", []
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            yield extra, "K", [(role, text)]
            yield from ((1 + extra, "R", [(new, text)]) for new in ("user", "assistant"))

    inserted = [()] + [(role,) for role in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    parts = [[(5 * len(i), "I" * len(i), [(r, "") for r in i]) for i in inserted]]
    for turn in turns:
        parts += [list(steps(*turn)), parts[0]]
    for choice in itertools.product(*parts):
        lines = [line for _, _, added in choice for line in added]
        if shape.fullmatch("".join(role[:1] or "?" for role, _ in lines)):
            yield sum(c for c, _, _ in choice), "".join(e for _, e, _ in choice), lines


def plain_repair(turns):
    """The expected row, with ``turns`` as (turn, role, text), by trying every repair."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faulty = set(), []
    for _, role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None
        faulty.append((role, text, fault or (None if solid[-1] in ".!?" else "truncated")))
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [f for _, _, f in faulty]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, lines = min(every_repair(faulty), key=lambda r: r[:2])
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up_turns(dice, n):
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "So?", "Yes.", "and then", "cut off ", "", " \n", None, "Fine. \t"]
    return [(dice.choice([None, 0, 1, 2, 3, 5, 9]), dice.choice(roles), dice.choice(texts)) for _ in range(n)]


def test_repair_equals_trying_every_edit(spark):
    dice = random.Random(6)
    # Invented chat turns with faults of every kind.
    chats = {i: made_up_turns(dice, dice.randint(1, 3)) for i in range(150)}
    chats |= {200 + i: made_up_turns(dice, 4) for i in range(12)}
    rows = [(i, *turn, "other") for i, turns in chats.items() for turn in turns]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copy string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table).collect()}
    assert got == {i: plain_repair(turns) for i, turns in chats.items()}


def repaired(turns):
    repair = module.Repair()
    for role, text, unusable, truncated in turns:
        repair.turn(role, text, unusable, truncated)
    return repair.result()


def test_long_conversations_keep_their_edits(monkeypatch):
    dice = random.Random(7)
    turns = [
        (dice.choice(["user", "assistant", "system"]), f"{i}.", dice.random() < 0.1, dice.random() < 0.3)
        for i in range(5000)
    ]
    whole = repaired(turns)
    monkeypatch.setattr(module, "_TREE_NODES", 60)
    assert repaired(turns) == whole
    assert sum(edit != "I" for edit in whole[1]) == len(turns)


def test_equal_hashes_are_verified(monkeypatch):
    dice = random.Random(8)
    turns = [(dice.choice(["user", "assistant"]), ".", False, dice.random() < 0.5) for _ in range(300)]
    right = repaired(turns)
    monkeypatch.setattr(module, "_HASH_PRIME", 3)  # Nearly all hashes collide.
    assert repaired(turns) == right


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).collect() == []
