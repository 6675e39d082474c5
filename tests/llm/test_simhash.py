import random
import re

import xxhash
from pyspark.sql import functions as F

from loomwork.llm import simhash
from loomwork.operators.components import connected_groups
from loomwork.worktables import WorkTables


def plain_fingerprint(text, words):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable position of each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def test_groups_equal_comparing_all_pairs(spark):
    dice = random.Random(3)
    # Made-up words; many texts differ from an earlier one in a single word.
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "İx", "a\x00b", "Ǆ"]
    texts = [None, "", " \t\x0b", "One", "one", "one two", "ONE  two\n", "ünï x", "tail " * 9]
    for _ in range(150):
        words = dice.choices(vocabulary, k=dice.randint(1, 70)) if dice.random() < 0.5 else texts[-1].split()
        words[dice.randrange(len(words))] = dice.choice(vocabulary)
        texts.append(dice.choice([" ", "  ", "\n"]).join(words))
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, fingerprint long")
    got = {r.doc_id: r for r in simhash.simhash_groups(docs, words=3).collect()}
    prints = [plain_fingerprint(text, 3) for text in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)


def test_links_within_crowded_segments(spark):
    dice = random.Random(4)
    centre = dice.getrandbits(64)
    prints = {centre}
    for _ in range(400):
        # Half the fingerprints differ in the upper half only, so their lower segments crowd the index.
        bits = dice.sample(range(32, 64) if dice.random() < 0.5 else range(64), dice.randint(1, 4))
        prints.add(centre ^ sum(1 << b for b in bits))
    prints = sorted(prints | {dice.getrandbits(64) for _ in range(50)} | {0, 1, 1 << 63, 2**64 - 1})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    work = WorkTables(spark)
    found = {r.id: r.root for r in connected_groups(simhash._links(table, work), work).collect()}
    expected = plain_groups(prints)
    groups = {}
    for value, root in zip(signed, expected):
        groups.setdefault(root, set()).add(found.get(value, value))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({min(roots) for roots in groups.values()}) == len(groups)


def test_empty_and_repeated_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).collect() == []
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c"), (9, None)], "doc_id long, text string")
    got = [tuple(r) for r in simhash.simhash_groups(docs, 3).orderBy(F.col("doc_id").asc_nulls_first()).collect()]
    assert [(r[0], r[2]) for r in got] == [(None, 7), (7, 7), (7, 7), (9, 9)]


def test_keys_and_neighbours_are_never_broadcast(spark):
    plans = {}

    class Recorded(WorkTables):
        def save(self, df, name):
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
            return super().save(df, name)

    prints = spark.range(100).select(F.col("id").alias("print"))
    simhash._links(prints, Recorded(spark))
    assert "SortMergeJoin" in plans["segments"] and "Broadcast" not in plans["segments"]
    assert "SortMergeJoin [centre" in plans["links"]
