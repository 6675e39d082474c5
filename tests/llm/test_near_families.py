import random

import numpy as np
import pytest

from loomwork.llm import near_dedup
from loomwork.operators.components import connected_groups
from loomwork.worktables import WorkTables


def made_up_families(dice):
    """Families of sets: stars whose copies resemble only their base, chains, and sets far from all others."""
    sets, family = [], []
    for name in range(4):
        base = set(dice.sample(range(1 << 62), 200))
        for kind in range(45):
            if name < 2:  # A copy keeps 93 % of the base, so two copies share too little.
                copy = set(dice.sample(sorted(base), 186))
            elif name == 2:
                base = set(dice.sample(sorted(base), 194)) | set(dice.sample(range(1 << 62), 6))
                copy = base
            else:
                copy = set(dice.sample(range(1 << 62), dice.randint(1, 9)))
            sets.append(copy if kind else base)
            family.append(name)
    return sets, family


@pytest.mark.parametrize("size", [1500, 10])
def test_families_are_linked_like_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", size)
    monkeypatch.setattr(near_dedup, "VISITORS", 1)
    sets, family = made_up_families(random.Random(9))
    rows = [(f, i, bytearray(np.array(sorted(s), np.uint64).tobytes())) for i, (f, s) in enumerate(zip(family, sets))]
    table = spark.createDataFrame(rows, "family long, node long, members binary")
    work = WorkTables(spark)
    links = near_dedup._family_links(table, 0.9, work)
    found = spark.createDataFrame([(r.a, r.b) for part in links for r in part.collect()], "a long, b long")
    roots = {r.id: r.root for r in connected_groups(found, work).collect()}
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 10 * len(a & b) >= 9 * len(a | b):
                merged = {expected[i], expected[j]}
                expected = [min(merged) if e in merged else e for e in expected]
    assert [roots.get(i, i) for i in range(len(sets))] == expected


def test_common_sizes_of_random_sets():
    dice = random.Random(10)
    sets = [set(dice.sample(range(60), dice.randint(1, 40))) for _ in range(50)]
    got = near_dedup.common_sizes([np.array(sorted(s), np.uint64) for s in sets])
    assert got.tolist() == [[len(a & b) for b in sets] for a in sets]
