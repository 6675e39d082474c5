import random

import pytest

from loomwork.plans import catalog
from tests.test_keywords import TITLE_SCHEMA


def made_up_dump(dice):
    """Some of twenty titles, each with one of two names and a type that may be missing."""
    chosen = [i for i in range(20) if dice.random() < 0.7]
    return [(f"tt{i}", dice.choice(["movie", None]), dice.choice("ab"), *[""] * 6) for i in chosen]


def test_every_dump_reads_back(spark, scratch):
    dice = random.Random(1)
    dumps = {n: made_up_dump(dice) for n in (1, 2, 4, 7)}
    for n, rows in dumps.items():
        for _ in range(2):
            catalog.merge_title_dump(spark.createDataFrame(rows, TITLE_SCHEMA), n, scratch)
    history = catalog.read_title_history(spark, scratch)
    for n, rows in dumps.items():
        assert sorted(map(tuple, catalog.titles_as_of(history, n).collect()), key=str) == sorted(rows, key=str)
    versions = [tuple(r) for r in history.collect()]
    assert len({(v[0], v[9]) for v in versions}) == len(versions)
    # A version ends where the title is gone or changed, never where it stays the same.
    assert not any(a[:9] == b[:9] and a[10] == b[9] for a in versions for b in versions)
    with pytest.raises(ValueError, match="dump 3 comes before dump 7"):
        catalog.merge_title_dump(spark.createDataFrame([], TITLE_SCHEMA), 3, scratch)


def test_a_failed_merge_leaves_no_trace(spark, scratch, monkeypatch):
    first, second = [("tt1", *"abcdefgh")], [("tt2", *"abcdefgh")]
    catalog.merge_title_dump(spark.createDataFrame(first, TITLE_SCHEMA), 1, scratch)
    before = catalog.read_title_history(spark, scratch).collect()
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "LOG", "no schema")  # Fails after the versions are written, before the log.
        patch.setattr(catalog, "_merged_dumps", lambda spark, table, read=catalog._merged_dumps: {1: before_folder})
        before_folder = spark.read.parquet(f"{scratch}/log").first().folder
        with pytest.raises(Exception):
            catalog.merge_title_dump(spark.createDataFrame(second, TITLE_SCHEMA), 2, scratch)
    assert catalog.read_title_history(spark, scratch).collect() == before
    catalog.merge_title_dump(spark.createDataFrame(second, TITLE_SCHEMA), 2, scratch)
    found = {r.tconst: (r.valid_from, r.valid_to) for r in catalog.read_title_history(spark, scratch).collect()}
    assert found == {"tt1": (1, 2), "tt2": (2, None)}
