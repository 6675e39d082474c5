import random

import pytest

from loomwork.operators.title_match import match_titles

TITLES = "tconst string, title_type string, primary_title string, start_year string"


def errors_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def nearest(titles, entries):
    """Every entry compared with every title of its year."""
    plain = [(t, "".join(c for c in title.lower() if c.isalnum()), year) for t, kind, title, year in titles if kind == "movie"]
    found = {}
    for entry, year, text in entries:
        near = min(((errors_between(text, p), t) for t, p, y in plain if y == year), default=(9, None))
        found[entry] = (near[1], near[0]) if near[0] <= 2 else (None, None)
    return found


@pytest.mark.parametrize("longest", [4, 9, 14])
def test_equals_comparing_everything(spark, longest):
    dice = random.Random(longest)
    letters = "abé" if longest < 14 else "ab日𝒳"

    def word():
        return "".join(dice.choice(letters) for _ in range(dice.randint(0, longest)))

    titles = [(f"tt{i:03}", dice.choice(["movie", "movie", "video"]), word(), dice.choice(["1999", r"\N"])) for i in range(150)]
    entries = [(f"e{i}", dice.choice(["1999", r"\N", "2001"]), word()) for i in range(150)]
    typed = spark.createDataFrame(entries, "entry_id string, start_year string, text string")
    got = match_titles(spark.createDataFrame(titles, TITLES), typed, ["movie"]).collect()
    assert {r.entry_id: (r.tconst, r.distance) for r in got} == nearest(titles, entries)
    assert len(got) == 150


def test_marks_and_repeats(spark):
    titles = [("tt2", "movie", "The  Long-Road!", "1999"), ("tt1", "movie", "the long road", "1999"), ("tt3", "short", "?!", "1999")]
    typed = [("a", "1999", "THE LONG ROAD"), ("a", "1999", "thelongroda"), ("b", "2000", "the long road"), ("c", "1999", None), ("d", "1999", "-")]
    entries = spark.createDataFrame(typed, "entry_id string, start_year string, text string")
    got = match_titles(spark.createDataFrame(titles, TITLES), entries, ["movie", "short"]).collect()
    assert sorted(tuple(r) for r in got if r.text) == [
        ("a", "THE LONG ROAD", "tt1", 0),
        ("a", "thelongroda", "tt1", 2),
        ("b", "the long road", None, None),
        ("d", "-", "tt3", 0),
    ]
    assert len(got) == 5
