import pytest

from loomwork.operators.phrases import rising_phrases
from loomwork.plans import similarity as plans
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.rising_paper_phrases(spark, folder), folder, plans.RISING_PAPER_PHRASES_SQL)


def test_few_papers(spark):
    rows = [
        ("1", "Deep nets learn. Deep\nnets, learn", 2018),
        ("2", "deep nets learn", 2019),
        ("3", "Nets learn fast", 2019),
        ("4", None, 2019),
        ("5", "", 2017),
    ]
    papers = spark.createDataFrame(rows, "id string, summary string, year int")
    got = {r.phrase: (r.n_new, r.n_old, r.rise) for r in rising_phrases(papers, min_papers=1).collect()}
    assert got == {
        "deep nets": (1, 1, pytest.approx(2 / 3)),
        "nets learn": (2, 1, pytest.approx(4 / 3)),
        "deep nets learn": (1, 1, pytest.approx(2 / 3)),
        "learn fast": (1, 0, None),
        "nets learn fast": (1, 0, None),
    }
    assert {r.phrase for r in rising_phrases(papers, since=2018, min_papers=3).collect()} == {"nets learn"}
    assert rising_phrases(papers.limit(0)).count() == 0
