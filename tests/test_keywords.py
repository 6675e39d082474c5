import math

import pytest

from loomwork.operators import keywords as ops
from loomwork.operators.genres import guess_missing_genres
from loomwork.plans import keywords as plans
from tests.compare import assert_same, duck, normalized, spark_rows

CASES = [
    (plans.filter_title_type, plans.FILTER_TITLE_TYPE_SQL),
    (plans.explode_genres, plans.EXPLODE_GENRES_SQL),
    (plans.title_words, plans.TITLE_WORDS_SQL),
    (plans.stopword_sets, plans.STOPWORD_SETS_SQL),
    (plans.title_language_vote, plans.TITLE_LANGUAGE_VOTE_SQL),
    (plans.english_keywords, plans.ENGLISH_KEYWORDS_SQL),
    (plans.french_keywords, plans.FRENCH_KEYWORDS_SQL),
    (plans.title_keywords, plans.TITLE_KEYWORDS_SQL),
    (plans.keyword_counts, plans.KEYWORD_COUNTS_SQL),
    (plans.genre_keyword_counts, plans.GENRE_KEYWORD_COUNTS_SQL),
    (plans.top_title_keywords_table, plans.TOP_TITLE_KEYWORDS_SQL),
    (plans.top_genre_keywords_table, plans.TOP_GENRE_KEYWORDS_SQL),
    (plans.keyword_counts_by_decade, plans.KEYWORD_COUNTS_BY_DECADE_SQL),
    (plans.guess_missing_genres, plans.GUESS_MISSING_GENRES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


TITLE_SCHEMA = (
    "tconst string, title_type string, primary_title string, original_title string, is_adult string, "
    "start_year string, end_year string, runtime_minutes string, genres string"
)

WORDS = [
    ("en", "vote", w) for w in ["the", "of", "a", "and", "is", "my"]
] + [("fr", "vote", w) for w in ["le", "la", "de", "et"]] + [("de", "vote", w) for w in ["die", "man"]] + [
    ("es", "vote", "a")
] + [("en", "drop", w) for w in ["the", "of", "a", "and"]] + [("fr", "drop", w) for w in ["le", "la", "de", "et", "l'"]]

# Made-up catalog rows covering ties, elisions, an unbalanced quote and a missing genre.
TITLES = [
    ("tt1", "short", "The Arrival of a Train", "Documentary,Short"),
    ("tt2", "movie", "The Train and the Sea", "Drama"),
    ("tt3", "short", "Le train de nuit", "Documentary"),
    ("tt4", "short", "Blacksmith Scene", "\\N"),
    ("tt5", "tvEpisode", "The Train", "Drama"),
    ("tt6", "movie", '"The Sea is my Sea', "Drama"),
    ("tt7", "movie", "L'été de la nuit", "Drama"),
    ("tt8", "movie", "The Man", "Drama"),
]


def small(spark):
    rows = [(t, ty, p, p, "0", "\\N", "\\N", "\\N", g) for t, ty, p, g in TITLES]
    return spark.createDataFrame(rows, TITLE_SCHEMA), spark.createDataFrame(WORDS, "lang string, list string, word string")


@pytest.mark.parametrize("limit", [ops.LEXICON_LIMIT, 0], ids=["inlined", "joined"])
def test_small_catalog(spark, limit):
    titles, words = small(spark)
    lexicon = ops.load_lexicon(words, limit)
    assert lexicon.inlined == (limit > 0)
    votes = {r.tconst: (r.en_hits, r.other_hits, r.is_english) for r in ops.title_language_vote(titles, lexicon).collect()}
    assert votes["tt1"] == (3, 0, True)
    assert votes["tt2"] == (2, 0, True)
    assert votes["tt3"] == (0, 2, False)
    assert votes["tt4"] == (0, 0, False)
    assert votes["tt8"] == (1, 1, False)
    counts = {r.keyword: r.n for r in ops.keyword_counts(titles, lexicon).collect()}
    assert counts == {
        "sea": 3, "train": 3, "nuit": 2, "arrival": 1, "blacksmith": 1, "is": 1, "man": 1, "my": 1,
        "scene": 1, "the": 1, "été": 1,
    }
    top = [(r.rank, r.keyword) for r in ops.top_title_keywords(titles, lexicon, 3).orderBy("rank").collect()]
    assert top == [(1, "sea"), (2, "train"), (3, "nuit")]
    genres = {(r.genre, r.keyword): r.n for r in ops.genre_keyword_counts(titles, lexicon).collect()}
    assert genres == {
        ("documentary", "arrival"): 1, ("documentary", "train"): 2, ("documentary", "nuit"): 1,
        ("short", "arrival"): 1, ("short", "train"): 1, ("\\n", "blacksmith"): 1, ("\\n", "scene"): 1,
    }


def test_join_path_matches_inlined(spark, odd):
    titles = plans._titles(spark, odd)
    words = plans.tables.read_table(spark, odd, "word_lists")
    inlined = ops.title_keywords(titles, ops.load_lexicon(words))
    joined = ops.title_keywords(titles, ops.load_lexicon(words, 0))
    assert normalized(spark_rows(inlined)) == normalized(spark_rows(joined))


def test_keyword_plan_has_one_shuffle(spark, sf001):
    plan = plans.keyword_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approx_top_keywords_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(plans.KEYWORD_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    c50 = sorted(exact.values(), reverse=True)[49]
    got = {r.keyword: r.n_est for r in plans.approx_top_title_keywords(spark, sf001).collect()}
    assert len(got) <= 50
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.001 * total
    for word, n in exact.items():
        if n >= c50 + 0.002 * total:
            assert word in got
        if n < c50 - 0.002 * total:
            assert word not in got


def test_vote_with_a_long_word_list(spark):
    titles = spark.createDataFrame([("tt1", "The house of the sea"), ("tt2", "La casa")], "tconst string, primary_title string")
    words = [("en", "vote", w) for w in ("the", "of")] + [("es", "vote", w) for w in ("la", *(f"w{i}" for i in range(5000)))]
    lexicon = ops.load_lexicon(spark.createDataFrame(words, "lang string, list string, word string"))
    votes = {r.tconst: (r.en_hits, r.other_hits, r.is_english) for r in ops.language_vote(titles, lexicon).collect()}
    assert votes == {"tt1": (2, 0, True), "tt2": (0, 1, False)}


def test_tied_genres_go_to_the_first(spark):
    # Made-up titles: two genres with the same keywords, a third with more titles.
    rows = [("1", "Sun moon", "B,A"), ("2", "Star", "C"), ("3", "Star", "C"), ("4", "moon", "\\N"), ("5", "", "\\N"), ("6", "Word", "\\N")]
    titles = spark.createDataFrame([(i, "movie", p, p, "0", "", "", "", g) for i, p, g in rows], TITLE_SCHEMA)
    lexicon = ops.load_lexicon(small(spark)[1])
    got = {r.tconst: (r.genre, r.score) for r in guess_missing_genres(titles, lexicon).collect()}
    # N = 4 and G = 3; each genre holds two keywords of a vocabulary of three.
    assert got == {
        "4": ("a", pytest.approx(math.log(2 / 7) + math.log(2 / 5))),
        "5": ("c", pytest.approx(math.log(3 / 7))),
        "6": ("c", pytest.approx(math.log(3 / 7))),
    }
    assert guess_missing_genres(titles.where("tconst > '3'"), lexicon).collect() == []
