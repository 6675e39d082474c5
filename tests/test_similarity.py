import pytest
from pyspark.sql import functions as F

from loomwork.operators import similarity as ops
from loomwork.plans import similarity as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.paper_text, plans.PAPER_TEXT_SQL),
    (plans.sample_query_paper, plans.SAMPLE_QUERY_PAPER_SQL),
    (plans.paper_sentence_tokens, plans.PAPER_SENTENCE_TOKENS_SQL),
    (plans.paper_vocabulary, plans.PAPER_VOCABULARY_SQL),
    (plans.sentence_term_counts, plans.SENTENCE_TERM_COUNTS_SQL),
    (plans.sentence_tfidf, plans.SENTENCE_TFIDF_SQL),
    (plans.paper_vectors, plans.PAPER_VECTORS_SQL),
    (plans.paper_vector_norms, plans.PAPER_VECTOR_NORMS_SQL),
    (plans.exclude_same_vector, plans.EXCLUDE_SAME_VECTOR_SQL),
    (plans.paper_similarity_to_query, plans.PAPER_SIMILARITY_TO_QUERY_SQL),
    (plans.top_similar_papers, plans.TOP_SIMILAR_PAPERS_SQL),
    (plans.most_similar_paper_table, plans.MOST_SIMILAR_PAPER_SQL),
    (plans.similar_paper_pairs, plans.SIMILAR_PAPER_PAIRS_SQL),
    (plans.same_vector_groups, plans.SAME_VECTOR_GROUPS_SQL),
    (plans.similar_papers_for_all, plans.SIMILAR_PAPERS_FOR_ALL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql, digits=9)


# Made-up abstracts: copies, an empty vector, and a paper with the query's vector but other text.
SMALL = [
    ("0", "Cats chase mice. Dogs chase cats."),
    ("1", "Cats chase mice. Dogs chase cats."),
    ("2", "Mice eat cheese. Dogs eat bones."),
    ("3", "Dogs chase mice."),
    ("4", "Stars shine. Planets orbit."),
    ("5", "Mice sleep. Dogs sleep."),
    ("6", "Dogs dogs bark. Mice hide. Dogs run."),
]


def small_papers(spark):
    rows = [(i, f"t{i}", s) for i, s in SMALL]
    return spark.createDataFrame(rows, "id string, title string, summary string")


def test_small_corpus(spark):
    papers = small_papers(spark)
    docs = ops.documents(papers)
    vectors = {(r.id, r.term): r.weight for r in ops.paper_vectors(docs).collect()}
    assert vectors[("0", "dogs")] == pytest.approx(1.0)
    assert vectors[("0", "mice")] == pytest.approx(1.0)
    assert not any(i == "3" for i, _ in vectors)
    assert vectors[("6", "dogs")] == pytest.approx(0.940117, abs=1e-6)
    assert vectors[("6", "run")] == pytest.approx(0.938145, abs=1e-6)
    scores = {r.id: (r.similarity, r.same_vector) for r in ops.query_of_paper(papers, "0").scores(docs, ops.paper_vectors(docs)).collect()}
    assert scores == {
        "0": (1.0, True), "1": (1.0, True), "2": (0.707, False), "3": (0.0, False), "4": (0.0, False),
        "5": (1.0, True), "6": (0.631, False),
    }
    best = ops.top_matches(papers, ops.query_of_paper(papers, "0").scores(docs, ops.paper_vectors(docs)), 1).collect()
    assert [(r.id, r.similarity) for r in best] == [("2", 0.707)]


def test_free_text_query(spark):
    papers = small_papers(spark)
    docs = ops.documents(papers)
    query = ops.query_of_text(spark, "Mice eat cheese.\nDogs eat bones.")
    best = ops.top_matches(papers, query.scores(docs, ops.paper_vectors(docs)), 1).collect()
    # Paper 2 has the query's own vector and is excluded; 0 ties with 1, 5 and 6 is lower.
    assert [(r.id, r.similarity) for r in best] == [("0", 0.707)]


def test_empty_query_excludes_empty_vectors(spark):
    papers = small_papers(spark)
    docs = ops.documents(papers)
    scores = ops.query_of_paper(papers, "3").scores(docs, ops.paper_vectors(docs))
    excluded = {r.id for r in scores.where(F.col("same_vector")).collect()}
    assert excluded == {"3"}


def test_vectors_do_not_depend_on_partitioning(spark, sf001):
    papers = plans._papers(spark, sf001)
    one = ops.paper_vectors(ops.documents(papers.repartition(1)))
    many = ops.paper_vectors(ops.documents(papers.repartition(7)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_vectorization_shuffles_once(spark, sf001):
    plan = plans.paper_vectors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # Norms add only an id-only exchange for the papers with an empty vector.
    plan = plans.paper_vector_norms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_approx_best_match_bound(spark, sf001):
    exact = duck(sf001).execute(f"""
        WITH {plans._SCORE_CTES},
        pairs AS (
          SELECT a.id AS id_a, b.id AS id_b, round(sum(a.weight * b.weight) / (na.norm * nb.norm), 3) AS sim,
                 na.n_terms = nb.n_terms AND count(*) FILTER (WHERE abs(a.weight - b.weight) <= 1e-12) = na.n_terms AS same
          FROM vec a JOIN vec b ON a.term = b.term AND a.id <> b.id
          JOIN norms na ON na.id = a.id JOIN norms nb ON nb.id = b.id GROUP BY a.id, b.id, na.norm, nb.norm, na.n_terms, nb.n_terms)
        SELECT id_a, max(sim) FROM pairs WHERE NOT same GROUP BY id_a""").fetchall()
    best = dict(exact)
    got = {r.id: r.similarity for r in plans.approx_similar_papers_for_all(spark, sf001).collect()}
    strong = [i for i, s in best.items() if s >= 0.5]
    good = [i for i in strong if i in got and got[i] >= best[i] - 0.05]
    assert len(good) >= 0.9 * len(strong)
    assert all(i in got for i in strong)


def test_more_papers_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ops, "PAPERS_PER_TASK", 10)
    papers = spark.range(400).select(F.col("id").cast("string").alias("id"), F.lit("One sentence. And another.").alias("summary"))
    tasks = ops.documents(papers).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 30 and max(row["count"] for row in tasks) < 40
