"""Similarity queries over the ``papers`` table and JSON Lines exports.

Functions named like a query take ``(spark, folder)`` with the tables as
Parquet in ``folder``; the query paper defaults to the smallest id. The
``*_job`` functions are the file-to-file runs. The ``*_SQL`` constants state
the same results in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork import tables
from loomwork.operators import coauthors, pairs, paper_copies, phrases, topics
from loomwork.operators import similarity as ops
from loomwork.plans.common import materialize, reused
from loomwork.session import new_work_folder
from loomwork.sources.keyed_text import keyed_line, write_keyed_lines
from loomwork.sources.papers import scan_papers_jsonl, write_jsonl


def _papers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.PAPERS)


def paper_text(spark: SparkSession, folder: str) -> DataFrame:
    return ops.paper_text(_papers(spark, folder))


def sample_query_paper(spark: SparkSession, folder: str, seed: int = 42, n: int = 1) -> DataFrame:
    return ops.sample_query_paper(_papers(spark, folder), seed, n)


def paper_sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sentence_tokens(ops.documents(_papers(spark, folder)))


def paper_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.paper_vocabulary(ops.sentence_tokens(ops.documents(_papers(spark, folder))))


def sentence_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sentence_term_counts(ops.sentence_tokens(ops.documents(_papers(spark, folder))))


def sentence_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sentence_tfidf(ops.documents(_papers(spark, folder)))


def paper_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return ops.paper_vectors(ops.documents(_papers(spark, folder)))


def paper_vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    docs = ops.documents(_papers(spark, folder))
    return ops.vector_norms(docs, ops.paper_vectors(docs))


def _scores(papers: DataFrame, query: ops.Query) -> DataFrame:
    docs = ops.documents(papers)
    return query.scores(docs, ops.paper_vectors(docs))


def _query(papers: DataFrame, query_id: str | None) -> ops.Query:
    return ops.query_of_paper(papers, query_id if query_id is not None else ops.smallest_id(papers))


def exclude_same_vector(spark: SparkSession, folder: str, query_id: str | None = None) -> DataFrame:
    papers = _papers(spark, folder)
    return _scores(papers, _query(papers, query_id)).where(~F.col("same_vector")).select("id")


def paper_similarity_to_query(spark: SparkSession, folder: str, query_id: str | None = None) -> DataFrame:
    papers = _papers(spark, folder)
    return _scores(papers, _query(papers, query_id)).select("id", "similarity")


def top_similar_papers(spark: SparkSession, folder: str, query_id: str | None = None, k: int = 10) -> DataFrame:
    papers = _papers(spark, folder)
    return ops.top_matches(papers, _scores(papers, _query(papers, query_id)), k)


def most_similar_paper_table(spark: SparkSession, folder: str, query_id: str | None = None) -> DataFrame:
    return top_similar_papers(spark, folder, query_id, 1).select("id", "similarity", "summary")


def most_similar_to_text(spark: SparkSession, folder: str, query_text: str) -> DataFrame:
    """The paper most similar to a free text, vectorized like the corpus."""
    papers = _papers(spark, folder)
    best = ops.top_matches(papers, _scores(papers, ops.query_of_text(spark, query_text)), 1)
    return best.select("id", "similarity", "summary")


def same_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    docs = ops.documents(_papers(spark, folder))
    return pairs.same_vector_groups(docs, ops.paper_vectors(docs))


def similar_paper_pairs(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    docs = ops.documents(_papers(spark, folder))
    return pairs.similar_pairs(docs, reused(ops.paper_vectors(docs)), threshold)


def similar_papers_for_all(spark: SparkSession, folder: str) -> DataFrame:
    docs = ops.documents(_papers(spark, folder))
    return pairs.best_match_for_all(docs, reused(ops.paper_vectors(docs)))


def approx_similar_papers_for_all(spark: SparkSession, folder: str) -> DataFrame:
    docs = ops.documents(_papers(spark, folder))
    return pairs.approx_best_match_for_all(docs, reused(ops.paper_vectors(docs)))


def deduplicate_papers(spark: SparkSession, folder: str, threshold: float = 0.9, out: str | None = None) -> DataFrame:
    """Group copies and near copies; the kept papers are written whole, as JSON Lines, to ``<out>/papers``."""
    papers = _papers(spark, folder)
    groups = paper_copies.deduplicate_papers(papers, threshold)
    kept = papers.join(groups.where("keep").select("id"), "id", "left_semi")
    write_jsonl(kept, f"{out or new_work_folder(spark, 'deduplicate_papers')}/papers")
    return groups


def paper_topics(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Each paper's topic; lines ``n_papers<TAB>heaviest terms``, one per topic, go to ``<out>/lines``."""
    placed, described = topics.paper_topics(_papers(spark, folder), k)
    lines = described.select(keyed_line(F.col("n_papers"), F.col("terms")).alias("line"))
    write_keyed_lines(lines, "line", f"{out or new_work_folder(spark, 'paper_topics')}/lines")
    return placed


def coauthor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return coauthors.coauthor_ranking(_papers(spark, folder))


def rising_paper_phrases(spark: SparkSession, folder: str, since: int | None = None, min_papers: int = 5) -> DataFrame:
    return phrases.rising_phrases(_papers(spark, folder), since, min_papers)


# File-to-file job over JSON Lines exports.


def most_similar_paper_job(
    spark: SparkSession, jsonl_paths: Sequence[str], out: str, query_id: str | None = None
) -> DataFrame:
    """Most similar paper to ``query_id``; the line is ``similarity<TAB>[id, summary]``."""
    papers = scan_papers_jsonl(spark, jsonl_paths)
    best = ops.top_matches(papers, _scores(papers, _query(papers, query_id)), 1)
    rows = materialize(best.select("id", "similarity", "summary"), f"{out}/rows")
    line = keyed_line(F.col("similarity"), F.array("id", "summary"))
    write_keyed_lines(rows.select(line.alias("line")), "line", f"{out}/lines")
    return rows


# Reference SQL over the tables, registered as views under their names.

_TERM = r"[\p{L}\p{N}_]+(?:[-.''][\p{L}\p{N}_]+)*|[^\p{L}\p{N}_\s]"

PAPER_TEXT_SQL = "SELECT id, replace(summary, chr(10), ' ') AS summary FROM papers"

SAMPLE_QUERY_PAPER_SQL = """
SELECT 1 AS rank, id, title, summary FROM papers ORDER BY md5('42:' || id), id LIMIT 1
"""

_VECTOR_CTES = f"""
docs AS (
  SELECT id, list_filter(
    string_split(regexp_replace(replace(summary, chr(10), ' '), '([.!?]) +', '\\1' || chr(10), 'g'), chr(10)),
    lambda x: NOT regexp_matches(x, '^\\s*$')) AS s
  FROM papers),
sent AS (
  SELECT id, len(s) AS n, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS sentence_no, unnest(s) AS sentence
  FROM docs),
tok AS (
  SELECT id, n, sentence_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS term
  FROM (SELECT *, regexp_extract_all(lower(sentence), '{_TERM}') AS t FROM sent)),
bow AS (SELECT id, n, sentence_no, term, count(*) AS tf FROM tok GROUP BY ALL),
sfreq AS (SELECT id, term, count(*) AS sf FROM bow GROUP BY ALL),
raw AS (
  SELECT b.id, b.sentence_no, b.term, b.tf * log2(b.n / f.sf) AS w
  FROM bow b JOIN sfreq f USING (id, term) WHERE f.sf < b.n),
tfidf AS (
  SELECT id, sentence_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY id, sentence_no)) AS weight FROM raw),
vec AS (SELECT id, term, sum(weight) AS weight FROM tfidf GROUP BY ALL),
norms AS (
  SELECT p.id, CAST(count(v.term) AS INTEGER) AS n_terms, coalesce(sqrt(sum(v.weight * v.weight)), 0.0) AS norm
  FROM papers p LEFT JOIN vec v USING (id) GROUP BY p.id)
"""

PAPER_SENTENCE_TOKENS_SQL = f"WITH {_VECTOR_CTES} SELECT id, sentence_no, pos, term FROM tok"

SENTENCE_TERM_COUNTS_SQL = f"WITH {_VECTOR_CTES} SELECT id, sentence_no, term, CAST(tf AS INTEGER) AS tf FROM bow"

PAPER_VOCABULARY_SQL = f"""
WITH {_VECTOR_CTES}
SELECT id, term, CAST(row_number() OVER (PARTITION BY id ORDER BY first_sentence, term) - 1 AS INTEGER) AS term_id,
       first_sentence, sentence_freq
FROM (SELECT id, term, min(sentence_no) AS first_sentence, CAST(count(DISTINCT sentence_no) AS INTEGER) AS sentence_freq
      FROM tok GROUP BY ALL)
"""

SENTENCE_TFIDF_SQL = f"WITH {_VECTOR_CTES} SELECT id, sentence_no, term, weight FROM tfidf"

PAPER_VECTORS_SQL = f"WITH {_VECTOR_CTES} SELECT id, term, weight FROM vec"

PAPER_VECTOR_NORMS_SQL = f"WITH {_VECTOR_CTES} SELECT id, n_terms, norm FROM norms"

_SCORE_CTES = f"""
{_VECTOR_CTES},
q AS (SELECT term, weight AS qw FROM vec WHERE id = (SELECT min(id) FROM papers)),
qs AS (SELECT count(*) AS q_terms, coalesce(sqrt(sum(qw * qw)), 0.0) AS q_norm FROM q),
dots AS (
  SELECT v.id, sum(v.weight * q.qw) AS dot, count(*) FILTER (WHERE abs(v.weight - q.qw) <= 1e-12) AS n_equal
  FROM vec v JOIN q USING (term) GROUP BY v.id),
scores AS (
  SELECT n.id,
         CASE WHEN n.norm * qs.q_norm > 0 THEN round(coalesce(d.dot, 0.0) / (n.norm * qs.q_norm), 3) ELSE 0.0 END
           + 0.0 AS similarity,
         n.n_terms = qs.q_terms AND coalesce(d.n_equal, 0) = qs.q_terms AS same_vector
  FROM norms n CROSS JOIN qs LEFT JOIN dots d USING (id))
"""

EXCLUDE_SAME_VECTOR_SQL = f"WITH {_SCORE_CTES} SELECT id FROM scores WHERE NOT same_vector"

PAPER_SIMILARITY_TO_QUERY_SQL = f"WITH {_SCORE_CTES} SELECT id, similarity FROM scores"

TOP_SIMILAR_PAPERS_SQL = f"""
WITH {_SCORE_CTES}
SELECT CAST(row_number() OVER (ORDER BY s.similarity DESC, s.id) AS INTEGER) AS rank, s.id, s.similarity,
       replace(p.summary, chr(10), ' ') AS summary
FROM scores s JOIN papers p USING (id) WHERE NOT s.same_vector
ORDER BY s.similarity DESC, s.id LIMIT 10
"""

MOST_SIMILAR_PAPER_SQL = f"SELECT id, similarity, summary FROM ({TOP_SIMILAR_PAPERS_SQL}) WHERE rank = 1"

SIMILAR_PAPER_PAIRS_SQL = f"""
WITH {_VECTOR_CTES},
dots AS (
  SELECT a.id AS id_a, b.id AS id_b, sum(a.weight * b.weight) AS dot
  FROM vec a JOIN vec b ON a.term = b.term AND a.id < b.id GROUP BY ALL)
SELECT id_a, id_b, round(dot / (na.norm * nb.norm), 3) + 0.0 AS similarity
FROM dots JOIN norms na ON na.id = id_a JOIN norms nb ON nb.id = id_b
WHERE round(dot / (na.norm * nb.norm), 3) >= 0.9
"""

SAME_VECTOR_GROUPS_SQL = f"""
WITH {_VECTOR_CTES},
shared AS (
  SELECT a.id AS id_a, b.id AS id_b, count(*) FILTER (WHERE abs(a.weight - b.weight) <= 1e-12) AS n_equal
  FROM vec a JOIN vec b ON a.term = b.term AND a.id <> b.id GROUP BY ALL),
equal AS (
  SELECT s.id_a, s.id_b FROM shared s JOIN norms na ON na.id = s.id_a JOIN norms nb ON nb.id = s.id_b
  WHERE na.n_terms = nb.n_terms AND s.n_equal = na.n_terms
  UNION ALL
  SELECT a.id, b.id FROM norms a JOIN norms b ON a.n_terms = 0 AND b.n_terms = 0 AND a.id <> b.id),
members AS (SELECT id_a AS id, least(id_a, min(id_b)) AS group_id, count(*) + 1 AS group_size FROM equal GROUP BY id_a)
SELECT id, group_id, group_size FROM members
"""

SIMILAR_PAPERS_FOR_ALL_SQL = f"""
WITH {_VECTOR_CTES},
dots AS (
  SELECT a.id AS a, b.id AS b, sum(a.weight * b.weight) AS dot,
         count(*) FILTER (WHERE abs(a.weight - b.weight) <= 1e-12) AS n_equal
  FROM vec a JOIN vec b ON a.term = b.term AND a.id <> b.id GROUP BY ALL),
scored AS (
  SELECT na.id AS a, nb.id AS b,
         CASE WHEN na.norm * nb.norm > 0 THEN round(coalesce(d.dot, 0.0) / (na.norm * nb.norm), 3) ELSE 0.0 END
           + 0.0 AS similarity,
         na.n_terms = nb.n_terms AND coalesce(d.n_equal, 0) = na.n_terms AS same_vector
  FROM norms na JOIN norms nb ON na.id <> nb.id LEFT JOIN dots d ON d.a = na.id AND d.b = nb.id)
SELECT a AS id, b AS best_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rn FROM scored WHERE NOT same_vector)
WHERE rn = 1
"""

RISING_PAPER_PHRASES_SQL = f"""
WITH {_VECTOR_CTES},
words AS (SELECT * FROM tok WHERE regexp_matches(term, '[\\p{{L}}\\p{{N}}]')),
starts AS (
    SELECT a.id, a.term || ' ' || b.term AS two, a.term || ' ' || b.term || ' ' || c.term AS three
    FROM words a
    JOIN words b ON b.id = a.id AND b.sentence_no = a.sentence_no AND b.pos = a.pos + 1
    LEFT JOIN words c ON c.id = a.id AND c.sentence_no = a.sentence_no AND c.pos = a.pos + 2
),
found AS (SELECT id, two AS phrase FROM starts UNION SELECT id, three FROM starts WHERE three IS NOT NULL),
dated AS (SELECT id, year = (SELECT max(year) FROM papers) AS is_new FROM papers),
counts AS (
    SELECT phrase, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_old
    FROM found JOIN dated USING (id) GROUP BY phrase HAVING count(*) >= 5
)
SELECT phrase, n_new, n_old,
       (n_new / (SELECT count(*) FROM dated WHERE is_new)) / (nullif(n_old, 0) / (SELECT count(*) FROM dated WHERE NOT is_new))
FROM counts
"""
