"""Keyword queries over the ``title_basics`` and ``word_lists`` tables.

Functions named like a query take ``(spark, folder)`` with the input tables
as Parquet in ``folder``. The ``*_job`` functions are the file-to-file runs:
they read tab-separated catalog dumps, rank keywords, write result lines and
return the rows. The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork import tables
from loomwork.operators import genres
from loomwork.operators import keywords as ops
from loomwork.operators.ranking import top_k
from loomwork.plans.common import materialize
from loomwork.sources.keyed_text import keyed_line, write_keyed_lines
from loomwork.sources.titles import scan_titles_tsv

# Distinct keywords that the frequent-items sketch follows at once.
SKETCHED_KEYWORDS = 20_000


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.TITLES)


def _lexicon(spark: SparkSession, folder: str) -> ops.Lexicon:
    return ops.load_lexicon(tables.read_table(spark, folder, tables.WORD_LISTS))


def filter_title_type(spark: SparkSession, folder: str, types: Sequence[str] = ops.MOVIES_AND_SHORTS) -> DataFrame:
    return ops.filter_title_type(_titles(spark, folder), types)


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return ops.explode_genres(_titles(spark, folder))


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_words(_titles(spark, folder))


def stopword_sets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stopword_sets(tables.read_table(spark, folder, tables.WORD_LISTS))


def title_language_vote(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_language_vote(_titles(spark, folder), _lexicon(spark, folder))


def english_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return ops.english_keywords(_titles(spark, folder), _lexicon(spark, folder))


def french_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return ops.french_keywords(_titles(spark, folder), _lexicon(spark, folder))


def title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_keywords(_titles(spark, folder), _lexicon(spark, folder))


def keyword_counts(spark: SparkSession, folder: str, types: Sequence[str] = ops.MOVIES_AND_SHORTS) -> DataFrame:
    return ops.keyword_counts(_titles(spark, folder), _lexicon(spark, folder), types)


def genre_keyword_counts(spark: SparkSession, folder: str, types: Sequence[str] = ops.SHORTS) -> DataFrame:
    return ops.genre_keyword_counts(_titles(spark, folder), _lexicon(spark, folder), types)


def top_title_keywords_table(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return ops.top_title_keywords(_titles(spark, folder), _lexicon(spark, folder), k)


def top_genre_keywords_table(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    return ops.top_genre_keywords(_titles(spark, folder), _lexicon(spark, folder), k)


def approx_top_title_keywords(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Approximate top keywords of movies and shorts by Spark's bounded-memory sketch of frequent items."""
    titles = ops.filter_title_type(_titles(spark, folder), ops.MOVIES_AND_SHORTS)
    keywords = ops.title_keywords(titles, _lexicon(spark, folder))
    found = keywords.agg(F.expr(f"approx_top_k(keyword, {int(k)}, {SKETCHED_KEYWORDS})").alias("top"))
    items = found.select(F.inline("top")).select(F.col("item").alias("keyword"), F.col("count").alias("n_est"))
    ranked = top_k(items, [F.col("n_est").desc(), F.col("keyword")], k)
    return ranked.select("rank", "keyword", "n_est")


def keyword_counts_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return ops.keyword_counts_by_decade(_titles(spark, folder), _lexicon(spark, folder))


def guess_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    return genres.guess_missing_genres(_titles(spark, folder), _lexicon(spark, folder))


# File-to-file jobs over tab-separated catalog dumps.


def _finish(result: DataFrame, line, out: str) -> DataFrame:
    rows = materialize(result, f"{out}/rows")
    write_keyed_lines(rows.select(line.alias("line")), "line", f"{out}/lines")
    return rows


def top_title_keywords_job(
    spark: SparkSession, tsv_paths: Sequence[str], word_lists: DataFrame, out: str, k: int = 50,
    types: Sequence[str] = ops.MOVIES_AND_SHORTS,
) -> DataFrame:
    """Top keywords of titles of ``types``; lines are ``n<TAB>keyword``."""
    result = ops.top_title_keywords(scan_titles_tsv(spark, tsv_paths), ops.load_lexicon(word_lists), k, types)
    return _finish(result, keyed_line(F.col("n"), F.col("keyword")), out)


def top_genre_keywords_job(
    spark: SparkSession, tsv_paths: Sequence[str], word_lists: DataFrame, out: str, k: int = 15,
    types: Sequence[str] = ops.SHORTS,
) -> DataFrame:
    """Top keywords per genre of titles of ``types``; lines are ``n<TAB>[genre, keyword]``."""
    result = ops.top_genre_keywords(scan_titles_tsv(spark, tsv_paths), ops.load_lexicon(word_lists), k, types)
    return _finish(result, keyed_line(F.col("n"), F.array("genre", "keyword")), out)


# Reference SQL over the tables, registered as views under their names.

_WORD = r"[\p{L}\p{N}_'']+"
_VOTE = r"[\p{L}\p{N}_]+"
_FRENCH = r"(?i)(?:qu|[cdjlmnst])[''’]|[\p{L}\p{N}_]+"

FILTER_TITLE_TYPE_SQL = """
SELECT tconst, title_type, primary_title, genres FROM title_basics WHERE title_type IN ('short', 'movie')
"""

EXPLODE_GENRES_SQL = """
SELECT tconst, unnest(string_split(lower(genres), ',')) AS genre, primary_title FROM title_basics
"""

TITLE_WORDS_SQL = f"""
SELECT tconst, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT tconst, regexp_extract_all(primary_title, '{_WORD}') AS w FROM title_basics)
"""

STOPWORD_SETS_SQL = """
SELECT word, bool_or(lang = 'en') AS is_english FROM word_lists WHERE list = 'vote' GROUP BY word
"""

TITLE_LANGUAGE_VOTE_SQL = f"""
WITH sets AS ({STOPWORD_SETS_SQL}),
tokens AS (
  SELECT tconst, unnest(list_distinct(regexp_extract_all(lower(primary_title), '{_VOTE}'))) AS word
  FROM title_basics),
hits AS (
  SELECT tconst, count(*) FILTER (WHERE is_english) AS en, count(*) FILTER (WHERE NOT is_english) AS other
  FROM tokens JOIN sets USING (word) GROUP BY tconst)
SELECT tconst, CAST(coalesce(en, 0) AS INTEGER) AS en_hits, CAST(coalesce(other, 0) AS INTEGER) AS other_hits,
       coalesce(en, 0) > coalesce(other, 0) AS is_english
FROM title_basics LEFT JOIN hits USING (tconst)
"""

ENGLISH_KEYWORDS_SQL = f"""
SELECT tconst, pos, lower(word) AS keyword FROM ({TITLE_WORDS_SQL})
WHERE lower(word) NOT IN (SELECT word FROM word_lists WHERE lang = 'en' AND list = 'drop')
"""

FRENCH_KEYWORDS_SQL = f"""
SELECT tconst, pos, lower(token) AS keyword FROM (
  SELECT tconst, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT tconst, regexp_extract_all(primary_title, '{_FRENCH}') AS t FROM title_basics))
WHERE lower(token) NOT IN (SELECT word FROM word_lists WHERE lang = 'fr' AND list = 'drop')
"""

TITLE_KEYWORDS_SQL = f"""
WITH vote AS ({TITLE_LANGUAGE_VOTE_SQL})
SELECT e.tconst, e.pos, e.keyword, TRUE AS is_english FROM ({ENGLISH_KEYWORDS_SQL}) e JOIN vote v USING (tconst)
WHERE v.is_english
UNION ALL
SELECT f.tconst, f.pos, f.keyword, FALSE AS is_english FROM ({FRENCH_KEYWORDS_SQL}) f JOIN vote v USING (tconst)
WHERE NOT v.is_english
"""

KEYWORD_COUNTS_SQL = f"""
SELECT keyword, count(*) AS n FROM ({TITLE_KEYWORDS_SQL}) k
JOIN title_basics t USING (tconst) WHERE t.title_type IN ('short', 'movie') GROUP BY keyword
"""

GENRE_KEYWORD_COUNTS_SQL = f"""
SELECT g.genre, k.keyword, count(*) AS n FROM ({TITLE_KEYWORDS_SQL}) k
JOIN ({EXPLODE_GENRES_SQL}) g USING (tconst)
JOIN title_basics t USING (tconst) WHERE t.title_type = 'short' GROUP BY g.genre, k.keyword
"""

TOP_TITLE_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM ({KEYWORD_COUNTS_SQL}) ORDER BY n DESC, keyword LIMIT 50
"""

TOP_GENRE_KEYWORDS_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, keyword, n FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, keyword) AS rank
  FROM ({GENRE_KEYWORD_COUNTS_SQL}))
WHERE rank <= 15
"""

KEYWORD_COUNTS_BY_DECADE_SQL = f"""
SELECT CAST(floor(CAST(t.start_year AS INTEGER) / 10) * 10 AS INTEGER) AS decade, k.keyword, count(*) AS n
FROM ({TITLE_KEYWORDS_SQL}) k JOIN title_basics t USING (tconst)
WHERE t.title_type IN ('short', 'movie') AND regexp_matches(t.start_year, '^[0-9]{{4}}$')
GROUP BY ALL
"""

GUESS_MISSING_GENRES_SQL = f"""
WITH kw AS ({TITLE_KEYWORDS_SQL}),
of_title AS (SELECT DISTINCT tconst, genre FROM ({EXPLODE_GENRES_SQL}) WHERE genre <> '\\n'),
seen AS (SELECT genre, keyword, count(*) AS c FROM kw JOIN of_title USING (tconst) GROUP BY ALL),
words AS (SELECT genre, sum(c) AS c FROM seen GROUP BY genre),
g AS (
  SELECT genre, ln((n + 1) / (sum(n) OVER () + count(*) OVER ())) AS prior,
         coalesce(words.c, 0) + (SELECT count(DISTINCT keyword) FROM seen) AS total
  FROM (SELECT genre, count(*) AS n FROM of_title GROUP BY genre) LEFT JOIN words USING (genre)),
unknown AS (
  SELECT tconst, keyword FROM title_basics LEFT JOIN (SELECT * FROM kw WHERE keyword IN (SELECT keyword FROM seen)) USING (tconst)
  WHERE genres = '\\N'),
scored AS (
  SELECT tconst, genre, any_value(prior) + sum(CASE WHEN keyword IS NULL THEN 0 ELSE ln((coalesce(c, 0) + 1) / total) END) AS score
  FROM unknown CROSS JOIN g LEFT JOIN seen USING (genre, keyword) GROUP BY ALL),
best AS (SELECT *, max(score) OVER (PARTITION BY tconst) AS top FROM scored)
SELECT tconst, min(genre) AS genre, arg_min(score, genre) AS score FROM best WHERE score >= top - 1e-9 GROUP BY tconst
"""
