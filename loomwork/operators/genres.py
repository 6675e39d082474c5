"""Genres guessed for titles that have none, by a multinomial Bayes classifier over keywords.

Most genres have never seen most keywords. For such a genre a title's score
depends only on how many of its keywords are known at all, so one best genre per
number of keywords stands for all of them. Only genres that have seen one of a
title's keywords are scored for that title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators import keywords
from loomwork.operators.sizing import small_side
from loomwork.worktables import WorkTables

MISSING = r"\N"
# Scores this close are equal; then the first genre in text order wins.
TIE = 1e-9


def _first_of_best(scored: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the genre with the highest score, and that score."""
    genres = scored.groupBy(key).agg(F.max("score").alias("best"), F.collect_list(F.struct("genre", "score")).alias("genres"))
    first = F.array_min(F.filter("genres", lambda g: g["score"] >= F.col("best") - TIE))
    return genres.select(key, first["genre"].alias("genre"), first["score"].alias("score"))


def guess_missing_genres(titles: DataFrame, lexicon: keywords.Lexicon) -> DataFrame:
    """``tconst``, ``genre`` and ``score`` of every title without genres.

    Learns from all titles with genres; a title counts once in each of its own.
    Counts start at one, and keywords without a known title are skipped. A title
    without keywords gets the genre with the most titles. Without any known
    genre there are no guesses.
    """
    work = WorkTables(titles.sparkSession)
    known = titles.where(F.col("genres") != MISSING).select("tconst", "primary_title", "genres")
    of_title = F.explode(F.array_distinct(keywords.genre_list(F.col("genres")))).alias("genre")
    entries = keywords.keyword_entries(known, lexicon).select("*", of_title)
    seen = keywords.explode_keywords(entries, lexicon, keep=("tconst", "genre")).groupBy("genre", "keyword")
    seen = work.save(seen.agg(F.count("*").alias("n")), "genre_keywords")

    sizes = known.select(of_title).groupBy("genre").agg(F.count("*").alias("titles"))
    sizes = sizes.join(seen.groupBy("genre").agg(F.sum("n").alias("words")), "genre", "left").fillna(0, ["words"])
    whole = Window.partitionBy(F.lit(0))  # One row per genre.
    vocabulary = seen.select("keyword").distinct().count()
    prior = F.ln((F.col("titles") + 1) / (F.sum("titles").over(whole) + F.count("*").over(whole)))
    genres = sizes.select("genre", prior.alias("prior"), F.ln(F.col("words") + vocabulary).alias("per_word"))
    genres = work.save(genres, "genres")

    unknown = titles.where(F.col("genres") == MISSING)
    words = keywords.title_keywords(unknown, lexicon).groupBy("tconst", "keyword").agg(F.count("*").alias("times"))
    # The entry without a genre counts the known keywords of a title.
    known_word = F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(1.0).alias("gain")))
    gains = F.concat(F.collect_list(F.struct("genre", F.ln(F.col("n") + 1).alias("gain"))), known_word)
    found = words.join(seen.groupBy("keyword").agg(gains.alias("gains")), "keyword").select("tconst", "times", F.inline("gains"))
    found = found.groupBy("tconst", "genre").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
    n_words = F.max(F.when(F.col("genre").isNull(), F.col("gain").cast("int"))).over(Window.partitionBy("tconst"))
    found = work.save(found.withColumn("n_words", n_words), "gains")

    most = found.agg(F.max("n_words")).first()[0] or 0
    score = F.col("prior") - F.col("n_words") * F.col("per_word")
    unseen = genres.select("*", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("n_words"))
    unseen = _first_of_best(unseen.select("n_words", "genre", score.alias("score")), "n_words")
    counted = unknown.select("tconst").join(found.where("genre IS NULL").select("tconst", "n_words"), "tconst", "left")
    plain = counted.fillna(0, ["n_words"]).join(small_side(unseen), "n_words").select("tconst", "genre", "score")
    special = found.join(small_side(genres), "genre").select("tconst", "genre", (score + F.col("gain")).alias("score"))
    return _first_of_best(plain.union(special), "tconst")
