"""Phrases that recent papers use more than earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions import text


def rising_phrases(papers: DataFrame, since: int | None = None, min_papers: int = 5) -> DataFrame:
    """How many new and old papers use each phrase of two or three words, and how much its share rose.

    Papers from the year ``since`` on are new; without it, those of the latest
    year. A phrase lies within one sentence and never reaches across a
    punctuation mark. A paper counts once for each phrase, and phrases in fewer
    than ``min_papers`` papers are left out. ``rise`` is null for phrases that
    no old paper has.

    Each paper's distinct phrases are found in place, so only they are shuffled,
    already summed up per task.
    """
    if since is None:
        since = papers.agg(F.max("year")).first()[0]
    is_new = F.coalesce(F.col("year") >= F.lit(since), F.lit(False))
    totals = papers.agg(F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old")).first()
    sentences = text.sentences(text.newlines_to_spaces(F.col("summary")))
    # A mark becomes null, and so does every phrase that holds it or ends beyond the sentence.
    words = F.transform(
        sentences, lambda s: F.transform(text.sentence_terms(s), lambda term: F.when(term.rlike(r"[\p{L}\p{N}]"), term))
    )
    phrases = F.array_distinct(F.flatten(F.transform(words, _phrases)))
    found = papers.select(is_new.alias("is_new"), F.explode(phrases).alias("phrase")).where("phrase IS NOT NULL")
    counts = found.groupBy("phrase").agg(F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_old"))
    # Without old papers every n_old is 0.
    rise = (F.col("n_new") / F.lit(max(totals.new, 1))) / (F.col("n_old") / F.lit(max(totals.old, 1)))
    return counts.where(F.col("n_new") + F.col("n_old") >= min_papers).select(
        "phrase", "n_new", "n_old", F.when(F.col("n_old") > 0, rise).alias("rise")
    )


def _phrases(words: Column) -> Column:
    """All runs of two and three words in an array of words; null for runs with a gap."""

    def starting(word: Column, at: Column) -> Column:
        two = F.concat(word, F.lit(" "), F.get(words, at + 1))
        return F.array(two, F.concat(two, F.lit(" "), F.get(words, at + 2)))

    return F.flatten(F.transform(words, starting))
