"""Keyword rankings over a title catalog.

A title's keywords depend on a stopword vote: a title is English when its
distinct lower-cased tokens hold strictly more English vote words than vote
words of other languages. English titles keep their words (runs of letters,
digits, underscore and apostrophe) minus English function words; all other
titles are split French-style, elided articles apart, minus French function
words. Keywords are lower case and every occurrence counts.

The word lists are a small lookup table. When it holds at most
``LEXICON_LIMIT`` rows it is read once and inlined into the plan as hash-set
lookups, so tokenizing, voting and dropping run inside the scan's tasks and
the only shuffle is the final partial-plus-final count. Larger lists go
through joins instead, which shuffle but have no size limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions import text
from loomwork.operators.ranking import top_k, top_k_per_group

LEXICON_LIMIT = 50_000

MOVIES_AND_SHORTS = ("short", "movie")
SHORTS = ("short",)


def filter_title_type(titles: DataFrame, types: Sequence[str] = MOVIES_AND_SHORTS) -> DataFrame:
    """Titles whose type equals one of ``types`` exactly."""
    return titles.where(F.col("title_type").isin(list(types))).select(
        "tconst", "title_type", "primary_title", "genres"
    )


def genre_list(genres: Column) -> Column:
    """Lower-cased genres split on commas; the missing marker is an ordinary genre."""
    return F.split(F.lower(genres), ",", -1)


def explode_genres(titles: DataFrame) -> DataFrame:
    """One row per title and genre."""
    return titles.select("tconst", F.explode(genre_list(F.col("genres"))).alias("genre"), "primary_title")


def title_words(titles: DataFrame) -> DataFrame:
    """One row per word of each primary title, case kept."""
    return titles.select("tconst", F.posexplode(text.title_words(F.col("primary_title"))).alias("pos", "word"))


def stopword_sets(word_lists: DataFrame) -> DataFrame:
    """Distinct vote words; English when listed for English, otherwise other-language only."""
    votes = word_lists.where(F.col("list") == "vote")
    return votes.groupBy("word").agg(F.max(F.col("lang") == "en").alias("is_english"))


@dataclass(frozen=True)
class Lexicon:
    """Vote and drop word sets, inlined when small (``None`` fields mean: use joins)."""

    word_lists: DataFrame
    english_vote: tuple[str, ...] | None
    other_vote: tuple[str, ...] | None
    english_drop: tuple[str, ...] | None
    french_drop: tuple[str, ...] | None

    @property
    def inlined(self) -> bool:
        return self.english_vote is not None


def load_lexicon(word_lists: DataFrame, limit: int = LEXICON_LIMIT) -> Lexicon:
    """Read the word lists once if they hold at most ``limit`` rows."""
    lists = word_lists.select("lang", "list", "word").where(F.col("list").isin("vote", "drop"))
    if limit <= 0 or lists.limit(limit + 1).count() > limit:
        return Lexicon(word_lists, None, None, None, None)
    rows = lists.distinct().collect()
    english = {r.word for r in rows if r.list == "vote" and r.lang == "en"}
    other = {r.word for r in rows if r.list == "vote" and r.lang != "en"} - english
    en_drop = {r.word for r in rows if r.list == "drop" and r.lang == "en"}
    fr_drop = {r.word for r in rows if r.list == "drop" and r.lang == "fr"}
    return Lexicon(word_lists, *(tuple(sorted(s)) for s in (english, other, en_drop, fr_drop)))


def _hits(tokens: Column, words: tuple[str, ...]) -> Column:
    if not words:
        return F.lit(0)
    return F.size(F.filter(F.array_distinct(tokens), lambda t: t.isin(*words)))


def language_vote(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``titles`` plus ``en_hits``, ``other_hits`` and ``is_english``."""
    if lexicon.inlined:
        tokens = text.vote_tokens(F.col("primary_title"))
        voted = titles.withColumn("_tokens", tokens).withColumns(
            {"en_hits": _hits(F.col("_tokens"), lexicon.english_vote), "other_hits": _hits(F.col("_tokens"), lexicon.other_vote)}
        ).drop("_tokens")
    else:
        sets = stopword_sets(lexicon.word_lists)
        tokens = titles.select("tconst", F.explode(text.vote_tokens(F.col("primary_title"))).alias("word"))
        hits = (
            tokens.join(sets, "word")
            .groupBy("tconst")
            .agg(
                F.count_if(F.col("is_english")).cast("int").alias("en_hits"),
                F.count_if(~F.col("is_english")).cast("int").alias("other_hits"),
            )
        )
        voted = titles.join(hits, "tconst", "left").fillna(0, ["en_hits", "other_hits"])
    return voted.withColumn("is_english", F.col("en_hits") > F.col("other_hits"))


def title_language_vote(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    return language_vote(titles.select("tconst", "primary_title"), lexicon).select(
        "tconst", "en_hits", "other_hits", "is_english"
    )


def _positioned(tokens: Column) -> Column:
    """Array of ``(pos, keyword)`` structs: each token lower-cased with its position."""
    return F.transform(tokens, lambda t, i: F.struct(i.alias("pos"), F.lower(t).alias("keyword")))


def _without(entries: Column, words: tuple[str, ...]) -> Column:
    if not words:
        return entries
    return F.filter(entries, lambda e: ~e["keyword"].isin(list(words)))


def _drop_by_join(rows: DataFrame, lexicon: Lexicon, rule: Column) -> DataFrame:
    drops = lexicon.word_lists.where(F.col("list") == "drop").select(
        F.col("lang").alias("_rule"), F.col("word").alias("keyword")
    ).distinct()
    return rows.withColumn("_rule", rule).join(drops, ["_rule", "keyword"], "left_anti").drop("_rule")


def english_keywords(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keywords under the English rule, for every title."""
    entries = _positioned(text.title_words(F.col("primary_title")))
    if lexicon.inlined:
        entries = _without(entries, lexicon.english_drop)
    rows = titles.select("tconst", F.inline(entries))
    if not lexicon.inlined:
        rows = _drop_by_join(rows, lexicon, F.lit("en"))
    return rows.select("tconst", "pos", "keyword")


def french_keywords(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keywords under the non-English rule, for every title."""
    entries = _positioned(text.french_tokens(F.col("primary_title")))
    if lexicon.inlined:
        entries = _without(entries, lexicon.french_drop)
    rows = titles.select("tconst", F.inline(entries))
    if not lexicon.inlined:
        rows = _drop_by_join(rows, lexicon, F.lit("fr"))
    return rows.select("tconst", "pos", "keyword")


def keyword_entries(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``titles`` plus ``is_english`` and ``keywords``, an array of ``(pos, keyword)``.

    With an inlined lexicon the drop lists are applied here; otherwise
    :func:`explode_keywords` applies them with a join after exploding.
    """
    voted = language_vote(titles, lexicon)
    english = _positioned(text.title_words(F.col("primary_title")))
    french = _positioned(text.french_tokens(F.col("primary_title")))
    if lexicon.inlined:
        english = _without(english, lexicon.english_drop)
        french = _without(french, lexicon.french_drop)
    return voted.withColumn("keywords", F.when(F.col("is_english"), english).otherwise(french))


def explode_keywords(entries: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("tconst",)) -> DataFrame:
    """One row per keyword occurrence of :func:`keyword_entries` rows."""
    rows = entries.select(*keep, "is_english", F.inline("keywords"))
    if not lexicon.inlined:
        rows = _drop_by_join(rows, lexicon, F.when(F.col("is_english"), "en").otherwise("fr"))
    return rows


def title_keywords(titles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keywords of each title under the rule its vote selects."""
    entries = keyword_entries(titles.select("tconst", "primary_title"), lexicon)
    return explode_keywords(entries, lexicon).select("tconst", "pos", "keyword", "is_english")


def keyword_counts(titles: DataFrame, lexicon: Lexicon, types: Sequence[str] = MOVIES_AND_SHORTS) -> DataFrame:
    """Occurrences of every keyword over titles of ``types``."""
    chosen = filter_title_type(titles, types)
    keywords = title_keywords(chosen, lexicon)
    return keywords.groupBy("keyword").agg(F.count("*").alias("n"))


def genre_keyword_counts(titles: DataFrame, lexicon: Lexicon, types: Sequence[str] = SHORTS) -> DataFrame:
    """Occurrences of every keyword per genre over titles of ``types``.

    Keywords are computed once per title; the genre list is exploded only
    afterwards, so a title is tokenized and voted once however many genres it has.
    """
    chosen = filter_title_type(titles, types).select("tconst", "primary_title", "genres")
    entries = keyword_entries(chosen, lexicon).withColumn("genre", F.explode(genre_list(F.col("genres"))))
    keywords = explode_keywords(entries, lexicon, keep=("tconst", "genre"))
    return keywords.groupBy("genre", "keyword").agg(F.count("*").alias("n"))


def top_title_keywords(
    titles: DataFrame, lexicon: Lexicon, k: int = 50, types: Sequence[str] = MOVIES_AND_SHORTS
) -> DataFrame:
    """The ``k`` most frequent keywords of titles of ``types``, ranked."""
    counts = keyword_counts(titles, lexicon, types)
    return top_k(counts, [F.col("n").desc(), F.col("keyword")], k).select("rank", "keyword", "n")


def top_genre_keywords(
    titles: DataFrame, lexicon: Lexicon, k: int = 15, types: Sequence[str] = SHORTS
) -> DataFrame:
    """Per genre, the ``k`` most frequent keywords of titles of ``types``, ranked."""
    counts = genre_keyword_counts(titles, lexicon, types)
    ranked = top_k_per_group(counts, ["genre"], [F.col("n").desc(), F.col("keyword")], k)
    return ranked.select("genre", "rank", "keyword", "n")


def keyword_counts_by_decade(titles: DataFrame, lexicon: Lexicon, types: Sequence[str] = MOVIES_AND_SHORTS) -> DataFrame:
    """Keyword occurrences per decade of the start year, for titles of ``types``.

    Titles whose start year is not four digits (the missing marker) are left out.
    """
    dated_types = F.col("title_type").isin(list(types)) & F.col("start_year").rlike("^[0-9]{4}$")
    decade = (F.floor(F.col("start_year").cast("int") / 10) * 10).cast("int")
    dated = titles.where(dated_types).select("tconst", "primary_title", decade.alias("decade"))
    entries = keyword_entries(dated, lexicon)
    keywords = explode_keywords(entries, lexicon, keep=("tconst", "decade"))
    return keywords.groupBy("decade", "keyword").agg(F.count("*").alias("n"))
