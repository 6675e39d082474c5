"""Catalog titles for a list of titles typed by hand.

Titles are compared by their letters and digits alone, so case, white space and
punctuation don't matter, and up to two typing errors (a character added, left
out or replaced) are forgiven.

Only likely pairs are compared. Two errors leave one of three pieces of a title
whole, at most two places from where it was, so a long title is found by an
equality join on its pieces. Titles too short for that are found by what is left
of both texts when up to two characters are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.worktables import WorkTables

ERRORS = 2
PIECES = ERRORS + 1

# Titles of fewer characters are looked up by deletions.
CUT_FROM = 7


def plain_title(title: Column) -> Column:
    """Letters and digits of a title in lower case; accents stay."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]", "")


def _numbers(first: Column | int, last: Column | int) -> Column:
    """The whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    first, last = (F.lit(x) if isinstance(x, int) else x for x in (first, last))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _key(size: Column | int, piece: Column | int, part: Column) -> Column:
    size, piece = (F.lit(x) if isinstance(x, int) else x for x in (size, piece))
    return F.struct(size.cast("int").alias("size"), piece.cast("int").alias("piece"), part.alias("part"))


def _shortened(text: Column) -> Column:
    """Keys for every text that remains when up to ``ERRORS`` characters are deleted."""
    texts = F.array(text)
    for _ in range(ERRORS):
        # Deleting the character after the last one leaves the text as it is.
        texts = F.array_distinct(
            F.flatten(
                F.transform(
                    texts,
                    lambda t: F.transform(
                        _numbers(1, F.length(t) + 1),
                        lambda at: F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.length(t))),
                    ),
                )
            )
        )
    return F.transform(texts, lambda t: _key(0, 0, t))


def _piece(size: Column, number: Column) -> tuple[Column, Column]:
    """Place (from 1) and length of a piece of a title with ``size`` characters."""
    start = F.floor(size * number / PIECES).cast("int")
    return start + 1, F.floor(size * (number + 1) / PIECES).cast("int") - start


def _title_keys(plain: Column) -> Column:
    size = F.length(plain)
    pieces = F.transform(_numbers(0, PIECES - 1), lambda n: _key(size, n, F.substring(plain, *_piece(size, n))))
    return F.when(size >= CUT_FROM, pieces).otherwise(_shortened(plain))


def _entry_keys(text: Column) -> Column:
    """All keys under which a title within ``ERRORS`` of ``text`` can lie."""
    size = F.length(text)

    def parts(title_size: Column, number: Column) -> Column:
        start, length = _piece(title_size, number)
        places = _numbers(F.greatest(start - ERRORS, F.lit(1)), F.least(start + ERRORS, size - length + 1))
        return F.transform(places, lambda at: _key(title_size, number, F.substring(text, at, length)))

    sizes = _numbers(F.greatest(size - ERRORS, F.lit(CUT_FROM)), size + ERRORS)
    cut = F.flatten(F.transform(sizes, lambda s: F.flatten(F.transform(_numbers(0, PIECES - 1), lambda n: parts(s, n)))))
    short = F.when(size < CUT_FROM + ERRORS, _shortened(text))
    return F.array_distinct(F.concat(cut, F.coalesce(short, F.array().cast("array<struct<size:int,piece:int,part:string>>"))))


def match_titles(titles: DataFrame, entries: DataFrame, types: Sequence[str]) -> DataFrame:
    """The nearest title of the same year for each entry of a typed list.

    ``entries`` has ``entry_id``, ``start_year`` and ``text``, the title as it was
    typed. Returns every entry with the title's ``tconst`` and their
    ``distance`` in errors; both are null if no title of the given ``types`` is
    within two errors. Among titles equally near, the smallest id wins.

    Equal texts of a year are looked up once.
    """
    year = F.col("start_year")
    known = titles.where(F.col("title_type").isin(list(types))).groupBy(year, plain_title(F.col("primary_title")).alias("plain"))
    known = known.agg(F.min("tconst").alias("tconst"))
    work = WorkTables(titles.sparkSession)
    entries = work.save(entries.select("entry_id", year, "text", plain_title(F.col("text")).alias("typed")), "typed_titles")
    asked = entries.select(year, "typed").where("typed IS NOT NULL").distinct()
    by_title = known.select(year, "plain", "tconst", F.explode(_title_keys(F.col("plain"))).alias("key"))
    by_entry = asked.select(year, "typed", F.explode(_entry_keys(F.col("typed"))).alias("key"))
    pairs = by_entry.join(by_title, ["start_year", "key"])
    distance = F.levenshtein("typed", "plain", ERRORS)
    near = pairs.select(year, "typed", distance.alias("distance"), "tconst").where("distance >= 0")
    best = near.groupBy(year, "typed").agg(F.min(F.struct("distance", "tconst")).alias("best"))
    found = entries.join(best, ["start_year", "typed"], "left")
    return found.select("entry_id", "text", F.col("best.tconst").alias("tconst"), F.col("best.distance").alias("distance"))
