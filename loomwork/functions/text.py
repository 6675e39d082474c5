"""Column expressions for tokenizing text, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomwork.functions import patterns


def extract_all(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def title_words(text: Column) -> Column:
    """Words of a title, case and repeats kept."""
    return extract_all(text, patterns.WORD)


def vote_tokens(text: Column) -> Column:
    """Distinct lower-cased tokens that take part in the language vote."""
    return F.array_distinct(extract_all(F.lower(text), patterns.VOTE_TOKEN))


def french_tokens(text: Column) -> Column:
    """French-style tokens of a title, elided articles split off, case kept."""
    return extract_all(text, patterns.FRENCH_TOKEN)


def newlines_to_spaces(text: Column) -> Column:
    """Replace every line feed with one space and change nothing else."""
    return F.translate(text, "\n", " ")


def sentences(text: Column) -> Column:
    """Sentences of an already single-line text; empty and blank pieces dropped."""
    pieces = F.split(text, patterns.SENTENCE_BREAK, -1)
    return F.filter(pieces, lambda s: F.length(F.regexp_replace(s, r"\s", "")) > 0)


def sentence_terms(sentence: Column) -> Column:
    """Lower-cased terms of one sentence, punctuation marks included."""
    return extract_all(F.lower(sentence), patterns.TERM)


def path_text(path: Column) -> Column:
    """A file path as it was named; Spark's file metadata has it percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
