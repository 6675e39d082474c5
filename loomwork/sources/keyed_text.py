"""Result lines of the form ``<JSON measure><TAB><JSON item>``.

This is the line format the ranking jobs emit: the measure first, then the
ranked item, each half a JSON value. Scalars are rendered through a one-element
JSON array so that strings are quoted and escaped exactly as JSON requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(value: Column) -> Column:
    """JSON text of a scalar or array column."""
    text = F.to_json(F.array(value))
    return F.substring(text, F.lit(2), F.length(text) - 2)


def keyed_line(measure: Column, item: Column) -> Column:
    """One result line: JSON of ``measure``, a tab, JSON of ``item``."""
    return F.concat(json_value(measure), F.lit("\t"), json_value(item))


def write_keyed_lines(df: DataFrame, line: str, dst: str) -> None:
    """Write the text column ``line`` of ``df`` to the folder ``dst``."""
    df.select(F.col(line).alias("value")).write.mode("errorifexists").text(dst)
