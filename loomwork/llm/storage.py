"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomwork.session import new_work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new shared folder and return the written table.

    Steps that read a table several times use this: the plan runs once, and
    the files survive the loss of the executor that wrote them.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
