"""Shared steps of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomwork.session import checkpoint_root


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return the written table.

    Later steps (text renderings, the returned rows) read the written table
    instead of recomputing the plan, and a lost executor cannot force the
    whole lineage to rerun.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def reused(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder.

    For intermediate tables read several times in one job: later reads use
    the saved files instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
