"""A keyed result table kept current by streaming micro-batches.

Each micro-batch of an update-mode aggregation carries the new value of every
key it changed. The batch is written to its own folder ``batch_id=<n>``,
replacing whatever a previous attempt of the same batch left there, so a batch
replayed after a failure or restart is never counted twice. The current table
takes, for every key, the value from its latest batch; this is a grouped
aggregate with partial aggregation, so it needs no per-key state on the driver.

Every ``snapshot_every`` batches the current table is also written whole as a
snapshot ``snapshots/batch_id=<n>``. Reads start from the latest snapshot and
add only the batches after it, so the cost of reading does not grow with the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20


class KeyedResultTable:
    def __init__(
        self, path: str, keys: Sequence[str], values: Sequence[str], schema: str, snapshot_every: int = SNAPSHOT_EVERY
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.schema = schema
        self.snapshot_every = snapshot_every

    @property
    def updates(self) -> str:
        return f"{self.path}/updates"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of changed rows; idempotent per ``batch_id``."""
        columns = self.keys + self.values
        batch.select(*columns).write.mode("overwrite").parquet(f"{self.updates}/batch_id={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            current = self.read(batch.sparkSession, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{self.snapshots}/batch_id={batch_id}")

    def _stored(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            return spark.read.schema(f"{self.schema}, batch_id bigint").parquet(folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current value of every key (as of batch ``upto`` when given)."""
        updates = self._stored(spark, self.updates)
        if updates is None:
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            updates = updates.where(F.col("batch_id") <= upto)
        base = None
        snapshots = self._stored(spark, self.snapshots)
        if snapshots is not None:
            if upto is not None:
                snapshots = snapshots.where(F.col("batch_id") < upto)
            latest = snapshots.agg(F.max("batch_id")).first()[0]
            if latest is not None:
                base = snapshots.where(F.col("batch_id") == latest)
                updates = updates.where(F.col("batch_id") > latest)
        stored = updates if base is None else base.unionByName(updates)
        latest_value = stored.groupBy(*self.keys).agg(
            *[F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in self.values]
        )
        return latest_value.select(*self.keys, *self.values)
