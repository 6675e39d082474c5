"""Session helpers: a tuned builder and the shared work folder.

Jobs that write intermediate or result files put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "loomwork", conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the directory set on the SparkContext or ``spark.checkpoint.dir``.
    When neither is set, a local-mode session (one machine, as in tests) gets
    a fresh temporary folder; any other session raises, because a
    machine-local folder would lose data when an executor is lost.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/loomwork/{job}-{uuid.uuid4().hex[:12]}"
