"""Session settings the pipelines depend on, and the shared scratch folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every query relies on: event days and padded date parts are UTC, and case mapping
#: is the plain per-character Unicode mapping (so ``initcap`` never expands ``ß`` to ``Ss``).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Commit histories are read from a query's progress, so all of it is kept.
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the pipelines need; returns the same session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session that names none (a test
    session) gets a fresh local folder; on a cluster a machine-local folder would not survive the
    loss of an executor, so an unset folder is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="tidelake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job invocation."""
    return f"{shared_checkpoint_dir(spark)}/tidelake/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and of a size the planner knows."""
    path = f"{new_work_root(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
