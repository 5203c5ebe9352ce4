"""Session construction and the shared folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults for a batch analytics session.  AQE re-plans at runtime: it
# coalesces small shuffle partitions, splits skewed join partitions (one
# account carries a large share of all invoice lines) and turns joins into
# broadcasts when a side is measured to be small.  The static broadcast
# threshold is a size check on the optimiser's estimate; above it Spark
# falls back to a sort-merge join.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # remove reliable checkpoint files once the data that used them is gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "marginlens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle (invoice lines) stays around 128-256 MB; on a local machine the
    core count is right.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster-wide checkpoint folder, if the session names one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if root:
        return root
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables and models a job writes.

    On a cluster without a checkpoint folder this raises: a machine-local
    folder would lose data when an executor host goes away.  A local-mode
    session runs on one machine, so there a fresh scratch folder is set.
    """
    root = checkpoint_root(spark)
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(or call SparkContext.setCheckpointDir) before running this job"
            )
    return os.path.join(root.rstrip("/"), *parts)


def run_scoped_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)
