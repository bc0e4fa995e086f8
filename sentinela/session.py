"""Spark session construction and shared-folder helpers.

Jobs in this package never pick storage on their own: every output path is
an argument.  The helpers here only resolve the folder that the cluster
names for checkpoints (``spark.checkpoint.dir``), which is where lineage is
cut and where streaming progress is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "sentinela",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    UTC session time zone (log offsets and feed timestamps are converted to
    UTC instants), adaptive execution with skew-join splitting, and no web UI.
    On a cluster pass a larger ``shuffle_partitions`` (AQE coalesces the
    small ones at run time).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and job outputs
    that have no explicit path.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a folder below the session's warehouse directory is
    used, on one machine only: on a cluster that may be a local folder, so the
    setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context use ``spark.checkpoint.dir`` for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of the same application with the settings of ``spark`` and
    ``settings`` on top; ``spark`` itself stays as it is."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        # Spark does not know the Parquet writer's own settings, so it calls them fixed.
        if key in settings or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
