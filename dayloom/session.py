"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_fallback: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "dayloom",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session tuned for these jobs: AQE on, UI off, UTC session zone.

    On a cluster the master and most settings come from the launcher; this helper is
    for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach (HDFS, object store).  Only a
    local-mode session without the setting gets a fresh local folder, which then also
    becomes the RDD checkpoint folder of that context.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    app_id = sc.applicationId
    if app_id in _local_fallback:
        return _local_fallback[app_id]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for job state"
        )
    local = tempfile.mkdtemp(prefix="dayloom-")
    sc.setCheckpointDir(f"{local}/rdd-checkpoints")
    _local_fallback[app_id] = local
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
