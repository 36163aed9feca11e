"""Spark session settings and shared storage locations.

Every job in the library runs on a plain ``SparkSession``. ``build_session``
gives the settings the jobs are tuned for (adaptive execution with skew
splitting, UTC session time, Arrow transfer for the few pandas steps);
``shared_dir`` and ``new_version_path`` tell writers where a new table version
goes. The location always comes from the cluster's ``spark.checkpoint.dir``,
so written versions and checkpoints live on shared storage that survives the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Adaptive execution re-plans joins at run time
#: (broadcasting a side only once its real size is known to be below the
#: threshold) and splits skewed shuffle partitions of hot keys.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also where the join's result must be shuffled once more, as under a rollup.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


def build_session(master: str | None = None, app_name: str = "docframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present: the folder has to be visible to
    every executor. Only a local session without the setting gets a private
    folder of its own, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="docframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Sortable, unique name for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def new_version_path(spark: SparkSession, collection: str, root: str | None = None) -> str:
    """Folder for a new, immutable version of ``collection``.

    A version is complete once Spark has written its ``_SUCCESS`` marker; readers
    never see a half-written version because nothing is overwritten in place.
    """
    base = (root or shared_dir(spark) + "/collections").rstrip("/")
    return f"{base}/{collection}/v-{new_run_id()}"
