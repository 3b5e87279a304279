"""Session helpers: building a session and locating shared storage for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "cartwheel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned to UTC so broker and failure times
    (instants) render the same everywhere, checkpoint files are removed once
    the checkpointed data is no longer referenced, and a JSON message that
    repeats a key is read with its last value (as common JSON readers do)
    instead of counting as malformed.  On a cluster pass
    the cluster's master and a ``shuffle_partitions`` sized to the data
    (about 128-256 MB of shuffle output per partition).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(shuffle_bytes: int, cores: int, target_partition_bytes: int = 200 * 1024 ** 2) -> dict:
    """Session settings for a job that shuffles about ``shuffle_bytes``.

    Starts with enough shuffle partitions for about ``target_partition_bytes``
    each (never fewer than the cores, so every core has work), lets adaptive
    execution merge small ones back to that size and split skewed ones, and
    reads Parquet in 256 MB splits.  Pass the result as ``extra`` to
    :func:`build_session`.
    """
    partitions = max(cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
    }


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and job output.

    The folder is the one named by ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a fresh temporary folder of its own;
    a cluster session without it is an error, because a machine-local folder
    is not visible to the other executors.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="cartwheel-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cartwheel/{job}-{uuid.uuid4().hex[:12]}"
