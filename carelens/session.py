"""Session settings and the shared folder where jobs keep their outputs.

Every job in this package writes tables, staging files and stores below one root
folder.  On a cluster that folder must be shared storage, so it is taken from the
session: the ``carelens.store.dir`` setting when present, otherwise the folder that
the cluster names for checkpoints (``spark.checkpoint.dir``).  Nothing here picks a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

STORE_DIR_CONF = "carelens.store.dir"
MASK_KEY_CONF = "carelens.mask.key"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
# Mask key of local sessions that set none; it is public, so it protects nothing.
LOCAL_MASK_KEY = "carelens/identity-document/v1"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: UTC times, ANSI SQL and adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # List day-partitioned tables with a bounded number of listing tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    }


def build_session(app_name: str = "carelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :func:`recommended_conf` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_conf()
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All source times are UTC; day boundaries and formatted times assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_short_batches(spark: SparkSession) -> None:
    """Hand rows with long texts to Python a thousand at a time.

    Each running task holds a whole batch several times over, in the JVM and in Python.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_CONF, str(BATCH_ROWS))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the cluster names, or None when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def store_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``carelens.store.dir``, else the checkpoint folder."""
    root = spark.conf.get(STORE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/carelens-store"
    raise RuntimeError(
        f"no shared output folder: set {STORE_DIR_CONF} or spark.checkpoint.dir")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, uniquely named folder under :func:`store_root` for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{store_root(spark)}/runs/{job_name}-{stamp}-{uuid.uuid4().hex[:8]}"


def mask_key(spark: SparkSession) -> str:
    """The secret key of identity masks; only a local session may do without one."""
    key = spark.conf.get(MASK_KEY_CONF, None)
    if key:
        return key
    if spark.sparkContext.master.startswith("local"):
        return LOCAL_MASK_KEY
    raise RuntimeError(f"set {MASK_KEY_CONF} to a secret key before masking documents")
