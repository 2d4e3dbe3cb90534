"""Session helpers: UTC time, shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from runtime
# sizes (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(app: str = "dimspark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above plus `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; all stored times are zone-less UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write intermediate and output tables there when the caller gives no
    explicit location, so that every executor can read them back.  Without
    that setting the warehouse folder is used, unless it lies on this machine's
    disk and executors run on others.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
        on_disk = path and (path.startswith("file:") or ":" not in path)
        if on_disk and not spark.sparkContext.master.startswith("local"):
            path = None
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass an output location")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/dimspark/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable: point it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/dimspark/checkpoints")
    return sc.getCheckpointDir()
