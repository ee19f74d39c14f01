"""Session construction and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or reports without an
explicit path put them below the folder named by ``spark.checkpoint.dir``; on
a cluster that setting must name shared storage. Only a local-mode session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes: UTC timestamps and adaptive execution, which
#: coalesces small shuffle partitions, splits skewed join partitions and turns
#: a sort-merge join into a broadcast join once it has measured the small side.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session's settings.

    Reads the directory the SparkContext checkpoints to, else the
    ``spark.checkpoint.dir`` setting. In local mode with neither set, a fresh
    temporary folder is made and registered; on a cluster this is an error,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)")


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Send tables to Python workers in batches of at most ``size`` bytes from now on.

    Batches are bounded by rows alone otherwise, and ten thousand long texts are a lot. A
    smaller bound that the session has already stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(spark.conf.get(name).rstrip("b"))
    if not 0 < now <= size:
        spark.conf.set(name, size)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetlens/{purpose}-{uuid.uuid4().hex[:12]}"


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders fitting ``pattern`` whose write was completed; others may hold a part of their rows."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = mark.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, so that work is neither repeated nor lost with an
    executor. Unlike a checkpoint, the table read back carries no partitioning:
    a join on it shuffles anew and adaptive execution can split its hot keys.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
