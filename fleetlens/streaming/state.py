"""Tables that a stream keeps current: the latest link state and daily availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from fleetlens.operators.samples import day_start
from fleetlens.streaming.link_status import KeptProbes, status_stream
from fleetlens.streaming.runner import run_to_end

KEY = ["host", "interface"]
STATE_SCHEMA = StructType([StructField("host", StringType()),
                           StructField("interface", StringType()),
                           StructField("status", IntegerType()),
                           StructField("ts", TimestampType()),
                           StructField("probe_id", LongType())])


# ------------------------------------------------------------ current state

def _latest_per_key(df: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("status", "ts", "probe_id"), F.struct("ts", "probe_id"))
    return (df.groupBy(*KEY).agg(latest.alias("_l"))
            .select(*KEY, "_l.status", "_l.ts", "_l.probe_id"))


def upsert_latest(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the keyed table; the newer (ts, probe_id) row wins.

    Keys only in ``updates`` are inserted, keys in both keep the newer row, so
    a late-arriving older sample never replaces a newer one and merging the
    same updates twice changes nothing.
    """
    return _latest_per_key(table.select(*STATE_SCHEMA.names)
                           .unionByName(updates.select(*STATE_SCHEMA.names)))


class StateTable:
    """A keyed table that every micro-batch brings up to date as a new version.

    Version ``b`` is made from version ``b - 1`` and batch ``b``, so a replayed batch
    gives the same version again. Versions that this object wrote are removed when
    two newer ones are complete.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.written: list[int] = []
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/version=-1")

    def at(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={version}")

    def latest(self) -> DataFrame:
        """The newest version. Folders without the mark of a finished write don't count."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(root, "version=*/_SUCCESS"))
        return self.at(max(int(x.getPath().getParent().getName().split("=")[1]) for x in done))

    def write(self, table: DataFrame, version: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self.written.append(version)
        if len(self.written) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version={self.written.pop(0)}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def current_link_state(probes: DataFrame, out_dir: str) -> DataFrame:
    """Maintain the latest valid status per interface from a probe stream."""
    table = StateTable(probes.sparkSession, f"{out_dir}/table", STATE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = _latest_per_key(batch.filter(F.col("status").isNotNull()))
        table.write(upsert_latest(table.at(batch_id - 1), updates), batch_id)

    run_to_end(status_stream(probes).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return table.latest()


COUNT_SCHEMA = StructType([StructField("host", StringType()), StructField("interface", StringType()),
                           StructField("window_start", TimestampType()), StructField("samples", LongType()),
                           StructField("up", LongType()), StructField("failed", LongType())])


def link_availability(probes: DataFrame, out_dir: str) -> DataFrame:
    """Maintain the counts of each interface and UTC day, and the share of up samples.

    A day is there from its first probe on; late probes correct it, repeats don't.
    """
    table = StateTable(probes.sparkSession, f"{out_dir}/table", COUNT_SCHEMA)
    kept = KeptProbes(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = kept.keep(batch, batch_id).select(
            *KEY, day_start("ts").alias("window_start"), F.col("status").isNotNull().cast("long").alias("samples"),
            F.coalesce("status", F.lit(0)).cast("long").alias("up"),
            F.col("status").isNull().cast("long").alias("failed"))
        table.write(table.at(batch_id - 1).unionByName(new).groupBy(*COUNT_SCHEMA.names[:3]).agg(
            *[F.sum(name).alias(name) for name in COUNT_SCHEMA.names[3:]]), batch_id)

    run_to_end(status_stream(probes).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return table.latest().withColumn("availability", F.when(F.col("samples") > 0, F.col("up") / F.col("samples")))
