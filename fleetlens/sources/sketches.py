"""Saved daily sketches of the probed interfaces, to count distinct ones over any period.

Distinct counts of days can't be added up, but their sketches can be merged. Each day's
interfaces are folded into a HyperLogLog sketch of at most 16 KB once; later questions
about any range of days read these and no probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.samples import day_of
from fleetlens.session import finished_writes

#: Sketches have 2 to this power registers, which makes a standard error of 0.8 %.
REGISTER_BITS = 14


class InterfaceSketches:
    """Distinct (host, interface) pairs by UTC day, in the shared folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _runs(self) -> list[str]:
        return finished_writes(self.spark, f"{self.path}/run=*")

    def add(self, probes: DataFrame) -> None:
        """Take in more probes, of new days or of known ones.

        Probes that were added before change nothing, so an interrupted run is simply
        done again. Probes without a time are left out.
        """
        pair = F.xxhash64("host", "interface")
        (probes.filter("ts is not null").groupBy(day_of("ts").alias("day"))
         .agg(F.hll_sketch_agg(pair, REGISTER_BITS).alias("sketch"))
         .write.mode("overwrite").parquet(f"{self.path}/run={len(self._runs())}"))

    def days(self) -> DataFrame:
        """``(day, sketch)``: one row per day and run that added probes of it."""
        runs = self._runs()
        schema = "day date, sketch binary"
        return self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)

    def count(self, periods: DataFrame) -> DataFrame:
        """Each distinct ``(first_day, last_day)`` with the estimated number of ``interfaces``.

        Both days belong to the period. It counts 0 without probes, or if it ends before it starts.
        """
        periods = periods.select("first_day", "last_day").distinct()
        within = periods.filter("first_day <= last_day").withColumn(
            "day", F.explode(F.sequence("first_day", "last_day")))
        found = within.join(self.days(), "day").groupBy("first_day", "last_day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("interfaces"))
        return periods.join(found, ["first_day", "last_day"], "left").fillna(0, ["interfaces"])


def trailing_counts(sketches: InterfaceSketches, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with probes, the interfaces probed in the last ``spans`` days, that day included.

    Columns are ``day`` and ``last_<span>_days`` for each span.
    """
    days = sketches.days().select(F.col("day").alias("last_day")).distinct()
    periods = days.withColumn("span", F.explode(F.array(*[F.lit(span) for span in spans]))).withColumn(
        "first_day", F.date_sub("last_day", F.col("span") - 1))
    counts = sketches.count(periods).withColumn("span", F.datediff("last_day", "first_day") + 1)
    return counts.groupBy(F.col("last_day").alias("day")).agg(*[
        F.max(F.when(F.col("span") == span, F.col("interfaces"))).alias(f"last_{span}_days") for span in spans])
