"""Saved versions of inventory entities, extended with each fetch.

Every run of :meth:`InventoryHistory.add` writes two folders: the versions that ended, which
never change again, and the current ones. Only the current ones are read to add more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.jsontext import object_fields, string_field
from fleetlens.operators import snapshots as snap
from fleetlens.session import finished_writes
from fleetlens.sources.responses import label_responses

_SCHEMA = ("kind string, entityId string, valid_from timestamp, last_seen timestamp, valid_to timestamp, "
           "changed string, element string")


class InventoryHistory:
    """What each entity looked like at any time, in the shared folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, kind: str, runs: list[int]) -> DataFrame:
        empty = self.spark.createDataFrame([], _SCHEMA)
        folders = [f"{self.path}/run={run}/{kind}" for run in runs]
        return self.spark.read.schema(_SCHEMA).parquet(*folders) if folders else empty

    def _runs(self) -> int:
        """How many runs were completed; their current versions are written last."""
        return len(finished_writes(self.spark, f"{self.path}/run=*/current"))

    def add(self, responses: DataFrame) -> None:
        """Take in the usable responses fetched after all that were added before.

        The others are left out, so that adding a response twice changes nothing;
        responses of one instant have to be added together. An interrupted run is
        done again from the start.
        """
        run = self._runs()
        current = self._read("current", [run - 1] if run else [])
        newest = current.agg(F.max("last_seen")).first()[0]
        if newest is not None:
            responses = responses.filter(F.col("fetched_at") > F.lit(newest))
        elements = label_responses(responses).filter("outcome = 'ok'").select(
            "kind", "fetched_at", "response_id", F.posexplode("_elements").alias("pos", "element"))
        new = f"{self.path}/run={run}"
        snap.extend_versions(current, snap.observations(elements)).write.mode("overwrite").parquet(f"{new}/all")
        versions = self.spark.read.schema(_SCHEMA).parquet(f"{new}/all")
        versions.filter("valid_to is not null").write.mode("overwrite").parquet(f"{new}/ended")
        versions.filter("valid_to is null").write.mode("overwrite").parquet(f"{new}/current")

    def versions(self) -> DataFrame:
        """All versions with the whole ``element``, its ``displayName`` and the fields ``changed``."""
        runs = self._runs()
        found = self._read("ended", list(range(runs))).unionByName(self._read("current", [runs - 1] if runs else []))
        return found.withColumn("displayName", string_field(object_fields("element", "displayName variant").getField("displayName")))
