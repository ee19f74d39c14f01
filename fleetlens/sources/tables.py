"""Read the input tables of one inventory / probe snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
