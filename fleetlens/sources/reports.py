"""Saving reports and loading them back.

Reports are written whole, replacing earlier output at the same path, as
Parquet or, for spreadsheet users, as CSV that keeps ``''``, null and edge
spaces apart. Reading a report back turns ``''`` into null, which is what a
spreadsheet round trip does and what the service report's lookup expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.inventory import report_readback

#: CSV options that keep empty strings, nulls and leading/trailing spaces apart.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Read options for CSV written with :data:`CSV_OPTIONS`: a quoted ``""`` is
#: an empty string and an empty unquoted field is null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\\N"}


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``report`` to ``path``, replacing what is there."""
    writer = report.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_report(spark: SparkSession, path: str, fmt: str = "parquet",
                schema=None) -> DataFrame:
    """Load a saved report with ``''`` read back as null."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return report_readback(df)
