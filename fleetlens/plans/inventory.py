"""Inventory report jobs over a folder of entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import inventory as inv
from fleetlens.session import new_work_dir
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.tables import Tables


def host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.host_report(Tables(spark, tables_dir).hosts)


def flatten_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.flatten_processes(Tables(spark, tables_dir).processes)


def flatten_process_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.flatten_process_groups(Tables(spark, tables_dir).process_groups)


def flatten_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.flatten_services(Tables(spark, tables_dir).services)


def process_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inv.process_report(t.processes, t.hosts)


def explode_group_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.explode_group_hosts(Tables(spark, tables_dir).process_groups)


def group_host_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inv.group_host_join(t.process_groups, t.hosts)


def process_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inv.process_group_report(t.process_groups, t.hosts)


def report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the group report, then load it back as the service lookup."""
    t = Tables(spark, tables_dir)
    path = new_work_dir(spark, "group-report")
    write_report(inv.process_group_report(t.process_groups, t.hosts), path)
    return read_report(spark, path)


def service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service report via the group report saved and read back from storage."""
    return inv.service_report(Tables(spark, tables_dir).services,
                              report_readback(spark, tables_dir))
