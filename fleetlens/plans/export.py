"""Whole inventory export jobs: four reports written, stacked result returned.

The reports keep the spreadsheet column names (with their dots) and order.
All four are complete before any earlier output is replaced. The group report
is written first and read back for the service lookup, with ``''`` read as
null, exactly as the service report expects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import inventory as inv
from fleetlens.session import new_work_dir, saved
from fleetlens.sources import responses as rsp
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.tables import Tables

#: Report column names as the spreadsheets have them, per report, in order.
REPORT_COLUMNS = {
    "hosts": [("entityId", "entityId"), ("displayName", "displayName"), ("tags", "tags"),
              ("ipAddresses", "ipAddresses")],
    "processes": [("entityId", "entityId"), ("displayName", "displayName"),
                  ("softwareTechnologies", "softwareTechnologies"),
                  ("fromRelationships_isProcessOf", "fromRelationships.isProcessOf"),
                  ("fromRelationships_isInstanceOf", "fromRelationships.isInstanceOf"),
                  ("tags", "tags"), ("ipAddress", "ipAddress")],
    "process_groups": [("entityId", "entityId"), ("displayName", "displayName"),
                       ("softwareTechnologies", "softwareTechnologies"),
                       ("fromRelationships_runsOn", "fromRelationships.runsOn"),
                       ("toRelationships_isInstanceOf", "toRelationships.isInstanceOf"),
                       ("tags", "tags"), ("ipAddress", "ipAddress")],
    "services": [("entityId", "entityId"), ("displayName", "displayName"),
                 ("softwareTechnologies", "softwareTechnologies"),
                 ("webApplicationId", "webApplicationId"), ("webServerName", "webServerName"),
                 ("fromRelationships_runsOn", "fromRelationships_runsOn"), ("tags", "tags"),
                 ("toRelationships_isInstanceOf", "toRelationships.isInstanceOf"),
                 ("ipAddress", "ipAddress")],
}

#: Column of each report that becomes ``relation`` and ``address`` when stacked.
STACK_COLUMNS = {
    "hosts": (None, "ipAddresses"),
    "processes": ("fromRelationships.isProcessOf", "ipAddress"),
    "process_groups": ("fromRelationships.runsOn", "ipAddress"),
    "services": ("fromRelationships_runsOn", "ipAddress"),
}


def _as_sheet(report: DataFrame, kind: str) -> DataFrame:
    """Report rows in input order with the spreadsheet column names."""
    return report.orderBy("_ord").select(
        *[F.col(src).alias(dst) for src, dst in REPORT_COLUMNS[kind]])


def _from_sheet(sheet: DataFrame, kind: str) -> DataFrame:
    return sheet.select(*[F.col(f"`{dst}`").alias(src) for src, dst in REPORT_COLUMNS[kind]])


def stacked(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four written reports as one table of kind, id, name, relation, address."""
    parts = []
    for kind, (relation, address) in STACK_COLUMNS.items():
        sheet = spark.read.parquet(f"{out_dir}/{kind}")
        parts.append(sheet.select(
            F.lit(kind).alias("kind"), "entityId", "displayName",
            (F.col(f"`{relation}`") if relation else F.lit(None).cast("string")).alias("relation"),
            F.col(f"`{address}`").alias("address")))
    return reduce(DataFrame.unionByName, parts)


def export_reports(hosts: DataFrame, processes: DataFrame, groups: DataFrame,
                   services: DataFrame, out_dir: str, csv: bool = False) -> DataFrame:
    """Build the four reports, write them below ``out_dir`` and return them stacked.

    They are built in a new work folder first; ``out_dir`` is written only when all
    of them are complete, so an input that cannot be read leaves it as it was.
    """
    spark = hosts.sparkSession
    built = new_work_dir(spark, "reports")
    write_report(_as_sheet(inv.process_group_report(groups, hosts), "process_groups"), f"{built}/process_groups")
    lookup = _from_sheet(read_report(spark, f"{built}/process_groups"), "process_groups")
    for kind, report in (("hosts", inv.host_report(hosts)), ("processes", inv.process_report(processes, hosts)),
                         ("services", inv.service_report(services, lookup))):
        write_report(_as_sheet(report, kind), f"{built}/{kind}")
    for kind in REPORT_COLUMNS:
        report = spark.read.parquet(f"{built}/{kind}")
        write_report(report, f"{out_dir}/{kind}")
        if csv:
            write_report(report, f"{out_dir}/csv/{kind}", "csv")
    return stacked(spark, out_dir)


def inventory_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four reports from the entity tables of ``tables_dir``."""
    t = Tables(spark, tables_dir)
    inputs = (t.hosts, t.processes, t.process_groups, t.services)
    return export_reports(*inputs, out_dir=new_work_dir(spark, "inventory-export"))


class UnusableResponses(RuntimeError):
    """Some entity kind has no response that could be used."""


def export_from_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Check, quarantine and parse raw responses, then export the reports.

    Fails before writing anything when a kind has no ``ok`` or ``empty``
    response. Unusable responses are written to ``<out_dir>/quarantine``
    with their label and url.
    """
    labelled = saved(rsp.label_responses(responses), "labelled-responses")
    usable = {r["kind"] for r in labelled.filter(F.col("outcome").isin(*rsp.USABLE))
              .select("kind").distinct().collect()}
    missing = sorted(set(rsp.KIND_TABLES) - usable)
    if missing:
        raise UnusableResponses(f"no usable response for: {', '.join(missing)}")
    collections = rsp.entity_collections(labelled)
    (labelled.filter(F.col("outcome").isin(*rsp.FAILED))
     .select("response_id", "kind", "url", "status", "fetched_at", "outcome")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return export_reports(collections["hosts"], collections["processes"],
                          collections["process_groups"], collections["services"],
                          out_dir=out_dir)


def inventory_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four reports from the raw API responses of ``tables_dir``."""
    return export_from_responses(Tables(spark, tables_dir).responses,
                                 new_work_dir(spark, "inventory-from-responses"))
