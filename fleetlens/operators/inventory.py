"""Inventory reports: hosts, processes, process groups and services.

Each report flattens relationship lists into ``', '``-separated text and, for
processes, groups and services, attaches the IP addresses of the hosts they
run on. The reports keep the quirks that users of the spreadsheets rely on:

* a process matches a host only on its *whole* flattened host-id text, so a
  process listing two hosts gets no address;
* process groups are exploded host by host and merged again per group id,
  keeping list order, repeats and empty slots (``', 10.0.0.1, '``);
* services look up the group report as read back from storage, where empty
  strings have become null.

Ordering columns (``_ord``) only need to sort; any orderable type works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.lists import (
    empty_to_null, join_list, nested_list, normalize_group_ids, split_list,
)

HOST_REPORT_COLUMNS = ["entityId", "displayName", "tags", "ipAddresses", "_ord"]
PROCESS_COLUMNS = ["entityId", "displayName", "softwareTechnologies",
                   "fromRelationships_isProcessOf", "fromRelationships_isInstanceOf",
                   "tags", "_ord"]
PROCESS_REPORT_COLUMNS = PROCESS_COLUMNS[:-1] + ["ipAddress", "_ord"]
GROUP_COLUMNS = ["entityId", "displayName", "softwareTechnologies",
                 "fromRelationships_runsOn", "toRelationships_isInstanceOf", "tags", "_ord"]
GROUP_REPORT_COLUMNS = GROUP_COLUMNS[:-1] + ["ipAddress", "_ord"]
SERVICE_COLUMNS = ["entityId", "displayName", "softwareTechnologies", "webApplicationId",
                   "webServerName", "fromRelationships_runsOn", "tags", "_ord"]
SERVICE_REPORT_COLUMNS = SERVICE_COLUMNS[:-1] + [
    "toRelationships_isInstanceOf", "ipAddress", "_ord"]


def host_report(hosts: DataFrame) -> DataFrame:
    """One row per host row: id, name, tags text and joined addresses."""
    return hosts.select("entityId", "displayName", "tags",
                        join_list("ipAddresses").alias("ipAddresses"), "_ord")


def flatten_processes(processes: DataFrame) -> DataFrame:
    """One row per process row with its host and group id lists as text."""
    return processes.select(
        "entityId", "displayName", "softwareTechnologies",
        join_list(nested_list("fromRelationships", "isProcessOf"))
        .alias("fromRelationships_isProcessOf"),
        join_list(nested_list("fromRelationships", "isInstanceOf"))
        .alias("fromRelationships_isInstanceOf"),
        "tags", "_ord")


def flatten_process_groups(groups: DataFrame) -> DataFrame:
    """One row per group row with its host and member lists as text."""
    return groups.select(
        "entityId", "displayName", "softwareTechnologies",
        join_list(nested_list("fromRelationships", "runsOn")).alias("fromRelationships_runsOn"),
        join_list(nested_list("toRelationships", "isInstanceOf"))
        .alias("toRelationships_isInstanceOf"),
        "tags", "_ord")


def flatten_services(services: DataFrame) -> DataFrame:
    """One row per service row with normalized group references as text."""
    return services.select(
        "entityId", "displayName", "softwareTechnologies", "webApplicationId", "webServerName",
        join_list(normalize_group_ids(nested_list("fromRelationships", "runsOn")))
        .alias("fromRelationships_runsOn"),
        "tags", "_ord")


def _host_addresses(hosts: DataFrame) -> DataFrame:
    """Lookup of host id to address text, with the host row's position."""
    return host_report(hosts).select(
        F.col("entityId").alias("_host_id"), F.col("ipAddresses").alias("_host_ip"),
        F.col("_ord").alias("_host_ord"))


def process_report(processes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each process with the addresses of the host its flattened id names.

    A host id held by two host rows gives two rows; an unmatched process
    (unknown host, no host, or two hosts) keeps one row with ``''``.
    """
    flat = flatten_processes(processes)
    lookup = _host_addresses(hosts).drop("_host_ord")
    joined = flat.join(lookup, flat["fromRelationships_isProcessOf"] == lookup["_host_id"], "left")
    return joined.select(*PROCESS_COLUMNS[:-1],
                         F.coalesce("_host_ip", F.lit("")).alias("ipAddress"), "_ord")


def explode_group_hosts(groups: DataFrame) -> DataFrame:
    """One row per host slot of each group with an id.

    The slot list is the flattened ``runsOn`` text split again at ``', '``,
    so a group without hosts keeps one empty slot.
    """
    return (groups.filter(F.col("entityId").isNotNull())
            .select("entityId", "_ord",
                    F.posexplode(split_list(join_list(nested_list("fromRelationships", "runsOn"))))
                    .alias("pos", "host_id")))


def _slot_entries(groups: DataFrame, hosts: DataFrame) -> DataFrame:
    """Slots joined to every host row with that exact id (left join)."""
    slots = explode_group_hosts(groups)
    lookup = _host_addresses(hosts)
    return (slots.join(lookup, slots["host_id"] == lookup["_host_id"], "left")
            .withColumn("ipAddress", F.coalesce("_host_ip", F.lit("")))
            .drop("_host_id", "_host_ip"))


def group_host_join(groups: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each group-to-host slot with its host's addresses; unmatched slots stay."""
    return _slot_entries(groups, hosts).select("entityId", "_ord", "pos", "host_id", "ipAddress")


def _first_non_null(column: str) -> F.Column:
    """The column's first non-null value in ``_ord`` order within a group."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("_ord")))


def process_group_report(groups: DataFrame, hosts: DataFrame) -> DataFrame:
    """One row per group id, rows sharing an id merged in input order.

    Host slots and addresses of all rows are joined in the order (group row,
    slot, host row); name, technologies and tags take the first non-null
    value; the member list is the first row's.
    """
    entries = (_slot_entries(groups, hosts)
               .groupBy("entityId")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "_ord", "pos", "_host_ord", "host_id", "ipAddress"))).alias("_e")))
    entries = entries.select(
        "entityId",
        F.concat_ws(", ", F.col("_e").getField("host_id")).alias("fromRelationships_runsOn"),
        F.concat_ws(", ", F.col("_e").getField("ipAddress")).alias("ipAddress"))
    attributes = (groups.filter(F.col("entityId").isNotNull())
                  .groupBy("entityId")
                  .agg(_first_non_null("displayName").alias("displayName"),
                       _first_non_null("softwareTechnologies").alias("softwareTechnologies"),
                       F.min_by(join_list(nested_list("toRelationships", "isInstanceOf")),
                                F.col("_ord")).alias("toRelationships_isInstanceOf"),
                       _first_non_null("tags").alias("tags"),
                       F.min("_ord").alias("_ord")))
    return attributes.join(entries, "entityId").select(*GROUP_REPORT_COLUMNS)


def report_readback(report: DataFrame) -> DataFrame:
    """A saved report as it reads back from a spreadsheet: ``''`` becomes null."""
    return report.select(*[
        empty_to_null(F.col(f"`{f.name}`")).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f"`{f.name}`") for f in report.schema.fields])


def service_report(services: DataFrame, group_lookup: DataFrame) -> DataFrame:
    """Each service with the members and addresses of the group it names.

    ``group_lookup`` is the process-group report as read back from storage
    (see :func:`report_readback`). A service matches only when its whole
    normalized reference text equals a group id, so a service on two groups
    gets no address.
    """
    flat = flatten_services(services)
    lookup = group_lookup.select(
        F.col("entityId").alias("_group_id"),
        F.col("toRelationships_isInstanceOf").alias("_members"),
        F.col("ipAddress").alias("_group_ip"))
    joined = flat.join(lookup, flat["fromRelationships_runsOn"] == lookup["_group_id"], "left")
    return joined.select(
        *SERVICE_COLUMNS[:-1],
        empty_to_null("_members").alias("toRelationships_isInstanceOf"),
        F.coalesce("_group_ip", F.lit("")).alias("ipAddress"), "_ord")
