"""Inventory catalog: tags, technologies, addresses, duplicates and quality.

These read the four entity tables together, labelled by ``kind``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.jsontext import array_elements, object_fields, string_field
from fleetlens.functions.network import address_family

KINDS = ("host", "process", "process_group", "service")


def entities(hosts: DataFrame, processes: DataFrame, groups: DataFrame,
             services: DataFrame, *columns: str) -> DataFrame:
    """The four tables stacked with a ``kind`` column and the given columns."""
    tables = {"host": hosts, "process": processes, "process_group": groups, "service": services}
    parts = [df.select(F.lit(kind).alias("kind"), *columns) for kind, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def json_objects(df: DataFrame, column: str, ddl: str) -> DataFrame:
    """One row per object element of a JSON-array text column.

    Adds ``pos`` (the element's position counting every element) and ``_obj``
    (the element parsed with ``ddl``). Null text, ``[]`` and text that is not
    a JSON array give no rows; non-object elements are skipped.
    """
    exploded = df.select("*", F.posexplode(array_elements(column)).alias("pos", "_el"))
    return (exploded.withColumn("_obj", object_fields("_el", ddl))
            .filter(F.col("_obj").isNotNull()).drop("_el"))


def tag_inventory(hosts, processes, groups, services) -> DataFrame:
    """One row per tag object of every entity: context, key and value."""
    stacked = entities(hosts, processes, groups, services, "entityId", "_ord", "tags")
    tags = json_objects(stacked, "tags", "context variant, key variant, value variant")
    return tags.select("kind", "entityId", "_ord", "pos",
                       string_field(F.col("_obj.context")).alias("context"),
                       string_field(F.col("_obj.key")).alias("tag_key"),
                       string_field(F.col("_obj.value")).alias("tag_value"))


def tag_value_counts(tag_rows: DataFrame) -> DataFrame:
    """Entities and rows per (kind, tag key, tag value)."""
    return tag_rows.groupBy("kind", "tag_key", "tag_value").agg(
        F.count_distinct("entityId").alias("entities"), F.count("*").alias("rows"))


def technology_inventory(processes, groups, services) -> DataFrame:
    """Entities and elements per (kind, technology type, edition, version)."""
    parts = [df.select(F.lit(kind).alias("kind"), "entityId", "softwareTechnologies")
             for kind, df in (("process", processes), ("process_group", groups),
                              ("service", services))]
    stacked = reduce(DataFrame.unionByName, parts)
    tech = json_objects(stacked, "softwareTechnologies",
                        "type variant, edition variant, version variant")
    return (tech.select("kind", "entityId", string_field(F.col("_obj.type")).alias("type"),
                        string_field(F.col("_obj.edition")).alias("edition"),
                        string_field(F.col("_obj.version")).alias("version"))
            .groupBy("kind", "type", "edition", "version")
            .agg(F.count_distinct("entityId").alias("entities"),
                 F.count("*").alias("elements")))


def technology_version_drift(processes: DataFrame) -> DataFrame:
    """Processes per version, where those of one group run several versions of a technology."""
    groups = F.explode(F.array_distinct("fromRelationships.isInstanceOf")).alias("group_id")
    tech = json_objects(processes.select("entityId", "softwareTechnologies", groups)
                        .filter(F.col("group_id") != ""), "softwareTechnologies", "type variant, version variant")
    per_version = (tech.select("entityId", "group_id", string_field(F.col("_obj.type")).alias("type"),
                               string_field(F.col("_obj.version")).alias("version"))
                   .dropna(subset=["type", "version"]).groupBy("group_id", "type", "version")
                   .agg(F.count_distinct("entityId").alias("processes")))
    versions = F.count("*").over(Window.partitionBy("group_id", "type"))
    return per_version.withColumn("_versions", versions).filter("_versions > 1").drop("_versions")


def address_inventory(hosts: DataFrame) -> DataFrame:
    """One row per non-null host address with its list position and family."""
    return (hosts.select("entityId", "_ord", F.posexplode("ipAddresses").alias("pos", "address"))
            .filter(F.col("address").isNotNull())
            .withColumn("family", address_family("address")))


def host_address_changes(host_objects: DataFrame) -> DataFrame:
    """Address changes of each host between successive saved responses.

    ``host_objects`` are host rows parsed from responses, with ``_ord`` the
    struct ``(fetched_at, response_id, pos)``. A host's address set in one
    response is the union of its rows there (null items dropped, a missing
    list read as no addresses). Each response is compared with the previous
    response, in ``(fetched_at, response_id)`` order, that holds the same host
    id; a row is returned where the sets differ, with the addresses added and
    removed (sorted).

    Rows are hash-partitioned by host id once; the union and the window both
    run on that partitioning, so each task sorts only its own hosts' snapshots.
    """
    addresses = F.filter(F.coalesce(F.col("ipAddresses"), F.array().cast("array<string>")),
                         lambda x: x.isNotNull())
    snapshots = (host_objects.filter(F.col("entityId").isNotNull())
                 .select(F.col("entityId").alias("host_id"),
                         F.col("_ord.fetched_at").alias("fetched_at"),
                         F.col("_ord.response_id").alias("response_id"),
                         addresses.alias("_a"))
                 # One shuffle by host id serves both the union and the window.
                 .repartition("host_id")
                 .groupBy("host_id", "fetched_at", "response_id")
                 .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_a"))))
                      .alias("addresses")))
    order = Window.partitionBy("host_id").orderBy("fetched_at", "response_id")
    prev = F.struct("fetched_at", "response_id", "addresses")
    paired = snapshots.withColumn("_prev", F.lag(prev).over(order))
    changed = paired.filter(F.col("_prev").isNotNull()
                            & (F.col("_prev.addresses") != F.col("addresses")))
    return changed.select(
        "host_id",
        F.col("_prev.fetched_at").alias("previous_fetched_at"),
        F.col("_prev.response_id").alias("previous_response_id"),
        "fetched_at", "response_id",
        F.array_sort(F.array_except("addresses", "_prev.addresses")).alias("added"),
        F.array_sort(F.array_except("_prev.addresses", "addresses")).alias("removed"))


def shared_addresses(hosts: DataFrame) -> DataFrame:
    """Addresses claimed by two or more distinct host ids."""
    pairs = (hosts.select("entityId", F.explode("ipAddresses").alias("address"))
             .filter(F.col("address").isNotNull() & (F.col("address") != ""))
             .distinct())
    return (pairs.groupBy("address")
            .agg(F.count("*").alias("hosts"),
                 F.array_join(F.array_sort(F.collect_list("entityId")), ", ").alias("host_ids"))
            .filter(F.col("hosts") >= 2))


def duplicate_entities(hosts, processes, groups, services) -> DataFrame:
    """Ids held by two or more rows of one table, with name variety and ord range."""
    stacked = entities(hosts, processes, groups, services, "entityId", "displayName", "_ord")
    return (stacked.filter(F.col("entityId").isNotNull())
            .groupBy("kind", "entityId")
            .agg(F.count("*").alias("rows"), F.count_distinct("displayName").alias("names"),
                 F.min("_ord").alias("first_ord"), F.max("_ord").alias("last_ord"))
            .filter(F.col("rows") >= 2))


def inventory_quality_summary(hosts, processes, groups, services) -> DataFrame:
    """Per kind: rows, null ids, distinct and repeated ids, rows without main list."""
    tables = {"host": hosts.select("entityId", F.col("ipAddresses").alias("_main")),
              "process": processes.select("entityId",
                                          F.col("fromRelationships.isProcessOf").alias("_main")),
              "process_group": groups.select("entityId",
                                             F.col("fromRelationships.runsOn").alias("_main")),
              "service": services.select("entityId",
                                         F.col("fromRelationships.runsOn").alias("_main"))}
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(kind).alias("kind"), "entityId",
                  F.coalesce(F.size("_main") <= 0, F.lit(True)).alias("_missing"))
        for kind, df in tables.items()])
    per_id = (stacked.groupBy("kind", "entityId")
              .agg(F.count("*").alias("_rows"), F.count_if("_missing").alias("_missing")))
    return (per_id.groupBy("kind")
            .agg(F.sum("_rows").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("entityId").isNull(), F.col("_rows"))),
                            F.lit(0)).alias("null_ids"),
                 F.count("entityId").alias("distinct_ids"),
                 F.count_if(F.col("entityId").isNotNull() & (F.col("_rows") >= 2))
                 .alias("repeated_ids"),
                 F.sum("_missing").alias("missing_links"))
            .select("kind", F.col("rows").cast("bigint"), F.col("null_ids").cast("bigint"),
                    "distinct_ids", "repeated_ids", F.col("missing_links").cast("bigint")))


STATE_COLUMNS = ["kind", "entityId", "displayName", "_ord", "versions"]


def empty_entity_state(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "kind string, entityId string, displayName string, _ord bigint, versions bigint")


def merge_entity_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of ``(kind, entityId, displayName, _ord)`` rows into ``state``.

    Batches arrive in ``_ord`` order, so a row whose ``_ord`` is not beyond
    the key's current ``_ord`` has already been applied and is skipped; this
    makes merging a batch twice a no-op. Matched keys take the displayName
    and ``_ord`` of their newest row and add their new row count to
    ``versions``; new keys are inserted.
    """
    rows = batch.filter(F.col("entityId").isNotNull()).select(
        "kind", "entityId", "displayName", "_ord").distinct()
    known = state.select("kind", "entityId", F.col("_ord").alias("_seen"))
    fresh = (rows.join(known, ["kind", "entityId"], "left")
             .filter(F.col("_seen").isNull() | (F.col("_ord") > F.col("_seen")))
             .groupBy("kind", "entityId")
             .agg(F.max_by("displayName", "_ord").alias("_name"), F.max("_ord").alias("_new_ord"),
                  F.count("*").alias("_added")))
    merged = state.join(fresh, ["kind", "entityId"], "full_outer")
    return merged.select(
        "kind", "entityId",
        F.when(F.col("_new_ord").isNotNull(), F.col("_name")).otherwise(F.col("displayName"))
        .alias("displayName"),
        F.coalesce("_new_ord", "_ord").alias("_ord"),
        (F.coalesce("versions", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("versions"))
