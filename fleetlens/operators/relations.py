"""The relationship graph between processes, groups, hosts and services."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.lists import nested_list, normalize_group_ids, present_items
from fleetlens.operators.components import connected_components
from fleetlens.operators.cut_nodes import cut_nodes
from fleetlens.operators.inventory import _host_addresses, process_group_report
from fleetlens.session import saved

#: Target table of each (source kind, relation) edge type.
EDGE_TARGETS = {
    ("process", "isProcessOf"): "host",
    ("process", "isInstanceOf"): "process_group",
    ("process_group", "runsOn"): "host",
    ("process_group", "hasInstance"): "process",
    ("service", "runsOn"): "process_group",
}


def _edge_rows(df: DataFrame, kind: str, relation: str, items) -> DataFrame:
    return (df.filter(F.col("entityId").isNotNull())
            .select(F.lit(kind).alias("src_kind"), F.col("entityId").alias("src_id"),
                    F.lit(relation).alias("relation"), F.explode(items).alias("dst_id")))


def edge_list(processes: DataFrame, groups: DataFrame, services: DataFrame) -> DataFrame:
    """Every relationship list item as an edge row (repeats kept)."""
    parts = [
        _edge_rows(processes, "process", "isProcessOf",
                   present_items(nested_list("fromRelationships", "isProcessOf"))),
        _edge_rows(processes, "process", "isInstanceOf",
                   present_items(nested_list("fromRelationships", "isInstanceOf"))),
        _edge_rows(groups, "process_group", "runsOn",
                   present_items(nested_list("fromRelationships", "runsOn"))),
        _edge_rows(groups, "process_group", "hasInstance",
                   present_items(nested_list("toRelationships", "isInstanceOf"))),
        _edge_rows(services, "service", "runsOn",
                   normalize_group_ids(nested_list("fromRelationships", "runsOn"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def entity_edges(processes: DataFrame, groups: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct edges with the number of list items giving each."""
    return (edge_list(processes, groups, services)
            .groupBy("src_kind", "src_id", "relation", "dst_id")
            .agg(F.count("*").alias("occurrences")))


def _target_kind() -> F.Column:
    expr = None
    for (kind, relation), target in EDGE_TARGETS.items():
        cond = (F.col("src_kind") == kind) & (F.col("relation") == relation)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return expr


def dangling_references(edges: DataFrame, hosts: DataFrame, processes: DataFrame,
                        groups: DataFrame) -> DataFrame:
    """Edge targets missing from their table, with the number of referrers."""
    known = reduce(DataFrame.unionByName, [
        df.filter(F.col("entityId").isNotNull())
        .select(F.lit(kind).alias("_target"), F.col("entityId").alias("dst_id"))
        for kind, df in (("host", hosts), ("process", processes), ("process_group", groups))
    ]).distinct()
    return (edges.withColumn("_target", _target_kind())
            .join(known, ["_target", "dst_id"], "left_anti")
            .groupBy("src_kind", "relation", "dst_id")
            .agg(F.count_distinct("src_id").alias("referrers")))


def _one_sided(left: DataFrame, right: DataFrame, keys: list[str],
               left_label: str, right_label: str) -> DataFrame:
    a = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    b = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    return (a.join(b, keys, "full_outer")
            .filter(F.col("_l").isNull() | F.col("_r").isNull())
            .select(*keys, F.when(F.col("_r").isNull(), left_label).otherwise(right_label)
                    .alias("side")))


def membership_mismatch(processes: DataFrame, groups: DataFrame) -> DataFrame:
    """Process-group memberships stated only by the process or only by the group."""
    by_process = (processes.filter(F.col("entityId").isNotNull())
                  .select(F.col("entityId").alias("process_id"),
                          F.explode(present_items(nested_list("fromRelationships",
                                                              "isInstanceOf")))
                          .alias("group_id")))
    by_group = (groups.filter(F.col("entityId").isNotNull())
                .select(F.explode(present_items(nested_list("toRelationships", "isInstanceOf")))
                        .alias("process_id"), F.col("entityId").alias("group_id")))
    return _one_sided(by_process, by_group, ["process_id", "group_id"],
                      "process_only", "group_only")


def group_host_mismatch(processes: DataFrame, groups: DataFrame) -> DataFrame:
    """Group hosts listed by the group versus derived from its member processes."""
    listed = (groups.filter(F.col("entityId").isNotNull())
              .select(F.col("entityId").alias("group_id"),
                      F.explode(present_items(nested_list("fromRelationships", "runsOn")))
                      .alias("host_id")))
    derived = (processes
               .select(F.explode(present_items(nested_list("fromRelationships", "isInstanceOf")))
                       .alias("group_id"),
                       present_items(nested_list("fromRelationships", "isProcessOf"))
                       .alias("_hosts"))
               .select("group_id", F.explode("_hosts").alias("host_id")))
    return _one_sided(listed, derived, ["group_id", "host_id"], "listed_only", "derived_only")


def _group_hosts(groups: DataFrame) -> DataFrame:
    """Distinct ``(group_id, host_id)`` pairs from the groups' ``runsOn`` lists."""
    return (groups.filter(F.col("entityId").isNotNull())
            .select(F.col("entityId").alias("group_id"),
                    F.explode(F.filter(nested_list("fromRelationships", "runsOn"),
                                       lambda x: x.isNotNull())).alias("host_id"))
            .distinct())


def _service_groups(services: DataFrame) -> DataFrame:
    """Distinct ``(service_id, group_id)`` pairs, group references normalized."""
    return (services.filter(F.col("entityId").isNotNull())
            .select(F.col("entityId").alias("service_id"),
                    F.explode(normalize_group_ids(nested_list("fromRelationships", "runsOn")))
                    .alias("group_id"))
            # Normalized ids are never null; saying so gives every use of these
            # pairs the same plan (an inner join would add the filter to one
            # copy only), so one shuffle of the services serves them all.
            .filter(F.col("group_id").isNotNull())
            .distinct())


def host_dependents(hosts: DataFrame, processes: DataFrame, groups: DataFrame,
                    services: DataFrame) -> DataFrame:
    """Per host id: dependent processes, groups and services (distinct ids)."""
    host_ids = hosts.select(F.col("entityId").alias("host_id")).distinct()
    proc = (processes.filter(F.col("entityId").isNotNull())
            .select(F.col("entityId").alias("_id"),
                    F.explode(F.filter(nested_list("fromRelationships", "isProcessOf"),
                                       lambda x: x.isNotNull())).alias("host_id"))
            .distinct())
    grp = _group_hosts(groups)
    svc = _service_groups(services).join(grp, "group_id").select("service_id", "host_id").distinct()
    counts = [
        proc.groupBy("host_id").agg(F.count("*").alias("processes")),
        grp.groupBy("host_id").agg(F.count("*").alias("groups")),
        svc.groupBy("host_id").agg(F.count("*").alias("services")),
    ]
    out = reduce(lambda acc, c: acc.join(c, "host_id", "left"), counts, host_ids)
    return out.select("host_id", *[F.coalesce(c, F.lit(0)).alias(c)
                                   for c in ("processes", "groups", "services")])


def service_dependency_depth(hosts: DataFrame, groups: DataFrame,
                             services: DataFrame) -> DataFrame:
    """Per service id: the groups it runs on and the hosts behind them.

    ``groups`` counts the distinct normalized group references of the
    service and ``known_groups`` those present in the group table.
    ``hosts`` counts the distinct host ids that the known groups run on (a
    host shared by two of the service's groups counts once) and
    ``known_hosts`` those present in the host table. Every non-null service id
    gets a row; a service without references has zeros.

    The service-to-host pairs are deduplicated before counting, so a group
    running on many hosts adds one row per host, never one per repeat; the
    joins are equi-joins on ids that adaptive execution may broadcast or split.
    """
    service_ids = (services.filter(F.col("entityId").isNotNull())
                   .select(F.col("entityId").alias("service_id")).distinct())
    svc_groups = _service_groups(services)
    group_ids = (groups.filter(F.col("entityId").isNotNull())
                 .select(F.col("entityId").alias("group_id")).distinct()
                 .withColumn("_known", F.lit(True)))
    group_counts = (svc_groups.join(group_ids, "group_id", "left")
                    .groupBy("service_id")
                    .agg(F.count("*").alias("groups"), F.count("_known").alias("known_groups")))
    host_ids = (hosts.filter(F.col("entityId").isNotNull())
                .select(F.col("entityId").alias("host_id")).distinct()
                .withColumn("_known", F.lit(True)))
    svc_hosts = (svc_groups.join(_group_hosts(groups), "group_id")
                 .select("service_id", "host_id").distinct())
    host_counts = (svc_hosts.join(host_ids, "host_id", "left")
                   .groupBy("service_id")
                   .agg(F.count("*").alias("hosts"), F.count("_known").alias("known_hosts")))
    out = (service_ids.join(group_counts, "service_id", "left")
           .join(host_counts, "service_id", "left"))
    return out.select("service_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                      for c in ("groups", "known_groups", "hosts",
                                                "known_hosts")])


def entity_components(hosts: DataFrame, processes: DataFrame, groups: DataFrame,
                      services: DataFrame) -> DataFrame:
    """Connected components of the undirected relationship graph.

    Every entity and every id that a relationship names is a node; a component
    is labelled with its smallest id.
    """
    edges = edge_list(processes, groups, services)
    listed = reduce(DataFrame.unionByName, [
        df.select(F.col("entityId").alias("src_id"), F.col("entityId").alias("dst_id"))
        for df in (hosts, processes, groups, services)])
    labels = saved(connected_components(edges.select("src_id", "dst_id").unionByName(listed)),
                   "entity-components")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("entity_id"), "component", "size")


def single_points_of_failure(processes: DataFrame, groups: DataFrame, services: DataFrame) -> DataFrame:
    """Entities without which their component of the relationship graph falls apart."""
    return cut_nodes(edge_list(processes, groups, services).select("src_id", "dst_id")).withColumnRenamed("id", "entity_id")


def resolved_process_addresses(processes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each process row with the addresses of every host it lists, in order."""
    items = processes.select(
        "_ord", "entityId",
        F.posexplode_outer(present_items(nested_list("fromRelationships", "isProcessOf")))
        .alias("_pos", "_host"))
    lookup = _host_addresses(hosts)
    matched = items.join(lookup, items["_host"] == lookup["_host_id"], "left")
    return (matched.groupBy("_ord", "entityId")
            .agg(F.count("_host_id").alias("hosts_matched"),
                 F.array_sort(F.collect_list(F.when(
                     F.col("_host_ip") != "", F.struct("_pos", "_host_ord", "_host_ip"))))
                 .alias("_ips"))
            .select("entityId", "_ord", "hosts_matched",
                    F.concat_ws(", ", F.col("_ips").getField("_host_ip")).alias("ipAddress")))


def resolved_service_addresses(services: DataFrame, groups: DataFrame,
                               hosts: DataFrame) -> DataFrame:
    """Each service row with the addresses of every group it runs on, in order."""
    items = services.select(
        "_ord", "entityId",
        F.posexplode_outer(normalize_group_ids(nested_list("fromRelationships", "runsOn")))
        .alias("_pos", "_group"))
    report = process_group_report(groups, hosts).select(
        F.col("entityId").alias("_group_id"), F.col("ipAddress").alias("_group_ip"))
    matched = items.join(report, items["_group"] == report["_group_id"], "left")
    return (matched.groupBy("_ord", "entityId")
            .agg(F.count("_group_id").alias("groups_matched"),
                 F.array_sort(F.collect_list(F.when(
                     F.col("_group_ip") != "", F.struct("_pos", "_group_ip"))))
                 .alias("_ips"))
            .select("entityId", "_ord", "groups_matched",
                    F.concat_ws(", ", F.col("_ips").getField("_group_ip")).alias("ipAddress")))
