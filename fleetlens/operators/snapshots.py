"""Entities of successive API answers compared field by field.

Fields compare as JSON values: spacing and key order don't matter, the order of lists
does, and a missing field equals null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.jsontext import json_value, object_fields, string_field
from fleetlens.functions.lists import nested_list, normalize_group_ids, present_items

#: Fields that make an entity another one when they differ, in the order in which they are named.
FIELDS = ("displayName", "softwareTechnologies", "webApplicationId", "webServerName", "fromRelationships",
          "toRelationships", "tags", "ipAddresses")

VERSION_COLUMNS = ("kind", "entityId", "valid_from", "last_seen", "valid_to", "changed", "element")


def entity_id(element: Column | str) -> Column:
    """The ``entityId`` of an element as JSON text, if it is a string."""
    return string_field(object_fields(element, "entityId variant").getField("entityId"))


def field_values(element: Column | str) -> Column:
    """The fields that are compared, as text that is equal for equal values."""
    parsed = object_fields(element, ", ".join(f"{name} variant" for name in FIELDS))
    return F.struct(*(json_value(parsed.getField(name)).alias(name) for name in FIELDS))


def differing_fields(one: Column, other: Column) -> Column:
    """Names of the fields that differ between two :func:`field_values`, ``''`` if none do."""
    return F.array_join(F.array(*(F.when(~one.getField(name).eqNullSafe(other.getField(name)), name) for name in FIELDS)), ", ")


def latest_entities(pages: DataFrame) -> DataFrame:
    """``(kind, entityId, before, after, _ord)``: each entity's last element on either side.

    ``pages`` has a ``url``, its ``kind`` and the elements that it held ``before`` and
    ``after``. The last element is the one with the greatest url, then position.
    """
    rows = reduce(DataFrame.unionByName, [
        pages.select("kind", "url", F.lit(side).alias("side"), F.posexplode(side).alias("pos", "element"))
        for side in ("before", "after")]).withColumn("entityId", entity_id("element")).filter("entityId is not null")
    place = F.struct("url", "pos")
    return rows.groupBy("kind", "entityId").agg(
        *(F.max_by("element", F.when(F.col("side") == side, place)).alias(side) for side in ("before", "after")),
        F.max(F.when(F.col("side") == "after", place)).alias("_ord"))


def entity_changes(entities: DataFrame) -> DataFrame:
    """``(kind, entityId, change, fields)`` for the :func:`latest_entities` that differ."""
    one_side = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
    fields = F.when(one_side.isNull(), differing_fields(field_values("before"), field_values("after")))
    # Equal text needs no parsing, and most entities stay as they are.
    return (entities.filter(~F.col("before").eqNullSafe(F.col("after")))
            .select("kind", "entityId", F.coalesce(one_side, F.lit("changed")).alias("change"), fields.alias("fields"))
            .filter("fields is null or fields <> ''"))


def observations(elements: DataFrame) -> DataFrame:
    """``(kind, entityId, fetched_at, element)``: one element per entity and fetch time.

    ``elements`` has ``kind``, ``fetched_at``, ``response_id``, ``pos`` and ``element``; of
    several at one time the last by response, then position, counts.
    """
    return (elements.withColumn("entityId", entity_id("element")).filter("entityId is not null")
            .groupBy("kind", "entityId", "fetched_at").agg(F.max_by("element", F.struct("response_id", "pos")).alias("element")))


def extend_versions(current: DataFrame, new: DataFrame) -> DataFrame:
    """All versions from the ``current`` ones on, given later :func:`observations`.

    A version is a row of ``kind, entityId, valid_from, last_seen, valid_to, changed,
    element``; ``current`` has each entity's latest, whose ``valid_to`` is null.
    """
    seen = current.select("kind", "entityId", F.col("valid_from").alias("at"), "last_seen", "changed", "element",
                          F.lit(True).alias("known"))
    rows = seen.unionByName(new.select("kind", "entityId", F.col("fetched_at").alias("at"), F.col("fetched_at").alias("last_seen"),
                                       F.lit(None).cast("string").alias("changed"), "element", F.lit(False).alias("known")))
    entity = Window.partitionBy("kind", "entityId")
    in_time = entity.orderBy("at")
    compared = rows.withColumn("values", field_values("element")).withColumn("before", F.lag("values").over(in_time)).withColumn(
        "changed", F.when(F.col("known"), F.col("changed")).when(
            F.col("before").isNotNull(), differing_fields(F.col("before"), F.col("values"))))
    starts = F.col("before").isNull() | (F.col("changed") != "")
    versions = compared.withColumn("version", F.sum(starts.cast("int")).over(in_time)).groupBy("kind", "entityId", "version").agg(
        F.min("at").alias("valid_from"), F.max("last_seen").alias("last_seen"),
        F.min_by("changed", "at").alias("changed"), F.min_by("element", "at").alias("element"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(entity.orderBy("version"))).select(*VERSION_COLUMNS)


def entity_addresses(collections: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(kind, entityId, address)`` of processes, process groups and services through their hosts."""
    def references(table: str, items: Column, name: str) -> DataFrame:
        return collections[table].select("entityId", F.explode(items).alias(name)).distinct()

    addresses = collections["hosts"].select(
        F.col("entityId").alias("host"), F.explode(present_items("ipAddresses")).alias("address")).distinct()
    hosts = {"processes": references("processes", present_items(nested_list("fromRelationships", "isProcessOf")), "host"),
             "process-groups": references("process_groups", present_items(nested_list("fromRelationships", "runsOn")), "host")}
    found = {kind: table.join(addresses, "host").select("entityId", "address").distinct() for kind, table in hosts.items()}
    of_groups = found["process-groups"].withColumnRenamed("entityId", "group")
    services = references("services", normalize_group_ids(nested_list("fromRelationships", "runsOn")), "group")
    found["services"] = services.join(of_groups, "group").select("entityId", "address").distinct()
    return reduce(DataFrame.unionByName, [table.select(F.lit(kind).alias("kind"), "entityId", "address")
                                          for kind, table in found.items()])


def address_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(kind, entityId, address, change)`` for the :func:`entity_addresses` that only one side has."""
    sides = before.withColumn("change", F.lit("removed")).unionByName(after.withColumn("change", F.lit("added")))
    return sides.groupBy("kind", "entityId", "address").agg(F.count("*").alias("sides"), F.min("change").alias("change")).filter(
        "sides = 1").drop("sides")
