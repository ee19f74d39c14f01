"""Inventory analysis jobs: graph checks, catalogs and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import catalog as cat
from fleetlens.operators import relations as rel
from fleetlens.session import new_work_dir
from fleetlens.sources import responses as rsp
from fleetlens.sources.tables import Tables


def _four(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.hosts, t.processes, t.process_groups, t.services


def entity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p, g, s = _four(spark, tables_dir)
    return rel.entity_edges(p, g, s)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    h, p, g, s = _four(spark, tables_dir)
    return rel.dangling_references(rel.entity_edges(p, g, s), h, p, g)


def membership_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p, g, _ = _four(spark, tables_dir)
    return rel.membership_mismatch(p, g)


def group_host_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p, g, _ = _four(spark, tables_dir)
    return rel.group_host_mismatch(p, g)


def host_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.host_dependents(*_four(spark, tables_dir))


def service_dependency_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    h, _, g, s = _four(spark, tables_dir)
    return rel.service_dependency_depth(h, g, s)


def entity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.entity_components(*_four(spark, tables_dir))


def single_points_of_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose loss would cut others off."""
    _, p, g, s = _four(spark, tables_dir)
    return rel.single_points_of_failure(p, g, s)


def resolved_process_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    h, p, _, _ = _four(spark, tables_dir)
    return rel.resolved_process_addresses(p, h)


def resolved_service_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    h, _, g, s = _four(spark, tables_dir)
    return rel.resolved_service_addresses(s, g, h)


def tag_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.tag_inventory(*_four(spark, tables_dir))


def tag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.tag_value_counts(cat.tag_inventory(*_four(spark, tables_dir)))


def technology_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p, g, s = _four(spark, tables_dir)
    return cat.technology_inventory(p, g, s)


def technology_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.technology_version_drift(Tables(spark, tables_dir).processes)


def address_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.address_inventory(Tables(spark, tables_dir).hosts)


def shared_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.shared_addresses(Tables(spark, tables_dir).hosts)


def duplicate_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_entities(*_four(spark, tables_dir))


def inventory_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.inventory_quality_summary(*_four(spark, tables_dir))


def entity_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the four tables, one batch per table, into a saved keyed state.

    Each merged version is written below the checkpoint folder and read back,
    so the state is a stored table and every merge starts from short lineage.
    """
    work = new_work_dir(spark, "entity-state")
    state = cat.empty_entity_state(spark)
    batches = cat.entities(*_four(spark, tables_dir), "entityId", "displayName", "_ord")
    for n, kind in enumerate(cat.KINDS):
        batch = batches.filter(batches["kind"] == kind)
        cat.merge_entity_state(state, batch).write.parquet(f"{work}/v{n}")
        state = spark.read.parquet(f"{work}/v{n}")
    return state.select(*cat.STATE_COLUMNS)


def response_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.response_gate(Tables(spark, tables_dir).responses)


def entity_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.entity_json_scan(Tables(spark, tables_dir).responses)


def host_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host address changes between successive saved responses of the host pages."""
    hosts = rsp.entity_collections(rsp.label_responses(Tables(spark, tables_dir).responses))["hosts"]
    return cat.host_address_changes(hosts)


def response_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.response_kind_summary(Tables(spark, tables_dir).responses)


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.refetch_queue(Tables(spark, tables_dir).responses)


def response_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that the API responses hold, whether or not the tables have them."""
    return rsp.response_fields(Tables(spark, tables_dir).responses)
