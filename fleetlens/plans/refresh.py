"""Jobs that fetch the listed endpoints anew and compare with what was saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import snapshots as snap
from fleetlens.plans.export import export_reports
from fleetlens.session import new_work_dir, saved
from fleetlens.sources import responses as rsp
from fleetlens.sources.history import InventoryHistory
from fleetlens.sources.replay import store_answers
from fleetlens.sources.tables import Tables


def _stored(spark: SparkSession, tables_dir: str) -> rsp.Fetcher:
    """The answers that the folder's tables hold, in place of the API."""
    return store_answers(Tables(spark, tables_dir).endpoint_files, new_work_dir(spark, "stored-answers"))


def rest_source_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw answer of every listed endpoint, fetched once, with its label."""
    answers = rsp.fetch_endpoints(Tables(spark, tables_dir).endpoints, _stored(spark, tables_dir))
    return answers.select("url", "kind", "status", "body", "outcome", "entities")


def refreshed_entities(endpoints: DataFrame, responses: DataFrame, fetch: rsp.Fetcher | None, out_dir: str) -> DataFrame:
    """Entities before and after fetching all ``endpoints`` again, as :func:`~snapshots.latest_entities`.

    Before is a url's latest usable response, after is its new answer. A page that fails
    now keeps what it had; its url is listed in ``<out_dir>/failed`` with the label.
    """
    answers = rsp.fetch_endpoints(endpoints, fetch).withColumn("usable", F.col("outcome").isin(*rsp.USABLE))
    answers.filter("not usable").select("url", "kind", "status", "outcome").write.mode("overwrite").parquet(f"{out_dir}/failed")
    earlier = saved(rsp.label_responses(responses.join(endpoints.select("url").distinct(), "url", "left_semi"))
                    .filter(F.col("outcome").isin(*rsp.USABLE))
                    .select("url", F.struct("fetched_at", "response_id").alias("fetch"), F.col("_elements").alias("before")),
                    "usable-responses")
    latest = earlier.groupBy("url").agg(F.max("fetch").alias("fetch"))
    pages = answers.join(earlier.join(latest, ["url", "fetch"]), "url", "left").select(
        "url", "kind", "before", F.when(F.col("usable"), F.col("_elements")).otherwise(F.col("before")).alias("after"))
    return saved(snap.latest_entities(pages), "refreshed-entities")


def _side(entities: DataFrame, side: str) -> dict[str, DataFrame]:
    order = F.col("_ord") if side == "after" else F.lit(0).alias("_ord")
    return rsp.typed_entities(entities.filter(F.col(side).isNotNull()).select("kind", F.col(side).alias("_el"), order))


def refresh_inventory(endpoints: DataFrame, responses: DataFrame, fetch: rsp.Fetcher | None, out_dir: str) -> DataFrame:
    """Fetch everything again, renew the four reports below ``out_dir`` and return what changed.

    Reports of an earlier run are replaced, see :func:`~fleetlens.plans.export.export_reports`.
    """
    entities = refreshed_entities(endpoints, responses, fetch, out_dir)
    now = _side(entities, "after")
    export_reports(now["hosts"], now["processes"], now["process_groups"], now["services"], f"{out_dir}/reports")
    return snap.entity_changes(entities)


def inventory_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities added, removed or changed since the saved responses."""
    t = Tables(spark, tables_dir)
    return refresh_inventory(t.endpoints, t.responses, _stored(spark, tables_dir), new_work_dir(spark, "inventory-refresh"))


def address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that processes, groups and services gained or lost since the saved responses, for firewall rules."""
    t = Tables(spark, tables_dir)
    entities = refreshed_entities(t.endpoints, t.responses, _stored(spark, tables_dir), new_work_dir(spark, "address-changes"))
    return snap.address_changes(*(snap.entity_addresses(_side(entities, side)) for side in ("before", "after")))


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every entity in the saved responses, with the time that it held."""
    history = InventoryHistory(spark, new_work_dir(spark, "inventory-history"))
    history.add(Tables(spark, tables_dir).responses)
    return history.versions().select("kind", "entityId", "valid_from", "last_seen", "valid_to", "displayName", "changed")
