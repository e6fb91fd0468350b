"""Jobs over the network controller feed, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.functions.text import na_to_null
from invrecon.operators import matching, merge
from invrecon.plans import controller_import
from invrecon.session import fresh_dir
from invrecon.sinks.review import write_sheet
from invrecon.sources import catalog as catalog_source
from invrecon.sources import controller as ctl_source
from invrecon.sources import edited_sheets
from invrecon.sources.tables import read_table


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "controller_replies")


def ingest_controller_replies(spark: SparkSession, root: str) -> DataFrame:
    return ctl_source.ingest(_replies(spark, root))


def filter_switch_family(spark: SparkSession, root: str,
                         family: str = ctl_source.SWITCH_FAMILY) -> DataFrame:
    recs = ctl_source.filter_family(ctl_source.records(_replies(spark, root)), family)
    return recs.select("reply_id", "position", "hostname", "managementIpAddress", "platformId", "role")


def with_device_key(spark: SparkSession, root: str) -> DataFrame:
    recs = ctl_source.with_device_key(ctl_source.records(_replies(spark, root)))
    return recs.select("reply_id", "position", "device_key")


def distinct_labels_controller(spark: SparkSession, root: str) -> DataFrame:
    return controller_import.labels(_replies(spark, root)).where(na_to_null("label").isNotNull())


def _labels_and_types(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (controller_import.labels(_replies(spark, root)).select("label"),
            matching.catalog_targets(read_table(spark, root, "device_types"), "part_number"))


def fuzzy_score_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every switch label scored against every catalog part number."""
    return matching.score_candidates(*_labels_and_types(spark, root))


def rank_candidates(spark: SparkSession, root: str) -> DataFrame:
    return matching.rank_all_candidates(*_labels_and_types(spark, root))


def top_k_candidates(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return matching.rank_candidates(*_labels_and_types(spark, root), k).select(
        "label", "rank", "device_type_id", "score")


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    return matching.best_candidates_top1(*_labels_and_types(spark, root))


def propose_controller_import(spark: SparkSession, root: str, sheets: str | None = None) -> DataFrame:
    """Stage 1: write both review sheets into the folder ``sheets``; return the proposed candidates.

    A sheet that exists is never overwritten, as it may have been edited.
    Without ``sheets``, they go to a new folder.
    """
    replies = _replies(spark, root)
    proposed = controller_import.proposals(replies, read_table(spark, root, "device_types"))
    proposed = proposed.checkpoint()
    out = sheets or fresh_dir(spark, "controller-review")
    write_sheet(controller_import.model_review_text(proposed), "sheet_text", ["label"],
                f"{out}/model_review")
    rows = controller_import.location_review_rows(replies, read_table(spark, root, "site_locations"),
                                                  read_table(spark, root, "sites"))
    write_sheet(rows, "line", ["kind", "line"], f"{out}/location_review")
    return proposed


def write_model_review(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the model sheet to ``path`` (by default a new folder), which must not exist; return its text per label."""
    proposed = controller_import.proposals(_replies(spark, root), read_table(spark, root, "device_types"))
    text = controller_import.model_review_text(proposed).checkpoint()
    write_sheet(text, "sheet_text", ["label"], path or fresh_dir(spark, "model-review"))
    return text


def write_location_review(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the location sheet to ``path`` (by default a new folder), which must not exist; return its lines."""
    rows = controller_import.location_review_rows(_replies(spark, root), read_table(spark, root, "site_locations"),
                                                  read_table(spark, root, "sites"))
    write_sheet(rows, "line", ["kind", "line"], path or fresh_dir(spark, "location-review"))
    return rows


def apply_location_decisions(spark: SparkSession, root: str) -> DataFrame:
    recs = ctl_source.switch_records(_replies(spark, root))
    out = controller_import.location_decisions(recs, read_table(spark, root, "review_decisions"),
                                               read_table(spark, root, "site_locations"))
    return out.select("reply_id", "position", "location_id", "site_id",
                      F.col("location_state").alias("state"))


def ensure_roles(spark: SparkSession, root: str) -> DataFrame:
    recs = ctl_source.switch_records(_replies(spark, root))
    return merge.ensure_roles(recs.select("role"), read_table(spark, root, "device_roles"))


def ensure_device_types(spark: SparkSession, root: str,
                        maker: str = controller_import.DEFAULT_MAKER) -> DataFrame:
    recs = ctl_source.switch_records(_replies(spark, root))
    types = controller_import.type_decisions(recs, read_table(spark, root, "review_decisions"),
                                             read_table(spark, root, "device_types"), maker)
    return types.where(F.col("type_state") == "create").select(
        "label", F.lit(maker).alias("manufacturer"), F.col("new_model").alias("model"),
        F.col("label").alias("part_number"), "exists")


def _plan(spark: SparkSession, root: str, eager: bool = False, sheets: str | None = None):
    catalog = catalog_source.load(spark, root)
    decisions = read_table(spark, root, "review_decisions")
    if sheets:
        decisions = decisions.unionByName(edited_sheets.read_decisions(
            spark, {"model_by_id": f"{sheets}/model_review", "location": f"{sheets}/location_review"}))
    run = controller_import.plan(catalog, _replies(spark, root), decisions, eager=eager)
    return catalog, run


APPLY_COLUMNS = ["reply_id", "position", "hostname", "outcome", "reason", "device_type_id", "location_id"]


def apply_controller_import(spark: SparkSession, root: str, sheets: str | None = None) -> DataFrame:
    """Stage 2: write the new catalog version and log; one outcome row per switch record.

    ``sheets`` is a folder that stage 1 wrote and people edited; its filled-in
    slots count like the landed decisions.
    """
    catalog, run = _plan(spark, root, eager=True, sheets=sheets)
    versions = fresh_dir(spark, "controller-import") + "/versions"
    catalog_source.publish(spark, catalog, controller_import.inserts(run, catalog), versions,
                           controller_import.outcome_log(run, catalog))
    return run.records.select(*APPLY_COLUMNS)


def controller_outcome_by_site(spark: SparkSession, root: str) -> DataFrame:
    _, run = _plan(spark, root)
    return run.records.groupBy("site_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def derive_ip_addresses_controller(spark: SparkSession, root: str) -> DataFrame:
    _, run = _plan(spark, root)
    created = run.records.where((F.col("outcome") == "created") & F.col("managementIpAddress").isNotNull())
    sites = read_table(spark, root, "sites").select(F.col("id").alias("site_id"), F.col("name").alias("site"))
    return created.join(sites, "site_id", "left").select(
        F.col("hostname").alias("device_name"), "site",
        F.concat("managementIpAddress", F.lit("/32")).alias("address"),
        F.lit("reserved").alias("status"), F.lit("vip").alias("role"),
        F.lit("dcim.interface").alias("assigned_object_type"))


def location_directory(spark: SparkSession, root: str) -> DataFrame:
    from invrecon.operators.reconcile import location_directory as directory
    return directory(read_table(spark, root, "site_locations"), read_table(spark, root, "sites"))


def blocked_candidate_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Fast approximate top-k candidates per switch label via trigram blocking."""
    return matching.blocked_candidates(*_labels_and_types(spark, root), k)


def read_edited_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The decision each slot of the edited review sheets holds; unreadable lines go to a quarantine table."""
    lines = edited_sheets.slot_lines(read_table(spark, root, "edited_sheets"))
    edited_sheets.unreadable(lines).write.parquet(fresh_dir(spark, "sheet-quarantine"))
    return edited_sheets.decisions(lines, read_table(spark, root, "device_types"),
                                   read_table(spark, root, "site_locations"))
