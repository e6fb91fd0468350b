"""Jobs over the wireless controllers' feed, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.functions.text import na_to_null, series
from invrecon.operators import matching, merge, reconcile
from invrecon.plans import ap_import, models
from invrecon.session import fresh_dir, materialize, saved
from invrecon.sinks import files
from invrecon.sinks.store import append
from invrecon.sources import ap as ap_source
from invrecon.sources import ap_files
from invrecon.sources import catalog as catalog_source
from invrecon.sources.store import read_store
from invrecon.sources.tables import read_table


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ap_replies")


def ingest_ap_replies(spark: SparkSession, root: str) -> DataFrame:
    """The AP record of every well-formed element; the others are written to a quarantine table."""
    parsed = saved(ap_source.parse(_replies(spark, root)), "ap-records")
    ap_source.malformed(parsed).write.parquet(fresh_dir(spark, "ap-quarantine"))
    return ap_source.well_formed(parsed).select(*ap_source.AP_COLUMNS)


def union_controllers(spark: SparkSession, root: str) -> DataFrame:
    """AP elements of every controller, tagged with the controller and its site id."""
    recs = ap_source.records(_replies(spark, root))
    sites = read_table(spark, root, "sites").select(F.col("name").alias("wlc_site"),
                                                    F.col("id").alias("site_id"))
    return recs.join(sites, "wlc_site", "left").select("reply_id", "seq", "ap_name", "wlc",
                                                       "wlc_site", "site_id")


def _ap_names(spark: SparkSession, root: str) -> DataFrame:
    devs = reconcile.existing_access_points(read_table(spark, root, "devices"),
                                            read_table(spark, root, "device_roles"))
    return devs


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per controller: distinct reported names, how many are catalog APs, and the rest."""
    recs = ap_source.records(_replies(spark, root)).where(F.col("ap_name").isNotNull())
    names = recs.select("wlc", "ap_name").distinct()
    known = _ap_names(spark, root).select(F.col("name").alias("ap_name")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = names.join(known, "ap_name", "left")
    return (joined.groupBy("wlc")
            .agg(F.count(F.lit(1)).alias("n_reported"),
                 F.count_if(F.col("_known").isNotNull()).alias("n_known"))
            .withColumn("n_missing", F.col("n_reported") - F.col("n_known")))


def missing_access_points(spark: SparkSession, root: str) -> DataFrame:
    recs = ap_source.records(_replies(spark, root)).where(F.col("ap_name").isNotNull())
    counts = recs.groupBy("ap_name").agg(F.count(F.lit(1)).alias("n_reports"))
    known = _ap_names(spark, root).select(F.col("name").alias("ap_name"))
    return counts.join(known, "ap_name", "left_anti")


def known_access_points(spark: SparkSession, root: str) -> DataFrame:
    names = reconcile.distinct_values(ap_source.records(_replies(spark, root)), "ap_name")
    devs = _ap_names(spark, root).select(F.col("name").alias("ap_name"), F.col("id").alias("device_id"),
                                         "site_id")
    return names.join(devs, "ap_name")


def existing_access_points(spark: SparkSession, root: str) -> DataFrame:
    return _ap_names(spark, root).select("id", "name", "site_id", "location_id")


def resolve_ap_interface(spark: SparkSession, root: str) -> DataFrame:
    aps = _ap_names(spark, root).select(F.col("id").alias("device_id"))
    iface = reconcile.first_interface(read_table(spark, root, "interfaces"), ap_import.INTERFACE_NAME)
    return (aps.join(iface, "device_id", "left")
            .select("device_id", "interface_id", F.col("interface_id").isNull().alias("missing")))


def distinct_labels_ap(spark: SparkSession, root: str) -> DataFrame:
    return matching.label_counts(ap_source.records(_replies(spark, root)).withColumn("model", na_to_null("model")), "model")


def label_series(spark: SparkSession, root: str) -> DataFrame:
    labels = reconcile.distinct_values(ap_source.records(_replies(spark, root)), "model", "label")
    return labels.select("label", series("label").alias("series"))


def broaden_by_series(spark: SparkSession, root: str) -> DataFrame:
    labels = reconcile.distinct_values(ap_source.records(_replies(spark, root)), "model", "label")
    return matching.series_candidates(labels, read_table(spark, root, "device_types"))


def xml_leaf_values(spark: SparkSession, root: str, tag: str = "model") -> DataFrame:
    return ap_source.leaf_values(_replies(spark, root), tag).groupBy("value").agg(
        F.count(F.lit(1)).alias("n"))


def ensure_sites_ap(spark: SparkSession, root: str) -> DataFrame:
    recs = ap_source.records(_replies(spark, root))
    new = merge.new_sites(recs.select(F.col("wlc_site").alias("name")), read_table(spark, root, "sites"),
                          status=None)
    return new.select("name", "slug", "status", "rejected")


def _plan(spark: SparkSession, root: str, eager: bool = False):
    catalog = catalog_source.load(spark, root)
    run = ap_import.plan(catalog, _replies(spark, root), read_table(spark, root, "model_mappings"),
                         read_table(spark, root, "review_decisions"), eager)
    return catalog, run


def ensure_tag_locations(spark: SparkSession, root: str) -> DataFrame:
    _, run = _plan(spark, root)
    return run.tags


IMPORT_COLUMNS = ["wlc", "ap_name", "outcome", "reason", "device_type_id", "site_id", "location_id"]


def run_import(spark: SparkSession, root: str, catalog: catalog_source.Catalog, store: DataFrame, versions: str) -> DataFrame:
    """Import the AP replies under ``root`` into ``catalog`` as a new version; return the reports with their outcomes."""
    run = ap_import.plan(catalog, _replies(spark, root), store, read_table(spark, root, "review_decisions"), eager=True)
    tables = ap_import.inserts(run, catalog)
    tables["model_mappings"] = models.new_store_rows(run.labels, store, catalog.device_types, "ap",
                                                     states=("auto",))
    catalog_source.publish(spark, catalog, tables, versions, ap_import.outcome_log(run, catalog))
    return run.reports


def import_access_points(spark: SparkSession, root: str) -> DataFrame:
    """Run the AP import into a new catalog version; one outcome per (wlc, name)."""
    versions = fresh_dir(spark, "ap-import") + "/versions"
    return run_import(spark, root, catalog_source.load(spark, root), read_table(spark, root, "model_mappings"),
                      versions).select(*IMPORT_COLUMNS)


def read_ap_reply_files(spark: SparkSession, root: str) -> DataFrame:
    """The AP records in whole reply files; broken elements go to a quarantine with file name and position."""
    path = fresh_dir(spark, "ap-reply-files")
    ap_files.land(read_table(spark, root, "ap_reply_files"), path)
    found = ap_files.read(spark, path)
    found.where("state = 'broken'").select("file_name", "seq", "xml").write.parquet(fresh_dir(spark, "ap-files-quarantine"))
    return found.drop("file_name", "xml")


def ap_outcome_by_controller(spark: SparkSession, root: str) -> DataFrame:
    _, run = _plan(spark, root)
    return run.reports.groupBy("wlc", "outcome").agg(F.count(F.lit(1)).alias("n"))


def with_custom_fields_ap(spark: SparkSession, root: str) -> DataFrame:
    reports = ap_import.latest_reports(_replies(spark, root))
    ref = F.concat_ws("/", F.col("wlc"), F.coalesce(F.col("ap_name"), F.lit("")))
    return reports.select(ref.alias("row_ref"), F.explode(F.create_map(
        F.lit("SiteTag"), F.col("site_tag_name"), F.lit("WLC"), F.col("wlc")))).select(
        "row_ref", F.col("key").alias("field"), "value")


def derive_ip_addresses_ap(spark: SparkSession, root: str) -> DataFrame:
    _, run = _plan(spark, root)
    created = run.reports.where((F.col("outcome") == "created") & F.col("ip_addr").isNotNull())
    return created.select(F.col("ap_name").alias("device_name"), F.col("wlc_site").alias("site"),
                          F.concat("ip_addr", F.lit("/32")).alias("address"),
                          F.lit("dhcp").alias("status"), F.lit("vip").alias("role"),
                          F.lit("dcim.interface").alias("assigned_object_type"))


def ap_sightings(spark: SparkSession, root: str) -> DataFrame:
    recs = ap_source.records(_replies(spark, root)).where(F.col("ap_name").isNotNull())
    return recs.groupBy("ap_name").agg(
        F.min("polled_at").alias("first_polled"), F.max("polled_at").alias("last_polled"),
        F.count_distinct("reply_id").alias("n_polls"), F.count_distinct("wlc").alias("n_controllers"),
        F.max_by("wlc", F.struct("polled_at", "reply_id")).alias("last_wlc"))


def approx_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct model labels and AP names per controller, for sizing the scoring work.

    One scan of the parsed elements yields (wlc, kind, value) rows; they are
    counted in two aggregation stages (distinct triples, then a count per wlc),
    both partially aggregated, so the figures are exact at any size and no
    group is ever collected in one task.
    """
    recs = ap_source.records(_replies(spark, root))
    values = recs.select("wlc", F.explode(F.array(
        F.struct(F.lit("label").alias("kind"), F.col("model").alias("value")),
        F.struct(F.lit("ap").alias("kind"), F.col("ap_name").alias("value")))).alias("_v"))
    pairs = values.select("wlc", "_v.kind", "_v.value").distinct()
    present = F.col("value").isNotNull()
    return pairs.groupBy("wlc").agg(
        F.count_if(present & (F.col("kind") == "label")).cast("double").alias("n_labels"),
        F.count_if(present & (F.col("kind") == "ap")).cast("double").alias("n_aps"))


# ------------------------------------------------------------------ model resolution

def resolve_models(spark: SparkSession, root: str, feed: str = "csv", store_path: str | None = None) -> DataFrame:
    """Each distinct label of a feed: stored, auto, chosen, create or pending.

    New automatic and chosen matches are appended to the match store at
    ``store_path``, whose earlier entries count as stored. Without a path they
    go to a new folder.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    known, types = t("model_mappings"), t("device_types")
    if store_path and files.has_files(spark, store_path):
        known = known.unionByName(read_store(spark, [store_path]))
    labels = models.feed_labels(feed, sheet_raw=t("inventory_sheet"), ap_replies=t("ap_replies"))
    out = materialize(models.resolve(labels, known, types, t("review_decisions"), feed))
    append(models.new_store_rows(out, known, types, feed), store_path or fresh_dir(spark, "match-store"))
    return out.select("label", "state", "device_type_id", "n_rows")


def resolve_models_ap(spark: SparkSession, root: str) -> DataFrame:
    return resolve_models(spark, root, "ap")
