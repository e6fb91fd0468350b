"""Jobs over the spreadsheet feed, each a function of ``(spark, root)``.

``root`` is a folder holding one Parquet table per name (the catalog
snapshot, the feeds, the match store and the review cells). Each job returns a
DataFrame; jobs that change the catalog write a new version under a fresh
folder of the session's shared root and return what they decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.functions.ids import stable_id
from invrecon.functions.text import slug
from invrecon.operators import matching, merge, reconcile
from invrecon.operators.reconcile import site_ids
from invrecon.plans import models, sheet_import
from invrecon.sources import catalog as catalog_source
from invrecon.sources import sheet as sheet_source
from invrecon.sources.tables import CATALOG_TABLES, read_table
from invrecon.session import fresh_dir


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory_sheet")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return sheet_source.clean_lines(_raw(spark, root))


def ingest_inventory_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Sheet lines as cleaned text rows; comment and blank lines dropped."""
    return sheet_source.ingest(_raw(spark, root))


def normalize_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Named lines with the feed's value rules applied."""
    return sheet_source.normalize(sheet_source.ingest(_raw(spark, root)))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First line per (lower-cased name, site), with the key's line count."""
    lines = normalize_inventory(spark, root)
    return (lines.groupBy("name", "site")
            .agg(F.min(F.struct("source_file", "line_no")).alias("_f"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select("name", "site", "_f.source_file", "_f.line_no", "n_lines"))


def distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null sites of all lines with their 1-based sorted position."""
    sites = reconcile.distinct_values(_lines(spark, root), "site")
    return reconcile.sorted_positions(sites, "site")


def distinct_site_locations(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.distinct_site_locations(_lines(spark, root))


def distinct_labels_csv(spark: SparkSession, root: str) -> DataFrame:
    return matching.label_counts(_lines(spark, root), "device_type")


def except_names(spark: SparkSession, root: str) -> DataFrame:
    """Sheet sites the catalog does not have (exact set difference)."""
    declared = reconcile.distinct_values(_lines(spark, root), "site", "name")
    return declared.subtract(read_table(spark, root, "sites").select("name"))


def resolve_by_name(spark: SparkSession, root: str) -> DataFrame:
    names = reconcile.distinct_values(_lines(spark, root), "site", "name")
    out = reconcile.resolve_by_name(names, read_table(spark, root, "sites"))
    return out.select("name", F.col("id").alias("site_id"), "status")


def resolve_site_location(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    out = reconcile.resolve_site_location(lines, read_table(spark, root, "sites"),
                                          read_table(spark, root, "site_locations"))
    return out.select("source_file", "line_no", "site_id", "location_id")


def attach_defaults(spark: SparkSession, root: str, region: str | None = None,
                    site_group: str | None = None, tenant: str | None = sheet_import.DEFAULT_TENANT,
                    time_zone: str | None = "UTC") -> DataFrame:
    """New sheet sites with the run's default region, site group, tenant and time zone."""
    new = merge.new_sites(_lines(spark, root).select(F.col("site").alias("name")),
                          read_table(spark, root, "sites"), sheet_import.SITE_STATUS,
                          {"region": region, "site_group": site_group, "tenant": tenant,
                           "time_zone": time_zone})
    return new.select("name", "status", "region_name", "site_group", "tenant", "time_zone")


def with_slug(spark: SparkSession, root: str) -> DataFrame:
    names = reconcile.distinct_values(_lines(spark, root), "site", "name")
    return names.select("name", slug("name").alias("slug")).withColumn("empty", F.col("slug") == "")


def apply_model_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet line with the type of its label's standing csv match, else null."""
    from invrecon.sources.store import standing_matches
    store = standing_matches(read_table(spark, root, "model_mappings"), "csv") \
        .select(F.col("label").alias("device_type"), "device_type_id")
    return (_lines(spark, root).join(store, "device_type", "left")
            .select("source_file", "line_no", F.col("device_type").alias("label"), "device_type_id"))


def unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = matching.label_counts(_lines(spark, root), "device_type")
    stored = read_table(spark, root, "model_mappings").where(F.col("feed") == "csv").select("label")
    return labels.join(stored, "label", "left_anti")


def auto_match_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = reconcile.distinct_values(_lines(spark, root), "device_type", "label")
    catalog = matching.catalog_targets(read_table(spark, root, "device_types"), "part_number")
    return matching.auto_match(labels, catalog).select(
        "label", "device_type_id", F.col("target").alias("part_number"),
        F.col("n_perfect").cast("bigint").alias("n_perfect"), "is_equal")


def with_custom_fields_csv(spark: SparkSession, root: str) -> DataFrame:
    lines = normalize_inventory(spark, root)
    return lines.select(F.concat(F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
                        .alias("row_ref"), F.lit("AreaRoom").alias("field"),
                        F.col("area_room").alias("value"))


def ensure_sites_csv(spark: SparkSession, root: str) -> DataFrame:
    new = merge.new_sites(_lines(spark, root).select(F.col("site").alias("name")),
                          read_table(spark, root, "sites"), sheet_import.SITE_STATUS,
                          {"tenant": sheet_import.DEFAULT_TENANT})
    return new.select("name", "slug", "status", "rejected")


def ensure_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations the sheet names and the catalog lacks, at sites that exist or can be created."""
    lines, sites = _lines(spark, root), read_table(spark, root, "sites")
    new = merge.new_sites(lines.select(F.col("site").alias("name")), sites, sheet_import.SITE_STATUS)
    every = site_ids(sites).unionByName(
        new.where(~F.col("rejected")).select(F.col("name").alias("site"), F.col("id").alias("site_id")))
    pairs = lines.select("site", "location").where("site IS NOT NULL AND location IS NOT NULL")
    return merge.new_locations(pairs, every, read_table(spark, root, "site_locations"),
                               sheet_import.LOCATION_STATUS, sheet_import.DEFAULT_TENANT).select("site", F.col("name").alias("location"), "slug", "status",
                                    "rejected")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable ids of the sites the sheet adds."""
    new = merge.new_sites(_lines(spark, root).select(F.col("site").alias("name")),
                          read_table(spark, root, "sites"))
    return new.select("name", stable_id("sites", "name").alias("id"))


def sync_seed_dimension(spark: SparkSession, root: str, default_maker: str = "Corvane") -> DataFrame:
    """Merge the declared manufacturers into the manufacturer dimension the sheet already uses.

    Declared: distinct manufacturer names of device types plus the run's
    default maker. Target: the makers of types whose part number a sheet line
    names exactly (the dimension as the sheet feed has populated it so far).
    Returns the merged dimension; running it again adds nothing.
    """
    types = read_table(spark, root, "device_types")
    declared = (types.select(F.col("manufacturer").alias("name"))
                .unionByName(spark.createDataFrame([(default_maker,)], "name string")))
    sheet_labels = reconcile.distinct_values(_lines(spark, root), "device_type", "part_number")
    target = (types.join(sheet_labels, "part_number", "left_semi")
              .select(F.col("manufacturer").alias("name")).distinct())
    return merge.sync_seed_dimension(declared, target).select("name", "created")


# ----------------------------------------------------------------- the import itself

def _catalog_store(spark: SparkSession, root: str):
    return catalog_source.load(spark, root), read_table(spark, root, "model_mappings")


def inventory_outcome_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet site (as written) and outcome, how many lines the import gives it."""
    catalog, store = _catalog_store(spark, root)
    lines, _ = sheet_import.line_outcomes(catalog, _raw(spark, root), store)
    return lines.groupBy("site", "outcome").agg(F.count(F.lit(1)).alias("n"))


def import_inventory_sheet(spark: SparkSession, root: str,
                           tenant: str | None = sheet_import.DEFAULT_TENANT,
                           role: str = sheet_import.DEFAULT_ROLE) -> DataFrame:
    """Run the sheet import into a new catalog version; one outcome row per sheet line."""
    catalog, store = _catalog_store(spark, root)
    versions = fresh_dir(spark, "sheet-import") + "/versions"
    _, lines = sheet_import.execute(spark, catalog, _raw(spark, root), store, versions, tenant, role)
    return lines.select(*sheet_import.LINE_COLUMNS)


def _planned(spark: SparkSession, root: str):
    catalog, store = _catalog_store(spark, root)
    run = sheet_import.plan(catalog, _raw(spark, root), store)
    return catalog, run


def insert_devices(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    devs = sheet_import.created_devices(run, catalog)
    return devs.select("name", "site_id", "location_id", "device_type_id", "tenant", "serial",
                       F.lit(sheet_import.DEVICE_STATUS).alias("status"))


def derive_management_interfaces(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    created = run.lines.where(F.col("outcome") == "created")
    return created.select(F.col("name").alias("device_name"), "site",
                          F.lit(sheet_import.INTERFACE_NAME).alias("name"),
                          F.lit("virtual").alias("type"), F.lit(True).alias("enabled"))


def derive_ip_addresses_csv(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    created = run.lines.where((F.col("outcome") == "created") & F.col("management_ip").isNotNull())
    return created.select(F.col("name").alias("device_name"), "site",
                          F.col("management_ip").alias("address"), F.lit("reserved").alias("status"),
                          F.lit(None).cast("string").alias("role"),
                          F.lit("dcim.interface").alias("assigned_object_type"))


def insert_interfaces_and_ips(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    devs = sheet_import.created_devices(run, catalog)
    existing_ifaces = catalog.interfaces.select(F.col("device_id").alias("id"), "name") \
        .where(F.col("name") == sheet_import.INTERFACE_NAME).select("id").distinct()
    ifaces = devs.join(existing_ifaces, "id", "left_anti").select(
        F.lit("interface").alias("entity"), F.col("name").alias("device_name"), "site_id",
        F.lit(sheet_import.INTERFACE_NAME).alias("value"), F.lit(None).cast("string").alias("reason"))
    ips = sheet_import.address_checks(devs, catalog.ip_addresses).select(
        F.lit("ip_address").alias("entity"), F.col("name").alias("device_name"), "site_id",
        F.col("management_ip").alias("value"), F.col("ip_reason").alias("reason"))
    return ifaces.unionByName(ips)


def set_primary_ip(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    devs = sheet_import.created_devices(run, catalog)
    ips = sheet_import.address_checks(devs, catalog.ip_addresses) \
        .where(F.col("ip_reason").isNull()).select("id", F.col("management_ip").alias("primary_ip4"))
    return devs.join(ips, "id", "left").select(F.col("name").alias("device_name"), "site_id",
                                               "primary_ip4")


def outcome_log(spark: SparkSession, root: str) -> DataFrame:
    catalog, run = _planned(spark, root)
    return sheet_import.outcome_log(run, catalog)


def append_mapping_store(spark: SparkSession, root: str) -> DataFrame:
    """The csv match store after appending this sheet's new automatic matches.

    The new rows are written to a folder of their own, which readers take
    together with the original store; nothing is written when no label is new.
    """
    from invrecon.sinks.store import append
    _, store = _catalog_store(spark, root)
    catalog = catalog_source.load(spark, root)
    labels = matching.label_counts(_lines(spark, root), "device_type")
    resolved = models.stored_or_auto(labels, store, catalog.device_types, "csv")
    new = models.new_store_rows(resolved, store, catalog.device_types, "csv", states=("auto",))
    target = fresh_dir(spark, "match-store")
    append(new, target)
    return store.unionByName(new)


def rerun_inventory_import(spark: SparkSession, root: str) -> DataFrame:
    """Import, publish, then import the same sheet again on the published version."""
    catalog, store = _catalog_store(spark, root)
    versions = fresh_dir(spark, "sheet-rerun") + "/versions"
    raw = _raw(spark, root)
    sheet_import.execute(spark, catalog, raw, store, versions)
    again = catalog_source.load_current(spark, root, versions)
    store_layers = again.layers.get("model_mappings", [])
    store2 = models.empty_store(spark) if not store_layers else \
        spark.read.schema(store.schema).parquet(*store_layers)
    lines, _ = sheet_import.line_outcomes(again, raw, store2)
    return lines.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def publish_catalog_version(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sheet import as a version; one row per table with its layer count."""
    catalog, store = _catalog_store(spark, root)
    versions = fresh_dir(spark, "publish") + "/versions"
    path, _ = sheet_import.execute(spark, catalog, _raw(spark, root), store, versions)
    published = catalog_source.load_version(spark, path)
    rows = [(name, len(paths), path) for name, paths in sorted(published.layers.items())]
    counts = [published.table(n).count() if n != "model_mappings" else None for n, _, _ in rows]
    return spark.createDataFrame([(n, k, c, p) for (n, k, p), c in zip(rows, counts)],
                                 "table_name string, layers int, row_count bigint, version string")


def merge_catalog_versions(spark: SparkSession, root: str) -> DataFrame:
    """Import the sheet and then the access points, and merge both versions' layers into one complete version."""
    from invrecon.plans import ap_jobs
    catalog, store = _catalog_store(spark, root)
    versions = fresh_dir(spark, "merge") + "/versions"
    sheet_import.execute(spark, catalog, _raw(spark, root), store, versions)
    second = catalog_source.load_current(spark, root, versions)
    ap_jobs.run_import(spark, root, second, spark.read.schema(store.schema).parquet(*second.layers["model_mappings"]), versions)
    merged = catalog_source.load_version(spark, catalog_source.merge(spark, versions))
    counts = None
    for name in CATALOG_TABLES:
        before = catalog.table(name).select("id", F.lit(True).alias("_before"))
        table = merged.table(name).select("id").join(before, "id", "left").agg(
            F.lit(name).alias("table_name"), F.count("_before").alias("n_before"),
            F.count_if(F.col("_before").isNull()).alias("n_added"), F.count(F.lit(1)).alias("n_rows"))
        counts = table if counts is None else counts.unionByName(table)
    return counts


def apply_review_choices(spark: SparkSession, root: str) -> DataFrame:
    """People's rank choices on sheet labels turned into matches (ranks 1 to 15)."""
    from invrecon.sources.store import MAX_RANK
    choices = models.rank_choices(read_table(spark, root, "review_decisions"))
    sheet_labels = reconcile.distinct_values(_lines(spark, root), "device_type", "label")
    catalog = matching.catalog_targets(read_table(spark, root, "device_types"), "part_number")
    to_score = choices.where(F.col("value_id").between(1, MAX_RANK["csv"])).select("label") \
        .join(sheet_labels, "label", "left_semi")
    ranked = matching.rank_candidates(to_score, catalog, k=MAX_RANK["csv"])
    return matching.apply_rank_choices(choices, ranked, MAX_RANK["csv"])


def read_mapping_store(spark: SparkSession, root: str) -> DataFrame:
    from invrecon.sources.store import standing_matches
    return standing_matches(read_table(spark, root, "model_mappings"))


def read_review_decisions(spark: SparkSession, root: str) -> DataFrame:
    from invrecon.sources.store import decision_states
    return decision_states(read_table(spark, root, "review_decisions"))
