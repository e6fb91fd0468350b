"""Cross-feed reports, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.functions.text import host_cidr
from invrecon.operators import matching
from invrecon.plans import ap_import, controller_import, models, sheet_import
from invrecon.session import fresh_dir, materialize
from invrecon.sinks.payloads import change_payloads, write_payloads
from invrecon.sources import catalog as catalog_source
from invrecon.sources import controller as ctl_source
from invrecon.sources import sheet as sheet_source
from invrecon.sources.tables import read_table


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every open decision with how many feed rows it blocks."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    store, types, decisions = t("model_mappings"), t("device_types"), t("review_decisions")
    # The AP elements are parsed once (and written once) for both the model
    # labels and the site tags of that feed.
    run = ap_import.plan(catalog_source.load(spark, root), t("ap_replies"), store, decisions)
    feed_labels = {"csv": models.feed_labels("csv", sheet_raw=t("inventory_sheet")),
                   "ap": matching.label_counts(run.records, "model")}
    parts = []
    for feed, labels in feed_labels.items():
        resolved = models.resolve(labels, store, types, decisions, feed)
        parts.append(resolved.where(F.col("state") == "pending").select(
            F.lit("model").alias("kind"), F.lit(feed).alias("feed"), F.col("label").alias("item"),
            F.col("n_rows").alias("n_blocked")))
    recs = ctl_source.switch_records(t("controller_replies"))
    located = controller_import.location_decisions(recs, decisions, t("site_locations"))
    parts.append(located.where((F.col("location_state") == "pending") & F.col("device_key").isNotNull())
                 .groupBy("device_key").agg(F.count(F.lit(1)).alias("n_blocked"))
                 .select(F.lit("location").alias("kind"), F.lit("controller").alias("feed"),
                         F.col("device_key").alias("item"), "n_blocked"))
    pending_tags = run.tags.where(F.col("state") == "pending").select(
        "wlc_site", F.col("tag").alias("site_tag_name"))
    elements = run.records.join(pending_tags, ["wlc_site", "site_tag_name"], "left_semi")
    parts.append(elements.groupBy("site_tag_name").agg(F.count(F.lit(1)).alias("n_blocked"))
                 .select(F.lit("site_tag").alias("kind"), F.lit("ap").alias("feed"),
                         F.col("site_tag_name").alias("item"), "n_blocked"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relanded_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies, elements and sheet lines that landed more than once."""
    ctl = (read_table(spark, root, "controller_replies").groupBy("reply_id").count()
           .where(F.col("count") > 1)
           .select(F.lit("controller").alias("source"), F.col("reply_id").cast("string").alias("ref"),
                   F.col("count").alias("copies")))
    ap = (read_table(spark, root, "ap_replies").groupBy("reply_id", "seq").count()
          .where(F.col("count") > 1)
          .select(F.lit("ap").alias("source"),
                  F.concat_ws(":", F.col("reply_id").cast("string"), F.col("seq").cast("string")).alias("ref"),
                  F.col("count").alias("copies")))
    sheet = read_table(spark, root, "inventory_sheet")
    lines = (sheet.groupBy(*sheet.columns).count().where(F.col("count") > 1)
             .select(F.lit("sheet").alias("source"),
                     F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string")).alias("ref"),
                     F.col("count").alias("copies")))
    return ctl.unionByName(ap).unionByName(lines)


def late_replies(spark: SparkSession, root: str, hours: float = 24.0) -> DataFrame:
    """Distinct replies whose landing came more than ``hours`` after they were taken."""
    def delay(df: DataFrame, source: str, taken: str) -> DataFrame:
        d = (F.unix_micros("landed_at") - F.unix_micros("taken_at")) / F.lit(3_600_000_000.0)
        return (df.select("reply_id", F.col(taken).alias("taken_at"), "landed_at").distinct()
                .withColumn("delay_hours", d).where(F.col("delay_hours") > hours)
                .select(F.lit(source).alias("source"), "reply_id", "taken_at", "landed_at", "delay_hours"))
    ctl = delay(read_table(spark, root, "controller_replies"), "controller", "fetched_at")
    ap = delay(read_table(spark, root, "ap_replies"), "ap", "polled_at")
    return ctl.unionByName(ap)


def catalog_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose foreign keys point at nothing (empty when consistent)."""
    return integrity_failures(catalog_source.load(spark, root))


def integrity_failures(catalog) -> DataFrame:
    """(table_name, row_id, check) for every dangling or inconsistent reference."""
    def dangling(rows: DataFrame, table: str, column: str, target: DataFrame) -> DataFrame:
        ids = target.select(F.col("id").alias("_tid"))
        return (rows.where(F.col(column).isNotNull())
                .join(ids, F.col(column) == F.col("_tid"), "left_anti")
                .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                        F.lit(column).alias("check")))

    c = catalog
    parts = [
        dangling(c.site_locations, "site_locations", "site_id", c.sites),
        dangling(c.devices, "devices", "site_id", c.sites),
        dangling(c.devices, "devices", "device_type_id", c.device_types),
        dangling(c.devices, "devices", "role_id", c.device_roles),
        dangling(c.devices, "devices", "location_id", c.site_locations),
        dangling(c.devices, "devices", "primary_ip4_id", c.ip_addresses),
        dangling(c.interfaces, "interfaces", "device_id", c.devices),
        dangling(c.ip_addresses.where(F.col("assigned_object_type") == "dcim.interface"),
                 "ip_addresses", "assigned_object_id", c.interfaces),
    ]
    locs = c.site_locations.select(F.col("id").alias("location_id"), F.col("site_id").alias("_lsite"))
    parts.append(c.devices.join(locs, "location_id")
                 .where(~F.col("_lsite").eqNullSafe(F.col("site_id")))
                 .select(F.lit("devices").alias("table_name"), F.col("id").alias("row_id"),
                         F.lit("location_id_site").alias("check")))
    ips = c.ip_addresses.select(F.col("id").alias("primary_ip4_id"), "assigned_object_type",
                                F.col("assigned_object_id").alias("_iface"))
    ifaces = c.interfaces.select(F.col("id").alias("_iface"), F.col("device_id").alias("_owner"))
    owned = (c.devices.join(ips, "primary_ip4_id")
             .join(ifaces, "_iface", "left")
             .where(~F.coalesce((F.col("assigned_object_type") == "dcim.interface")
                                & F.col("_owner").eqNullSafe(F.col("id")), F.lit(False)))
             .select(F.lit("devices").alias("table_name"), F.col("id").alias("row_id"),
                     F.lit("primary_ip4_id_owner").alias("check")))
    parts.append(owned)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_change_payloads(spark: SparkSession, root: str, max_records: int = 1000) -> DataFrame:
    """Bulk create and update bodies of all three imports, one file set per entity.

    Each feed is planned against the same starting catalog: the spreadsheet
    import, the controller import's second stage (with the edited sheets) and
    the AP import. Bodies are written under a fresh folder, ordered by step so
    parents come first, and returned as (feed, entity, action, step, id, body).
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    def written(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # Each insert table is written once, so the bodies (which join new
        # parents to their children) do not re-plan a whole import per entity.
        return {name: materialize(rows) for name, rows in tables.items() if name != "model_mappings"}

    catalog = catalog_source.load(spark, root)
    store, decisions = t("model_mappings"), t("review_decisions")
    sheet_run = sheet_import.plan(catalog, t("inventory_sheet"), store, eager=True)
    sheet_run.lines = materialize(sheet_run.lines)
    ctl_run = controller_import.plan(catalog, t("controller_replies"), decisions, eager=True)
    ap_run = ap_import.plan(catalog, t("ap_replies"), store, decisions, eager=True)
    runs = [("csv", sheet_import.inserts(sheet_run, catalog)),
            ("controller", controller_import.inserts(ctl_run, catalog)),
            ("ap", ap_import.inserts(ap_run, catalog))]
    bodies = None
    for feed, tables in runs:
        part = materialize(change_payloads(feed, written(tables), catalog))
        bodies = part if bodies is None else bodies.unionByName(part)
    write_payloads(bodies, fresh_dir(spark, "payloads"), max_records)
    return bodies


def ingest_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV sheets and clean them like the landed table."""
    return sheet_source.ingest(sheet_source.read_sheet_csv(spark, path))


def address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Feed addresses that cannot all become new primary addresses.

    Per feed, every management address a device claims (the sheet's address as
    written; the controllers' addresses with ``/32``, an AP's from its latest
    report, as the import takes it), with how many distinct
    devices claim it and the catalog device already holding it. A row is kept
    when more than one device claims the address or the catalog already has
    it: those are the creates that would end as ``address_taken``. Everything
    is grouped by address with partial aggregation, so a hot address is
    combined map-side.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    sheet = sheet_source.normalize(sheet_source.ingest(t("inventory_sheet"))).where(
        F.col("management_ip").isNotNull())
    claims = sheet.select(F.lit("csv").alias("feed"), F.col("management_ip").alias("address"),
                          F.concat_ws("/", "name", "site").alias("device"))
    ctl = ctl_source.switch_records(t("controller_replies")).where(
        F.col("hostname").isNotNull() & F.col("managementIpAddress").isNotNull())
    claims = claims.unionByName(ctl.select(F.lit("controller").alias("feed"),
                                           host_cidr("managementIpAddress").alias("address"),
                                           F.col("hostname").alias("device")))
    aps = ap_import.latest_reports(t("ap_replies")).where(
        F.col("ap_name").isNotNull() & F.col("ip_addr").isNotNull())
    claims = claims.unionByName(aps.select(F.lit("ap").alias("feed"), host_cidr("ip_addr").alias("address"),
                                           F.col("ap_name").alias("device")))
    counted = (claims.distinct().groupBy("feed", "address")
               .agg(F.count(F.lit(1)).alias("claimants")))
    ifaces = t("interfaces").select(F.col("id").alias("assigned_object_id"), "device_id")
    held = (t("ip_addresses").join(ifaces, "assigned_object_id", "left")
            .groupBy("address").agg(F.min(F.when(F.col("assigned_object_type") == "dcim.interface",
                                                 F.col("device_id"))).alias("catalog_device_id"))
            .withColumn("in_catalog", F.lit(True)))
    out = counted.join(held, "address", "left")
    return (out.where((F.col("claimants") > 1) | F.col("in_catalog").isNotNull())
            .select("feed", "address", "claimants",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "catalog_device_id"))
