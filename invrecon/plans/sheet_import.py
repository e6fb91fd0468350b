"""Importing the spreadsheet feed into the catalog.

Every sheet line gets exactly one outcome, the first that applies:

1. ``skipped_unnamed``   Name null or a comment line (Name starts with '#')
2. ``rejected``          Site, Location or DeviceType null (``reason`` names it)
3. ``needs_review``      the label has no stored or automatic match
4. ``skipped_existing``  a device with this name, tenant and site exists
5. ``skipped_duplicate`` an earlier line that got this far has the same key
6. ``created``

"First" per key is found with a partially aggregated minimum of
``(source_file, line_no, row id)`` per key, so a hot key is combined map-side
instead of being sorted in one task. The row id is taken at the scan and
written with the staged lines, which tells exact re-landed copies of the
winning line apart without grouping the copies anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.functions.ids import check_new_ids, stable_id
from invrecon.operators import merge
from invrecon.operators.reconcile import site_ids
from invrecon.plans import models
from invrecon.session import materialize
from invrecon.sources import catalog as catalog_source
from invrecon.sources import sheet as sheet_source
from invrecon.sources.catalog import Catalog

DEFAULT_TENANT = "Operations"
DEFAULT_ROLE = "IDF"
DEVICE_STATUS = "inventory"
SITE_STATUS = "planned"
LOCATION_STATUS = "planned"
INTERFACE_NAME = "Management"

LINE_COLUMNS = ["source_file", "line_no", "name", "site", "outcome", "reason", "device_type_id"]


@dataclass
class SheetRun:
    """Everything one sheet import decides, as lazy DataFrames."""
    lines: DataFrame
    labels: DataFrame
    new_sites: DataFrame
    new_locations: DataFrame
    roles: DataFrame
    tenant: str | None
    role: str


def line_outcomes(catalog: Catalog, sheet_raw: DataFrame, store: DataFrame,
                  tenant: str | None = DEFAULT_TENANT) -> tuple[DataFrame, DataFrame]:
    """Per-line outcomes and the label resolution they used."""
    clean = sheet_source.clean_lines(sheet_raw)
    lines = clean.select(
        "source_file", "line_no", "is_comment", F.monotonically_increasing_id().alias("_uid"),
        F.lower("name").alias("name"), "management_ip",
        F.col("device_type").alias("label"),
        F.coalesce("serial_number", F.lit("")).alias("serial"),
        F.coalesce("area_room", F.lit("TBD")).alias("area_room"),
        "site", "location")
    labels = models.stored_or_auto(
        sheet_source.clean_lines(sheet_raw).where(F.col("device_type").isNotNull())
        .groupBy(F.col("device_type").alias("label")).agg(F.count(F.lit(1)).alias("n_rows")),
        store, catalog.device_types, "csv")
    resolved = labels.select("label", "device_type_id", F.col("state").alias("match_state"))

    existing = (catalog.devices.where(F.col("tenant").eqNullSafe(F.lit(tenant)))
                .select("name", "site_id").distinct().withColumn("_exists", F.lit(True)))
    df = (lines.join(resolved, "label", "left")
          .join(site_ids(catalog.sites), "site", "left")
          .join(existing, ["name", "site_id"], "left"))

    unnamed = F.col("name").isNull() | F.col("is_comment")
    reject_reason = (F.when(F.col("site").isNull(), "Site")
                     .when(F.col("location").isNull(), "Location")
                     .when(F.col("label").isNull(), "DeviceType"))
    stage = (F.when(unnamed, "skipped_unnamed")
             .when(reject_reason.isNotNull(), "rejected")
             .when(F.col("device_type_id").isNull(), "needs_review")
             .when(F.col("_exists"), "skipped_existing"))
    df = df.withColumn("_stage", stage).withColumn("_reason", reject_reason)

    # Written once: both the first-per-key aggregate and the per-line result
    # read these rows, so the joins above run once.
    df = materialize(df)
    first_of = F.struct("source_file", "line_no", "_uid")
    firsts = (df.where(F.col("_stage").isNull()).groupBy("name", "site")
              .agg(F.min(first_of).alias("_first")))
    df = df.join(firsts, ["name", "site"], "left")
    is_first = F.coalesce(F.col("_first") == first_of, F.lit(False))
    outcome = F.coalesce(F.col("_stage"), F.when(is_first, "created").otherwise("skipped_duplicate"))
    reason = (F.when(outcome == "rejected", F.col("_reason"))
              .when(outcome == "needs_review", F.lit("DeviceType")))
    out = df.select("source_file", "line_no", "name", "site", "location", "label",
                    "management_ip", "serial", "area_room", "site_id",
                    outcome.alias("outcome"), reason.alias("reason"), "device_type_id",
                    "match_state")
    return out, labels


def plan(catalog: Catalog, sheet_raw: DataFrame, store: DataFrame,
         tenant: str | None = DEFAULT_TENANT, role: str = DEFAULT_ROLE,
         defaults: dict | None = None, eager: bool = False) -> SheetRun:
    """Decide the whole import without writing anything.

    With ``eager``, the new sites, new locations and roles are written once as
    they are decided, for runs that go on to write several tables from them.
    """
    keep = materialize if eager else (lambda df: df)
    spark = sheet_raw.sparkSession
    lines, labels = line_outcomes(catalog, sheet_raw, store, tenant)
    defaults = {"tenant": tenant, **(defaults or {})}
    clean = sheet_source.clean_lines(sheet_raw)
    new_sites = keep(merge.new_sites(clean.select(F.col("site").alias("name")), catalog.sites,
                                     SITE_STATUS, defaults))
    all_sites = site_ids(catalog.sites).unionByName(
        new_sites.select(F.col("name").alias("site"), F.col("id").alias("site_id")))
    pairs = clean.select("site", "location").where(
        F.col("site").isNotNull() & F.col("location").isNotNull())
    new_locations = keep(merge.new_locations(pairs, all_sites, catalog.site_locations,
                                             LOCATION_STATUS, tenant))
    roles = keep(merge.ensure_roles(spark.createDataFrame([(role,)], "role string"),
                                    catalog.device_roles))
    return SheetRun(lines=lines, labels=labels, new_sites=new_sites, new_locations=new_locations,
                    roles=roles, tenant=tenant, role=role)


def _all_site_ids(run: SheetRun, catalog: Catalog) -> DataFrame:
    return site_ids(catalog.sites).unionByName(
        run.new_sites.select(F.col("name").alias("site"), F.col("id").alias("site_id")))


def _all_location_ids(run: SheetRun, catalog: Catalog) -> DataFrame:
    old = catalog.site_locations.select("site_id", F.col("name").alias("location"),
                                        F.col("id").alias("location_id"))
    new = run.new_locations.select("site_id", F.col("name").alias("location"),
                                   F.col("id").alias("location_id"))
    return old.unionByName(new)


def created_devices(run: SheetRun, catalog: Catalog) -> DataFrame:
    """One row per created line, with its device's ids (before address checks)."""
    created = run.lines.where(F.col("outcome") == "created").drop("site_id")
    dev = (created.join(_all_site_ids(run, catalog), "site", "left")
           .join(_all_location_ids(run, catalog), ["site_id", "location"], "left"))
    return (dev.withColumn("tenant", F.lit(run.tenant).cast("string"))
            .withColumn("id", stable_id("devices", "name", "site_id", "tenant"))
            .withColumn("interface_id", stable_id("interfaces", "id", F.lit(INTERFACE_NAME))))


def address_checks(devices: DataFrame, ip_addresses: DataFrame) -> DataFrame:
    """Created devices with an address, marked taken when the text exists or an earlier line has it."""
    return merge.claim_addresses(devices, ip_addresses, "management_ip", "source_file", "line_no")


def inserts(run: SheetRun, catalog: Catalog) -> dict[str, DataFrame]:
    """New catalog rows per table, with stable ids and primary addresses set."""
    devs = created_devices(run, catalog)
    ips = address_checks(devs, catalog.ip_addresses)
    ip_rows = ips.where(F.col("ip_reason").isNull()).select(
        stable_id("ip_addresses", "management_ip").alias("id"),
        F.col("management_ip").alias("address"), F.lit("reserved").alias("status"),
        F.lit(None).cast("string").alias("role"), F.lit("dcim.interface").alias("assigned_object_type"),
        F.col("interface_id").alias("assigned_object_id"))
    primary = ip_rows.select(F.col("assigned_object_id").alias("interface_id"),
                             F.col("id").alias("primary_ip4_id"))
    role_id = run.roles.select("role_id").first()[0]
    device_rows = (devs.where(F.col("site_id").isNotNull()).join(primary, "interface_id", "left")
                   .select("id", "name", "device_type_id", F.lit(role_id).cast("bigint").alias("role_id"),
                           "tenant", "site_id", "location_id", "serial",
                           F.lit(None).cast("string").alias("asset_tag"),
                           F.lit(DEVICE_STATUS).alias("status"),
                           F.create_map(F.lit("AreaRoom"), F.col("area_room")).alias("custom_fields"),
                           "primary_ip4_id"))
    iface_rows = devs.where(F.col("site_id").isNotNull()).select(
        F.col("interface_id").alias("id"), F.col("id").alias("device_id"),
        F.lit(INTERFACE_NAME).alias("name"), F.lit("virtual").alias("type"),
        F.lit(True).alias("enabled"))
    iface_rows = iface_rows.join(catalog.interfaces.select("device_id", "name"),
                                 ["device_id", "name"], "left_anti")
    site_rows = run.new_sites.select("id", "name", F.col("site_slug").alias("slug"), "status",
                                     "region_name", "site_group", "tenant", "time_zone")
    location_rows = run.new_locations.select("id", "site_id", "name",
                                             F.col("location_slug").alias("slug"), "status", "tenant")
    return {
        "sites": check_new_ids(site_rows, catalog.sites.select("id")),
        "site_locations": check_new_ids(location_rows, catalog.site_locations.select("id")),
        "device_roles": check_new_ids(merge.role_rows(run.roles, catalog.device_roles), catalog.device_roles.select("id")),
        "devices": check_new_ids(device_rows, catalog.devices.select("id")),
        "interfaces": check_new_ids(iface_rows, catalog.interfaces.select("id")),
        "ip_addresses": check_new_ids(ip_rows, catalog.ip_addresses.select("id")),
    }


def outcome_log(run: SheetRun, catalog: Catalog) -> DataFrame:
    """(entity, key, outcome, reason) for sites, locations, roles and sheet lines."""
    lines = run.lines
    sites = (lines.select("site").where(F.col("site").isNotNull()).distinct()
             .join(run.new_sites.select(F.col("name").alias("site"), F.lit(True).alias("_new")),
                   "site", "left")
             .select(F.lit("site").alias("entity"), F.col("site").alias("key"),
                     F.when(F.col("_new"), "created").otherwise("skipped_existing").alias("outcome"),
                     F.lit(None).cast("string").alias("reason")))
    pairs = (lines.select("site", "location")
             .where(F.col("site").isNotNull() & F.col("location").isNotNull()).distinct()
             .join(run.new_locations.select("site", F.col("name").alias("location"),
                                            F.lit(True).alias("_new")), ["site", "location"], "left")
             .select(F.lit("location").alias("entity"),
                     F.concat(F.col("site"), F.lit("/"), F.col("location")).alias("key"),
                     F.when(F.col("_new"), "created").otherwise("skipped_existing").alias("outcome"),
                     F.lit(None).cast("string").alias("reason")))
    roles = run.roles.select(F.lit("role").alias("entity"), F.col("role").alias("key"),
                             F.when(F.col("created"), "created").otherwise("skipped_existing")
                             .alias("outcome"), F.lit(None).cast("string").alias("reason"))
    devices = lines.select(F.lit("device").alias("entity"),
                           F.concat(F.col("source_file"), F.lit(":"),
                                    F.col("line_no").cast("string")).alias("key"),
                           "outcome", "reason")
    return sites.unionByName(pairs).unionByName(roles).unionByName(devices)


def execute(spark: SparkSession, catalog: Catalog, sheet_raw: DataFrame, store: DataFrame,
            versions: str, tenant: str | None = DEFAULT_TENANT, role: str = DEFAULT_ROLE,
            defaults: dict | None = None) -> tuple[str, DataFrame]:
    """Run the import: write a new catalog version (with the new store entries) and the log.

    The per-line outcomes and the new dimension rows are written once to the
    shared checkpoint folder, so the table writes that follow do not recompute
    the feed. Returns the version path and the per-line outcomes.
    """
    run = plan(catalog, sheet_raw, store, tenant, role, defaults, eager=True)
    run.lines = materialize(run.lines)
    tables = inserts(run, catalog)
    tables["model_mappings"] = models.new_store_rows(run.labels, store, catalog.device_types,
                                                     "csv", states=("auto",))
    path = catalog_source.publish(spark, catalog, tables, versions, outcome_log(run, catalog))
    return path, run.lines
