"""Importing the network controller's switches, in two stages.

Stage 1 (propose) builds two review sheets and leaves the catalog alone: the
ranked catalog candidates for every distinct platform label, and the location
directory with one slot per ``hostname/ip``. People edit the sheets; their
cells land in the review-decision table.

Stage 2 (apply) reads the final decisions and gives every switch record one
outcome, the first that applies:

1. ``skipped_unnamed``   null hostname
2. ``rejected``          null address or platformId (``reason`` names it)
3. ``needs_review``      type or location decision pending (``reason``: type, location)
4. ``skipped_existing``  a device with this hostname, site and no tenant exists
5. ``skipped_duplicate`` an earlier record (fetched_at, reply_id, position) has the key
6. ``created``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invrecon.functions.ids import check_new_ids, stable_id
from invrecon.functions.text import host_cidr, slug, str_pad_right, trimmed_whole_number
from invrecon.operators import matching, merge
from invrecon.session import materialize
from invrecon.sources import controller as ctl_source
from invrecon.sources.catalog import Catalog
from invrecon.sources.store import CREATE_TYPE_ID, final_decisions

REVIEW_K = 10
DEFAULT_MAKER = "Corvane"
INTERFACE_NAME = "Management"
RECORD_ORDER = ["fetched_at", "reply_id", "position"]


# --------------------------------------------------------------------- stage 1

def labels(replies: DataFrame) -> DataFrame:
    """Distinct non-null platform labels of switch records, with record counts."""
    return matching.label_counts(ctl_source.switch_records(replies), "platformId")


def proposals(replies: DataFrame, device_types: DataFrame, k: int | None = REVIEW_K) -> DataFrame:
    """Ranked candidates per label: label, rank, score, model, part_number, device_type_id."""
    ranked = matching.rank_candidates(labels(replies).select("label"),
                                      matching.catalog_targets(device_types, "part_number"), k)
    return ranked.select("label", "rank", "score", "model", F.col("target").alias("part_number"),
                         "device_type_id")


def model_review_text(proposed: DataFrame) -> DataFrame:
    """Per label: the candidate lines in rank order and a ``CHANGE_ME`` slot."""
    line = F.format_string("  #   %4d     %s  %s     %6d", F.col("score"),
                           str_pad_right(F.col("model"), 50),
                           str_pad_right(F.coalesce(F.col("part_number"), F.lit("None")), 25),
                           F.col("device_type_id"))
    grouped = (proposed.groupBy("label")
               .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l")))
    slot = F.concat(F.lit("  "), F.col("label"), F.lit(": CHANGE_ME"))
    return grouped.select(
        "label",
        F.array_join(F.concat(F.transform("_l", lambda x: x["line"]), F.array(slot)), "\n")
        .alias("sheet_text"),
        F.size("_l").alias("n_candidates"))


def location_review_rows(replies: DataFrame, locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Directory lines (one per location) and one pending slot per ``hostname/ip``."""
    site_names = sites.select(F.col("id").alias("site_id"), F.col("name").alias("_site"))
    directory = locations.join(site_names, "site_id", "left").select(
        F.lit("directory").alias("kind"),
        F.concat(F.lit("#Location `"), str_pad_right(F.col("name"), 32), F.lit("` of site `"),
                 str_pad_right(F.coalesce(F.col("_site"), F.lit("None")), 20),
                 F.lit("` is locationId "), F.col("id").cast("string")).alias("line"),
        F.col("id").alias("ref_id"))
    keys = (ctl_source.with_device_key(ctl_source.switch_records(replies))
            .select("device_key").where(F.col("device_key").isNotNull()).distinct())
    devices = keys.select(F.lit("device").alias("kind"),
                          F.concat(F.lit("  "), F.col("device_key"), F.lit(": locationId")).alias("line"),
                          F.lit(None).cast("bigint").alias("ref_id"))
    return directory.unionByName(devices)


# --------------------------------------------------------------------- stage 2

def type_decisions(recs: DataFrame, decisions: DataFrame, device_types: DataFrame,
                   maker: str = DEFAULT_MAKER) -> DataFrame:
    """Per label: state (mapped, create, pending) and the type id it resolves to.

    ``99999`` creates a type once per label from the first record carrying it
    (``new_model``: the record's type; part number the label); when the maker
    already has that model, its id is used instead. Where the record has no
    type, the catalog's ``model`` is the label, so that devices never point at a
    type that isn't created.
    """
    final = final_decisions(decisions, "model_by_id").select(
        F.col("key").alias("label"), trimmed_whole_number("value").alias("value_id"))
    known = device_types.select(F.col("id").alias("value_id"), F.lit(True).alias("_known"))
    d = final.join(known, "value_id", "left")
    first_rec = (recs.where(F.col("platformId").isNotNull())
                 .groupBy(F.col("platformId").alias("label"))
                 .agg(F.min_by("type", F.struct(*RECORD_ORDER)).alias("new_model")))
    existing = device_types.select(F.col("manufacturer").alias("_m"), "model",
                                   F.col("id").alias("_existing_id"))
    created = (d.where(F.col("value_id") == CREATE_TYPE_ID).join(first_rec, "label", "left")
               .withColumn("_m", F.lit(maker)).withColumn("model", F.coalesce("new_model", "label"))
               .join(existing, ["_m", "model"], "left")
               .withColumn("new_id", F.coalesce("_existing_id",
                                                stable_id("device_types", "_m", "model")))
               .select("label", "new_model", "model", "new_id", F.col("_existing_id").isNotNull().alias("exists")))
    out = d.join(created, "label", "left")
    state = (F.when(F.col("value_id") == CREATE_TYPE_ID, "create")
             .when(F.col("_known"), "mapped").otherwise("pending"))
    type_id = (F.when(state == "create", F.col("new_id"))
               .when(state == "mapped", F.col("value_id")))
    return out.select("label", state.alias("type_state"), type_id.alias("device_type_id"),
                      "new_model", "model", "exists")


def new_device_types(types: DataFrame, known: DataFrame, maker: str = DEFAULT_MAKER) -> DataFrame:
    """Catalog rows for the types marked for creation that do not exist yet (once per model)."""
    rows = (types.where((F.col("type_state") == "create") & ~F.col("exists"))
            .groupBy(F.col("device_type_id").alias("id"))
            .agg(F.min(F.struct("label", "model")).alias("_f")))
    named = rows.select("id", F.lit(maker).alias("manufacturer"), F.col("_f.model").alias("name"),
                        slug(F.col("_f.model")).alias("slug"), F.col("_f.label").alias("part_number"))
    return merge.with_unique_slugs(named, known, "manufacturer").withColumnRenamed("name", "model")


def location_decisions(recs: DataFrame, decisions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per record: the decided existing location and its site, else state pending."""
    final = final_decisions(decisions, "location").select(
        F.col("key").alias("device_key"), trimmed_whole_number("value").alias("_loc"))
    locs = locations.select(F.col("id").alias("_loc"), F.col("id").alias("location_id"), "site_id")
    mapped = final.join(locs, "_loc").select("device_key", "location_id", "site_id")
    out = ctl_source.with_device_key(recs).join(mapped, "device_key", "left")
    return out.withColumn("location_state",
                          F.when(F.col("location_id").isNotNull(), "mapped").otherwise("pending"))


@dataclass
class ControllerRun:
    records: DataFrame
    types: DataFrame
    roles: DataFrame


def plan(catalog: Catalog, replies: DataFrame, decisions: DataFrame,
         maker: str = DEFAULT_MAKER, eager: bool = False) -> ControllerRun:
    """Decide stage 2 for every switch record without writing anything.

    With ``eager``, the unwrapped records, type decisions, roles and outcomes
    are written once as they are decided, for runs that go on to write several
    tables from them (the replies are then de-duplicated and unwrapped once).
    """
    keep = materialize if eager else (lambda df: df)
    recs = keep(ctl_source.switch_records(replies))
    types = keep(type_decisions(recs, decisions, catalog.device_types, maker))
    roles = keep(merge.ensure_roles(recs.select("role"), catalog.device_roles))
    located = location_decisions(recs, decisions, catalog.site_locations)
    existing = (catalog.devices.where(F.col("tenant").isNull())
                .select(F.col("name").alias("hostname"), "site_id").distinct()
                .withColumn("_exists", F.lit(True)))
    df = (located.join(types.select(F.col("label").alias("platformId"), "type_state", "device_type_id"),
                       "platformId", "left")
          .join(existing, ["hostname", "site_id"], "left"))
    type_pending = F.coalesce(F.col("type_state"), F.lit("pending")) == "pending"
    stage = (F.when(F.col("hostname").isNull(), "skipped_unnamed")
             .when(F.col("managementIpAddress").isNull() | F.col("platformId").isNull(), "rejected")
             .when(type_pending | (F.col("location_state") == "pending"), "needs_review")
             .when(F.col("_exists"), "skipped_existing"))
    reason = (F.when(F.col("managementIpAddress").isNull(), "managementIpAddress")
              .when(F.col("platformId").isNull(), "platformId")
              .when(type_pending, "type").otherwise("location"))
    df = df.withColumn("_stage", stage)
    firsts = (df.where(F.col("_stage").isNull()).groupBy("hostname", "site_id")
              .agg(F.min(F.struct(*RECORD_ORDER)).alias("_first")))
    df = df.join(firsts, ["hostname", "site_id"], "left")
    is_first = ((F.col("_first.fetched_at") == F.col("fetched_at"))
                & (F.col("_first.reply_id") == F.col("reply_id"))
                & (F.col("_first.position") == F.col("position")))
    outcome = F.coalesce(F.col("_stage"), F.when(is_first, "created").otherwise("skipped_duplicate"))
    out = df.select(
        "reply_id", "position", "fetched_at", "hostname", "managementIpAddress", "platformId",
        "type", "role", "serialNumber", "device_key", "site_id",
        outcome.alias("outcome"),
        F.when(outcome.isin("rejected", "needs_review"), reason).alias("reason"),
        F.when(type_pending, F.lit(None).cast("bigint")).otherwise(F.col("device_type_id"))
        .alias("device_type_id"),
        "location_id")
    return ControllerRun(records=keep(out), types=types, roles=roles)


def _created_addresses(run: ControllerRun) -> DataFrame:
    """The records that become devices, with their ``address``."""
    return run.records.where(F.col("outcome") == "created").withColumn("address", host_cidr("managementIpAddress"))


def inserts(run: ControllerRun, catalog: Catalog, maker: str = DEFAULT_MAKER) -> dict[str, DataFrame]:
    devs = (_created_addresses(run).join(run.roles.select("role", "role_id"), "role", "left")
            .withColumn("id", stable_id("devices", "hostname", "site_id", F.lit(None).cast("string")))
            .withColumn("interface_id", stable_id("interfaces", "id", F.lit(INTERFACE_NAME))))
    ips = merge.claim_addresses(devs, catalog.ip_addresses, "address", *RECORD_ORDER).where(F.col("ip_reason").isNull())
    ip_rows = ips.select(stable_id("ip_addresses", "address").alias("id"), "address",
                         F.lit("reserved").alias("status"), F.lit("vip").alias("role"),
                         F.lit("dcim.interface").alias("assigned_object_type"),
                         F.col("interface_id").alias("assigned_object_id"))
    primary = ip_rows.select(F.col("assigned_object_id").alias("interface_id"),
                             F.col("id").alias("primary_ip4_id"))
    device_rows = devs.join(primary, "interface_id", "left").select(
        "id", F.col("hostname").alias("name"), "device_type_id", "role_id",
        F.lit(None).cast("string").alias("tenant"), "site_id", "location_id",
        F.coalesce("serialNumber", F.lit("")).alias("serial"), F.lit(None).cast("string").alias("asset_tag"),
        F.lit("active").alias("status"),
        F.create_map().cast("map<string,string>").alias("custom_fields"), "primary_ip4_id")
    iface_rows = devs.select(F.col("interface_id").alias("id"), F.col("id").alias("device_id"),
                             F.lit(INTERFACE_NAME).alias("name"), F.lit("virtual").alias("type"),
                             F.lit(True).alias("enabled"))
    return {
        "device_types": check_new_ids(new_device_types(run.types, catalog.device_types, maker),
                                      catalog.device_types.select("id")),
        "device_roles": check_new_ids(merge.role_rows(run.roles, catalog.device_roles), catalog.device_roles.select("id")),
        "devices": check_new_ids(device_rows, catalog.devices.select("id")),
        "interfaces": check_new_ids(iface_rows, catalog.interfaces.select("id")),
        "ip_addresses": check_new_ids(ip_rows, catalog.ip_addresses.select("id")),
    }


def outcome_log(run: ControllerRun, catalog: Catalog) -> DataFrame:
    """(entity, key, outcome, reason) for switch records and roles.

    A created switch whose address another device has gets no address; its
    reason is ``address_taken``.
    """
    taken = merge.claim_addresses(_created_addresses(run), catalog.ip_addresses, "address", *RECORD_ORDER).where(
        "ip_reason IS NOT NULL").select("reply_id", "position", "ip_reason")
    recs = run.records.join(taken, ["reply_id", "position"], "left").select(
        F.lit("device").alias("entity"),
        F.concat(F.col("reply_id").cast("string"), F.lit(":"), F.col("position").cast("string")).alias("key"),
        "outcome", F.coalesce("reason", "ip_reason").alias("reason"))
    roles = run.roles.select(F.lit("role").alias("entity"), F.col("role").alias("key"),
                             F.when(F.col("created"), "created").otherwise("skipped_existing").alias("outcome"),
                             F.lit(None).cast("string").alias("reason"))
    return recs.unionByName(roles)
