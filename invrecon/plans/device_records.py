"""What the catalog, the feeds and site scans say about the same devices, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.functions.text import na_to_null
from invrecon.operators.components import connected_components
from invrecon.operators.reconcile import AP_ROLE_SLUG
from invrecon.plans.ap_import import DEVICE_STATUS
from invrecon.sources import ap as ap_source
from invrecon.sources import controller as ctl_source
from invrecon.sources.tables import read_table

AP_STATE = ["wlc", "site_tag", "sw_version"]


def _clean(value: Column | str) -> Column:
    """Text to compare by: no outer spaces, no NA tokens, lower case."""
    return F.lower(na_to_null(F.trim(value)))


def _short(hostname: Column | str) -> Column:
    """A hostname without its domain."""
    return F.substring_index(hostname, ".", 1)


def _host(address: Column | str) -> Column:
    """An address without its prefix length."""
    return F.regexp_replace(address, "/[0-9]+$", "")


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every device the catalog and the three feeds mention, in comparable text; repeats stay."""
    addresses = read_table(spark, root, "ip_addresses").select(F.col("id").alias("primary_ip4_id"), "address")
    sites = read_table(spark, root, "sites").select(F.col("id").alias("site_id"), F.col("name").alias("site"))
    catalog = (read_table(spark, root, "devices").join(addresses, "primary_ip4_id", "left")
               .join(sites, "site_id", "left").select(F.lit("catalog").alias("source"), "name", "address", "serial", "site"))
    comment = F.coalesce(F.col("Name").startswith("#"), F.lit(False))
    sheet = read_table(spark, root, "inventory_sheet").where(~comment).select(
        F.lit("sheet"), "Name", "ManagementIP", "SerialNumber", "Site")
    entries = ctl_source.entries(read_table(spark, root, "controller_replies")).select(
        F.lit("controller"), "hostname", "managementIpAddress", "serialNumber", F.lit(None).cast("string"))
    aps = ap_source.reports(read_table(spark, root, "ap_replies"), ["ap_name", "ip_addr", "wtp_serial_num"]).select(
        F.lit("ap"), "ap_name", "ip_addr", "wtp_serial_num", "wlc_site")
    named = F.when(F.col("source") == "controller", _short(_clean("name"))).otherwise(_clean("name"))
    return catalog.union(sheet).union(entries).union(aps).select(
        "source", F.nullif(named, F.lit("")).alias("name"), _host(_clean("address")).alias("address"),
        _clean("serial").alias("serial"), _clean("site").alias("site"))


def duplicate_serials(spark: SparkSession, root: str) -> DataFrame:
    """Serial numbers claimed for more than one device name or site: re-labelled, swapped or moved hardware."""
    scans = read_table(spark, root, "asset_scans").select(
        F.lit("scan").alias("source"), _clean("device_name").alias("name"), _clean("serial").alias("serial"),
        _clean("site").alias("site"))
    claims = (_mentions(spark, root).select("source", "name", "serial", "site").unionByName(scans)
              .where(F.col("serial").isNotNull()).distinct())
    spread = claims.groupBy("serial").agg(F.count_distinct("name").alias("n_names"),
                                          F.count_distinct("site").alias("n_sites"))
    return claims.join(spread.where("n_names > 1 OR n_sites > 1"), "serial").select(
        "serial", "source", "name", "site", "n_names", "n_sites")


def link_device_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the catalog and the feeds that describe one physical device, in groups.

    Records are the same device when they share a serial, or both name and
    address, directly or through others. The graph joins serials with
    name/address pairs, not records with each other, so a serial on a million
    records adds no more links than it has distinct pairs. ``device`` is the
    group's smallest serial, or the pair where the group has none.
    """
    records = _mentions(spark, root).select("source", "name", "address", "serial").distinct()
    pair = F.concat("name", F.lit("/"), "address")
    # The leading digit keeps both kinds apart and sorts serials first.
    by_serial, by_pair = F.concat(F.lit("0"), "serial"), F.concat(F.lit("1"), pair)
    nodes = records.select("*", F.coalesce(by_serial, by_pair).alias("node"))
    groups = connected_components(records.select(by_serial.alias("a"), by_pair.alias("b")).distinct())
    grouped = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    facts = grouped.where("root IS NOT NULL").groupBy("root").agg(
        F.count_distinct("serial").alias("n_serials"), F.bool_or(F.col("source") == "catalog").alias("in_catalog"))
    return grouped.join(facts, "root", "left").select(
        "source", "name", "address", "serial", F.substring("root", 2, 2**31 - 1).alias("device"),
        F.coalesce("n_serials", F.lit(0)).alias("n_serials"),
        F.coalesce("in_catalog", F.col("source") == "catalog").alias("in_catalog"))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring rows of equal state, in time order within ``keys``, as one row with their count."""
    order = Window.partitionBy(*keys).orderBy("polled_at", "reply_id")
    state = F.struct(*AP_STATE)
    begins = F.when(F.lag(state).over(order).eqNullSafe(state), 0).otherwise(1)
    numbered = rows.withColumn("_begins", begins).withColumn(
        "_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.min(F.struct("polled_at", "reply_id", *AP_STATE)).alias("_first")
    return numbered.groupBy(*keys, "_run").agg(first, F.sum("n_polls").alias("n_polls")).select(
        *keys, "_first.*", "n_polls")


def ap_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an access point's controller, site tag and software version stayed the same.

    Polls are first merged within each day, so that an access point's whole
    history is sorted as changes and daily rows, not as single polls.
    """
    recs = ap_source.reports(read_table(spark, root, "ap_replies"), ["ap_name", "site_tag_name", "sw_version"])
    named = recs.where(F.col("ap_name").isNotNull()).withColumnRenamed("site_tag_name", "site_tag")
    polls = (named.groupBy("ap_name", "reply_id").agg(F.min_by(F.struct("polled_at", *AP_STATE), "seq").alias("_r"))
             .select("ap_name", "reply_id", "_r.*", F.lit(1).cast("bigint").alias("n_polls"))
             .withColumn("_day", F.to_date("polled_at")))
    periods = _runs(_runs(polls, ["ap_name", "_day"]).drop("_day"), ["ap_name"])
    order = Window.partitionBy("ap_name").orderBy("polled_at", "reply_id")
    return periods.select("ap_name", F.row_number().over(order).alias("period"), *AP_STATE,
                          F.col("polled_at").alias("valid_from"), F.lead("polled_at").over(order).alias("valid_to"),
                          "n_polls")


def _catalog_devices(spark: SparkSession, root: str) -> DataFrame:
    """Catalog devices with ``is_ap`` and the lower-case name that polls are matched by."""
    roles = read_table(spark, root, "device_roles").select(
        F.col("id").alias("role_id"), (F.col("slug") == AP_ROLE_SLUG).alias("_ap"))
    return (read_table(spark, root, "devices").join(roles, "role_id", "left")
            .withColumn("is_ap", F.coalesce("_ap", F.lit(False))).withColumn("key", F.lower("name")).drop("_ap"))


def _polled(spark: SparkSession, root: str) -> DataFrame:
    """What each poll reports under each name it matches; hostnames also match without their domain."""
    aps = ap_source.reports(read_table(spark, root, "ap_replies"),
                            ["ap_name", "wtp_serial_num", "ip_addr", "site_tag_name"])
    entries = ctl_source.entries(read_table(spark, root, "controller_replies"))
    host = F.lower("hostname")
    none = F.lit(None).cast("string")
    return aps.select(
        F.lit(True).alias("is_ap"), F.lower("ap_name").alias("key"), F.col("polled_at").alias("at"), "reply_id",
        (-F.col("seq")).alias("place"), F.col("wtp_serial_num").alias("serial"), F.col("ip_addr").alias("address"),
        F.col("wlc_site").alias("site"), F.col("site_tag_name").alias("site_tag"), "wlc").union(
        entries.select(F.lit(False), F.explode(F.array_distinct(F.array(host, _short(host)))), "fetched_at", "reply_id",
                       -F.col("position"), "serialNumber", "managementIpAddress", none, none, none)
    ).where(F.col("key").isNotNull())


def unreported_devices(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Catalog devices no poll has reported in the last ``days`` before the newest poll."""
    seen = _polled(spark, root).groupBy("is_ap", "key").agg(F.max("at").alias("last_seen"))
    newest = (read_table(spark, root, "ap_replies").select(F.col("polled_at").alias("at"))
              .union(read_table(spark, root, "controller_replies").select("fetched_at")).agg(F.max("at")))
    age = F.unix_micros(newest.scalar()) - F.unix_micros("last_seen")
    return (_catalog_devices(spark, root).join(seen, ["is_ap", "key"], "left")
            .where(F.col("last_seen").isNull() | (age > days * 86_400_000_000))
            .select(F.col("id").alias("device_id"), "name", "site_id", "last_seen"))


def propose_catalog_updates(spark: SparkSession, root: str) -> DataFrame:
    """Values of catalog devices that their newest report fills in or contradicts, one row per field.

    A name that several devices of a kind share proposes nothing, since the
    report may be about any of them.
    """
    newest = _polled(spark, root).groupBy("is_ap", "key").agg(
        F.max_by(F.struct("at", "serial", "address", "site", "site_tag", "wlc"),
                 F.struct("at", "reply_id", "place")).alias("new"))
    devices = _catalog_devices(spark, root)
    single = devices.where(F.col("key").isNotNull()).groupBy("is_ap", "key").agg(
        F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").select("id")
    addresses = read_table(spark, root, "ip_addresses").select(F.col("id").alias("primary_ip4_id"), "address")
    sites = read_table(spark, root, "sites").select(F.col("id").alias("site_id"), F.col("name").alias("site"))
    known = (devices.join(single, "id", "left_semi").join(newest, ["is_ap", "key"])
             .join(addresses, "primary_ip4_id", "left").join(sites, "site_id", "left"))

    def field(name: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), old.alias("old_value"), new.alias("new_value"))

    fields = F.array(
        field("serial", F.col("serial"), F.col("new.serial")),
        field("primary_ip4", _host("address"), _host("new.address")),
        field("site", F.col("site"), F.col("new.site")),
        field("status", F.col("status"), F.when(F.col("is_ap"), DEVICE_STATUS)),
        field("SiteTag", F.col("custom_fields")["SiteTag"], F.col("new.site_tag")),
        field("WLC", F.col("custom_fields")["WLC"], F.col("new.wlc")))
    return (known.select(F.col("id").alias("device_id"), F.col("new.at").alias("reported_at"), F.inline(fields))
            .where((F.col("new_value") != "") & ~F.col("new_value").eqNullSafe(F.col("old_value")))
            .select("device_id", "field", "old_value", "new_value", "reported_at"))
