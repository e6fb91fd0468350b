"""Bulk request bodies for the asset database.

An import's inserts become JSON bodies, one file set per feed, entity and
action, in the order a server needs them: parents first, and devices created
without a primary address, which a later ``update`` body sets once the address
exists. Besides ids, each body names its parents by natural key (site name,
location name, device name), so the bodies can be replayed against a server
that issues its own ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which a server can accept the bodies.
ENTITY_ORDER = ["sites", "site_locations", "device_roles", "device_types", "devices",
                "interfaces", "ip_addresses"]


def _names(catalog_rows: DataFrame, new_rows: DataFrame | None, name_col: str, alias: str,
           *extra: str) -> DataFrame:
    """(id, name) over existing and newly inserted rows of one table."""
    cols = ["id", F.col(name_col).alias(alias), *extra]
    rows = catalog_rows.select(*cols)
    if new_rows is not None:
        rows = rows.unionByName(new_rows.select(*cols))
    return rows


def change_payloads(feed: str, tables: dict[str, DataFrame], catalog) -> DataFrame:
    """(feed, entity, action, step, id, body) for every insert of one import run.

    ``tables`` maps a catalog table name to the rows the run inserts (as the
    import plans return them); ``catalog`` is the catalog the run started from.
    """
    sites = _names(catalog.sites, tables.get("sites"), "name", "site_name")
    locations = _names(catalog.site_locations, tables.get("site_locations"), "name", "location_name")
    devices = _names(catalog.devices, tables.get("devices"), "name", "device_name")
    interfaces = _names(catalog.interfaces, tables.get("interfaces"), "name", "interface_name",
                        "device_id")

    def body(rows: DataFrame, entity: str, action: str = "create") -> DataFrame:
        step = ENTITY_ORDER.index(entity) + (len(ENTITY_ORDER) if action == "update" else 0)
        return rows.select(F.lit(feed).alias("feed"), F.lit(entity).alias("entity"),
                           F.lit(action).alias("action"), F.lit(step).alias("step"),
                           F.col("id"), F.to_json(F.struct(*rows.columns)).alias("body"))

    parts = []
    for entity in ENTITY_ORDER:
        rows = tables.get(entity)
        if rows is None:
            continue
        if entity == "site_locations":
            rows = rows.join(sites.select(F.col("id").alias("site_id"), "site_name"),
                             "site_id", "left")
        elif entity == "devices":
            rows = (rows.drop("primary_ip4_id")
                    .join(sites.select(F.col("id").alias("site_id"), "site_name"), "site_id", "left")
                    .join(locations.select(F.col("id").alias("location_id"), "location_name"),
                          "location_id", "left"))
        elif entity == "interfaces":
            rows = rows.join(devices.select(F.col("id").alias("device_id"), "device_name"),
                             "device_id", "left")
        elif entity == "ip_addresses":
            owner = interfaces.select(F.col("id").alias("assigned_object_id"), "interface_name",
                                      "device_id").join(
                devices.select(F.col("id").alias("device_id"), "device_name"), "device_id", "left")
            rows = rows.join(owner, "assigned_object_id", "left")
        parts.append(body(rows, entity))
    new_devices, new_ips = tables.get("devices"), tables.get("ip_addresses")
    if new_devices is not None and new_ips is not None:
        primary = (new_devices.where(F.col("primary_ip4_id").isNotNull())
                   .select("id", F.col("name").alias("device_name"), "primary_ip4_id")
                   .join(new_ips.select(F.col("id").alias("primary_ip4_id"),
                                        F.col("address").alias("primary_ip4")), "primary_ip4_id"))
        parts.append(body(primary, "devices", "update"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_payloads(payloads: DataFrame, path: str, max_records: int = 1000) -> None:
    """One folder per (step, feed, entity, action) of JSON-lines bodies, at most ``max_records`` per file."""
    (payloads.select(F.format_string("%02d", F.col("step")).alias("step"), "feed", "entity", "action",
                     "body")
     .write.partitionBy("step", "feed", "entity", "action").option("maxRecordsPerFile", max_records)
     .mode("errorifexists").text(path))
