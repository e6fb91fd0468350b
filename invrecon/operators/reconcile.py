"""Set-based reconciliation of feed values with catalog dimensions.

Dimension tables (sites, locations, roles, types) are bounded: they do not grow
with the feeds. Joins against them are left to Catalyst and AQE, which
broadcast them from their measured size; feed-sized joins stay shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invrecon.operators.ordering import ordinal

AP_ROLE_SLUG = "wireless-access-point"


def distinct_values(rows: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    return rows.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()


def sorted_positions(values: DataFrame, column: str) -> DataFrame:
    """1-based position of each distinct value in ascending binary order."""
    return ordinal(values, [column], "pos").withColumn("pos", F.col("pos").cast("int"))


def distinct_site_locations(lines: DataFrame) -> DataFrame:
    """Distinct (site, location) pairs, dropping a pair only when both are null."""
    pairs = lines.select("site", "location").where(
        F.col("site").isNotNull() | F.col("location").isNotNull()).distinct()
    return pairs.withColumn("half_null", F.col("site").isNull() != F.col("location").isNull())


def location_directory(locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Every location whose site exists, with its id and its site's name."""
    return (locations.join(sites.select(F.col("id").alias("site_id"), F.col("name").alias("site")),
                           "site_id")
            .select(F.col("name").alias("location"), F.col("id").alias("location_id"), "site"))


def resolve_by_name(names: DataFrame, dim: DataFrame, key: str = "name") -> DataFrame:
    """Name to id: ``unique`` when exactly one row has the name, else ``unknown`` or ``ambiguous``."""
    grouped = dim.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("id").alias("_id"))
    joined = names.join(grouped, names["name"] == grouped["_k"], "left")
    status = (F.when(F.col("_n").isNull(), "unknown").when(F.col("_n") == 1, "unique")
              .otherwise("ambiguous"))
    return joined.select("name", F.when(F.col("_n") == 1, F.col("_id")).alias("id"),
                         status.alias("status"))


def ap_role_ids(roles: DataFrame, slug: str = AP_ROLE_SLUG) -> DataFrame:
    return roles.where(F.col("slug") == slug).select(F.col("id").alias("role_id"))


def existing_access_points(devices: DataFrame, roles: DataFrame, slug: str = AP_ROLE_SLUG) -> DataFrame:
    """Catalog devices whose role has the access-point slug."""
    return devices.join(ap_role_ids(roles, slug), "role_id", "left_semi")


def site_ids(sites: DataFrame, column: str = "site") -> DataFrame:
    """``(site name, site_id)`` for an exact-name join."""
    return sites.select(F.col("name").alias(column), F.col("id").alias("site_id"))


def resolve_site_location(lines: DataFrame, sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds site_id (exact site name) and location_id (exact name within that site)."""
    locs = locations.select(F.col("site_id").alias("_ls"), F.col("name").alias("_ln"),
                            F.col("id").alias("location_id"))
    with_site = lines.join(site_ids(sites), "site", "left")
    return (with_site.join(locs, (F.col("site_id") == F.col("_ls")) & (F.col("location") == F.col("_ln")),
                           "left").drop("_ls", "_ln"))


def first_interface(interfaces: DataFrame, name: str) -> DataFrame:
    """``(device_id, interface_id)``: lowest-id interface with exactly this name."""
    return (interfaces.where(F.col("name") == name).groupBy("device_id")
            .agg(F.min("id").alias("interface_id")))
