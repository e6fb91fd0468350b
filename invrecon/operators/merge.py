"""Inserting what the catalog lacks, without touching existing rows.

Every merge is an anti join of the declared rows against the catalog on the
natural key, plus stable ids for the new rows. Merges are idempotent: running
one again on its own result adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invrecon.functions.ids import stable_id
from invrecon.functions.text import slug


def sync_seed_dimension(declared: DataFrame, target: DataFrame, key: str = "name") -> DataFrame:
    """Target rows unchanged (created false) plus one new row per absent declared key."""
    decl = declared.select(key).where(F.col(key).isNotNull()).distinct()
    new = decl.join(target.select(key), key, "left_anti").withColumn("created", F.lit(True))
    old = target.withColumn("created", F.lit(False))
    return old.unionByName(new, allowMissingColumns=True)


def _slug_checks(rows: DataFrame, taken: DataFrame, scope: list[str]) -> DataFrame:
    """Flag rows whose slug is empty, taken in its scope, or repeated by an earlier name."""
    taken_keys = taken.select(*scope, F.col("slug").alias("_taken")).distinct()
    cond = [rows[c] == taken_keys[c] for c in scope] + [rows["slug"] == taken_keys["_taken"]]
    flagged = (rows.join(taken_keys, cond, "left")
               .select(rows["*"], taken_keys["_taken"].isNotNull().alias("_used")))
    # The first name per slug keeps it: a partially aggregated minimum, so a
    # slug shared by many names is combined map-side, not gathered in one task.
    firsts = rows.groupBy(*scope, "slug").agg(F.min("name").alias("_first"))
    return (flagged.join(firsts, [*scope, "slug"])
            .withColumn("rejected", (F.col("slug") == "") | F.col("_used")
                        | (F.col("name") != F.col("_first")))
            .drop("_used", "_first"))


def _unique_slug(col_slug: str, col_rejected: str, *key: str) -> F.Column:
    """The slug, or for a rejected one a suffix from the key's digest (never empty)."""
    suffix = F.substring(F.md5(F.concat_ws("\u001f", *[F.col(k) for k in key])), 1, 8)
    return F.when(F.col(col_rejected),
                  F.concat_ws("-", F.nullif(F.col(col_slug), F.lit("")), suffix)).otherwise(F.col(col_slug))


def new_sites(names: DataFrame, sites: DataFrame, status: str | None = "planned",
              defaults: dict | None = None) -> DataFrame:
    """Sites named by a feed that the catalog lacks (exact name).

    Columns: id, name, slug, status, region_name, site_group, tenant, time_zone,
    rejected, site_slug (a unique slug used when the site is created anyway).
    """
    defaults = defaults or {}
    new = names.select("name").where(F.col("name").isNotNull()).distinct() \
        .join(sites.select("name"), "name", "left_anti")
    new = new.withColumn("slug", slug("name")).withColumn("_scope", F.lit(1))
    taken = sites.select("slug").withColumn("_scope", F.lit(1))
    checked = _slug_checks(new, taken, ["_scope"]).drop("_scope")
    return checked.select(
        stable_id("sites", "name").alias("id"), "name", "slug",
        F.lit(status).cast("string").alias("status"),
        F.lit(defaults.get("region")).cast("string").alias("region_name"),
        F.lit(defaults.get("site_group")).cast("string").alias("site_group"),
        F.lit(defaults.get("tenant")).cast("string").alias("tenant"),
        F.lit(defaults.get("time_zone")).cast("string").alias("time_zone"),
        "rejected", _unique_slug("slug", "rejected", "name").alias("site_slug"))


def new_locations(pairs: DataFrame, site_ids: DataFrame, locations: DataFrame,
                  status: str = "planned", tenant: str | None = None) -> DataFrame:
    """(site, location) pairs whose site has no location of that exact name.

    ``site_ids`` maps every existing or new site name to its id. Columns: id,
    site_id, site, name, slug, status, tenant, rejected, location_slug.
    """
    p = pairs.select("site", F.col("location").alias("name")).distinct() \
        .join(site_ids.select("site", "site_id"), "site")
    p = p.join(locations.select("site_id", "name"), ["site_id", "name"], "left_anti")
    p = p.withColumn("slug", slug("name"))
    checked = _slug_checks(p, locations.select("site_id", "slug"), ["site_id"])
    return checked.select(
        stable_id("site_locations", "site_id", "name").alias("id"), "site_id", "site", "name",
        "slug", F.lit(status).alias("status"), F.lit(tenant).cast("string").alias("tenant"),
        "rejected", _unique_slug("slug", "rejected", "site_id", "name").alias("location_slug"))


def ensure_roles(role_names: DataFrame, roles: DataFrame) -> DataFrame:
    """Role per distinct name: the existing id, or a new role (created true)."""
    names = role_names.select(F.col("role")).where(F.col("role").isNotNull()).distinct()
    existing = roles.groupBy(F.col("name").alias("role")).agg(F.min("id").alias("_id"),
                                                              F.min("slug").alias("_slug"))
    joined = names.join(existing, "role", "left")
    created = F.col("_id").isNull()
    return joined.select(
        "role",
        F.coalesce("_id", stable_id("device_roles", "role")).alias("role_id"),
        F.coalesce("_slug", slug("role")).alias("slug"),
        created.alias("created"))


def claim_addresses(devices: DataFrame, ip_addresses: DataFrame, address: str, *order: str) -> DataFrame:
    """``devices`` with an ``address``, and ``ip_reason``: ``address_taken`` where they can't have it.

    An address is taken if the catalog holds it or a device earlier in
    ``order``, which tells all devices apart, claims it.
    """
    claims = devices.where(F.col(address).isNotNull())
    held = ip_addresses.select(F.col("address").alias(address)).distinct().withColumn("_held", F.lit(True))
    firsts = claims.groupBy(address).agg(F.min(F.struct(*order)).alias("_first"))
    taken = F.col("_held").isNotNull() | (F.col("_first") != F.struct(*order))
    return (claims.join(held, address, "left").join(firsts, address)
            .withColumn("ip_reason", F.when(taken, F.lit("address_taken"))).drop("_held", "_first"))


def with_unique_slugs(rows: DataFrame, taken: DataFrame, *scope: str) -> DataFrame:
    """``rows`` with a suffix on every slug that is empty, in ``taken`` or another name's, within its ``scope``."""
    scoped = [c.withColumn("_scope", F.lit(1)) for c in (rows, taken)]
    checked = _slug_checks(*scoped, ["_scope", *scope])
    return checked.withColumn("slug", _unique_slug("slug", "rejected", *scope, "name")).select(*rows.columns)


def role_rows(ensured: DataFrame, roles: DataFrame) -> DataFrame:
    """Catalog rows for the roles :func:`ensure_roles` creates."""
    new = ensured.where("created").select(F.col("role_id").alias("id"), F.col("role").alias("name"), "slug")
    return with_unique_slugs(new, roles)
