"""Reading named tables from a root folder.

A root holds one Parquet table per name (``{root}/{name}.parquet``). Catalog
versions written by :mod:`invrecon.sinks.versions` use the same layout, so
every job can run against the original snapshot or a published version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = ("sites", "site_locations", "device_types", "device_roles",
                  "devices", "interfaces", "ip_addresses")
FEED_TABLES = ("inventory_sheet", "controller_replies", "ap_replies")
STORE_TABLES = ("model_mappings", "review_decisions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
