"""The asset catalog as a set of DataFrames, and its published versions.

A catalog version is a folder ``{versions}/v{NNNNNN}`` holding only the rows
that version inserted (one Parquet table per name), plus ``_MANIFEST`` (JSON:
for each table, every layer path from the base snapshot up to this version)
and ``_COMPLETE``, written last. Readers take the newest version that has
``_COMPLETE``, so a run stopped midway leaves nothing visible and can simply
be repeated. Existing rows are never rewritten: a version costs the size of its
inserts, not of the catalog.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from invrecon.sinks import files
from invrecon.sources.tables import CATALOG_TABLES, table_path

COMPLETE = "_COMPLETE"
MANIFEST = "_MANIFEST"
STORE = "model_mappings"


@dataclass
class Catalog:
    sites: DataFrame
    site_locations: DataFrame
    device_types: DataFrame
    device_roles: DataFrame
    devices: DataFrame
    interfaces: DataFrame
    ip_addresses: DataFrame
    layers: dict[str, list[str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def base_layers(root: str) -> dict[str, list[str]]:
    """Layer paths of an original snapshot folder (one Parquet table per name)."""
    names = list(CATALOG_TABLES) + [STORE]
    return {name: [table_path(root, name)] for name in names}


def load_layers(spark: SparkSession, layers: dict[str, list[str]]) -> Catalog:
    tables = {}
    for name in CATALOG_TABLES:
        paths = layers[name]
        base = spark.read.parquet(paths[0])
        tables[name] = (spark.read.schema(base.schema).parquet(*paths)
                        if len(paths) > 1 else base)
    return Catalog(layers=layers, **tables)


def load(spark: SparkSession, root: str) -> Catalog:
    """The original snapshot under ``root``."""
    return load_layers(spark, base_layers(root))


def _version_names(spark: SparkSession, versions: str) -> list[str]:
    return [d for d in files.list_dirs(spark, versions) if d.startswith("v")]


def latest_complete(spark: SparkSession, versions: str) -> str | None:
    """Path of the newest complete version, or None."""
    for name in reversed(_version_names(spark, versions)):
        path = f"{versions}/{name}"
        if files.exists(spark, f"{path}/{COMPLETE}"):
            return path
    return None


def load_version(spark: SparkSession, version_path: str) -> Catalog:
    manifest = json.loads(files.read_text(spark, f"{version_path}/{MANIFEST}"))
    return load_layers(spark, manifest)


def load_current(spark: SparkSession, root: str, versions: str) -> Catalog:
    """The newest complete version under ``versions``, else the base snapshot."""
    path = latest_complete(spark, versions)
    return load_version(spark, path) if path else load(spark, root)


def next_version_path(spark: SparkSession, versions: str) -> str:
    """A new version folder, numbered after every existing one (complete or not)."""
    names = _version_names(spark, versions)
    last = max((int(n[1:]) for n in names if n[1:].isdigit()), default=0)
    return f"{versions}/v{last + 1:06d}"


def publish(spark: SparkSession, parent: Catalog, inserts: dict[str, DataFrame],
            versions: str, outcome_log: DataFrame | None = None) -> str:
    """Write ``inserts`` as a new version on top of ``parent``; return its path.

    The run's ``outcome_log`` becomes part of the version.

    Each insert table is aligned to the parent table's schema, written, and
    listed as a layer; ``_COMPLETE`` is written only after the last table and
    the log.
    """
    path = next_version_path(spark, versions)
    layers = {k: list(v) for k, v in parent.layers.items()}
    for name, rows in inserts.items():
        if name in CATALOG_TABLES:
            schema = parent.table(name).schema
            rows = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        out = table_path(path, name)
        rows.write.mode("errorifexists").parquet(out)
        if files.has_files(spark, out):
            layers.setdefault(name, []).append(out)
    if outcome_log is not None:
        outcome_log.write.mode("errorifexists").parquet(f"{path}/outcome_log")
    files.write_text(spark, f"{path}/{MANIFEST}", json.dumps(layers, indent=1))
    files.write_text(spark, f"{path}/{COMPLETE}", "")
    return path


def merge(spark: SparkSession, versions: str) -> str:
    """Rewrite the newest version's layers as a version with one layer per table; return its path.

    The new version doesn't need the earlier ones. Readers go on with the old
    version until the last table is written and then switch to all tables at
    once. A merge that stops midway, or during which another version was
    published, changes nothing for them.
    """
    source = latest_complete(spark, versions)
    if source is None:
        raise ValueError(f"no complete version under {versions}")
    old = json.loads(files.read_text(spark, f"{source}/{MANIFEST}"))
    path, layers = next_version_path(spark, versions), {}
    for name, paths in old.items():
        schema = spark.read.parquet(paths[0]).schema
        layers[name] = [table_path(path, name)]
        # Small layers are read together, so many small files become few.
        spark.read.schema(schema).parquet(*paths).write.mode("errorifexists").parquet(*layers[name])
    files.write_text(spark, f"{path}/{MANIFEST}", json.dumps(layers, indent=1))
    if latest_complete(spark, versions) != source:
        raise RuntimeError("another version was published during the merge; merge again")
    files.write_text(spark, f"{path}/{COMPLETE}", "")
    return path
