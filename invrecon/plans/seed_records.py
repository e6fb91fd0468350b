"""Loading declared dimension records, such as tenants and regions, as whole records.

People declare records in any order, and a record may name parents that are
declared later. A record is created if its name is new and each parent is in
the catalog or is itself created, so records are accepted from the top down
until nothing changes. What is left then names a parent that exists nowhere,
or is part of a circle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.session import fresh_dir, saved
from invrecon.sinks import files
from invrecon.sources.tables import read_table

# Fields that name another record, by dimension, and that record's dimension.
PARENTS = [("tenant", "group", "tenant_group"), ("region", "parent", "region"), ("site_group", "parent", "site_group"),
           ("site", "region", "region"), ("site", "group", "site_group"), ("site", "tenant", "tenant")]
DIMENSIONS = ["tenant_group", "tenant", "region", "site_group", "site", "manufacturer"]
RECORD_SCHEMA = "dimension string, name string, fields map<string,string>"


def known_names(spark: SparkSession, root: str) -> DataFrame:
    """``dimension`` and ``name`` of all that the catalog uses."""
    used = [("site", "sites", "name"), ("region", "sites", "region_name"), ("site_group", "sites", "site_group"),
            ("tenant", "sites", "tenant"), ("tenant", "site_locations", "tenant"), ("tenant", "devices", "tenant"),
            ("manufacturer", "device_types", "manufacturer")]
    names = [read_table(spark, root, table).select(F.lit(dimension).alias("dimension"), F.col(column).alias("name"))
             .distinct() for dimension, table, column in used]
    found = names[0]
    for more in names[1:]:
        found = found.unionByName(more)
    return found.where(F.col("name").isNotNull()).distinct()


def _parents(fields: Column) -> Column:
    """``dimension`` and ``name`` of each parent that a record names."""
    named = [F.when((F.col("dimension") == dimension) & (fields[field] != ""), F.struct(
        F.lit(parent).alias("dimension"), fields[field].alias("name"))) for dimension, field, parent in PARENTS]
    return F.filter(F.array(*named), lambda parent: parent.isNotNull())


def judge(declared: DataFrame, known: DataFrame) -> DataFrame:
    """``declared`` with ``outcome``: skipped_unnamed, skipped_existing, skipped_duplicate, rejected or created."""
    key = ["dimension", "name"]
    firsts = declared.groupBy(*key).agg(F.min("seed_id").alias("first"))
    rows = saved(declared.join(firsts, key, "left").join(known.withColumn("known", F.lit(True)), key, "left"), "seeds")
    stage = (F.when(F.coalesce(F.col("name"), F.lit("")) == "", "skipped_unnamed").when(F.col("known"), "skipped_existing")
             .when(F.col("seed_id") != F.col("first"), "skipped_duplicate")
             .when(~F.coalesce(F.col("dimension").isin(DIMENSIONS), F.lit(False)), "rejected"))
    judged = rows.select(*declared.columns, stage.alias("stage"))
    waiting = saved(judged.where(F.col("stage").isNull()).select(*key, _parents(F.col("fields")).alias("parents")), "waiting")
    accepted, n = known.select(*key), -1
    while (left := waiting.count()) and left != n:   # a round for each level of parents
        n = left
        missing = (waiting.select(*key, F.explode("parents").alias("parent"))
                   .join(accepted.select(F.struct(*key).alias("parent")), "parent", "left_anti").select(*key))
        accepted = saved(accepted.unionByName(waiting.join(missing, key, "left_anti").select(*key)), "accepted")
        waiting = saved(waiting.join(accepted, key, "left_anti"), "waiting")
    created = accepted.withColumn("accepted", F.lit(True))
    return judged.join(created, key, "left").select(*declared.columns, F.coalesce(
        "stage", F.when(F.col("accepted"), "created").otherwise("rejected")).alias("outcome"))


def load_seed_records(spark: SparkSession, root: str, records_path: str | None = None) -> DataFrame:
    """Add the declared records that the catalog lacks to the table at ``records_path``, with all their fields.

    Records that are there already count as known, so a second run adds none.
    Without a path they go to a new folder. Returns a row for every declared
    field with its record's outcome.
    """
    known = known_names(spark, root)
    path = records_path or fresh_dir(spark, "seed-records")
    if files.has_files(spark, path):
        known = known.unionByName(spark.read.schema(RECORD_SCHEMA).parquet(path).select("dimension", "name")).distinct()
    judged = saved(judge(read_table(spark, root, "seed_records").dropDuplicates(["seed_id"]), known), "judged-seeds")
    created = judged.where("outcome = 'created'").select("dimension", "name", "fields")
    if not created.isEmpty():
        created.write.mode("append").parquet(path)
    return judged.select("seed_id", "dimension", "name", "outcome", F.explode_outer("fields").alias("field", "value"))
