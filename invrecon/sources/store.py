"""The model match store and the edited review sheets.

The match store is an append-only table ``(feed, label, matched_value,
device_type_id, seq)``; the entry with the lowest ``seq`` per feed and label
is the standing match. Review sheets land as cells ``(sheet, key, value,
decided_at)``; the latest cell per sheet and key is the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invrecon.functions.text import trimmed_whole_number

STORE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("matched_value", T.StringType()),
    T.StructField("device_type_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Values of the review sheets with a fixed meaning.
CREATE_TYPE_ID = 99999      # model_by_id: create the type
CREATE_RANK = 99            # model_by_rank: create the type
MAX_RANK = {"csv": 15, "controller": 10, "ap": 5}


def read_store(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The store as the union of its base table and appended parts."""
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*paths)


def standing_matches(store: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per (feed, label): the lowest-seq entry, entry count and conflict flag."""
    if feed is not None:
        store = store.where(F.col("feed") == feed)
    first = F.min_by(F.struct("matched_value", "device_type_id"), "seq")
    return (store.groupBy("feed", "label")
            .agg(first.alias("_first"),
                 F.count(F.lit(1)).alias("n_entries"),
                 (F.count_distinct("device_type_id") > 1).alias("conflicting"))
            .select("feed", "label", "_first.matched_value", "_first.device_type_id",
                    "n_entries", "conflicting"))


def final_decisions(decisions: DataFrame, sheet: str | None = None) -> DataFrame:
    """One row per (sheet, key): the latest cell (ties: the greater value)."""
    if sheet is not None:
        decisions = decisions.where(F.col("sheet") == sheet)
    last = F.max_by(F.struct("value", "decided_at"), F.struct("decided_at", "value"))
    return (decisions.groupBy("sheet", "key").agg(last.alias("_d"))
            .select("sheet", "key", "_d.value", "_d.decided_at"))


def decision_states(decisions: DataFrame) -> DataFrame:
    """Final decisions with ``value_id`` and a per-sheet ``state``."""
    d = final_decisions(decisions).withColumn("value_id", trimmed_whole_number("value"))
    vid = F.col("value_id")
    state = (F.when(F.col("sheet") == "model_by_id",
                    F.when(vid == CREATE_TYPE_ID, "create").when(vid.isNotNull(), "mapped"))
             .when(F.col("sheet") == "model_by_rank",
                   F.when(vid == CREATE_RANK, "create")
                   .when(vid.between(1, MAX_RANK["csv"]), "mapped"))
             .when(F.col("sheet") == "location", F.when(vid.isNotNull(), "mapped"))
             .when(F.col("sheet") == "site_tag",
                   F.when(F.length(F.trim("value")) > 0, "mapped")))
    return d.select("sheet", "key", "value", "value_id",
                    F.coalesce(state, F.lit("pending")).alias("state"), "decided_at")


def read_decision_csv(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """An edited sheet saved as CSV ``key,value``, as decision cells of ``sheet``."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(F.lit(sheet).alias("sheet"), F.col("key"), F.col("value"),
                     F.current_timestamp().alias("decided_at"))
