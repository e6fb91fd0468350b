"""Resolving a feed's free-text model labels to device types.

Order of precedence per distinct label: the stored match (lowest seq), then an
automatic containment match (first by model, then id), then a person's rank
choice on the fuzzy-ranked candidates, then "create" (choice 99), else
"pending". Only labels that reach the choice step are scored, and only when a
choice in range exists for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.operators import matching
from invrecon.operators.ordering import ordinal
from invrecon.session import materialize
from invrecon.sources import ap as ap_source
from invrecon.sources import controller as ctl_source
from invrecon.sources import sheet as sheet_source
from invrecon.sources.store import MAX_RANK, STORE_SCHEMA, final_decisions, standing_matches
from invrecon.functions.text import trimmed_whole_number

# Which catalog column a feed's labels are matched against.
TARGET = {"csv": "part_number", "controller": "part_number", "ap": "model"}


def feed_labels(feed: str, *, sheet_raw: DataFrame | None = None,
                ap_replies: DataFrame | None = None,
                controller_replies: DataFrame | None = None) -> DataFrame:
    """Distinct labels of a feed with the number of feed rows carrying each.

    csv: DeviceType of every sheet line (NA tokens null); ap: model leaf of
    distinct elements; controller: platformId of switch-family records.
    """
    if feed == "csv":
        return matching.label_counts(sheet_source.clean_lines(sheet_raw), "device_type")
    if feed == "ap":
        return matching.label_counts(ap_source.records(ap_replies), "model")
    if feed == "controller":
        return matching.label_counts(ctl_source.switch_records(controller_replies), "platformId")
    raise ValueError(f"unknown feed {feed!r}")


def stored_or_auto(labels: DataFrame, store: DataFrame, device_types: DataFrame,
                   feed: str) -> DataFrame:
    """``(label, device_type_id, matched_value, state)`` with state 'stored', 'auto' or null."""
    stored = standing_matches(store, feed).select(
        "label", F.col("device_type_id").alias("_sid"), F.col("matched_value").alias("_sval"))
    catalog = matching.catalog_targets(device_types, TARGET[feed])
    auto = matching.auto_match(labels.select("label"), catalog).select(
        "label", F.col("device_type_id").alias("_aid"), F.col("target").alias("_aval"))
    joined = labels.join(stored, "label", "left").join(auto, "label", "left")
    state = F.when(F.col("_sid").isNotNull(), "stored").when(F.col("_aid").isNotNull(), "auto")
    return joined.select(
        "*", state.alias("state"),
        F.coalesce("_sid", "_aid").alias("device_type_id"),
        F.when(F.col("_sid").isNotNull(), F.col("_sval")).otherwise(F.col("_aval")).alias("matched_value"),
    ).drop("_sid", "_sval", "_aid", "_aval")


def rank_choices(decisions: DataFrame) -> DataFrame:
    """Final model_by_rank decision per label: (label, value, value_id)."""
    return (final_decisions(decisions, "model_by_rank")
            .select(F.col("key").alias("label"), "value",
                    trimmed_whole_number("value").alias("value_id")))


def resolve(labels: DataFrame, store: DataFrame, device_types: DataFrame,
            decisions: DataFrame, feed: str) -> DataFrame:
    """One row per label: label, state, device_type_id, n_rows (plus matched_value)."""
    base = materialize(stored_or_auto(labels, store, device_types, feed))
    open_labels = base.where(F.col("state").isNull()).select("label")
    max_rank = MAX_RANK[feed]
    choices = rank_choices(decisions).join(open_labels, "label", "left_semi")
    to_score = choices.where(F.col("value_id").between(1, max_rank)).select("label")
    catalog = matching.catalog_targets(device_types, TARGET[feed])
    ranked = matching.rank_candidates(to_score, catalog, k=max_rank)
    chosen = matching.apply_rank_choices(choices, ranked, max_rank).select(
        "label", F.col("state").alias("_cstate"), F.col("device_type_id").alias("_cid"))
    out = base.join(chosen, "label", "left")
    state = F.coalesce(F.col("state"),
                       F.when(F.col("_cstate") == "mapped", "chosen")
                       .when(F.col("_cstate") == "create", "create"),
                       F.lit("pending"))
    return out.select("label", state.alias("state"),
                      F.coalesce("device_type_id", "_cid").alias("device_type_id"),
                      "n_rows", "matched_value")


def new_store_rows(resolved: DataFrame, store: DataFrame, device_types: DataFrame,
                   feed: str, states: tuple[str, ...] = ("auto", "chosen")) -> DataFrame:
    """Store rows for newly accepted matches not already stored for the feed.

    ``seq`` continues after the largest existing seq, in label order.
    """
    new = (resolved.where(F.col("state").isin(*states))
           .join(store.where(F.col("feed") == feed).select("label"), "label", "left_anti"))
    target = TARGET[feed]
    values = device_types.select(F.col("id").alias("device_type_id"), F.col(target).alias("_val"))
    new = new.join(values, "device_type_id", "left")
    top = store.agg(F.max("seq")).first()[0] or 0
    rows = new.select(
        F.lit(feed).alias("feed"), "label",
        F.coalesce("_val", "matched_value").alias("matched_value"),
        "device_type_id")
    return ordinal(rows, ["label"], "seq", start=top + 1).withColumn("seq", F.col("seq").cast("bigint"))


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORE_SCHEMA)
