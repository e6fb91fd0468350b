"""Reading edited review sheets back.

A review sheet is text that people edit: comments start at a ``#`` that opens
a line or follows white space, and every line indented by two spaces is a
slot, ``key: value``. Keys are model labels or device keys and may hold
colons and outer spaces of their own, so a key ends only at a colon that white
space or the line's end follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.sources.store import CREATE_TYPE_ID

OPEN_VALUES = ["", "CHANGE_ME", "locationId"]     # what a slot holds until a person fills it
SLOT = r"(?s)^  (.*?):(?:\s(.*))?$"


def slot_lines(files: DataFrame) -> DataFrame:
    """Slot lines of whole sheets (``file_id, sheet, saved_at, content``), with 1-based line numbers.

    ``key`` and ``value`` are null where the line has no colon that ends a key.
    """
    lines = files.select("file_id", "sheet", "saved_at", F.posexplode(F.split("content", r"\r?\n")).alias("_at", "raw"))
    text = F.regexp_replace("raw", r"(?s)(^|(?<=\s))#.*$", "")
    value = F.trim(F.regexp_extract("text", SLOT, 2))
    return (lines.select("file_id", "sheet", "saved_at", (F.col("_at") + 1).alias("line"), text.alias("text"))
            .where(F.col("text").startswith("  ") & F.col("text").rlike(r"\S"))
            .withColumn("_slot", F.col("text").rlike(SLOT))
            .select("file_id", "sheet", "saved_at", "line", "text",
                    F.when(F.col("_slot"), F.regexp_extract("text", SLOT, 1)).alias("key"),
                    F.when(F.col("_slot"), F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")).alias("value")))


def read_decisions(spark: SparkSession, sheets: dict[str, str]) -> DataFrame:
    """Filled-in slots of edited sheets, given as name and folder, as decisions (``sheet, key, value, decided_at``).

    A decision is as old as its file.
    """
    files = [spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.lit(sheet).alias("sheet"),
        F.col("_metadata.file_modification_time").alias("saved_at"), F.col("value").alias("content"))
        for sheet, path in sheets.items()]
    lines = slot_lines(reduce(DataFrame.unionByName, files))
    return lines.where(F.col("key").isNotNull() & ~F.col("value").isin(OPEN_VALUES)).select(
        "sheet", "key", "value", F.col("saved_at").alias("decided_at"))


def unreadable(lines: DataFrame) -> DataFrame:
    """Slot lines without a key, for the person who edited the sheet."""
    return lines.where(F.col("key").isNull()).select("file_id", "line", "text")


def decisions(lines: DataFrame, device_types: DataFrame, locations: DataFrame) -> DataFrame:
    """One decision per (sheet, key): the slot saved last, then of the greatest file, then the last line.

    ``state`` is pending (not filled in), create (a new type is wanted), mapped
    (``value_id`` exists in the catalog) or invalid.
    """
    last = (lines.where(F.col("key").isNotNull()).groupBy("sheet", "key")
            .agg(F.max_by(F.struct("value", "saved_at"), F.struct("saved_at", "file_id", "line")).alias("_last"))
            .select("sheet", "key", "_last.*")
            .withColumn("number", F.when(F.col("value").rlike("^[0-9]+$"), F.col("value").try_cast("bigint"))))
    known = device_types.select(F.lit("model_by_id").alias("sheet"), F.col("id").alias("number")).union(
        locations.select(F.lit("location"), "id")).withColumn("_known", F.lit(True))
    state = (F.when(F.col("value").isin(OPEN_VALUES), "pending")
             .when((F.col("sheet") == "model_by_id") & (F.col("value") == str(CREATE_TYPE_ID)), "create")
             .when(F.col("_known"), "mapped").otherwise("invalid"))
    return (last.join(known, ["sheet", "number"], "left").withColumn("state", state)
            .select("sheet", "key", "value", F.when(F.col("state") == "mapped", F.col("number")).alias("value_id"),
                    "state", "saved_at"))
