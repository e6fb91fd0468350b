"""The network controller feed: landed device-list replies.

Each landed reply holds a ``response`` array of device entries. A reply landed
twice counts once; entries keep their 0-based position so "first in input
order" is ``(fetched_at, reply_id, position)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invrecon.functions.text import device_key

SWITCH_FAMILY = "Switches and Hubs"

ENTRY_FIELDS = ["hostname", "managementIpAddress", "platformId", "type", "role", "family",
                "serialNumber", "softwareVersion", "reachabilityStatus"]

ENTRY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ENTRY_FIELDS])

REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("controller", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("response", T.ArrayType(ENTRY_SCHEMA)),
])

RECORD_COLUMNS = ["reply_id", "position", "controller", "fetched_at", "hostname",
                  "managementIpAddress", "platformId", "type", "role", "family", "serialNumber"]


def entries(replies: DataFrame) -> DataFrame:
    """One row per response entry with its position, re-landed copies included."""
    exploded = replies.select("reply_id", "controller", "fetched_at", "landed_at",
                              F.posexplode("response").alias("position", "e"))
    return exploded.select("reply_id", F.col("position").cast("int").alias("position"),
                           "controller", "fetched_at", "landed_at",
                           *[F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS])


def once(recs: DataFrame) -> DataFrame:
    """Entries of a reply that landed more than once, counted once."""
    return recs.dropDuplicates(["reply_id", "position"])


def records(replies: DataFrame) -> DataFrame:
    """One row per response entry of distinct replies, with its position."""
    return once(entries(replies))


def ingest(replies: DataFrame) -> DataFrame:
    return records(replies).select(*RECORD_COLUMNS)


def filter_family(recs: DataFrame, family: str = SWITCH_FAMILY) -> DataFrame:
    """Records of one family, compared exactly; a null family never matches."""
    return recs.where(F.col("family") == F.lit(family))


def switch_records(replies: DataFrame, family: str = SWITCH_FAMILY) -> DataFrame:
    return once(filter_family(entries(replies), family))


def with_device_key(recs: DataFrame) -> DataFrame:
    return recs.withColumn("device_key", device_key("hostname", "managementIpAddress"))


def read_reply_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read landed JSON replies, one a line, with a declared schema.

    Returns ``(good, quarantined)``: replies that parse and carry a reply id,
    and the raw text of every other line that is not blank.
    """
    schema = T.StructType(REPLY_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    lines = spark.read.text(path).where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("source_file"), "value",
        F.from_json("value", schema, {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("r"))
    usable = F.col("r._corrupt_record").isNull() & F.col("r.reply_id").isNotNull()
    return lines.where(usable).select("r.*").drop("_corrupt_record"), lines.where(~usable).select("source_file", "value")
