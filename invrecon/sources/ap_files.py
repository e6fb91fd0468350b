"""Wireless controllers' whole replies, landed as XML files named after controller and poll time.

A file is read as text that is cut at every start tag of an element, not as one
document: a large file is shared out among tasks, and what is broken in one
element, or cut off at the end, leaves the others readable. An element ends
with its end tag or, if that is missing, where the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.session import saved
from invrecon.sources import ap as ap_source

START = "<capwap-data"     # no other element's name may begin like this
WHOLE_ELEMENT = "(?s)^.*?</capwap-data\\s*>"
FILE_NAME = "^(.*)_([0-9]{8}-[0-9]{6})\\.xml$"
FIELDS = [field for field, _ in ap_source.AP_LEAVES]


def land(files: DataFrame, path: str) -> None:
    """Write the ``content`` of every ``file_id`` once, to a folder that keeps its id and ``file_name``."""
    files.dropDuplicates(["file_id"]).select("content", "file_id", "file_name").write \
        .partitionBy("file_id", "file_name").text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every element of the files under ``path``, numbered from 0 in its file (``seq``).

    ``state`` is ``read``, ``broken`` for elements that are not well-formed by
    themselves (their text is in ``xml``), or ``no_aps`` in the one row, without
    ``seq``, of a file that has none. Files that were not written by
    :func:`land` get their id from their path.
    """
    lines = spark.read.option("lineSep", START).text(path)
    if "file_name" not in lines.columns:
        lines = lines.withColumns({"file_id": F.xxhash64("_metadata.file_path"), "file_name": F.col("_metadata.file_name")})
    polled = F.try_to_timestamp(F.concat(F.regexp_extract("file_name", FILE_NAME, 2), F.lit("Z")), F.lit("yyyyMMdd-HHmmssX"))
    keep = ["file_id", "file_name", "polled_at", "block", "row"]
    texts = lines.select(
        F.col("file_id").cast("long"), F.col("file_name").cast("string"), polled.alias("polled_at"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.concat(F.lit(START), F.coalesce(F.nullif(F.regexp_extract("value", WHOLE_ELEMENT, 0), F.lit("")), "value"))
        .alias("xml"))
    parsed = saved(ap_source.parse(texts, keep=keep), "reply-elements")
    # The texts of a block have consecutive rows. A file's first text is what comes before its first element.
    blocks = parsed.groupBy("file_id", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("file_id")
    before = F.sum("n").over(own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file_id", "block", "first", F.coalesce(before, F.lit(0)).alias("before"),
                           F.sum("n").over(own).alias("in_file"))
    seq = (F.col("row") - F.col("first") + F.col("before") - 1).cast("int")
    state = F.when(seq < 0, "no_aps").when(F.col("malformed").isNull(), "read").otherwise("broken")
    return parsed.join(blocks, ["file_id", "block"]).where((seq >= 0) | (F.col("in_file") == 1)).select(
        "file_id", "file_name", F.when(seq >= 0, seq).alias("seq"), state.alias("state"),
        F.when(F.col("polled_at").isNotNull(), F.regexp_extract("file_name", FILE_NAME, 1)).alias("wlc"), "polled_at",
        *[F.when(state == "read", F.col(field)).alias(field) for field in FIELDS],
        F.when(state == "broken", F.col("malformed")).alias("xml"))
