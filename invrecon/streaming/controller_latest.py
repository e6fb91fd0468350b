"""Latest reported state of each controller-managed device, kept as replies land.

The landed reply table is read as a file stream. Each micro-batch writes two
small partial results under ``{state}/…/epoch={batch_id}``: the best record
per hostname in the batch, and the distinct (hostname, reply_id) pairs. Both
merge exactly across batches (``max_by`` on fetched_at, reply_id, position;
a distinct count of pairs), so the current state is a re-aggregation of the
partials, batch sizes do not matter, and a reply landing late never
overrides a newer one. A replayed batch overwrites its own epoch folder, and
the stream's checkpoint records which files were consumed, so a restart
resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.session import fresh_dir
from invrecon.sources import controller as ctl_source
from invrecon.sources.tables import read_table

STATE_FIELDS = ["managementIpAddress", "platformId", "role", "family", "serialNumber",
                "fetched_at", "reply_id", "position"]


def _order() -> F.Column:
    return F.struct("fetched_at", "reply_id", (-F.col("position")).alias("_neg_pos"))


def batch_partials(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    recs = ctl_source.records(batch).where(F.col("hostname").isNotNull())
    best = recs.groupBy("hostname").agg(F.max_by(F.struct(*STATE_FIELDS), _order()).alias("_r")) \
        .select("hostname", "_r.*")
    pairs = recs.select("hostname", "reply_id").distinct()
    return best, pairs


def start(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1):
    """Start the stream over landed reply files; returns the running query."""
    stream = (spark.readStream.schema(ctl_source.REPLY_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        best, pairs = batch_partials(batch)
        best.write.mode("overwrite").parquet(f"{state}/best/epoch={batch_id}")
        pairs.write.mode("overwrite").parquet(f"{state}/pairs/epoch={batch_id}")

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current(spark: SparkSession, state: str) -> DataFrame:
    """The merged state: one row per hostname with its latest record and reply count."""
    best = spark.read.parquet(f"{state}/best").drop("epoch")
    merged = best.groupBy("hostname").agg(F.max_by(F.struct(*STATE_FIELDS), _order()).alias("_r")) \
        .select("hostname", "_r.*")
    counts = (spark.read.parquet(f"{state}/pairs").select("hostname", "reply_id").distinct()
              .groupBy("hostname").agg(F.count(F.lit(1)).alias("n_replies")))
    return merged.join(counts, "hostname").select(
        "hostname", "managementIpAddress", "platformId", "role", "family", "serialNumber",
        "fetched_at", "n_replies")


def land_in_order(replies: DataFrame, path: str) -> None:
    """Land a reply table in landed_at order, in as many files as its size needs (to drive a stream)."""
    replies.repartitionByRange("landed_at").sortWithinPartitions("landed_at") \
        .write.mode("errorifexists").parquet(path)


def stream_controller_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reply table in landed_at order, then return the merged latest state."""
    work = fresh_dir(spark, "controller-stream")
    land_in_order(read_table(spark, root, "controller_replies"), f"{work}/landing")
    query = start(spark, f"{work}/landing", f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return current(spark, f"{work}/state")
