"""Consecutive positions in a global sort order, without one global task.

``row_number()`` over a window with no partition puts every row into a single
task. Here the rows are range-partitioned on the sort columns and sorted
within each partition; ``monotonically_increasing_id`` then numbers them with
the partition index in its upper bits and the row's index within the
partition in its lower 33 bits. The numbered rows are written once (so the
numbering cannot change on a re-read), and the row count of each partition,
one small row per partition, gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.session import materialize

_ROW_BITS = 33   # monotonically_increasing_id keeps the row index in the low 33 bits


def ordinal(df: DataFrame, order_by: list[str], name: str = "pos", start: int = 1) -> DataFrame:
    """``df`` with ``name``: ``start``, ``start + 1``, ... in ascending order of ``order_by``.

    Ties in ``order_by`` are numbered in an arbitrary but fixed order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = materialize(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
                           .withColumn("_mid", F.monotonically_increasing_id())
                           .withColumn("_part", F.shiftright("_mid", _ROW_BITS)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this ordered window holds at most n rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_off") + local + F.lit(start)).alias(name)))
