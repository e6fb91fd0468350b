"""Stable ids for rows an import creates.

A new row's id depends only on its table name and natural key, so a re-run
gives the same id and children can refer to a parent created in the same run
without a global counter (no single-task window, no driver round trip).
The id is the first 15 hex digits of an MD5 digest: a positive 60-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEP = "\u001f"    # unit separator between key parts
_NULL = "\u0000"   # marker for a null key part


def key_text(table: str, *parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(_SEP, F.lit(table), *[F.coalesce(c.cast("string"), F.lit(_NULL)) for c in cols])


def stable_id(table: str, *parts: Column | str) -> Column:
    """Positive 60-bit id from the table name and the natural key."""
    digest = F.substring(F.md5(key_text(table, *parts)), 1, 15)
    return F.conv(digest, 16, 10).cast("bigint")


def check_new_ids(new_rows: DataFrame, existing_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Fail the job if a new id equals an existing id or another new id.

    The check is part of the plan (``raise_error``), so it costs one join of
    the new ids, not an extra action.
    """
    taken = existing_ids.select(F.col(id_col).alias("_taken")).distinct()
    dupes = (new_rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")))
    checked = (new_rows.join(dupes, id_col, "left")
               .join(taken, F.col(id_col) == F.col("_taken"), "left")
               .withColumn("_ok", F.when(F.col("_taken").isNotNull() | (F.col("_n") > 1),
                                         F.raise_error(F.concat(F.lit("id collision: "),
                                                                F.col(id_col).cast("string"))))
                           .otherwise(F.lit(True))))
    return checked.where(F.col("_ok")).drop("_taken", "_n", "_ok")
