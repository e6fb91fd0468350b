"""Appending accepted matches to the model match store.

The store is append-only: new entries go into a new Parquet part under the
store's folder, and existing parts are never rewritten. When no entry is new,
nothing is written at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append(new_rows: DataFrame, store_path: str) -> bool:
    """Append ``new_rows`` to the store at ``store_path``; False when there was nothing new."""
    if new_rows.isEmpty():
        return False
    new_rows.select("feed", "label", "matched_value", "device_type_id", "seq") \
        .write.mode("append").parquet(store_path)
    return True
