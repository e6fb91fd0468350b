"""Writing review sheets as text for people to edit.

A sheet is a folder of text part files, one line per row, ordered within each
part. A sheet that already exists may hold a person's edits, so it is never
overwritten: writing to an existing sheet raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from invrecon.sinks import files


class SheetExistsError(FileExistsError):
    """The sheet folder exists and may have been edited."""


def write_sheet(rows: DataFrame, text: Column | str, order: list[str], path: str) -> str:
    """Write ``text`` of every row to the sheet at ``path``, refusing to overwrite."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        raise SheetExistsError(f"review sheet {path} exists and may have been edited")
    (rows.sortWithinPartitions(*order).select(text if not isinstance(text, str) else rows[text])
     .write.mode("errorifexists").text(path))
    return path
