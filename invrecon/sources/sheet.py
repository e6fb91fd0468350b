"""The spreadsheet feed: landed inventory sheets.

A sheet line keeps every value as text. NA tokens become null, a line whose
Name starts with ``#`` is a comment, and a line with no value at all is blank.
Input order is ``(source_file, line_no)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from invrecon.functions.text import na_to_null

# Sheet header names and the snake-case names the jobs use.
SHEET_COLUMNS = [
    ("Name", "name"),
    ("ManagementIP", "management_ip"),
    ("DeviceType", "device_type"),
    ("SerialNumber", "serial_number"),
    ("Custom_SWVer", "sw_version"),
    ("Custom_Function", "function"),
    ("Site", "site"),
    ("Location", "location"),
    ("AreaRoom", "area_room"),
    ("Comments", "comments"),
]
SNAKE = [s for _, s in SHEET_COLUMNS]


def clean_lines(raw: DataFrame) -> DataFrame:
    """Every landed line, NA tokens nulled, with comment and blank flags.

    Columns: source_file, line_no, raw_name, the snake-case sheet columns,
    is_comment, is_blank.
    """
    cols = [na_to_null(F.col(h)).alias(s) for h, s in SHEET_COLUMNS]
    df = raw.select("source_file", "line_no", F.col("Name").alias("raw_name"), *cols)
    return (df.withColumn("is_comment", F.coalesce(F.col("raw_name").startswith("#"), F.lit(False)))
              .withColumn("is_blank", F.coalesce(*[F.col(s) for s in SNAKE]).isNull()))


def ingest(raw: DataFrame) -> DataFrame:
    """Sheet lines as typed, cleaned text rows; comments and blank lines dropped."""
    return (clean_lines(raw)
            .where(~F.col("is_comment") & ~F.col("is_blank"))
            .select("source_file", "line_no", *SNAKE))


def drop_counts(raw: DataFrame) -> DataFrame:
    """How many comment and blank lines the ingest dropped, per source file."""
    return (clean_lines(raw).groupBy("source_file")
            .agg(F.count_if(F.col("is_comment")).alias("comment_lines"),
                 F.count_if(~F.col("is_comment") & F.col("is_blank")).alias("blank_lines"),
                 F.count(F.lit(1)).alias("lines")))


def normalize(lines: DataFrame) -> DataFrame:
    """The sheet feed's value rules for named lines.

    Name lower-cased (never trimmed), null serial to '', null room to 'TBD'.
    """
    return (lines.where(F.col("name").isNotNull())
            .select("source_file", "line_no",
                    F.lower("name").alias("name"),
                    F.coalesce("serial_number", F.lit("")).alias("serial"),
                    F.coalesce("area_room", F.lit("TBD")).alias("area_room"),
                    "site", "location", "device_type", "management_ip"))


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV sheets by header name, never by position.

    Files are read without a schema so that every value stays text (leading
    zeros kept), with a header, quoted commas and multi-line cells. Each line
    gets its file and a line number so input order survives the scan. Lines
    starting with '#' stay in the result; :func:`ingest` drops them as
    comments, which keeps them countable.
    """
    first = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value",
                                          F.monotonically_increasing_id().alias("at"))
             .groupBy("file").agg(F.min_by("value", "at").alias("header")))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    # One read per distinct header: a CSV scan takes all its files' columns by position.
    sheets = [_read_same_header(spark, group.files) for group in sorted(groups, key=lambda g: g.files)]
    if not sheets:
        return spark.createDataFrame([], ", ".join(["source_file string", "line_no int",
                                                    *(f"`{h}` string" for h, _ in SHEET_COLUMNS)]))
    return reduce(DataFrame.unionByName, sheets)


def _read_same_header(spark: SparkSession, path: list[str]) -> DataFrame:
    """The lines of CSV files that share one header."""
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
          .option("nullValue", "\u0000").option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    present = set(df.columns)
    cols = [(F.col(f"`{h}`") if h in present else F.lit(None).cast(T.StringType())).alias(h)
            for h, _ in SHEET_COLUMNS]
    with_file = df.select(F.col("_metadata.file_path").alias("source_file"),
                          F.monotonically_increasing_id().alias("_pos"), *cols)
    # Line numbers within a file, in scan order. A multi-line CSV file is not
    # splittable, so one task reads each file anyway; numbering per file adds
    # no larger unit of work than the scan itself.
    w = Window.partitionBy("source_file").orderBy("_pos")
    return with_file.withColumn("line_no", F.row_number().over(w).cast("int")).drop("_pos") \
        .select("source_file", "line_no", *[h for h, _ in SHEET_COLUMNS])


def write_sheet_csv(lines: DataFrame, path: str) -> None:
    """Write sheet lines as CSV files with the sheet's own header (for landing and tests)."""
    (lines.select(*[h for h, _ in SHEET_COLUMNS])
     .write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", True).option("nullValue", "").option("emptyValue", "").csv(path))
