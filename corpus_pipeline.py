"""From raw documents to a tokenised training mix, in five stages.

Each stage takes all documents that the one before kept and returns a
DataFrame; it is written as Parquet and read again for the next stage. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.llm.line_dedup import without_duplicate_lines
from invrecon.llm.mixing import mix
from invrecon.llm.piece_encoding import encode_documents, read_model
from invrecon.llm.quality import without_junk
from invrecon.llm.simhash import near_duplicates
from invrecon.session import saved
from invrecon.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a key of each row's own that is the same whenever it is read.

    Documents without a ``doc_id``, or with one that others have too, stay
    documents of their own. Rows of a Parquet table are known by file and
    position; anything else is written once with a number for each row.
    """
    try:
        return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("at")))
    except AnalysisException:
        return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def _by_order(keyed: DataFrame) -> DataFrame:
    """``keyed`` with a ``doc_id`` that no two rows share: in the order of the given ids, rows without one last."""
    return keyed.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject and takes boilerplate lines out of the others."""
    return _measured(without_junk(docs))


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated lines out of the texts."""
    found = without_duplicate_lines(_by_order(_keyed(docs))).withColumn("doc_id", F.col("doc_id.doc_id"))
    return _measured(found.select(*docs.columns))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    keyed = _keyed(docs)
    first = near_duplicates(_by_order(keyed)).where("doc_id = component_id").select("doc_id._row")
    return keyed.join(first, "_row").select(*docs.columns)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats each document as often as the mix takes it, to the nearest whole number."""
    keyed = _keyed(docs)
    copies = mix(keyed, keep=("_row",)).select(
        "_row", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("n"))
    return keyed.join(copies.where("n > 0"), "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*docs.columns)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return encode_documents(docs, read_model(), keep_ids=True).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mix", mixing_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
