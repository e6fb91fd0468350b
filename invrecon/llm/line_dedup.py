"""Removing lines that repeat, exactly or but for one edit, across all documents.

Two lines within a threshold of ``t`` edits agree in at least one of ``t + 1``
segments; here ``t`` is 1. Each line is therefore cut into two halves, once for
partners of its own length and once for partners that are one character
shorter, and the halves, with that length and their place, are the keys of an
index. A line whose keys nobody shares has no partner.

Lines that share a key are verified against the earliest of the key only, by
banded bit-parallel edit distance over what the key leaves open. Where others
remain, the open part is halved again and the key grows by the half that
agrees. After at most the logarithm of a line's length nothing is open and all
lines of a key are partners, so that large families of similar lines cost a few
rows per line and level, never all their pairs, and no partner is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.llm.expressions import let
from invrecon.session import saved
from invrecon.sources.tables import read_table

MIN_CHARS = 20     # shorter lines always stay


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two strings differ by at most one insertion, deletion or replacement.

    The band of the edit matrix holds three diagonals: ``b`` ahead by one
    character, level, and ``a`` ahead by one. For no and for one edit, one bit
    per diagonal says whether the prefixes so far can be matched; a character
    of ``b`` moves all of them at once.
    """
    def step(s: Column, state: Column, i: Column, letter: Column) -> Column:
        agree = sum(F.when(F.get(s, i + d) == letter, F.lit(1 << d + 1)).otherwise(F.lit(0)) for d in (-1, 0, 1))
        none = state["none"].bitwiseAND(agree)
        one = (state["one"].bitwiseAND(agree).bitwiseOR(state["none"])
               .bitwiseOR(F.shiftright(state["none"], 1)).bitwiseOR(F.shiftleft(none, 1)).bitwiseAND(F.lit(7)))
        return F.struct((state["at"] + 1).alias("at"), none.alias("none"), one.alias("one"))

    start = F.struct(F.lit(0).alias("at"), F.lit(2).alias("none"), F.lit(6).alias("one"))
    ahead = F.length(a) - F.length(b)
    final = let(F.split(a, ""), lambda s: F.aggregate(
        F.when(F.length(b) > 0, F.split(b, "")).otherwise(F.array().cast("array<string>")), start,
        lambda state, letter: let(state["at"], lambda i: step(s, state, i, letter))))
    diagonal = F.when(ahead < 0, F.lit(1)).when(ahead == 0, F.lit(2)).otherwise(F.lit(4))
    return (F.abs(ahead) <= 1) & (final["one"].bitwiseOR(final["none"]).bitwiseAND(diagonal) > 0)


def _whole(lines: DataFrame) -> DataFrame:
    """Each ``line`` as it stands for partners of its own length and for those one shorter."""
    n = F.length("line")
    return lines.select("id", "line", F.explode(F.array(
        F.struct(F.lit(False).alias("longer"), n.alias("open")),
        F.struct(F.lit(True).alias("longer"), (n - 1).alias("open")))).alias("as")).select(
            "id", F.col("as.longer"), F.col("as.open"), F.col("line").alias("rest"),
            F.col("as.open").cast("long").alias("key"), F.lit(False).alias("found"))


def _halved(rows: DataFrame) -> DataFrame:
    """The rows with one half of ``rest`` moved into the key, once for either half.

    ``open`` is the length of ``rest`` in the shorter of two partners.
    """
    head = F.greatest(F.lit(1), F.floor(F.col("open") / 2).cast("int"))
    tail = F.greatest(F.lit(1), F.col("open") - F.floor(F.col("open") / 2).cast("int"))
    left = F.length("rest") - tail
    return rows.where("open > 0").select("id", "longer", "found", F.explode(F.array(
        F.struct(F.xxhash64(F.lit("head"), "key", F.substring("rest", F.lit(1), head)).alias("key"),
                 F.substring("rest", head + 1, F.length("rest")).alias("rest"),
                 (F.col("open") - head).alias("open")),
        F.struct(F.xxhash64(F.lit("tail"), "key", F.substring("rest", left + 1, tail)).alias("key"),
                 F.substring("rest", F.lit(1), left).alias("rest"),
                 (F.col("open") - tail).alias("open")))).alias("half")).select("id", "longer", "found", "half.*")


def _near_earlier(rows: DataFrame) -> DataFrame:
    """``id`` of the lines that an earlier line is within one edit of; ``rows`` share keys of the index."""
    found = []
    while True:
        own, longer = F.struct("id", "rest"), F.col("longer")
        groups = saved(rows.groupBy("key").agg(
            F.min(F.when(~longer, own)).alias("same"), F.min(F.when(longer, own)).alias("long"),
            F.min("id").alias("first"), F.max(F.when(~F.col("found"), F.col("id"))).alias("last"))
            .where("same IS NOT NULL AND last > first").drop("first", "last"), "keys")
        if groups.isEmpty():
            break
        near_same = (F.col("same.id") < F.col("id")) & within_one_edit(F.col("rest"), F.col("same.rest"))
        near_long = ~longer & (F.col("long.id") < F.col("id")) & within_one_edit(F.col("rest"), F.col("long.rest"))
        rows = saved(rows.join(groups, "key").withColumn(
            "found", F.col("found") | F.coalesce(near_same, F.lit(False)) | F.coalesce(near_long, F.lit(False)))
            .drop("same", "long"), "verified")
        found.append(rows.where("found").select("id"))
        rows = _halved(rows)
    return reduce(DataFrame.union, found, rows.select("id").limit(0)).distinct()


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(
        F.length("line") >= MIN_CHARS).select(F.struct("doc_id", "at").alias("id"), "line")


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``, the positions (from 0) of its lines that repeat an earlier one.

    Lines are in the order of ``doc_id`` and position. One is a repeat if an
    earlier line of any document equals it or is within one edit of it, even
    where that one is itself a repeat. Lines under 20 characters never are.
    Documents without repeats are left out. Rows with one ``doc_id`` count as one
    document, and their equal lines at one position as one line. Null texts
    have no lines.
    """
    lines = _lines(docs)
    same = [F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")]
    keys = [row.alias(f"k{i}") for i, row in enumerate(_first_keys())]
    first = saved(lines.select("id", *same, *keys).groupBy("h", "g").agg(
        F.min("id").alias("first"), *(F.first(f"k{i}").alias(f"k{i}") for i in range(len(keys)))), "first_lines")
    entries = first.select(F.col("first").alias("id"), F.explode(F.array(
        *(F.col(f"k{i}") for i in range(len(keys))))).alias("key"))
    shared = saved(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared_keys")
    wanted = saved(entries.join(shared, "key").groupBy(F.col("id.doc_id").alias("_id")).agg(
        F.collect_set("id.at").alias("wanted")), "wanted_lines")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", F.explode(let(F.split("text", "\n"), lambda all_lines: F.transform(
        "wanted", lambda at: F.struct(at.alias("at"), F.get(all_lines, at).alias("line"))))).alias("x")).select(
            F.struct("doc_id", F.col("x.at")).alias("id"), F.col("x.line").alias("line"))
    rows = saved(_halved(_whole(texts.distinct())).join(shared, "key"), "index")
    near = saved(_near_earlier(rows), "near_lines").withColumn("near", F.lit(True))
    verdicts = saved(first.join(near, F.col("first") == F.col("id"), "left").select(
        "h", "g", "first", F.coalesce("near", F.lit(False)).alias("near")), "line_verdicts")
    return (lines.select("id", *same).join(verdicts, ["h", "g"]).where("near OR id <> first")
            .groupBy("id.doc_id").agg(F.array_sort(F.collect_set("id.at")).alias("lines")))


def _first_keys() -> list[Column]:
    """The keys that :func:`_halved` gives a whole ``line``, as columns of it."""
    keys = []
    for shorter in (0, 1):
        size = F.length("line") - shorter
        head = F.greatest(F.lit(1), F.floor(size / 2).cast("int"))
        tail = F.greatest(F.lit(1), size - F.floor(size / 2).cast("int"))
        keys.append(F.xxhash64(F.lit("head"), size.cast("long"), F.substring("line", F.lit(1), head)))
        keys.append(F.xxhash64(F.lit("tail"), size.cast("long"),
                               F.substring("line", F.length("line") - tail + 1, tail)))
    return keys


def without_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; see :func:`duplicate_lines`.

    All rows and columns stay; a text of which nothing is left is empty.
    """
    repeats = duplicate_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("_id"), F.col("lines").alias("_repeats"))
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_repeats"), lambda at: F.get(lines, at)), "\n"))
    return docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many lines it has, how many repeat earlier ones, and which."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    repeats = duplicate_lines(docs).withColumnRenamed("doc_id", "id")
    return docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines")).join(
        repeats, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
            "doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).alias("n_repeated"),
            F.coalesce("lines", F.array().cast("array<int>")).alias("repeated"))
