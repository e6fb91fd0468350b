"""Rejecting junk documents by counts in the text and by lines that many documents share.

Two verdicts meet here. The first looks at one text: too few words, or too
many words in repeated three-word passages. The second looks across
documents: a line that 20 documents of one host carry, however large it is,
is boilerplate (menus, notices); such lines are removed, and a document of
which little is left is rejected.

Copies of a text would make all its lines look like boilerplate. The documents
of a group of near copies therefore count once; removing copies is left to the
near-duplicate operators. Pages that consist mostly of one long notice look like
near copies of one another, too. What tells them apart is a line of their own: in
an edited copy even a changed line begins or ends like that of other copies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.llm.simhash import fingerprint, fingerprint_groups
from invrecon.session import saved, ship_package
from invrecon.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50           # percent of the words
MIN_DOCUMENTS = 20                # a line in fewer documents of a host is never boilerplate
MIN_LEFT = 0.2                    # share of the words that must remain
_BLANKS = b" \t\n\r\x0b\x0c"
END_WORDS = 4                     # at either end of a line, by which an edited line is known
_SYMBOLS = b"#*$%&|<>"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))   # of a character in UTF-8
_SAME = bytes(ord("0") if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines and words in repeated three-word passages."""
    words = text.split()
    word_chars = len(text.translate(None, _BLANKS + _NOT_FIRST_BYTES))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    passages = list(zip(words, words[1:], words[2:]))
    repeated: set[int] = set()
    if len(set(passages)) < len(passages):
        times = Counter(passages)
        for i, passage in enumerate(passages):
            if times[passage] > 1:
                repeated.update((i, i + 1, i + 2))
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), len(repeated)


def line_key(line: bytes) -> int | None:
    """A hash that disregards the case of A-Z, outer and repeated blanks and the values of digits; None without a word."""
    words = line.translate(_SAME).split()
    return _hash(b" ".join(words)) if words else None


def line_ends(line: bytes) -> tuple[int | None, int | None]:
    """Hashes of a line's first and last words, at most half of them each; None for a line under four words."""
    words = line.translate(_SAME).split()
    if len(words) < END_WORDS:
        return None, None
    n = min(END_WORDS, len(words) // 2)
    return tuple(xxhash.xxh32_intdigest(b" ".join(part)) - (1 << 31) for part in (words[:n], words[-n:]))


def without_lines(text: bytes, keys: list[int]) -> bytes:
    """``text`` without the lines that have one of ``keys``."""
    removed = set(keys)
    return b"\n".join(line for line in text.split(b"\n") if line_key(line) not in removed)


def _hash(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _identity(host: str) -> list[Column]:
    """What tells rows apart: those that agree in it get the same verdict."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
            F.coalesce(F.xxhash64(host), F.lit(0)).alias("host")]


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``text_key`` and ``host`` (hashed), the text's ``fingerprint``, and its lines' ``keys`` and ends."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "text_key", "host", "fingerprint", "keys", "begins", "ends"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column(3)]
            lines = [{key: line for line in text.split(b"\n") if (key := line_key(line)) is not None} for text in texts]
            ends = [[line_ends(line) for line in found.values()] for found in lines]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array(map(fingerprint, texts), pa.int64()),
                pa.array([list(found) for found in lines], pa.list_(pa.int64())),
                *(pa.array([[pair[side] for pair in found] for found in ends], pa.list_(pa.int32())) for side in (0, 1))], names)

    return docs.select(*_identity(host), F.col("text").cast("binary")).mapInArrow(
        measure, "doc_id long, text_key long, host long, fingerprint long, keys array<long>, begins array<int>, ends array<int>")


def pages_apart(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """``host``, ``text_key`` and ``own``: texts that look like copies but have lines of their own.

    Only groups of 20 texts or more can matter. A line is a text's own if its
    beginning and its end are each in fewer than 10 texts of the group. Where
    at least half of a group's texts have one, they are pages of one template.
    ``own`` is the same for texts with the same own lines; one of its values,
    for which the group itself stands, is left out.
    """
    group = ["host", "like"]
    texts = documents.select("host", "fingerprint", "text_key").distinct().join(
        copies, F.col("fingerprint") == F.col("node"), "left").select(
            "host", "text_key", F.coalesce("root", "fingerprint").alias("like"))
    large = texts.groupBy(*group).agg(F.count("*").alias("n_texts")).where(F.col("n_texts") >= MIN_DOCUMENTS)
    members = saved(texts.join(large, group), "large_groups")
    lines = saved(documents.join(members, ["host", "text_key"]).select(
        *group, "n_texts", "text_key", F.explode(F.arrays_zip("keys", "begins", "ends")).alias("line"))
        .where("line.begins IS NOT NULL").groupBy(*group, "n_texts", "text_key", F.col("line.keys").alias("key"))
        .agg(F.first("line.begins").alias("begin"), F.first("line.ends").alias("end")), "lines_of_groups")
    different = lines.groupBy(*group, "key").agg(
        F.count("*").alias("n"), F.first("begin").alias("begin"), F.first("end").alias("end"))
    ends = different.select(*group, "key", "n", F.posexplode(F.array("begin", "end")).alias("side", "words"))
    common = ends.groupBy(*group, "side", "words").agg(F.sum("n").alias("n")).where(
        F.col("n") >= MIN_DOCUMENTS // 2).drop("n")
    own_lines = different.select(*group, "key").join(ends.join(common, [*group, "side", "words"]), [*group, "key"], "left_anti")
    own = saved(lines.join(own_lines, [*group, "key"]).groupBy(*group, "n_texts", "text_key").agg(
        F.min("key").alias("own")), "own_lines")
    templates = own.groupBy(*group, "n_texts").agg(F.count("*").alias("n"), F.min("own").alias("first")).where(
        2 * F.col("n") >= F.col("n_texts")).select(*group, "first")
    return own.join(templates, group).where("own <> first").select("host", "text_key", "own")


def boilerplate(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``host`` and ``keys``: the boilerplate lines of each document that has any.

    ``documents`` comes from :func:`measured`. Documents without a host form a
    host of their own.
    """
    copies = saved(fingerprint_groups(saved(documents.select("fingerprint").distinct(), "text_prints")), "text_groups")
    lines = documents.join(copies, F.col("fingerprint") == F.col("node"), "left").select(
        "host", F.coalesce("root", "fingerprint").alias("like"), F.explode("keys").alias("key"))
    apart = saved(pages_apart(documents, copies), "pages_apart")
    more = documents.join(apart, ["host", "text_key"]).select("host", F.col("own").alias("like"), F.explode("keys").alias("key"))
    heavy = saved(lines.unionByName(more).groupBy("host", "key", "like").agg(F.lit(1)).groupBy("host", "key").agg(
        F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("host", "key"), "boilerplate")
    return (documents.select("doc_id", "text_key", "host", F.explode("keys").alias("key")).join(heavy, ["host", "key"])
            .groupBy("doc_id", "text_key", "host").agg(F.collect_set("key").alias("keys")))


def _cleaned(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """The counts of each text, and the text without the lines of ``keys`` with the words left in it."""
    rows = []
    for text, removed in zip(texts, keys):
        counts = text_counts(text or b"")
        if text is not None and removed is not None:
            text = without_lines(text, removed)
        rows.append((*counts, counts[0] if removed is None else len((text or b"").split()), text))
    return pd.DataFrame(rows, columns=[*_COUNTS, "n_left", "text"])


def _judged(docs: DataFrame, host: str) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``_verdict``: the counts, ``base_failed`` and ``kept``."""
    lost = saved(boilerplate(saved(measured(docs, host), "measured")), "boilerplate_lines").select(
        F.struct("doc_id", "text_key", "host").alias("_id"), F.col("keys").alias("_keys"))
    # The list grows with the documents, so it is never broadcast, however short it looks.
    found = docs.withColumn("_own", F.struct(*_identity(host))).join(
        lost.hint("merge"), F.col("_own") == F.col("_id"), "left")
    # Nondeterministic only so that a filter on the verdict doesn't work it out a second time.
    cleaned = F.pandas_udf(_cleaned, ", ".join(f"{name} long" for name in (*_COUNTS, "n_left")) + ", text binary")
    found = found.withColumn("_found", cleaned.asNondeterministic()(F.col("text").cast("binary"), "_keys"))
    n_words, repeated = F.col("_found.n_words"), F.col("_found.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_SHARE * n_words)
    return found.select(
        *(F.col("_found.text").cast("string").alias("text") if name == "text" else name for name in docs.columns),
        F.struct(*(F.col(f"_found.{name}") for name in _COUNTS), failed.alias("base_failed"),
                 (~failed & (F.col("_found.n_left") >= MIN_LEFT * n_words)).alias("kept")).alias("_verdict"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and the cleaned ``text`` for every document.

    ``base_failed``: under 50 words, or more than half of the words in repeated
    passages. ``kept``: not failed, and at least a fifth of the words remain
    without boilerplate lines. ``text`` is what remains; the counts are those of
    the text as given. Null and empty texts have no words and fail. Every row is
    judged by itself, also where ids are missing or repeated. Columns other than
    ``doc_id``, ``text`` and ``host`` are ignored.
    """
    return _judged(docs.select("doc_id", "text", host), host).select("doc_id", "_verdict.*", "text")


def without_junk(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all columns and the cleaned ``text``."""
    return _judged(docs, host).where("_verdict.kept").select(*docs.columns)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text counts, the verdict and the cleaned text of every document."""
    return judge(read_table(spark, sf_dir, "documents"))
