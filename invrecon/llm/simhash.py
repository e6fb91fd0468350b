"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

A document's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes have there; similar texts differ in few bits. To find all
fingerprints within ``radius`` bits without comparing everything:

1. Structured masks keep about half of the bits each. They are built so that
   for any ``radius`` positions one mask leaves all of them out. Two
   fingerprints within the radius therefore always agree under some mask, and
   whoever agrees with nobody under any mask has no partner.
2. Those that collide are linked through midpoints: two fingerprints are
   within two bits exactly if some value is within one bit of both. At most 65
   fingerprints are within one bit of a value, so no group grows with the
   data and no pairs are listed within large ones.
3. The links' connected components are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.operators.components import connected_components
from invrecon.session import saved, ship_package
from invrecon.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of UTF-8 ``text``; 0 where it has no word."""
    words = (text or b"").lower().split()   # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, shingles, _HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(at, min(shingles, at + _HASHES_AT_ONCE))], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    most = np.packbits(2 * counts > shingles, bitorder="little")
    return int(most.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn(name, of(F.col(text).cast("binary")))


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Masks (signed) of which, for any ``radius`` bit positions, one has none of them set.

    Every position gets a non-zero vector of ``radius + 1`` bits; the mask of a
    non-zero vector ``v`` holds the positions whose vector has an odd product
    with ``v``. ``radius`` vectors can't span the space, so some ``v`` is even
    with all of them.
    """
    vectors = (1 << radius + 1) - 1
    masks = [sum(1 << i for i in range(bits) if (v & 1 + i % vectors).bit_count() % 2)
             for v in range(1, vectors + 1)]
    return [m - (1 << bits) if m >> bits - 1 else m for m in masks]


def _one_bit_off(value: Column) -> Column:
    """``value`` and the 64 values that differ from it in one bit."""
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << BITS - 1)]
    return F.array(*(value.bitwiseXOR(F.lit(x).cast("long")) for x in flips))


def links(prints: DataFrame) -> DataFrame:
    """``a``, ``b``: links that connect all values of ``fingerprint`` within two bits.

    ``prints`` has distinct values. Values with common midpoints are linked to
    the smallest among them rather than pair by pair.
    """
    keys = prints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in covering_masks()))).alias("mask", "key"))
    shared = saved(keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    colliding = keys.join(shared, ["mask", "key"]).select("fingerprint").distinct()
    around = (colliding.select("fingerprint", F.explode(_one_bit_off(F.col("fingerprint"))).alias("midpoint"))
              .groupBy("midpoint").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1))
    return around.select(F.array_min("near").alias("b"), F.explode("near").alias("a")).where("a <> b").distinct()


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``node`` and ``root``: of the distinct values of ``fingerprint``, those with a near one, and their group."""
    return connected_components(links(prints))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` that links of at most two differing bits reach, the
    document's own included. Texts that are null or have no word share the
    fingerprint 0 and are linked like any other. Repeated rows stay repeated;
    a group of which no row has a ``doc_id`` has a null ``component_id``.
    Other columns are ignored.
    """
    marked = saved(with_fingerprint(docs.select("doc_id", "text")).drop("text"), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    groups = fingerprint_groups(prints)
    named = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = saved(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    of_print = saved(named.join(smallest, "root").select("fingerprint", "component_id"), "group_of_print")
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near copies of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
