"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. A source whose target is above its
size gives all its documents for each complete epoch; what is left of the
target comes from its documents in random order. That order is that of
Efraimidis and Spirakis: a document's key is ``u ** (1 / quality)`` for a
uniform ``u``, largest first, so better documents tend to come early.

The running sum of sizes along that order says which documents are in. No task
sees a whole source: keys are cut into equal ranges, the sums of ranges are
added up first, and each range then only orders its own documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.operators.ordering import ordinal
from invrecon.session import saved
from invrecon.sources.tables import read_table

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)               # of the sources in ascending order, repeating
RANGE_ROWS = 500                  # documents in a range of keys, on average
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_length_quality(chars: Column, words: Column) -> Column:
    """A weight from 1 to 3 that is largest where words have about six characters, as in prose."""
    off = F.abs(chars / F.greatest(words, F.lit(1)) - 7)   # with the blank behind each word
    return F.coalesce(3 - F.least(off / 2, F.lit(2.0)), F.lit(1.0))


def _targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``words``, ``weight``) with ``target``; what is above a source's limit goes to the rest by weight."""
    limit = max_epochs * F.col("words")
    total, weights = sources.agg(F.sum("words"), F.sum("weight")).first()
    left, level = total, 0.0   # level: words for a weight of 1
    while weights:
        level = float(left) / float(weights)
        at_limit = limit <= F.col("weight") * level
        limited, free = sources.agg(F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if free == weights:
            break
        left, weights = total - (limited or 0), free
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def mix(docs: DataFrame, quality: Column | None = None, max_epochs: int = MAX_EPOCHS,
        weights: tuple[float, ...] = WEIGHTS, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words of the text, null: 0),
    ``source_size``, ``target`` and ``taken``. The targets share all words by
    weight; none is above ``max_epochs`` times its source. ``taken`` counts a
    word as often as it is taken. The document at which the target is reached
    gives only the words that are missing, so a source misses its target by
    less than one word. ``quality`` weighs documents and should stay between 1
    and 3. A null source is a source of its own and comes last. Reruns agree;
    repeated rows are sampled as documents of their own, and among equal keys
    the lower ``doc_id`` is first. Columns named in ``keep`` are returned too.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    given = [] if quality is None else [quality.cast("double").alias("quality")]
    quality = F.col("quality") if given else word_length_quality(F.col("chars"), F.col("size"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = saved(docs.select(
        "doc_id", *keep, "source", F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"),
        size.alias("size"), F.length("text").alias("chars"), uniform.alias("uniform"), *given)
                 .withColumn("key", F.pow("uniform", 1 / quality)).drop("uniform", "chars", "quality"), "sizes")
    sizes = rows.groupBy("none", "name").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights) + 1).cast("int"))
    sources = saved(_targets(saved(ordinal(sizes, ["none", "name"], "at", 0).withColumn("weight", weight), "sources"),
                             max_epochs), "targets")

    total = rows.count()
    ranges = max(1, total // RANGE_ROWS)
    ranged = rows.withColumn("range", F.floor((1 - F.col("key")) * ranges))
    earlier = Window.partitionBy("none", "name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(ranged.groupBy("none", "name", "range").agg(F.sum("size").alias("in_range"))
                   .withColumn("start", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
                   .join(sources.select("none", "name", "words", "target"), ["none", "name"]), "range_starts")
    inside = (Window.partitionBy("none", "name", "range").orderBy(F.desc("key"), "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.floor(F.col("target") / F.greatest("words", F.lit(1)))
    rest = F.round(F.col("target") - epochs * F.col("words")).cast("long")
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (ranged.join(starts, ["none", "name", "range"])
            .withColumn("before", before)
            .select("doc_id", *keep, "source", "size", F.col("words").alias("source_size"), "target",
                    (epochs * F.col("size") + F.least("size", F.greatest(F.lit(0), rest - F.col("before"))))
                    .cast("long").alias("taken")))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix(read_table(spark, sf_dir, "documents"))
