"""Finding personal data by fixed patterns and by contexts learnt from what those find.

E-mail addresses, IP addresses, card numbers and phone numbers that match a
fixed pattern are certain. They are also the seeds for finding identifiers
written in other ways (``jane(at)host.org 7``, ``card 41-11``):

1. Everything that looks like an identifier (words with a digit or an ``@``) is
   listed with its context, the two words before it. Earlier identifiers stand
   there as one and the same word, and so does the start of the text.
2. Contexts and identifiers form a graph. A context is as good for a kind as the
   share of its different identifiers that are known to be of that kind; an
   identifier is as likely of a kind as the good contexts it stands in suggest.
   Both are worked out in turn for a few rounds.
3. What follows a good context is personal data too.

All of it is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.llm.expressions import let, matches
from invrecon.session import saved
from invrecon.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Possessive quantifiers and the looks behind keep the search linear in long runs of one kind of character.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an @, and the groups of digits that follow after single spaces, up to a punctuation mark.
IDENTIFIER = (r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
              r"(?:(?<![\"'>\]},;:!?])\x20[0-9(][0-9().-]*+[\"'>\]}.,;:!?]*+(?!\S))*+")
_START, _EARLIER = "0", "1"   # in contexts; no other word there has a digit
_EDGES = r"^[\"'(<\[{]+|[\"')>\]}.,;:!?]+$"
ROUNDS = 3
MIN_SEEDS = 3             # different known identifiers a context needs
MIN_CONFIDENCE = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (d.cast("int") * (1 + i % 2)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    size = F.length(_digits(value))
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _holds(value: Column, kind: str) -> Column:
    """Whether the first match of the kind's pattern in ``value``, if any, is valid."""
    return let(F.regexp_extract(value, PATTERNS[kind], 0), lambda found: (found != "") & _valid(kind, found))


def _known_spans(text: Column, kind: str) -> Column:
    return F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
                       lambda m: _span(m["start"], F.lit(KINDS.index(kind)), m["end"]))


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.named_struct(F.lit("start"), start.cast("long"), F.lit("kind"), kind.cast("int"), F.lit("end"), end.cast("long"))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _with_words(found: Column) -> Column:
    """:func:`matches` of identifiers as ``start``, ``value`` and ``words``, the two words before each."""
    def end(m: Column) -> Column:
        return F.right(F.rtrim(m["before"], F.lit(" \t\n\r\x0b\x0c")), F.lit(80))

    def words(m: Column, i: Column, all_found: Column) -> Column:
        earlier = F.when(i == 0, F.lit(f"{_START} {_START}")).otherwise(F.concat_ws(
            " ", F.when(i == 1, F.lit(_START)).otherwise(F.lit(_EARLIER)), end(F.get(all_found, i - 1)), F.lit(_EARLIER)))
        return F.regexp_extract(F.lower(F.concat_ws(" ", earlier, end(m))), r"(\S+\s+\S+)\s*$", 1)

    return let(found, lambda all_found: F.transform(all_found, lambda m, i: F.struct(
        m["start"].alias("start"), m["value"].alias("value"), words(m, i, all_found).alias("words"))))


def identifiers(docs: DataFrame) -> DataFrame:
    """What looks like an identifier, with its context and, if a fixed pattern knows it, its kind.

    Returns the row's keys ``doc_id`` and ``text_key``, ``start``, ``end``,
    ``context`` and ``value`` (hashes), and ``kind`` (position in ``KINDS`` or null).
    """
    found = docs.where("text RLIKE '[0-9@]'").select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(
        _with_words(matches(F.col("text"), IDENTIFIER))).alias("m")).select(
            "doc_id", "text_key", F.col("m.start"), F.col("m.value").alias("raw"),
            "m.words", F.regexp_replace("m.value", _EDGES, "").alias("value")).where("value <> ''")
    start = F.col("start") + F.position(F.substring("value", 1, 1), F.col("raw")) - 1
    kind = F.coalesce(*(F.when(_holds(F.col("value"), name), F.lit(i)) for i, name in enumerate(KINDS)))
    return found.select("doc_id", "text_key", start.alias("start"), (start + F.length("value")).alias("end"),
                        F.xxhash64(F.regexp_replace("words", r"\s+", " ")).alias("context"),
                        F.xxhash64(F.lower("value")).alias("value"), kind.alias("kind"))


def learn_contexts(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context``, ``kind`` and ``confidence`` of the contexts that announce a kind of identifier."""
    pairs = saved(found.groupBy("context", "value").agg(F.max("kind").alias("kind")), "context_pairs")
    sizes = saved(pairs.groupBy("context").agg(F.count("*").alias("values")), "context_sizes")
    seeds = pairs.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    beliefs = saved(seeds, "beliefs")
    for last in [False] * (rounds - 1) + [True]:
        support = saved(pairs.select("context", "value").join(beliefs, "value").groupBy("context", "kind").agg(
            F.sum("belief").alias("mass")).where(F.col("mass") >= MIN_SEEDS), "support")
        good = saved(support.join(sizes, "context").select(
            "context", "kind", (F.col("mass") / (F.col("values") + 1)).alias("confidence"))
            .where(F.col("confidence") >= MIN_CONFIDENCE), "contexts")
        if last or good.isEmpty():
            return good
        doubt = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        beliefs = saved(seeds.union(pairs.where("kind IS NULL").select("context", "value").join(good, "context")
                                    .groupBy("value", "kind").agg((1 - doubt).alias("belief"))), "beliefs")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document.

    Returns ``doc_id``, ``known`` (spans that the fixed patterns find) and
    ``learnt`` (further spans, found by their contexts, that overlap none of
    them): arrays of ``start``, ``kind`` (position in ``KINDS``) and ``end``, in
    code points, end exclusive. Null texts count as empty. Repeated rows stay
    repeated and get the same spans.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(identifiers(docs).distinct(), "identifiers")
    best = learn_contexts(found).groupBy("context").agg(F.max_by("kind", "confidence").alias("announced"))
    learnt = saved(found.where("kind IS NULL").join(best, "context").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
            F.collect_set(_span(F.col("start"), F.col("announced"), F.col("end"))).alias("more")), "learnt")
    known = F.concat(*(_known_spans(F.col("text"), kind) for kind in KINDS))
    free = F.filter(F.coalesce("more", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")),
                    lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), known.alias("known"))
            .join(learnt, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "known", free.alias("learnt")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: known spans counted by kind and as a digest, and all spans as text."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    counts = (_count(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.concat("known", "learnt")).alias("spans"))
