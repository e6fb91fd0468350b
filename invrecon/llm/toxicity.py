"""Scoring toxicity by the most similar labelled examples.

A bounded sample of labelled documents is the index. Terms that occur in toxic
examples far more often than chance allows are its vocabulary; words and their
beginnings are terms, so that inflected forms count together. Examples and
documents are TF-IDF vectors over it, and similarity is their cosine.

The inverted index keeps, for every term and block of examples, the largest
weight. Blocks are visited in the order of what they could at most score, and
the search ends when no block can beat the worst of the best examples found: the
result is exact. Near examples vote by similarity; a weak prior vote draws
documents without similar examples to the share of toxic ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.session import saved, ship_package
from invrecon.sources.tables import read_table

MAX_EXAMPLES = 20_000     # labelled documents that are looked at
MAX_TERMS = 4_096         # in the vocabulary
MIN_EVIDENCE = 15.0       # log-likelihood gain of a term; chance gives about one in 3 million
NEIGHBOURS = 15
BLOCK = 64                # examples
PRIOR_VOTES = 0.5
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which end in ``*``."""
    return [word, *(f"{word[:n]}*" for n in _BEGINNINGS if len(word) > n)]


def words_of(text: bytes | None) -> list[str]:
    return _WORD.findall((text or b"").decode("utf-8", "replace").lower())


def _longest_line(text: Column) -> Column:
    return F.array_max(F.transform(F.split(text, "\n"), lambda x: F.struct(F.length(x), F.xxhash64(x))))


def choose_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``limit`` labelled documents, chosen by hash.

    Of documents with the same longest line, which are copies, one stays.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")   # at most `limit` ids
    return texts.groupBy(_longest_line(F.col("text")).alias("like")).agg(
        F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("x")).select("x.*")


def choose_terms(examples: DataFrame, limit: int = MAX_TERMS) -> dict[str, float]:
    """The vocabulary: terms that mark toxic examples, with their inverse document frequency."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                terms = {term for word in set(words_of(text.as_py())) for term in terms_of(word)}
                every.update(terms)
                if label.as_py():
                    toxic.update(terms)
        yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.string()), pa.array(list(every.values()), pa.int64()),
                                          pa.array([toxic[t] for t in every], pa.int64())], ["term", "n", "toxic"])

    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return {}
    share, found = bad / total, F.col("toxic") / F.col("n")
    gain = F.col("toxic") * F.log(found / share) + F.when(found < 1, (F.col("n") - F.col("toxic")) * F.log(
        (1 - found) / (1 - share))).otherwise(0)
    rows = (examples.select(F.col("text").cast("binary"), "toxic").mapInArrow(counted, "term string, n long, toxic long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") > 0) & (found >= 0.5) & (gain >= MIN_EVIDENCE))
            .orderBy(F.desc(gain), "term").limit(limit).collect())   # at most `limit` terms
    return {row.term: math.log((1 + total) / (1 + row.n)) + 1 for row in rows}


class BlockMaxIndex:
    """Examples as vectors over the vocabulary, searched exactly for the largest cosines."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]], prior: float):
        self.idf, self.prior, self.seen = idf, prior, {}
        self.ids = [doc_id for doc_id, _, _ in examples]
        self.labels = np.array([label for _, label, _ in examples], float)
        postings: dict[str, list[tuple[int, float]]] = {}
        for at, (_, _, counts) in enumerate(examples):
            for term, weight in self.weighted(counts).items():
                postings.setdefault(term, []).append((at, weight))
        self.blocks = -(-len(examples) // BLOCK)
        self.postings = {}
        for term, found in postings.items():
            at, weights = np.array([x for x, _ in found]), np.array([w for _, w in found])
            starts = np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)
            used = np.flatnonzero(np.diff(starts))
            self.postings[term] = at, weights, starts, used, np.maximum.reduceat(weights, starts[used])

    def counts(self, words: list[str]) -> dict[str, int]:
        """How often each vocabulary term occurs."""
        counts: Counter[str] = Counter()
        for word, n in Counter(words).items():
            terms = self.seen.get(word)
            if terms is None:
                if len(self.seen) > 500_000:
                    self.seen.clear()
                terms = self.seen[word] = [t for t in terms_of(word) if t in self.idf]
            for term in terms:
                counts[term] += n
        return counts

    def weighted(self, counts: dict[str, int]) -> dict[str, float]:
        """The TF-IDF vector of length 1."""
        weights = {term: (1 + math.log(n)) * self.idf[term] for term, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {term: w / length for term, w in weights.items()}

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Cosine and position of the ``k`` most similar examples; among equal ones any."""
        terms = [(w, self.postings[t]) for t, w in self.weighted(counts).items() if t in self.postings]
        most = np.zeros(self.blocks)
        for weight, (_, _, _, used, largest) in terms:
            most[used] += weight * largest
        best: list[tuple[float, int]] = []
        for block in np.argsort(-most, kind="stable"):
            if most[block] <= 0 or len(best) == k and most[block] <= best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for weight, (at, weights, starts, _, _) in terms:
                own = slice(starts[block], starts[block + 1])
                scores[at[own] - block * BLOCK] += weight * weights[own]
            best += [(float(scores[i]), int(block * BLOCK + i)) for i in np.flatnonzero(scores)]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
        return best

    def score(self, words: list[str]) -> tuple[float, list[int]]:
        """The share of toxic votes, and the examples that voted."""
        counts = self.counts(words)
        near = self.nearest(counts) if counts else []
        votes = sum(s for s, _ in near)
        toxic = sum(s * self.labels[i] for s, i in near)
        return float((toxic + PRIOR_VOTES * self.prior) / (votes + PRIOR_VOTES)), [self.ids[i] for _, i in near]


def build_index(examples: DataFrame) -> BlockMaxIndex:
    """The index over ``examples`` (``doc_id``, ``text``, ``toxic``), a bounded table."""
    ship_package(examples.sparkSession)
    idf = choose_terms(examples)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = BlockMaxIndex(idf, [], 0.0)
        for batch in batches:
            found = [list(reader.counts(words_of(text.as_py())).items()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(
                found, pa.map_(pa.string(), pa.int64()))], ["doc_id", "toxic", "counts"])

    rows = examples.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("toxic").cast("long"))
    prior = examples.agg(F.avg("toxic")).first()[0] or 0.0
    found = rows.mapInArrow(vectors, "doc_id long, toxic long, counts map<string,long>").where(
        F.size("counts") > 0).orderBy("doc_id").collect()   # at most MAX_EXAMPLES rows of a few terms
    return BlockMaxIndex(idf, [(row.doc_id, row.toxic, row.counts) for row in found], prior)


def score_documents(docs: DataFrame, index: BlockMaxIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``evidence``, the examples that voted.

    Whole texts are scored; null and empty ones, like all without a similar
    example, get the share of toxic examples. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)   # bounded by MAX_EXAMPLES and MAX_TERMS

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.score(words_of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array(
                [e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scored, "doc_id long, score double, evidence array<long>")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    index = build_index(saved(choose_examples(docs, labels), "examples"))
    return score_documents(docs, index).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
