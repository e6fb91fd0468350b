"""Counting the tokens of texts under a unigram vocabulary.

The best split of a word into vocabulary entries is found from left to right:
a prefix's score is the best of a shorter prefix's score plus that of the
entry between them. It depends on the prefix alone, so a trie of the different
words holds it once for all words that begin alike; the node at a word's end
holds its number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.llm.piece_encoding import BLANK, read_model, words_of
from invrecon.session import ship_package
from invrecon.sources.tables import read_table

UNKNOWN_PENALTY = 10.0
MAX_NODES = 2_000_000         # of a Python worker's trie; beyond that it starts anew, which only costs time
MAX_TRIE_CHARS = 256         # of a word in the trie; longer ones leave no nodes
REMEMBERED_CHARS = 20_000_000   # of all whole words; text without spaces is one long word


def rank_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities for a vocabulary file's entries, which it lists from common to rare.

    By Zipf's law an entry's probability falls with its rank.
    """
    import sentencepiece

    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {lib.id_to_piece(i): -math.log(2.0 - lib.get_score(i)) for i in range(lib.get_piece_size())
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}


class CountingTrie:
    """The different words seen so far, with the best score and token count of every prefix."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        sizes: dict[str, set[int]] = {}
        for entry in scores:
            sizes.setdefault(entry[-2:], set()).add(len(entry))
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}   # by last letters
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Start anew: node 0 is the empty prefix."""
        self.children: dict[int, int] = {}   # by parent node and letter
        self.score, self.tokens = [0.0], [0]
        self.ends: dict[str, int] = {}       # tokens of whole words
        self.held = 0                        # their letters

    def total(self, words: list[str]) -> int:
        """Tokens of ``words``, given without their first blank."""
        if len(self.score) > MAX_NODES or self.held > REMEMBERED_CHARS:
            self.clear()
        for word in set(words).difference(self.ends):
            self.ends[word] = self.count(BLANK + word)
            self.held += len(word)
        return sum(map(self.ends.__getitem__, words))

    def _add(self, word: str, end: int, path: list[int]) -> int:
        """A new node for ``word[:end]``; ``path`` holds the nodes of all shorter prefixes."""
        best, tokens = -math.inf, 0
        for size in (*self.sizes.get(word[end - 2:end] if end > 1 else "", ()), 1):
            if size > end or (entry := self.scores.get(word[end - size:end])) is None and size > 1:
                continue
            before = path[-size]
            count = self.tokens[before] + 1
            if entry is None:
                entry, count = self.unknown, count + len(word[end - 1].encode()) - 1   # one token per byte
            if self.score[before] + entry > best:
                best, tokens = self.score[before] + entry, count
        self.score.append(best)
        self.tokens.append(tokens)
        return len(self.score) - 1

    def count(self, word: str) -> int:
        """Tokens of ``word``; prefixes that earlier words share are not worked out again."""
        node, path, start, stays = 0, [0], len(self.score), len(word) <= MAX_TRIE_CHARS
        for end, letter in enumerate(word, 1):
            key = node << 21 | ord(letter)
            following = self.children.get(key)
            if following is None:
                following = self._add(word, end, path)
                if stays:
                    self.children[key] = following
            node = following
            path.append(node)
        tokens = self.tokens[node]
        if not stays:
            del self.score[start:], self.tokens[start:]
        return tokens


@lru_cache(maxsize=1)
def _trie(scores: Broadcast) -> CountingTrie:
    """One trie per Python worker, so that tasks after the first know the common words."""
    return CountingTrie(scores.value)


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document's whole text.

    Words start at spaces and keep them. A character that no entry holds counts
    one token per byte. Null texts count as empty; bytes that are not UTF-8 are
    read as U+FFFD. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(scores)   # a vocabulary: some ten thousand entries

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(shared)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = words_of((text.as_py() or b"").decode("utf-8", "replace"))
                words.append(len(found))
                tokens.append(trie.total(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()),
                                              pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        counted, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of words and tokens of every document."""
    return count_tokens(read_table(spark, sf_dir, "documents"), rank_scores(read_model()))
