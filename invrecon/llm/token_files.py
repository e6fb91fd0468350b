"""Token ids of whole texts in files of packed 64-bit words, and back.

A file is a row of chunks, and all in it are little-endian 64-bit numbers. A
chunk starts with eight of them: the version of the format, the partition and
the chunk's place in it (together the order of the documents), and how many
documents, ids, blocks, words and escaped ids follow. Then come

* the documents' ids and their numbers of tokens,
* where each block of 1,024 token ids starts among the words, so that any
  block can be read by itself,
* the words. The upper four bits of a word, its selector, say into how many ids
  of how many bits the other 60 are cut, from 60 ids of one bit to one of 60.
  Selector 0 stands for an id of more than 60 bits: the word holds its place
  among the escaped ids,
* the escaped ids as they are, and :data:`CHUNK_END`.

Selectors depend on nothing but the ids that follow, so blocks are packed side
by side and words are unpacked by selector, both as whole arrays.

Spark writes the chunks through its text writer, which passes bytes on as they
are and commits a file only once its task has succeeded. So the files can lie
in any store that Spark reaches, and a lost executor leaves no half file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.session import fresh_dir, saved, ship_package
from invrecon.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2                  # follows the ids of every document
PACKS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
         (2, 30), (1, 60)]  # ids in a word and bits of each, for selectors 1 to 14
VERSION = 1
BLOCK_IDS = 1_024
CHUNK_IDS = 1 << 17         # a chunk is closed by the document that brings it to so many ids
CHUNKS_PER_FILE = 128
CHUNK_END = "TOKENS.\n"     # eight bytes, so that all chunks stay aligned
NO_DOC_ID = -(1 << 63)      # stands for a null document id in a file
REMEMBERED_BYTES = 256 << 20   # of words with their ids, per Python worker; the text after that starts anew
OVERHEAD = 180              # bytes that a remembered word takes besides its letters and ids
ROWS_AT_ONCE = 256
WORD_START = re.compile(r"(?= \S)")
BLANKS = ["\0", *(" " + chr(code) for code in range(0x3001) if chr(code).isspace())]
LINE_ENDS = re.compile(r"(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
PLAIN_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|)([!-&(-/:-@[-`{-~]*)")   # marks but no apostrophe
# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, the others as U+0100 and up.
BYTE_LETTERS = bytes(range(256)).decode("latin-1").translate(dict(zip([*range(33), *range(127, 161), 173], range(256, 324))))

_COUNTS = np.array([1] + [count for count, _ in PACKS] + [0], np.int64)
_POWERS = np.array([1 << bit for bit in range(61)], np.uint64)
_BITS = np.searchsorted(_POWERS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
_PAD = PACKS[0][0]


# --------------------------------------------------------------------------- packing

def _choices(values: np.ndarray) -> np.ndarray:
    """For every place in rows of ids, the selector of the word that takes most ids from there."""
    small = values.max(initial=0) < len(_BITS)
    bits = _BITS[values] if small else np.searchsorted(_POWERS, values, side="right").astype(np.uint8)
    widest = {1: bits}   # bits needed; 61 for more than 60

    def over(count: int) -> np.ndarray:
        """The most bits needed by any of the next ``count`` ids."""
        if count not in widest:
            half = over(count // 2)
            both = half.copy()
            both[:, :-(count // 2)] = np.maximum(half[:, :-(count // 2)], half[:, count // 2:])
            if count % 2:
                both[:, :1 - count] = np.maximum(both[:, :1 - count], widest[1][:, count - 1:])
            widest[count] = both
        return widest[count]

    selectors = np.zeros(values.shape, np.uint8)
    for selector in range(len(PACKS), 0, -1):
        count, bits = PACKS[selector - 1]
        selectors[over(count) <= bits] = selector
    return selectors


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and escaped ids, of unsigned 64-bit ``ids``."""
    blocks = -(-len(ids) // BLOCK_IDS)
    if not blocks:
        return (np.zeros(0, np.uint64),) * 3
    # Blocks are rows with zeros behind them, so that the last word of each may reach beyond its end.
    values = np.zeros((blocks, BLOCK_IDS + _PAD), np.uint64)
    values[:, :BLOCK_IDS] = np.pad(ids, (0, blocks * BLOCK_IDS - len(ids))).reshape(blocks, BLOCK_IDS)
    length = np.full(blocks, BLOCK_IDS)
    length[-1] = len(ids) - (blocks - 1) * BLOCK_IDS
    selectors = _choices(values)
    at, row, starts = np.zeros(blocks, np.int64), np.arange(blocks), np.zeros(values.shape, bool)
    while len(row):
        starts[row, at] = True
        at = at + _COUNTS[selectors[row, at]]
        going = at < length[row]
        at, row = at[going], row[going]
    first = np.flatnonzero(starts)
    chosen, flat = selectors.ravel()[first], values.ravel()
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(PACKS, 1):
        here = np.flatnonzero(chosen == selector)
        if len(here):
            shifts = (np.arange(count) * bits).astype(np.uint64)
            words[here] |= np.bitwise_or.reduce(flat[first[here, None] + np.arange(count)] << shifts, axis=1)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(first, np.arange(blocks) * values.shape[1]).astype(np.uint64), flat[first[escaped]]


def unpack(words: np.ndarray, block_starts: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given, or those of some blocks in a row, by their words and starts."""
    blocks = len(block_starts)
    if not blocks:
        return np.zeros(0, np.uint64)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    before = np.cumsum(counts) - counts
    firsts = block_starts.astype(np.int64) - int(block_starts[0])
    row = np.repeat(np.arange(blocks), np.diff(np.append(firsts, len(words))))
    places = row * (BLOCK_IDS + _PAD) + before - before[firsts][row]
    values = np.zeros(blocks * (BLOCK_IDS + _PAD), np.uint64)
    for selector, (count, bits) in enumerate(PACKS, 1):
        here = np.flatnonzero(chosen == selector)
        if len(here):
            shifts = (np.arange(count) * bits).astype(np.uint64)
            values[places[here, None] + np.arange(count)] = \
                (words[here, None] >> shifts) & np.uint64((1 << bits) - 1)
    here = np.flatnonzero(chosen == 0)
    values[places[here]] = escaped[words[here].astype(np.int64)]
    return values.reshape(blocks, -1)[:, :BLOCK_IDS].ravel()[:n]


def write_chunk(partition: int, place: int, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One chunk without its end mark."""
    words, block_starts, escaped = pack(ids)
    sizes = (len(doc_ids), len(ids), len(block_starts), len(words), len(escaped))
    head = np.array([VERSION, partition, place, *sizes], "<i8")
    return b"".join([head.tobytes(), np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(),
                     *(part.astype("<u8").tobytes() for part in (block_starts, words, escaped))])


def read_chunks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Partition, place, document ids, lengths and token ids of every chunk of a file."""
    numbers, at = np.frombuffer(content, "<u8"), 0
    end = int.from_bytes(CHUNK_END.encode(), "little")
    while at < len(numbers):
        version, partition, place, docs, n, blocks, words, escaped = (int(x) for x in numbers[at:at + 8])
        cuts = at + 8 + np.cumsum([0, docs, docs, blocks, words, escaped])
        if version != VERSION or cuts[-1] >= len(numbers) or int(numbers[cuts[-1]]) != end:
            raise ValueError(f"no whole chunk of token ids at byte {8 * at}")
        doc_ids, lengths, starts, packed, rest = (numbers[a:b] for a, b in zip(cuts, cuts[1:]))
        yield partition, place, doc_ids.view("<i8"), lengths.view("<i8"), unpack(packed, starts, rest, n)
        at = int(cuts[-1]) + 1


# ------------------------------------------------------------------------ tokenising

class WordTokenizer(dict):
    """A byte-level tokenizer that encodes each word once while it is remembered, as its ids in 32 bits each.

    Its split pattern always starts a new part at a space before a character
    that is no white space, so the parts between such places are encoded by
    themselves. Plain words, with or without punctuation behind them, need no
    splitting and go straight to the library's merges. Strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.model, self.held = self.library.model, 0
        example = "a  b\n c \n\n d's W\u00f6rter, (\u00e9t\u00e9);"
        if b"".join(self.encode([example])) != self._by_library(example):
            raise ValueError("the tokenizer splits or writes words in another way")

    def _by_library(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, part: str) -> bytes:
        letters, _ = charmap_decode(part.encode(), "strict", BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            ids = self._merged(letters or marks)
            if letters and marks:
                ids += self[marks]
        elif len(lines := LINE_ENDS.split(word)) > 1:   # the end of one line and the start of the next
            return b"".join(map(self.__getitem__, lines))
        else:
            ids = self._by_library(word)
        self.held += len(word) + len(ids) + OVERHEAD
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Every text's ids as unsigned 32-bit numbers."""
        for text in texts:
            if self.held > REMEMBERED_BYTES:
                self.clear()
                self.held = 0
            if any(blank in text for blank in BLANKS):
                words = WORD_START.split(text)
            else:   # the same parts, found faster
                words = text.replace(" ", "\0 ").split("\0")
            yield b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks after the first know the common words."""
    return WordTokenizer(definition)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's definition in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


# ------------------------------------------------------------------------- on tables

def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Write the token ids of every whole text under ``path``, in ascending order of ``doc_id``.

    Every document ends with :data:`END_ID`, so a null or empty text has one
    id. Documents without a ``doc_id`` come first; those that share one are
    ordered by their texts' hashes, so that no range of ids is too large for a
    task. A text of any length stays whole, in one chunk.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)   # a vocabulary file: some MB

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(shared.value), array("I", [END_ID]).tobytes()
        doc_ids, lengths, held, size, place, partition = [], [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint32).astype(np.uint64)
            chunk = write_chunk(partition, place, doc_ids, lengths, ids)
            return pa.RecordBatch.from_arrays([pa.array([chunk], pa.binary())], ["chunk"])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [(text.as_py() or b"").decode("utf-8", "replace") for text in part.column(1)]
                partition = part.column(2)[0].as_py()
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
                    lengths.append(len(ids) // 4 + 1)
                    held += ids, end
                    size += lengths[-1]
                    if size >= CHUNK_IDS:
                        yield closed()
                        doc_ids, lengths, held, size, place = [], [], [], 0, place + 1
        if doc_ids:
            yield closed()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))   # fixed: tokens cost more than the bytes suggest
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
               .repartitionByRange(tasks, *order).sortWithinPartitions(*order)
               .withColumn("partition", F.spark_partition_id()))
    (ordered.mapInArrow(chunks, "chunk binary").select(F.col("chunk").cast("string"))
     .write.option("lineSep", CHUNK_END).option("compression", "none")
     .option("maxRecordsPerFile", CHUNKS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """The documents in the token files under ``path``.

    Columns ``doc_id``, ``start`` (how many ids all documents before it have),
    ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit little-endian
    numbers), and with ``keep_ids`` the ids themselves.
    """
    ship_package(spark)
    names = ["partition", "chunk", "before", "doc_id", "n_tokens", "ids_crc32", *(["ids"] if keep_ids else [])]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for partition, chunk, doc_ids, lengths, ids in read_chunks(content.as_py()):
                    ends = np.cumsum(lengths)
                    own = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                    columns = [np.full(len(ends), partition), np.full(len(ends), chunk), ends - lengths]
                    columns = [pa.array(column, pa.int64()) for column in columns] + [
                        pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_DOC_ID), pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64())]
                    if keep_ids:
                        columns.append(pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = "partition long, chunk long, before long, doc_id long, n_tokens long, ids_crc32 long"
    found = saved(spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        documents, schema + (", ids array<long>" if keep_ids else "")), "token_documents")
    # Ids before a chunk: those of earlier partitions (one row for each) and of earlier chunks of its own.
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = found.groupBy("partition", "chunk").agg(F.sum("n_tokens").alias("n"))
    parts = chunks.groupBy("partition").agg(F.sum("n").alias("n")).select(
        "partition", earlier(Window.orderBy("partition")).alias("part"))
    starts = chunks.select("partition", "chunk", earlier(Window.partitionBy("partition").orderBy("chunk")).alias("own")) \
        .join(parts, "partition").select("partition", "chunk", (F.col("part") + F.col("own")).alias("offset"))
    return found.join(starts, ["partition", "chunk"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), *names[4:])


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents and reads them back from the files."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), read_tokenizer(), path)
    return read_token_files(spark, path)
