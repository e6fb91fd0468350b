"""Encoding and decoding with merge-type SentencePiece vocabularies.

Text becomes a row of symbols, one per character. An agenda holds every pair
of neighbouring symbols whose joined text is in the vocabulary, ordered by
score and then by position; the best pair is merged and its new neighbours
join the agenda, until it is empty. Characters without an entry of their own
become byte tokens. The agenda of a short word is a plain list, as looking through
it takes less time than keeping it sorted.

No entry of such a vocabulary has a blank behind another character, so merges
never cross the start of a word. Words are therefore encoded by themselves,
once per Python worker while they are remembered, and the new words of each
Arrow batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invrecon.session import ship_package
from invrecon.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"                      # stands for a space in the vocabulary
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
REMEMBERED_WORDS = 600_000            # per Python worker; beyond that it starts anew, which only costs time
REMEMBERED_CHARS = 10_000_000         # of these words; text without spaces is one long word
ROWS_AT_ONCE = 256
SHORT_WORD = 48                       # characters


class PieceEncoder:
    """A vocabulary with its scores, read from the bytes of a model file, and the words encoded so far."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size())
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        if lib.normalize("a  b ﬁ") != "▁a▁▁b▁ﬁ" or any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the vocabulary changes characters or has entries that span words")
        self.pieces = sorted(self.ids, key=lambda piece: -lib.get_score(self.ids[piece]))
        self.order = {piece: at for at, piece in enumerate(self.pieces)}   # the best score first
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [str(i) for i in range(lib.get_piece_size())]
        self.words: dict[str, bytes] = {}   # ids as 32-bit numbers
        self.held = 0                       # letters of these words
        self.differences = 0

    def merge(self, word: str) -> list[int]:
        """Token ids of one word (leading blanks included), by the agenda."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:
            return [i for symbol in symbols for i in
                    ([self.ids[symbol]] if symbol in self.ids else [self.bytes[b] for b in symbol.encode()])]

    def _merge_short(self, word: str) -> list[str]:
        place, pieces, symbols, none = self.order.get, self.pieces, list(word), len(self.pieces)
        # Each symbol's entry is the place of the text joined with the next one in the order of scores.
        agenda = [place(word[i:i + 2], none) for i in range(len(word) - 1)]
        while agenda and (best := min(agenda)) < none:
            at = agenda.index(best)
            joined = symbols[at] = pieces[best]
            del symbols[at + 1], agenda[at]
            if at < len(agenda):
                agenda[at] = place(joined + symbols[at + 1], none)
            if at:
                agenda[at - 1] = place(symbols[at - 1] + joined, none)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        order, pieces, symbols, n = self.order, self.pieces, list(word), len(word)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # An entry is the place of the joined text in the order of scores, then the left symbol's.
        agenda = [order[joined] * n + i for i in range(n - 1) if (joined := word[i:i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            at, left = divmod(heapq.heappop(agenda), n)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pieces[at]:
                continue   # one of the two has been merged since
            joined, symbols[left], symbols[right] = pieces[at], pieces[at], ""
            following = after[left] = after[right]
            if following >= 0:
                before[following] = left
                if (longer := order.get(joined + symbols[following])) is not None:
                    heapq.heappush(agenda, longer * n + left)
            previous = before[left]
            if previous >= 0 and (longer := order.get(symbols[previous] + joined)) is not None:
                heapq.heappush(agenda, longer * n + previous)
        return [symbol for symbol in symbols if symbol]

    def learn(self, words: list[str]) -> None:
        """Encode new words, given without their first blank, and hold them against the library.

        Where the two differ, the library's ids count.
        """
        for word, theirs in zip(words, self.library.encode(words, num_threads=1)):
            ids = self.merge(BLANK + word)
            if word and ids != theirs:   # the library gives nothing for an empty text
                ids, self.differences = theirs, self.differences + 1
            self.words[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], str]]:
        """Every text's token ids, as the library gives them without begin and end ids, also joined by commas."""
        split = [words_of(text) for text in texts]
        new = set(chain.from_iterable(split)).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED_WORDS or self.held > REMEMBERED_CHARS:
            self.words.clear()
            self.held, new = 0, set(chain.from_iterable(split))
        self.held += sum(map(len, new))
        self.learn(list(new))
        for words in split:
            ids = array("i", b"".join(map(self.words.__getitem__, words))).tolist()
            yield ids, ",".join(map(self.written.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


def words_of(text: str) -> list[str]:
    """The words of ``text``, each without the one blank before it; further blanks stay with the next word."""
    if not text:
        return []
    if "  " in text or text[0] == " " or BLANK in text:
        return [word[1:] for word in WORD.findall(BLANK + text.replace(" ", BLANK))]
    return text.split(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that tasks after the first know the common words."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, keep_ids: bool = False) -> DataFrame:
    """Tokens of every document's whole text and the text they decode to.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8) to ``doc_id``; with
    ``keep_ids`` also ``ids`` and ``decoded``. A null text counts as empty; bytes
    that are not UTF-8 are read as U+FFFD. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)   # a vocabulary file: some hundred kB

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = []
                texts = [(text.as_py() or b"").decode("utf-8", "replace") for text in part.column(1)]
                for ids, written in encoder.encode(texts):
                    decoded = encoder.decode(ids)
                    row = (len(ids), hashlib.sha256(written.encode()).hexdigest(),
                           hashlib.sha256(decoded.encode()).hexdigest())
                    rows.append((*row, ids, decoded) if keep_ids else row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep_ids else [])]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        encoded, schema + (", ids array<int>, decoded string" if keep_ids else ""))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, token digest and decoded digest of every document."""
    return encode_documents(read_table(spark, sf_dir, "documents"), read_model())
