"""Token files: exact round trips, and ids equal to the tokenizers library's."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from invrecon.llm import token_files
from invrecon.llm.token_files import BLOCK_IDS, WordTokenizer, pack, read_chunks, read_tokenizer, unpack, write_chunk
from invrecon.session import fresh_dir


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 150)), max_size=60), st.randoms(use_true_random=False))
def test_packed_ids_come_back(runs, rng):
    ids = np.array([rng.getrandbits(bits) if bits else 0 for bits, n in runs for _ in range(n)], np.uint64)
    words, starts, escaped = pack(ids)
    assert np.array_equal(unpack(words, starts, escaped, len(ids)), ids)
    assert len(words) <= len(ids)
    if len(starts) > 1:   # a block by itself
        alone = unpack(words[int(starts[-1]):], starts[-1:], escaped, len(ids) - (len(starts) - 1) * BLOCK_IDS)
        assert np.array_equal(alone, ids[(len(starts) - 1) * BLOCK_IDS:])


def test_small_ids_take_little_room():
    assert len(pack(np.ones(600, np.uint64))[0]) == 10 and len(pack(np.full(600, 4000, np.uint64))[0]) == 120


def test_cut_files_are_refused():
    chunk = write_chunk(0, 0, [1], [3], np.array([5, 6, 2], np.uint64)) + token_files.CHUNK_END.encode()
    assert [list(ids) for *_, ids in read_chunks(chunk * 2)] == [[5, 6, 2]] * 2
    with pytest.raises(ValueError):
        list(read_chunks(chunk + chunk[:-8]))


def test_words_are_encoded_like_whole_texts():
    library = Tokenizer.from_str(read_tokenizer())
    library.encode_special_tokens = True
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "a", "word", "it's", "'", "12", "é", "中文",
             "\U0001f600", "<|endoftext|>", "́", "-", "\x00"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3_000))]
    found = WordTokenizer(read_tokenizer()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_merged_once_and_its_marks_are_remembered(monkeypatch):
    tokenizer, merged = WordTokenizer(read_tokenizer()), []
    merge = tokenizer._merged
    monkeypatch.setattr(tokenizer, "_merged", lambda part: merged.append(part) or merge(part))
    assert len(list(tokenizer.encode([" zebra zebra Löwe Löwe;)", " Maus;)"]))) == 2
    assert merged == ["", " zebra", " Löwe", " Löwe", ";)", " Maus"]


def test_remembered_words_stay_within_their_bound(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 50_000)
    tokenizer = WordTokenizer(read_tokenizer())
    for i in range(40):   # long texts without spaces
        ids, = tokenizer.encode([chr(0x4e00 + i) * 3_000])
        assert sum(len(word) + len(own) for word, own in tokenizer.items()) <= 50_000 + 3_000 + len(ids)


def test_documents_come_back_in_order(spark, documents, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 500)
    monkeypatch.setattr(token_files, "CHUNKS_PER_FILE", 2)
    rng = random.Random(5)
    text = lambda: " ".join(rng.choices(["one", "two", "été", "hash#", "1\n2"], k=rng.randrange(60)))
    rows = [(i, text()) for i in range(300)] + [(400, None), (401, ""), (None, "no id"), (402, "long " * 5_000), (7, "again"),
                                                (7, "again")]
    rng.shuffle(rows)
    path = fresh_dir(spark, "files")
    token_files.write_token_files(documents(*rows), read_tokenizer(), path)
    found = token_files.read_token_files(spark, path, keep_ids=True).orderBy("start").collect()
    library = Tokenizer.from_str(read_tokenizer())
    encoded = sorted(((doc_id is not None, doc_id, library.encode(text or "", add_special_tokens=False).ids + [2])
                      for doc_id, text in rows), key=lambda row: row[:2])
    assert [row.doc_id for row in found] == [doc_id for _, doc_id, _ in encoded]
    assert sorted((row.doc_id or -1, row.ids) for row in found) == sorted((doc_id or -1, ids) for _, doc_id, ids in encoded)
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens


def test_no_documents_give_no_rows(spark, documents):
    path = fresh_dir(spark, "files")
    token_files.write_token_files(documents((1, "x")).limit(0), read_tokenizer(), path)
    assert token_files.read_token_files(spark, path).count() == 0
