"""Token operators against the libraries that define the results."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models

from invrecon.llm import piece_encoding, token_counts
from invrecon.llm.piece_encoding import BLANK, PieceEncoder, encode_documents, read_model
from invrecon.llm.token_counts import CountingTrie, count_tokens, rank_scores

TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b   c ", "\n\tx\r\n", "▁x ▁▁ y", "<s> </s> <unk>", "naïve café ßß",
         "日本語のテキスト", "🙂🙃 ok", "x\x00y", "0123456789 " * 20, "ab" * 3000, "Hello world, hello  world!"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return TEXTS + ["".join(rng.choices("the cat  sat▁.é\n日", k=rng.randrange(60))) for _ in range(300)]


def test_merging_agrees_with_the_library(texts):
    encoder = PieceEncoder(read_model())
    for text, (ids, written) in zip(texts, encoder.encode(texts)):
        assert ids == encoder.library.encode(text), text[:50]
        assert written == ",".join(map(str, ids))
        assert encoder.decode(ids) == encoder.library.decode(ids)
    assert encoder.differences == 0


def test_short_and_long_words_are_merged_alike(texts, monkeypatch):
    encoder = PieceEncoder(read_model())
    words = sorted({BLANK + word for text in texts for word in piece_encoding.words_of(text)})
    short = [encoder.merge(word) for word in words if len(word) <= piece_encoding.SHORT_WORD]
    monkeypatch.setattr(encoder, "_merge_short", encoder._merge_long)
    assert short == [encoder.merge(word) for word in words if len(word) <= piece_encoding.SHORT_WORD]


def test_round_trip_of_documents(documents):
    rows = encode_documents(documents((1, "two  words "), (1, "two  words "), (2, None), (None, "x")), read_model(),
                            keep_ids=True).collect()
    assert sorted((row.doc_id or 0, row.decoded) for row in rows) == [
        (0, "x"), (1, "two  words "), (1, "two  words "), (2, "")]
    assert all(row.n_tokens == len(row.ids) for row in rows)
    assert encode_documents(documents((1, "x")).limit(0), read_model()).count() == 0


def test_memory_is_bounded_for_text_without_spaces(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(piece_encoding, "REMEMBERED_CHARS", 20_000)
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARS", 20_000)
    encoder, trie = PieceEncoder(read_model()), CountingTrie(rank_scores(read_model()))
    for _ in range(60):
        text = "".join(rng.choices("日本語の文", k=3000))
        (ids, _), = encoder.encode([text])
        assert ids == encoder.library.encode(text)
        assert trie.total([text]) == trie.count(BLANK + text)
        for words in (encoder.words, trie.ends):
            assert sum(map(len, words)) <= 20_000 + 3000


def test_trie_counts_are_those_of_the_best_split(texts):
    scores = rank_scores(read_model())
    entries = [("<unk>", 0.0), *((f"<0x{b:02X}>", -100.0) for b in range(256)), *scores.items()]
    library = Tokenizer(models.Unigram(entries, unk_id=0, byte_fallback=True))
    trie = CountingTrie(scores)
    for word in {word for text in texts for word in text.split()}:
        if "<" not in word and all(letter in scores for letter in word):   # the library reads <unk> as an entry
            assert trie.count(BLANK + word) == len(library.encode(BLANK + word).ids), word[:50]
    assert trie.count(BLANK + "ꙮ") == trie.count(BLANK) + 3


def test_token_counts_of_documents(documents):
    scores = {BLANK: -3.0, "a": -2.0, "b": -2.0, f"{BLANK}a": -2.5, "ab": -3.5}
    rows = count_tokens(documents((1, "ab b"), (2, None), (3, ""), (3, "")), scores).collect()
    assert sorted(tuple(row) for row in rows) == [(1, 2, 4), (2, 0, 0), (3, 0, 0), (3, 0, 0)]
