"""Byte-pair encoding against the tokenizers library, piece counts against plain greedy matching."""

import os
import random
import time

import pytest
from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from parcelcap.llm.packing import WordTokenizer
from parcelcap.llm.piece_counts import PieceCounter, count_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_texts():
    draw = random.Random(4)
    parts = ["don't", "'s", "'", " ", "  ", "\n", "\n\n", "\t", "aaaaaaa", "1234567", "...", "!!!!!!!!", "é", "Ünïcödé", "日本語", "😀😀", " ", " ", "\x1c", "\x85", "<|endoftext|>", "<|endof", "the", "The quick", "ababababab", "́", "²", "ⅷ"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(800)]


def test_encoding_equals_the_library(spark, path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, *mixed_texts(), *(prose(i, 200) for i in range(20))]
    rows = [*enumerate(texts), (None, "no id")]
    got = decode_texts(encode_texts(table(spark, rows), path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.ids == ids, text
        assert r.text == library.decode(ids, skip_special_tokens=False) == text


def test_broken_bytes_decode_like_the_library(path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    own, draw = BytePairs(path), random.Random(9)
    for _ in range(300):
        ids = [draw.randrange(256) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def plain_count(word, vocabulary):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_counts_equal_greedy_matching():
    draw = random.Random(6)
    for letters in (b"ab", b"abc"):
        for _ in range(60):
            vocabulary = {bytes(draw.choices(letters, k=draw.randrange(1, 6))) for _ in range(draw.randrange(1, 12))}
            words = [bytes(draw.choices(letters, k=draw.randrange(0, 15))) for _ in range(60)]
            counter, want = PieceCounter(vocabulary), [plain_count(w, vocabulary) for w in words]
            assert counter.count(words).tolist() == want
            assert [counter.count_alone(w) for w in words if w] == [n for n, w in zip(want, words) if w]


def test_a_word_of_several_megabytes_takes_seconds(path):
    counter = PieceCounter(BytePairs(path).spelling)
    word = b"abcdefghij" * 300_000
    begin = time.monotonic()
    eleven, ten = counter.count([b"abcdefghij" * 11, b"abcdefghij" * 10])
    assert counter.count([word, b"ab"])[0] == ten + (300_000 - 10) * (eleven - ten)
    assert time.monotonic() - begin < 60


def test_words_without_blanks_are_forgotten_by_size(path, monkeypatch):
    monkeypatch.setattr("parcelcap.llm.byte_pairs.REMEMBERED_CHARACTERS", 50_000)
    monkeypatch.setattr("parcelcap.llm.packing.REMEMBERED_BYTES", 50_000)
    own, words = BytePairs(path), WordTokenizer(path.replace("byte_bpe_50k", "word_bpe_49k"))
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    for i in range(40):
        text = prose(i, 300).replace(" ", "")
        own.learn([text])
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        words.ids(text)
        assert sum(map(len, own._known)) < 120_000 and sum(map(len, words)) < 120_000


def test_counts_of_documents(spark, path):
    rows = [*enumerate([*ODD_TEXTS, prose(1, 300)]), (None, "no id")]
    vocabulary = set(BytePairs(path).spelling) - {b""}
    got = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(table(spark, rows), path).collect()}
    for i, text in rows:
        words = (text or "").encode().split()
        assert got[i] == (len(words), sum(plain_count(b" " + w, vocabulary) for w in words))


def test_empty_table(spark, path):
    assert decode_texts(encode_texts(table(spark, []), path), path).count() == 0
    assert count_pieces(table(spark, []), path).count() == 0
