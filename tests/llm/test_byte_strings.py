"""Plain versions of repeated byte strings and passages, on a few texts whose result is known."""

import re
from collections import Counter


def _kept(units, gone):
    spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
    return sum(gone), spans, [u for u, g in zip(units, gone) if not g]


def removed_bytes(texts, size):
    """(id, text, removed bytes, runs, kept bytes): bytes covered by a string that also starts elsewhere."""
    data = {i: text.encode() for i, text in texts.items()}
    starts = Counter(d[at : at + size] for d in data.values() for at in range(len(d) - size + 1))
    for i, d in data.items():
        gone = [False] * len(d)
        for at in range(len(d) - size + 1):
            if starts[d[at : at + size]] > 1:
                gone[at : at + size] = [True] * size
        removed, spans, kept = _kept(d, gone)
        yield i, texts[i], removed, spans, bytes(kept)


def removed_passages(texts, size):
    """(id, words, removed words, kept text): words covered by a passage that also starts in an earlier document."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text) for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at : at + size]), i)
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < i:
                gone[at : at + size] = [True] * size
        removed, _, kept = _kept(own, gone)
        yield i, len(own), removed, " ".join(kept)


def test_plain_versions():
    texts = {1: "abcdX", 2: "Yabcd", 3: "abab"}
    assert [row[2:] for row in removed_bytes(texts, 4)] == [(4, 1, b"X"), (4, 1, b"Y"), (0, 0, b"abab")]
    texts = {1: "a b c", 2: "x a b  a b", 3: "b c"}
    assert [row[1:] for row in removed_passages(texts, 2)] == [(3, 0, "a b c"), (5, 4, "x"), (2, 2, "")]
