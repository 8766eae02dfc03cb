"""Repeated byte strings and word passages against a search of every window."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from corpora import ODD_TEXTS, prose, table

from parcelcap.llm import repeated_windows, windows
from parcelcap.llm.repeated_bytes import remove_repeated_bytes
from parcelcap.llm.repeated_passages import remove_repeated_passages


def texts_with_repeats(seed):
    """Texts that share passages in other surroundings, with near and exact copies."""
    draw = random.Random(seed)
    shared = [prose(1000 + i, 25) for i in range(6)]
    texts = []
    for i in range(60):
        words = prose(seed * 100 + i, draw.randrange(0, 60)).split()
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = draw.choice(shared).split()[draw.randrange(4) :]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    near = prose(5, 80).split()
    for i in range(20):
        texts.append(" ".join(near[:i] + ["changed"] + near[i + 1 :]))
    return texts + texts[:5] + ["ab" * 200, "é" * 150, "same same " * 40]


ROWS = [*enumerate([*ODD_TEXTS, *texts_with_repeats(1)]), (None, texts_with_repeats(1)[0]), (None, prose(3, 40)), (3, "a"), (12, texts_with_repeats(1)[0])]


def plain(rows, size, split, join, later_only):
    places = defaultdict(list)
    units = [split((text or "").encode()) for _, text in rows]
    order = lambda i: (i is None, i or 0)
    for row, (i, _) in enumerate(rows):
        for at in range(len(units[row]) - size + 1):
            places[join(units[row][at : at + size])].append((row, at, order(i)))
    gone = [np.zeros(len(u), bool) for u in units]
    for found in places.values():
        for row, at, i in found:
            if min(f[2] for f in found) < i if later_only else len(found) > 1:
                gone[row][at : at + size] = True
    out = []
    for (i, _), u, g in zip(rows, units, gone, strict=True):
        kept = join([x for x, y in zip(u, g, strict=True) if not y]) if isinstance(u, list) else bytes(np.frombuffer(u, np.uint8)[~g])
        out.append((str(i), len(u), int(g.sum()), int((np.diff(g.astype(int), prepend=0) == 1).sum()), kept))
    return sorted(out)


@pytest.mark.parametrize("size", [40, 200])
def test_bytes(spark, size):
    got = remove_repeated_bytes(table(spark, ROWS), size).collect()
    assert sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in got) == plain(ROWS, size, bytes, lambda x: bytes(x), False)


@pytest.mark.parametrize("size", [8, 20, 50])
def test_passages(spark, size):
    got = remove_repeated_passages(table(spark, ROWS), size).collect()
    words = lambda text: re.findall(rb"[^\x20\x09-\x0D]+", text)
    assert sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in got) == plain(ROWS, size, words, b" ".join, True)


@pytest.mark.parametrize("most", [0, 12])
def test_minimisers_with_too_many_strings_for_one_task(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_windows, "MOST_TOGETHER", most)
    test_bytes(spark, 40)
    test_passages(spark, 20)


def test_empty_table(spark):
    assert remove_repeated_bytes(table(spark, [])).count() == 0
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_runs_cover_every_window_once_in_any_stretch(monkeypatch):
    codes = windows.mixed(np.random.default_rng(2).integers(0, 4, 5000).astype(np.uint64))
    whole = [np.concatenate(c) for c in zip(*windows.minimiser_runs(codes, 50, 8), strict=True)]
    monkeypatch.setattr(windows, "STRETCH", 700)
    parts = [np.concatenate(c) for c in zip(*windows.minimiser_runs(codes, 50, 8), strict=True)]
    for start, count, place, key in (whole, parts):
        assert start[0] == 0 and (start[1:] == start[:-1] + count[:-1]).all() and start[-1] + count[-1] == 4951
        hashes = windows.gram_hashes(codes, 8)
        assert (hashes[start + place].view(np.int64) == key).all()
    each = lambda runs: np.repeat(runs[3], runs[1])
    assert (each(whole) == each(parts)).all()
