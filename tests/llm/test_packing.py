"""Packing: exact token ids, gapless sequences and few of them."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpora import ODD_TEXTS, prose, table

from parcelcap.llm import packing
from parcelcap.llm.packing import best_fit, pack, pack_documents


def test_ids_and_places(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    rows = [*enumerate(ODD_TEXTS), *((100 + i, prose(i, 5 + 13 * i) + " Dots... don't. ÉTÉ! H\u0331, a|b|> <|endoftext|>. (x)!? 12,") for i in range(30)), (200, prose(8, 900))]
    got = pack_documents(table(spark, rows), path, length=256).collect()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got}
    expected = {}
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert found == expected and len(got) == len(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256
    total = sum(r.length for r in got)
    assert len(sequences) <= 1.1 * -(-total // 256) + 1


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


@pytest.mark.parametrize("task_items", [50, 1 << 16])
def test_rounds_merge_what_tasks_leave_over(spark, monkeypatch, task_items):
    monkeypatch.setattr(packing, "TASK_ITEMS", task_items)
    draw = np.random.default_rng(3)
    lengths = [int(x) for x in draw.integers(1, 60, 1000)]
    given = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    got = pack(given, 100, slack=1).collect()
    assert sorted(r.item for r in got) == list(range(1000))
    used = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += lengths[r.item]
    assert max(used.values()) <= 100
    assert len(used) <= 1.03 * sum(lengths) / 100 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "item long, length long"), 100).count() == 0
