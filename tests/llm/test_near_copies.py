"""SimHash groups against all pairs."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.near_copies import close_fingerprints, close_pairs, drop_near_copies, files_up_to, fingerprint, near_copy_groups, spanning_links

ROWS = [
    *enumerate(ODD_TEXTS),
    *((100 + i, prose(i % 9, 300) + f" {i}" * (i % 3)) for i in range(60)),
    (None, prose(2, 300)),
]


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=3):
    """Smallest identifier each row reaches over close pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_follows_its_definition():
    for text in [*ODD_TEXTS, "Two Words", "THREE short Words", prose(3, 500)]:
        assert fingerprint(text or "") == plain_fingerprint(text), text


def test_groups_equal_all_pairs(spark):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_copy_groups(table(spark, ROWS)).collect()}
    assert len(got) == len(ROWS)
    prints = [(i, plain_fingerprint(t)) for i, t in ROWS if i is not None]
    for i, root in plain_groups(prints).items():
        assert got[i, f"{dict(prints)[i]:016x}"] == root
    assert got[None, f"{plain_fingerprint(prose(2, 300)):016x}"] is not None


def test_no_close_pair_is_lost():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**64, 30, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False))) for _ in range(300)]
    values = np.array([centres[i % 30] ^ f for i, f in enumerate(flips)])
    a, b = close_pairs(np.zeros(len(values), np.int64), values, 3)
    root = {int(v): int(v) for v in values} | {int(x): int(y) for x, y in zip(a, b, strict=True)}
    for i, want in plain_groups([(int(v), int(v)) for v in np.unique(values)]).items():
        assert root[i] == want


def test_crowded_files_are_dealt_on_without_losing_a_link(spark):
    draw = np.random.default_rng(4)
    # All agree on their upper half, as the texts of one template do.
    values = np.unique(draw.integers(0, 2**13, 1500, dtype=np.uint64) * np.uint64(37) | np.uint64(0xABCD1234 << 32))
    given = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long").repartition(4)
    want = close_pairs(np.zeros(len(values), np.int64), values, 3)
    for most in (8, 100, 10_000):
        links = [(r.node % 2**64, r.other % 2**64) for r in close_fingerprints(given, 3, most).collect()]
        got = spanning_links(*np.array(links, np.uint64).T)
        assert sorted(zip(*map(np.ndarray.tolist, got))) == sorted(zip(*map(np.ndarray.tolist, want)))


def test_files_come_whole_or_flagged():
    sizes = [3, 700, 2, 40, 41, 5000, 1, 40]
    files = np.repeat(np.arange(len(sizes)), sizes)
    batches = [pa.RecordBatch.from_arrays([pa.array(files[i : i + 30])], ["file"]) for i in range(0, len(files), 30)]
    seen = {}
    for part, large in files_up_to(iter(batches), 40, 100):
        for file, flag in zip(part["file"].to_pylist(), large.tolist()):
            seen.setdefault((file, flag), []).append(id(part))
    assert {key: len(parts) for key, parts in seen.items()} == {(i, n > 40): n for i, n in enumerate(sizes)}
    assert all(len(set(parts)) == 1 for (_, flag), parts in seen.items() if not flag)


def test_one_row_of_each_group_stays(spark):
    given = table(spark, ROWS)
    got = drop_near_copies(given)
    assert got.columns == given.columns
    roots = plain_groups([(i, plain_fingerprint(t)) for i, t in ROWS if i is not None])
    assert sorted(r.doc_id for r in got.collect()) == sorted(set(roots.values()))


def test_empty_table(spark):
    assert near_copy_groups(table(spark, [])).count() == 0
