"""Exact copies against a plain grouping."""

import hashlib
from collections import defaultdict

from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.exact_copies import drop_copies, mark_copies

ROWS = [*enumerate(ODD_TEXTS), *((100 + i, prose(i % 7, 30)) for i in range(40)), (None, prose(1, 30)), (None, "only without id"), (5, "one two")]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted(
        (str(i), str(keep), len(groups[text or ""]), i == keep, hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in rows
        for keep in [max((x for x in groups[text or ""] if x is not None), default=None)]
    )


def test_marks_equal_a_plain_grouping(spark):
    got = mark_copies(table(spark, ROWS)).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got) == expected(ROWS)


def test_one_row_stays_for_each_text_with_all_columns(spark):
    given = table(spark, ROWS)
    got = drop_copies(given)
    assert got.columns == given.columns
    kept = sorted((str(r.doc_id), r.text or "") for r in got.collect())
    assert kept == sorted({(keep, t or "") for (_, t), keep in [(r, next(e[1] for e in expected(ROWS) if e[4] == hashlib.sha256((r[1] or "").encode()).hexdigest())) for r in ROWS]})


def test_empty_table(spark):
    assert mark_copies(table(spark, [])).count() == 0
    assert drop_copies(table(spark, [])).count() == 0
