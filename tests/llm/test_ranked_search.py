"""Ranked search against plain scoring of every document."""

import math
import re
from collections import Counter

from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.ranked_search import search

DOCUMENTS = [
    *enumerate(ODD_TEXTS),
    *((100 + i, prose(i % 50, 20 + 7 * (i % 9))) for i in range(150)),
    (7, prose(3, 40)), (None, prose(3, 40)), (300, "ONE two, one-Two ÉTÉ été " * 400),
]
QUERIES = [(1, prose(3, 40)), (1, "one two two"), (2, None), (3, "unknown words only"), (4, "été; One"), (None, prose(60, 30) + " amber basin")]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(documents, queries, most):
    held = [(i, Counter(terms(text))) for i, text in documents]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    rows = []
    for query, text in queries:
        scores = []
        for i, counts in held:
            m = 25 + 75 * counts.total() * n // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score:
                scores.append((-score, i is None, i))
        rows += [(str(query), rank, str(i), -s) for rank, (s, _, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def rows_of(df):
    return sorted((str(q), rank, str(i), score) for q, rank, i, score in df.select("query_id", "rank", "id", "score").collect())


def test_equals_plain_scoring(spark):
    documents = table(spark, DOCUMENTS, 5)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert rows_of(search(documents, queries)) == plain(DOCUMENTS, QUERIES, 10)
    assert rows_of(search(documents, queries, 3)) == plain(DOCUMENTS, QUERIES, 3)


def test_more_queries_than_one_bundle_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("parcelcap.llm.ranked_search.BUNDLE_QUERIES", 4)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert rows_of(search(table(spark, DOCUMENTS, 9), queries)) == plain(DOCUMENTS, QUERIES, 10)


def test_empty_tables(spark):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search(table(spark, []), queries).count() == 0
    assert search(table(spark, DOCUMENTS), queries.limit(0)).count() == 0
