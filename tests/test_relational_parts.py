"""Even parts of a relational table, with DuckDB answering the counting queries."""

from __future__ import annotations

import duckdb
import pytest

from parcelcap.sources.tables import Tables, column_counts
from parcelcap.sources.relational import bounds_query, part_conditions, part_starts, stretches_query

KEYS = {
    "even": "SELECT range AS id FROM range(100000)",
    "crowded": "SELECT range AS id FROM range(50000) UNION ALL SELECT 1000000000000 + range * range FROM range(50000)",
    "copies": "SELECT 5 AS id FROM range(30000) UNION ALL SELECT range - 40 FROM range(2000)",
    "one key": "SELECT 7 AS id FROM range(9000)",
}


@pytest.mark.parametrize("name", KEYS)
def test_parts_are_even_and_hold_every_row_once(name):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS {KEYS[name]}")
    con.execute("INSERT INTO t VALUES (NULL), (NULL)")
    low, high, rows = con.execute(bounds_query("t", "id")).fetchall()[0]
    asked = []

    def count(first, last, width):
        asked.append(con.execute(stretches_query("t", "id", first, last, width)).fetchall())
        return {int(stretch): n for stretch, n in asked[-1]}

    most = 4000
    conditions = part_conditions("id", part_starts(low, high, count, most))
    sizes = [con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchall()[0][0] for c in conditions]
    assert sum(sizes) == rows + 2
    largest_key = con.execute("SELECT max(n) FROM (SELECT count(*) n FROM t WHERE id IS NOT NULL GROUP BY id)").fetchall()[0][0]
    assert max(sizes) <= max(most, largest_key) + 2
    assert len(sizes) <= 2 * rows // most + 3
    assert max(map(len, asked)) <= 501
    # Rows that arrive while the parts are read still belong to exactly one.
    con.execute(f"INSERT INTO t VALUES ({low - 10}), ({high + 10})")
    assert sum(con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchall()[0][0] for c in conditions) == rows + 4


def test_columns_are_counted_one_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A "), (2, None), (None, "a")], "id BIGINT, code STRING")
    counts = column_counts(Tables.from_frames({"some": rows, "none": rows.limit(0)}))
    assert sorted(map(tuple, counts.collect())) == [
        ("none", "code", "string", 0, 0, 0), ("none", "id", "bigint", 0, 0, 0),
        ("some", "code", "string", 4, 3, 2), ("some", "id", "bigint", 4, 3, 2),
    ]
    # No row is repeated for each of its columns.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
