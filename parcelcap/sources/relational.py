"""Relational tables read in even parts, without bounds set by hand.

The database counts the rows in equal stretches of the key, so a few numbers show
how they are spread. Neighbouring stretches are put together, and crowded ones
counted again in finer steps, until each part has about as many rows as the next,
however uneven the keys are. Spark then reads every part in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task reads at most, unless they share a key.
ROWS_PER_PART = 1_000_000
#: Stretches that the database counts at a time.
STRETCHES = 500

#: Rows of each non-empty stretch: (first key, last key, width) -> {number of the stretch: rows}.
CountRows = Callable[[int, int, int], Mapping[int, int]]


def bounds_query(table: str, key: str) -> str:
    return f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n FROM {table}"


def stretches_query(table: str, key: str, first: int, last: int, width: int) -> str:
    stretch = f"FLOOR(({key} - {first}) / {width})"
    return f"SELECT {stretch} AS stretch, COUNT(*) AS n FROM {table} WHERE {key} BETWEEN {first} AND {last} GROUP BY {stretch}"


def part_starts(low: int, high: int, count: CountRows, most: int) -> list[int]:
    """First keys of the parts that cover ``low`` to ``high`` with at most ``most`` rows each; a single key isn't split."""
    starts, held = [low], 0

    def cover(first: int, last: int) -> None:
        nonlocal held
        width = -(-(last - first + 1) // STRETCHES)
        for stretch, rows in sorted(count(first, last, width).items()):
            start = first + stretch * width
            if rows > most and width > 1:
                cover(start, min(last, start + width - 1))
                continue
            if held and held + rows > most:
                starts.append(start)
                held = 0
            held += rows

    cover(low, high)
    return starts


def part_conditions(key: str, starts: list[int]) -> list[str]:
    """One condition for each part. The outer parts have no outer bound, so rows that arrive meanwhile and null keys are read too."""
    if len(starts) == 1:
        return ["1 = 1"]
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(starts[1:], starts[2:])]
    return [f"{key} < {starts[1]} OR {key} IS NULL", *inner, f"{key} >= {starts[-1]}"]


def read_in_parts(spark: SparkSession, url: str, table: str, key: str, options: Mapping[str, str], most: int = ROWS_PER_PART) -> DataFrame:
    """The table with about ``most`` rows a task, split by its whole-number ``key``."""

    def ask(query: str) -> list:
        return spark.read.format("jdbc").options(**{**options, "url": url, "query": query}).load().collect()

    def count(first: int, last: int, width: int) -> dict[int, int]:
        return {int(stretch): int(rows) for stretch, rows in ask(stretches_query(table, key, first, last, width))}

    low, high, rows = ask(bounds_query(table, key))[0]
    starts = part_starts(int(low), int(high), count, most) if rows > most else [0]
    return spark.read.jdbc(url, table, predicates=part_conditions(key, starts), properties=dict(options))
