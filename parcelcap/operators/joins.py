"""Join helpers with explicit size checks.

A side is broadcast only when its row count has been checked against a
bound; otherwise the join is left to the planner (sort-merge or shuffled
hash, re-planned at run time by adaptive query execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a lookup side that is broadcast to every task.
LOOKUP_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows. Reads at most ``bound + 1``
    rows, so the check stays cheap even on a large table."""
    return df.limit(bound + 1).count() <= bound


def checked_broadcast(df: DataFrame, bound: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``bound`` rows, else ``df``
    unchanged so the planner shuffles both sides instead.

    Meant for lookups that are cheap to count, such as source tables.
    """
    return F.broadcast(df) if row_count_at_most(df, bound) else df
