"""Small hand-made source tables for rule tests.

Rows are invented for the tests; times are given as local (UTC+9) wall
clock and converted to the stored naive UTC.
"""

from __future__ import annotations

import datetime as dt

from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.sources.tables import Tables

OFFSET = dt.timedelta(hours=9)


def utc(local: str) -> dt.datetime:
    """Stored UTC instant of a local wall-clock time ``YYYY-MM-DD HH:MM:SS[.f]``."""
    return dt.datetime.fromisoformat(local) - OFFSET


def tables(spark, **rows) -> Tables:
    """Tables with the given rows (tuples in declared column order); every
    other source table is empty."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables.from_frames(frames)


def shift_items(
    first_id: int,
    n: int,
    sector: int,
    container: int,
    depart_local: str,
    complete_local: list[str] | str,
    tracking: bool | list[bool] = True,
    box_local: str | None = None,
):
    """``n`` items of one courier bag with their timetable rows."""
    items, tt = [], []
    completes = complete_local if isinstance(complete_local, list) else [complete_local] * n
    tracks = tracking if isinstance(tracking, list) else [tracking] * n
    for k in range(n):
        i = first_id + k
        items.append((i, f"u{i}", f"t{i}" if tracks[k] else None, sector, container, 1, None, None))
        dep = utc(depart_local)
        box = utc(box_local) if box_local else dep - dt.timedelta(hours=2)
        tt.append((i, dep - dt.timedelta(days=1), box, dep, utc(completes[k]), None))
    return items, tt
