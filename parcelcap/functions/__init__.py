"""Scalar column functions of the delivery domain.

All are built from Spark SQL expressions, so they stay inside whole-stage
code generation and behave the same in any session time zone (timestamps
are ``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcap.config import SECONDS_PER_DAY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_of(code: ColumnOrName, strip_underscore: bool = False) -> Column:
    """Area of a sector code: the code with every ASCII digit removed.

    The roster rule also removes ``_``. Case, blanks and other characters
    are kept; a null code gives null.
    """
    pattern = "[0-9_]" if strip_underscore else "[0-9]"
    return F.regexp_replace(_col(code), pattern, "")


def to_local(ts: ColumnOrName, offset_hours: int) -> Column:
    """Naive UTC timestamp to naive local time at a fixed offset."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def local_date(ts: ColumnOrName, offset_hours: int) -> Column:
    """Local calendar date of a naive UTC timestamp."""
    return F.to_date(to_local(ts, offset_hours))


def midnight(ts: ColumnOrName) -> Column:
    """Start of the day of a naive timestamp, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def _elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` of two naive timestamps as a day-time interval in
    seconds. Subtracting ``timestamp_ntz`` values is wall-clock arithmetic,
    so no session time zone takes part."""
    return (end - start).cast("interval second")


def clock_micros(ts: ColumnOrName) -> Column:
    """Microseconds since midnight of a naive timestamp (its time of day)."""
    c = _col(ts)
    return (_elapsed_seconds(midnight(c), c).cast("decimal(18,6)") * 1_000_000).cast("long")


def clock_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since midnight of a naive timestamp; fractions dropped."""
    c = _col(ts)
    return _elapsed_seconds(midnight(c), c).cast("long")


def weekday_name(ts_or_date: ColumnOrName) -> Column:
    """Full lower-case English weekday, such as ``monday``."""
    return F.lower(F.date_format(_col(ts_or_date), "EEEE"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole elapsed seconds from ``start`` to ``end``, truncated toward zero."""
    return _elapsed_seconds(_col(start), _col(end)).cast("long")


def clock_text(seconds: ColumnOrName) -> Column:
    """Seconds as ``H:MM:SS`` text with at least two hour digits.

    Hours may exceed 23; negatives get a leading ``-``.
    """
    s = _col(seconds).cast("long")
    mag = F.abs(s)
    body = F.format_string(
        "%02d:%02d:%02d",
        F.floor(mag / 3600),
        F.floor((mag % 3600) / 60),
        mag % 60,
    )
    return F.when(s.isNull(), None).when(s < 0, F.concat(F.lit("-"), body)).otherwise(body)


# JSON text in double quotes: no raw control characters, and only the escapes that JSON has.
_JSON_TEXT = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"'
# Quotes stand around such texts only.
_JSON_QUOTES = rf"""\A(?:[^"']++|{_JSON_TEXT})*+\z"""
# Follows the value in a list. No valid text holds its control character.
_JSON_END = "\x01end"


def valid_json(text: ColumnOrName) -> Column:
    """Whether a text is one whole JSON value; null for null.

    Spark reads more than JSON, such as single quotes, and stops at the value it
    looks for. So quotes are checked first, and then the text is read as the
    first of two list elements: the second is only found right after one value.
    """
    c = _col(text)
    ended = F.get_json_object(F.concat(F.lit("["), c, F.lit(f',"{_JSON_END}"]')), "$[1]") == _JSON_END
    return F.when(c.isNotNull(), c.rlike(_JSON_QUOTES) & F.coalesce(ended, F.lit(False)))


def first_sector_id(sector_list: ColumnOrName) -> Column:
    """First element of a JSON array of sector ids as a long.

    A number or numeric text gives its value; an empty list, a null, a
    non-numeric first element or invalid JSON gives null.
    """
    return F.when(valid_json(sector_list), F.get_json_object(_col(sector_list), "$[0]").try_cast("long"))


def json_text(document: ColumnOrName, field: str) -> Column:
    """Unquoted text of a top-level JSON object field.

    A number gives its digits; an absent field, JSON null, null input or
    invalid JSON gives null.
    """
    return F.when(valid_json(document), F.get_json_object(_col(document), f"$.{field}"))


def per_item(total: ColumnOrName, count: ColumnOrName) -> Column:
    """``total / count`` as a double; null when ``count`` is zero or null."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))


def floor_at_zero(x: ColumnOrName) -> Column:
    return F.greatest(_col(x), F.lit(0))


def to_number(x: ColumnOrName) -> Column:
    """Parse a number; unparsable text and NaN become null."""
    d = _col(x).try_cast("double")
    return F.when(F.isnan(d), None).otherwise(d)


def is_finite(x: ColumnOrName) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def max_capacity(available: ColumnOrName, per_parcel: ColumnOrName) -> Column:
    """Parcels that fit: floor(available / per_parcel) as a long.

    A zero, null or non-finite divisor, or a non-finite quotient, gives 0.
    A negative quotient is floored downward, not clamped.
    """
    a = _col(available).cast("double")
    p = _col(per_parcel).cast("double")
    q = F.when(is_finite(p) & (p != 0), a / p)
    return F.when(is_finite(q), F.floor(q).cast("long")).otherwise(F.lit(0).cast("long"))


def available_seconds(last_out_local: ColumnOrName, first_done_local: ColumnOrName) -> Column:
    """Seconds a courier has left: ``max(0, 86400 - clock(last_out) - (first_done - last_out))``
    in whole seconds."""
    lo = _col(last_out_local)
    return floor_at_zero(
        F.lit(SECONDS_PER_DAY) - clock_seconds(lo) - seconds_between(lo, _col(first_done_local))
    )


def utc_instant(ts: ColumnOrName) -> Column:
    """A naive UTC timestamp as an instant (``timestamp``), independent of
    the session time zone; streaming watermarks need instants."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = (_elapsed_seconds(epoch, _col(ts)).cast("decimal(20,6)") * 1_000_000).cast("long")
    return F.timestamp_micros(micros)


def date_key(d: ColumnOrName, pattern: str = "yyyyMMdd") -> Column:
    """A date as text, ``yyyyMMdd`` by default (the requested-delivery key)."""
    return F.date_format(_col(d), pattern)


def as_duration(seconds: ColumnOrName) -> Column:
    """Whole seconds as a day-time interval, for display."""
    return F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))
