"""Reading the source tables with declared schemas.

A source is a Parquet table folder (or file) named after the table under one
location, or a JDBC table. Stored types must equal the declared ones, and a
mismatch fails the read instead of silently producing nulls later in the plan;
a relational source may differ where every value has an exact counterpart.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.sources.relational import read_in_parts


class SourceSchemaError(ValueError):
    """A source table's stored columns do not match its declared schema."""


def table_path(location: str, table: str) -> str:
    """Path of ``table`` under ``location``: ``<location>/<table>.parquet``
    when that exists, otherwise ``<location>/<table>``."""
    candidate = os.path.join(location, f"{table}.parquet")
    if "://" in location or os.path.exists(candidate):
        return candidate
    return os.path.join(location, table)


def check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SourceSchemaError` unless every declared column is stored
    with exactly the declared type. Extra stored columns are allowed."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored_types[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{table}: " + "; ".join(problems))


# Parquet sources whose stored schema already passed the check, by path and
# file version (modification time and size of each file).
_VERIFIED: set[tuple[str, tuple]] = set()


def _local_version(path: str) -> tuple | None:
    if "://" in path and not path.startswith("file:"):
        return None
    local = path.removeprefix("file:")
    try:
        if os.path.isdir(local):
            entries = sorted(os.scandir(local), key=lambda e: e.name)
            return tuple((e.name, e.stat().st_mtime_ns, e.stat().st_size) for e in entries)
        st = os.stat(local)
        return ((local, st.st_mtime_ns, st.st_size),)
    except OSError:
        return None


#: Column types that a relational source may deliver in place of a declared one,
#: where every value has an exact counterpart.
SAFE_CASTS = {
    ("boolean", "int"), ("tinyint", "int"), ("smallint", "int"), ("int", "bigint"), ("smallint", "bigint"),
    ("decimal(20,0)", "bigint"), ("bigint", "int"), ("tinyint", "boolean"), ("bigint", "boolean"), ("timestamp", "timestamp_ntz"),
}


def _converted(name: str, wanted: T.DataType) -> Column:
    """A column in its declared type; a value that would change fails the job."""
    value = F.col(f"`{name}`")
    if isinstance(wanted, T.TimestampNTZType):
        # Counted from the epoch, so that the session's time zone takes no part.
        seconds = (F.unix_micros(value).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
        return F.lit("1970-01-01").cast(wanted) + F.make_dt_interval(secs=seconds)
    new = value.try_cast(wanted)
    same = value.isNull() | F.coalesce(new.cast("decimal(20,0)") == value.cast("decimal(20,0)"), F.lit(False))
    message = F.concat(F.lit(f"{name} cannot hold "), value.cast("string"))
    return F.when(same, new).otherwise(F.raise_error(message).cast(wanted))


def safely_cast(raw: DataFrame, declared: T.StructType) -> DataFrame:
    """``raw`` with every safely different column in its declared type.

    A value without an exact counterpart in its declared type fails the job;
    any other difference is left for :func:`check_schema` to refuse.
    """
    wanted = {f.name: f.dataType for f in declared.fields}
    return raw.select(*(
        _converted(f.name, wanted[f.name]).alias(f.name)
        if f.name in wanted and (f.dataType.simpleString(), wanted[f.name].simpleString()) in SAFE_CASTS
        else F.col(f.name)
        for f in raw.schema.fields
    ))


def read_source(
    spark: SparkSession,
    table: str,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load one source table with its declared schema.

    ``fmt`` is ``parquet`` (``location`` is the folder holding the tables) or
    ``jdbc`` (``location`` is the JDBC URL; ``options`` carry credentials). A
    relational table is read in even parts by its first column, the key, unless
    ``options`` say how: with ``partitionColumn`` and its bounds, or a ``query``.
    """
    declared = SOURCE_SCHEMAS[table]
    if fmt == "parquet":
        path = table_path(location, table)
        version = _local_version(path)
        if version is not None and (path, version) in _VERIFIED:
            # Same files as an earlier checked read: skip the footer scan.
            return spark.read.options(**dict(options or {})).schema(declared).parquet(path)
        raw = spark.read.options(**dict(options or {})).parquet(path)
        check_schema(table, raw.schema, declared)
        if version is not None:
            _VERIFIED.add((path, version))
        return raw.select(*declared.fieldNames())
    elif fmt == "jdbc":
        opts = dict(options or {})
        if "partitionColumn" in opts or "query" in opts:
            source = {} if "query" in opts else {"dbtable": table}
            raw = spark.read.format("jdbc").options(**{"url": location, **source, **opts}).load()
        else:
            raw = read_in_parts(spark, location, opts.pop("dbtable", table), declared.fieldNames()[0], opts)
        raw = safely_cast(raw, declared)
    else:
        raise ValueError(f"unsupported source format {fmt!r}")
    check_schema(table, raw.schema, declared)
    return raw.select(*declared.fieldNames())


class Tables(Mapping[str, DataFrame]):
    """The source tables of one run, read lazily on first use.

    Built from a location (:func:`load_tables`) or from ready DataFrames
    (:meth:`from_frames`), which is how tests pass hand-made rows.
    """

    def __init__(self, loader, names: Iterable[str], location: str = "tables"):
        self.location = location
        self._loader = loader
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Tables":
        frames = dict(frames)
        return cls(frames.__getitem__, frames)

    def replacing(self, name: str, df: DataFrame) -> "Tables":
        """The same tables with another one in place of ``name``."""
        return Tables(lambda other: df if other == name else self[other], self._names, self.location)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(
    spark: SparkSession,
    location: str | Tables,
    fmt: str = "parquet",
    options: Mapping[str, Mapping[str, str]] | None = None,
) -> Tables:
    """All source tables under ``location``, each read with its declared schema.

    ``options`` holds the read options of each table by its name, such as the
    column that splits a relational read. Ready tables are returned as they
    are, so every job also accepts them in place of a location.
    """
    if isinstance(location, Tables):
        return location
    by_table = dict(options or {})
    return Tables(lambda name: read_source(spark, name, location, fmt, by_table.get(name)), SOURCE_SCHEMAS, location)


def land_tables(extracts: Mapping[str, DataFrame], folder: str) -> Tables:
    """Relational extracts written to ``folder`` with their declared types.

    The returned tables, or the folder itself, serve every job. A column that
    cannot be converted without loss is refused.
    """
    for name, declared in SOURCE_SCHEMAS.items():
        landed = safely_cast(extracts[name], declared)
        check_schema(name, landed.schema, declared)
        landed.select(*declared.fieldNames()).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return load_tables(extracts["shipping_item"].sparkSession, folder)


def column_counts(tables: Tables) -> DataFrame:
    """Type, rows, non-null and distinct values of every column, to compare a landed table with its source.

    Each column is read and grouped on its own, so that a task holds the values
    of one column only, not those of the whole row once for every column.
    """
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(values.agg(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("landed_type"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"),
                F.count("value").alias("distinct_values"),
            ))
    return reduce(DataFrame.unionByName, parts)
