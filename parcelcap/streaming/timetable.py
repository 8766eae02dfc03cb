"""Jobs over timetable rows that arrive as a stream.

Arriving rows are landed, as they are, in a kept table. Spark's file sink and
its checkpoint put every arrived file there exactly once, also across restarts.
The batch rules then read the kept table, so a row counts however late or out
of order it arrives, copies count once, and one kept table answers for the run
instant of any night. Items, orders and containers are joined once per answer,
not with every arriving batch.

Landed files are small and many. :func:`compact` rewrites them into few files per
creation date. A kept table therefore has these folders:

* ``arrived``: landed rows by ``batch``, the time stamp of their micro-batch;
* ``days``: compacted rows by ``created_date`` and ``slot``, 0 or 1;
* ``index``: which slot holds each date. It is replaced as a whole, and its note
  names the last batch that the days contain. Readers add later batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap.config import RunConfig
from parcelcap.plans import demand, shifts
from parcelcap.plans import facts as FX
from parcelcap.schemas import SOURCE_SCHEMAS, TIMETABLE_TIMES
from parcelcap.sources.published import copy_folder, newest_note, publish
from parcelcap.sources.tables import Tables

TIMETABLE = "item_timetable"
#: Rows of one compacted file, about 128 MB. A date with fewer has one file.
ROWS_PER_FILE = 5_000_000

_ROWS = SOURCE_SCHEMAS[TIMETABLE]
#: Folders that this process has written and may remove once no reader needs them.
_MADE: set[str] = set()


def timetable_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Timetable rows arriving as Parquet at ``path``: one file, or a folder of
    files with any names."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[TIMETABLE])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # Spark takes a plain path for a folder; as a pattern it may also be a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _day() -> Column:
    """Date of creation; rows without one lie under the first date of the calendar."""
    return F.coalesce(F.to_date(FX.CREATED), F.lit("0001-01-01").cast("date"))


def _index(spark: SparkSession, kept: str) -> tuple[dict[dt.date, int], int]:
    """The slot of each compacted date, and the last batch that the days contain."""
    note = newest_note(spark, f"{kept}/index")
    if note is None:
        return {}, -1
    rows = spark.read.parquet(copy_folder(f"{kept}/index", note["version"])).collect()
    return {row["created_date"]: row["slot"] for row in rows}, int(note["detail"])


def _landed(spark: SparkSession, kept: str, after: int) -> DataFrame:
    """Landed rows of the batches after a given one, with their ``batch``."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in _ROWS)}, batch long"
    try:
        return spark.read.schema(schema).parquet(f"{kept}/arrived").where(F.col("batch") > after)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _day_folder(kept: str, day: dt.date, slot: int) -> str:
    return f"{kept}/days/created_date={day}/slot={slot}"


def _days(spark: SparkSession, kept: str, slots: dict[dt.date, int]) -> DataFrame:
    folders = [_day_folder(kept, day, slot) for day, slot in slots.items()]
    return spark.read.schema(_ROWS).parquet(*folders) if folders else spark.createDataFrame([], _ROWS)


def arrived(spark: SparkSession, kept: str) -> DataFrame:
    """All timetable rows that have been landed, compacted or not."""
    slots, last = _index(spark, kept)
    return _days(spark, kept, slots).unionByName(_landed(spark, kept, last).drop("batch"))


def land(stream: DataFrame, kept: str, checkpoint: str) -> DataFrame:
    """Bring the kept table up to everything that has arrived, and read it."""
    spark = stream.sparkSession
    # Later than any compacted batch, even if the clock was set back.
    batch = F.greatest(F.unix_millis(F.current_timestamp()), F.lit(_index(spark, kept)[1] + 1))
    before = set(_batches(spark, kept))
    query = (
        stream.withColumn("batch", batch).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", f"{kept}/arrived").partitionBy("batch")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    _MADE.update(f"{kept}/arrived/batch={number}" for number in _batches(spark, kept) if number not in before)
    return arrived(spark, kept)


def _batches(spark: SparkSession, kept: str) -> list[int]:
    """Batches that are landed and not yet compacted."""
    return [row[0] for row in _landed(spark, kept, _index(spark, kept)[1]).select("batch").distinct().collect()]


def compact(spark: SparkSession, kept: str) -> None:
    """Put all landed rows into few files per creation date, one row for each item.

    Only dates with new rows are rewritten, each into the slot that no reader is
    sent to. Then the index is replaced: from there on, readers get the new files
    instead of the old ones and the landed batches. A stop before that changes
    nothing. Without new rows there is nothing to do.
    """
    slots, last = _index(spark, kept)
    batches = _batches(spark, kept)
    if not batches:
        return
    new = _landed(spark, kept, last).where(F.col("batch") <= max(batches)).drop("batch")
    touched = {row[0] for row in new.select(_day()).distinct().collect()}
    both = _days(spark, kept, {day: slot for day, slot in slots.items() if day in touched}).unionByName(new)
    sizes = both.groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    targets = [(row["day"], 1 - slots.get(row["day"], 1), max(1, row["n"] // ROWS_PER_FILE)) for row in sizes]
    # One short row per date on the right.
    placed = FX.unique_timetable(both).withColumn("created_date", _day()).join(
        F.broadcast(spark.createDataFrame(targets, "created_date date, slot int, files long")), "created_date"
    )
    (
        placed.repartition("created_date", F.pmod(F.xxhash64("shipping_item_id"), "files"))
        .select(*_ROWS.fieldNames(), "created_date", "slot")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("created_date", "slot").parquet(f"{kept}/days")
    )
    now = slots | {day: slot for day, slot, _ in targets}
    publish(spark.createDataFrame([*now.items()], "created_date date, slot int").coalesce(1), f"{kept}/index", detail=str(max(batches)))
    _MADE.update(_day_folder(kept, day, slot) for day, slot, _ in targets)


def remove_superseded(spark: SparkSession, kept: str) -> int:
    """Remove what this process has written to the kept table and no reader is sent to any more.

    Call it when the readers that started before the last compaction have ended.
    Superseded folders of earlier runs stay until their slot is written again;
    landed batches of earlier runs are left to the owner of the folder.
    """
    slots, last = _index(spark, kept)
    used = {_day_folder(kept, day, slot) for day, slot in slots.items()}
    old = {
        folder for folder in _MADE
        if folder.startswith(f"{kept}/days/") and folder not in used
        or folder.startswith(f"{kept}/arrived/batch=") and int(folder.rpartition("=")[2]) <= last
    }
    for folder in old:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.difference_update(old)
    return len(old)


def files_per_date(spark: SparkSession, kept: str) -> DataFrame:
    """(created_date, files): data files that a reader of each date opens.

    Compacted files hold a single date; landed ones have to be opened for any date.
    """
    slots, last = _index(spark, kept)
    name = F.col("_metadata.file_path")
    opened = _landed(spark, kept, last).select(name.alias("file")).distinct().count()
    own = _days(spark, kept, slots)
    own = own.select(_day().alias("created_date"), name.alias("file")) if slots else spark.createDataFrame([], "created_date date, file string")
    dates = arrived(spark, kept).select(_day().alias("created_date")).distinct()
    counted = own.groupBy("created_date").agg(F.count_distinct("file").alias("own"))
    return dates.join(counted, "created_date", "left").select("created_date", (F.coalesce("own", F.lit(0)) + opened).alias("files"))


def compaction_report(spark: SparkSession, kept: str) -> DataFrame:
    """Compact the kept table, and show each creation date's items, known times and files before and after."""
    before = [*files_per_date(spark, kept).collect()]
    compact(spark, kept)
    remove_superseded(spark, kept)
    times = sum(F.col(name).isNotNull().cast("long") for name in TIMETABLE_TIMES)
    items = FX.unique_timetable(arrived(spark, kept)).groupBy(_day().alias("created_date")).agg(
        F.count(F.lit(1)).alias("items"), F.sum(times).alias("times")
    )
    earlier = spark.createDataFrame(before, "created_date date, files_before long")
    return items.join(earlier, "created_date").join(files_per_date(spark, kept), "created_date").select(
        "created_date", "items", "times", "files_before", "files"
    )


def open_backlog_stream(stream: DataFrame, tables: Tables, config: RunConfig, kept: str, checkpoint: str) -> DataFrame:
    """Open parcels per (area, day) at the run instant, from all rows that have arrived."""
    arrived_tables = tables.replacing(TIMETABLE, land(stream, kept, checkpoint))
    return demand.backlog_volume(demand.open_backlog(arrived_tables, config))


def shift_durations_stream(stream: DataFrame, tables: Tables, config: RunConfig, kept: str, checkpoint: str) -> DataFrame:
    """Shift group totals from all rows that have arrived."""
    return shifts.shift_durations(tables.replacing(TIMETABLE, land(stream, kept, checkpoint)), config)
