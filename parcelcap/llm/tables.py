"""Shared pieces of the text operators: saved tables and bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap.session import shared_dir

#: Text that one Python step holds at a time.
BATCH_BYTES = 8 << 20
#: Folders of the tables that this process has saved and not removed, oldest first.
SAVED: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps, and tasks rerun after a lost executor, read the table
    instead of running the plan behind it again.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/parcelcap-text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    SAVED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_newest(spark: SparkSession, since: int) -> None:
    """Remove the tables saved after the first ``since``, except the newest, which holds what the others led to."""
    for folder in SAVED[since:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    del SAVED[since:-1]


def text_or_empty(documents: DataFrame, column: str) -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(documents[column].cast("string"), F.lit(""))


def row_marks(identifier: Column, text: Column) -> list[Column]:
    """Two never-null hashes that name a row by its identifier and text.

    Rows that share an identifier but not a text stay apart; rows that share
    both are interchangeable. Hashing keeps null identifiers joinable.
    """
    return [F.xxhash64(identifier, text).alias("mark"), F.hash(text, identifier).alias("submark")]


def pieces(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes; one row may be larger."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * size / max(size, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def groups_together(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that never split a run of equal values
    in the first column, from batches sorted by that column."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(0).to_numpy()
        cut = int((keys == keys[-1]).argmax())
        if cut:
            yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), count - cut
    if held:
        yield pa.Table.from_batches(held)
