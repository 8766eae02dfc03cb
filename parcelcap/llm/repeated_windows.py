"""Removal of passages that occur more than once, found by fixed-size windows.

The search is the same for windows of bytes and of words:

1. Every text is cut into runs of windows that share a minimiser (see
   ``windows``). Equal windows always meet under the same minimiser.
2. Runs are counted by minimiser; one met once cannot hold a repeated window.
3. If all runs of a minimiser are the same string, they need no comparison.
   Otherwise each distinct string is fetched once and travels whole to the
   other strings of its minimiser, where a ``Judge`` finds the equal windows.
4. A minimiser that is met very often may have more distinct strings than one
   task should hold. Its strings are cut into their windows instead, which are
   counted in a distributed aggregation.
5. The verdicts go back to every occurrence, and each text loses its share.

Copies of a string are counted before any shuffle, so a passage in a third of
all documents costs one string, not one for each document. Texts travel only
with their own row.

Null texts count as empty. Rows that repeat identifier and text are separate
documents with equal results. A null identifier comes after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcap.llm.tables import groups_together, pieces, saved, text_or_empty
from parcelcap.llm.windows import minimiser_runs

#: Runs of one minimiser whose strings may meet in one task.
MOST_TOGETHER = 1 << 16

#: Finds equal windows among strings that share minimisers: takes a table of
#: (key, digest, first, copies, count, place, packed) with whole keys, and gives
#: (row, from, to, first): windows from..to of that row's string occur elsewhere,
#: first in document ``first``.
Judge = Callable[[pa.Table], tuple[Sequence[int], Sequence[int], Sequence[int], Sequence]]


@dataclass(frozen=True)
class Windows:
    """What a window consists of, and how its strings are compared."""

    size: int
    gram: int
    units: Callable[[bytes], Sequence]
    codes: Callable[[Sequence], np.ndarray]
    packed: Callable[[Sequence], bytes]
    judge: Judge


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(documents, text_column)
    return documents.select(documents[id_column].alias("id"), F.hash(text).alias("submark"), text.alias("text"))


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["submark"] == right["submark"])


def _runs(texts: DataFrame, windows: Windows) -> DataFrame:
    """Every run of every text, without its string."""
    fields = ["start", "count", "place", "key", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            owners, digests, columns = [], [], [[np.empty(0, np.int64)] for _ in range(4)]
            for owner, text in enumerate(batch.column(2)):
                units = windows.units(text.as_py().encode("utf-8", "replace"))
                if len(units) < windows.size:
                    continue
                for found in minimiser_runs(windows.codes(units), windows.size, windows.gram):
                    for column, values in zip(columns, found, strict=True):
                        column.append(values)
                    owners.append(np.full(len(found[0]), owner))
                    digests += [
                        xxhash.xxh3_64_intdigest(windows.packed(units[a : a + n + windows.size - 1]))
                        for a, n in zip(found[0].tolist(), found[1].tolist(), strict=True)
                    ]
            start, count, place, key = map(np.concatenate, columns)
            rows = pa.array(np.concatenate([np.empty(0, np.int64), *owners]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start), pa.array(count, pa.int32()),
                    pa.array(place, pa.int32()), pa.array(key), pa.array(np.array(digests, np.uint64).view(np.int64)),
                ],
                ["id", "submark", *fields],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, submark int, start long, count int, place int, key long, digest long")


def _strings(texts: DataFrame, wanted: DataFrame, windows: Windows) -> DataFrame:
    """The string of each wanted run, fetched from the document it was first seen in."""
    fields = ["key", "digest", "first", "copies", "count", "place", "crowded"]
    by_row = wanted.groupBy("seen.id", "seen.submark").agg(F.collect_list(F.struct(*fields, F.col("seen.start").alias("start"))).alias("runs"))
    joined = texts.join(by_row, _same_row(texts, by_row)).select("text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            runs = batch.column(1).flatten()
            sizes = batch.column(1).value_lengths().to_pylist()
            columns = dict(zip([field.name for field in runs.type], runs.flatten(), strict=True))
            places = iter(zip(columns["start"].to_pylist(), columns["count"].to_pylist(), strict=True))
            strings = []
            for text, size in zip(batch.column(0), sizes, strict=True):
                units = windows.units(text.as_py().encode("utf-8", "replace"))
                for _ in range(size):
                    start, count = next(places)
                    strings.append(windows.packed(units[start : start + count + windows.size - 1]))
            yield pa.RecordBatch.from_arrays([*(columns[name] for name in fields), pa.array(strings, pa.binary())], [*fields, "packed"])

    kind = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"key long, digest long, first {kind}, copies long, count int, place int, crowded boolean, packed binary")


def _verdicts(strings: DataFrame, judge: Judge) -> DataFrame:
    """(key, digest, from, to, first): the windows of each string that occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_together(batches):
            digests = table.column("digest").to_numpy()
            # Interchangeable rows each fetched the same string; one is enough.
            fresh = np.append(True, (digests[1:] != digests[:-1]) | (np.diff(table.column("key").to_numpy()) != 0))
            table = table.filter(pa.array(fresh)).combine_chunks()
            rows, begins, ends, firsts = judge(table)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("key").combine_chunks().take(rows), table.column("digest").combine_chunks().take(rows),
                    pa.array(begins, pa.int32()), pa.array(ends, pa.int32()), pa.array(firsts, table.schema.field("first").type),
                ],
                ["key", "digest", "from", "to", "first"],
            )

    kind = strings.schema["first"].dataType.simpleString()
    dealt = strings.repartition("key").sortWithinPartitions("key", "digest")
    return dealt.mapInArrow(run, f"key long, digest long, from int, to int, first {kind}")


def _verdicts_by_window(strings: DataFrame, windows: Windows) -> DataFrame:
    """The same verdicts for minimisers with any number of strings: every window is counted by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1 << 20):
            counts = batch.column(4).to_numpy()
            marks = []
            for packed, count in zip(batch.column(5), counts.tolist(), strict=True):
                units = windows.units(packed.as_py())
                marks += [xxhash.xxh3_64_intdigest(windows.packed(units[at : at + windows.size])) for at in range(count)]
            rows = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(rows)) for column in batch.columns[:4]), pa.array(at, pa.int32()), pa.array(np.array(marks, np.uint64).view(np.int64))],
                ["key", "digest", "first", "copies", "at", "mark"],
            )

    kind = strings.schema["first"].dataType.simpleString()
    distinct = strings.dropDuplicates(["key", "digest"]).select("key", "digest", "first", "copies", "count", "packed")
    each = distinct.mapInArrow(run, f"key long, digest long, first {kind}, copies long, at int, mark long")
    # Saved, so that the join deals both sides anew and Spark can split a hot window.
    repeated = saved(
        each.groupBy("key", "mark").agg(F.sum("copies").alias("met"), F.min("first").alias("first")).where("met > 1").drop("met"),
        "repeated-windows",
    )
    found = each.drop("first").join(repeated, ["key", "mark"])
    # Neighbouring windows with one first document become one stretch.
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("key", "digest", "first").orderBy("at"))
    stretches = found.withColumn("stretch", stretch).groupBy("key", "digest", "first", "stretch")
    return stretches.agg(F.min("at").alias("from"), (F.max("at") + 1).alias("to")).select("key", "digest", "from", "to", "first")


def repeated_spans(texts: DataFrame, windows: Windows, later_only: bool) -> DataFrame:
    """(id, submark, spans): the stretches of units that repeated windows cover.

    With ``later_only``, a window counts only where a document with a smaller
    identifier has it too; otherwise every occurrence counts.
    """
    runs = saved(_runs(texts, windows), "window-runs")
    # Saved, so that the join deals both sides anew and Spark can split a hot minimiser.
    keys = saved(
        runs.groupBy("key")
        .agg(F.count(F.lit(1)).alias("met"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.min("id").alias("key_first"))
        .where("met > 1")
        .select("key", (F.col("low") == F.col("high")).alias("alike"), (F.col("met") > MOST_TOGETHER).alias("crowded"), "key_first"),
        "repeated-minimisers",
    )
    met = saved(runs.join(keys, "key"), "repeated-runs")
    wanted = met.where("not alike").groupBy("key", "digest", "count", "place", "crowded").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "submark", "start")).alias("seen")
    )
    strings = _strings(texts, wanted, windows)
    if keys.where("crowded and not alike").isEmpty():
        verdicts = _verdicts(strings.drop("crowded"), windows.judge)
    else:
        strings = saved(strings, "window-strings")
        together, apart = strings.where("not crowded").drop("crowded"), strings.where("crowded")
        verdicts = _verdicts(together, windows.judge).unionByName(_verdicts_by_window(apart, windows))
    verdicts = saved(verdicts, "window-verdicts")
    alike = met.where("alike").select("id", "submark", "start", F.lit(0).alias("from"), F.col("count").alias("to"), F.col("key_first").alias("first"))
    compared = met.where("not alike").join(verdicts, ["key", "digest"]).select("id", "submark", "start", "from", "to", "first")
    found = alike.unionByName(compared)
    if later_only:
        found = found.where("id > first or (id is null and first is not null)")
    span = F.struct((F.col("start") + F.col("from")).alias("begin"), (F.col("start") + F.col("to") + windows.size - 1).alias("end"))
    return found.groupBy("id", "submark").agg(F.collect_set(span).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without_repeats(
    documents: DataFrame, windows: Windows, later_only: bool, id_column: str, text_column: str
) -> DataFrame:
    """(identifier, n_units, n_removed, n_spans, kept) of every document; kept holds the remaining units."""
    texts = _texts(documents, id_column, text_column)
    spans = repeated_spans(texts, windows, later_only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                units = windows.units(text.as_py().encode("utf-8", "replace"))
                removed = merged(spans.as_py())
                left, end = units[:0], 0
                for begin, stop in removed:
                    left += units[end:begin]
                    end = stop
                counts.append((len(units), sum(b - a for a, b in removed), len(removed)))
                kept.append(windows.packed(left + units[end:] if end else units))
            columns = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(kept, pa.binary())], ["id", "n_units", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, _same_row(texts, spans), "left").select(texts["id"], "text", "spans")
    kind = texts.schema["id"].dataType.simpleString()
    done = joined.mapInArrow(run, f"id {kind}, n_units long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_column)
