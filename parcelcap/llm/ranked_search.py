"""Ranked lexical search: the best documents for each of many query texts.

Documents are cut into blocks, and each block keeps one list of documents per
query term. The terms belong to owners: rare, less rare and frequent ones. The
queries travel as one bundle. For every block it carries the documents met so
far with their scores from owner to owner. Each owner adds what its terms give,
and the last one, which has the longest lists, picks the block's best documents
instead of sending its scores on. All scores are integers, so the result doesn't
depend on the order of work, and no list or score is left out.

Null texts have no terms. Rows that repeat an identifier are documents (or
queries) of their own. Of equal scores the smaller identifier ranks first, a
null identifier last. A query without a match gets no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcap.llm.tables import pieces, saved

#: Queries scored in one pass over the documents, and documents in a block.
BUNDLE_QUERIES = 512
BLOCK_DOCUMENTS = 4096
#: Bytes of a text that are split into terms at a time.
STEP_BYTES = 1 << 20
#: An owner's terms are in at most one document in so many; the last owner has the rest.
OWNERS = (100, 10, 1)

#: What each byte of a text becomes: ASCII letters turn to lower case, digits and bytes of longer characters stay, the rest are blanks.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    data = bytes(text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + STEP_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass(frozen=True)
class Bundle:
    """Queries that are scored together: their identifiers, and the queries and repeats of each term."""

    ids: list
    vocabulary: dict[bytes, int]
    uses: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list) -> Bundle:
        found: dict[bytes, dict[int, int]] = {}
        for position, row in enumerate(rows):
            for term, count in sum((Counter(part) for part in terms(row[1])), Counter()).items():
                found.setdefault(term, {})[position] = count
        uses = [(np.array([*by], np.int64), np.array([*by.values()], np.int64)) for by in found.values()]
        return cls([row[0] for row in rows], {term: k for k, term in enumerate(found)}, uses)


def index_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each block and term its documents and their counts; a block's own row (no term) has all identifiers and lengths."""

    def block_rows(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        lengths, places, known = [], [], []
        for place, text in enumerate(batch.column(1)):
            length = 0
            for words in terms(text.as_py()):
                length += len(words)
                numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                known.append(numbers[numbers >= 0])
                places.append(np.full(len(known[-1]), place))
            lengths.append(length)
        keys = np.concatenate([np.zeros(0, np.int64), *known]) * batch.num_rows + np.concatenate([np.zeros(0, np.int64), *places])
        pairs, counts = np.unique(keys, return_counts=True)
        of_term, place = np.divmod(pairs, batch.num_rows)
        held, starts = np.unique(of_term, return_index=True)
        offsets = np.array([0, 0, *starts[1:], len(pairs)] if len(held) else [0, 0], np.int32)
        rows = len(held) + 1
        own = pa.array([0, batch.num_rows] + [batch.num_rows] * (rows - 1), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(rows, block)), pa.array([None, *held.tolist()], pa.int32()),
            pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
            pa.ListArray.from_arrays(own, batch.column(0)), pa.ListArray.from_arrays(own, pa.array(lengths, pa.int64())),
        ], names=["block", "term", "places", "counts", "ids", "lengths"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in pieces(batches):
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                yield block_rows(batch.slice(start, BLOCK_DOCUMENTS), block)
                block += 1

    kind = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(run, f"block long, term int, places array<int>, counts array<long>, ids array<{kind}>, lengths array<long>")


def _values(table: pa.Table, name: str) -> pa.Array:
    """The list that the single row of a block has in a column."""
    return table[name].combine_chunks().flatten()


def _scored(state: pa.Table, lists: pa.Table, bundle: Bundle, weights: dict[int, int], documents: int, length: int) -> np.ndarray:
    """Scores of a block's documents (rows) for all queries (columns), with what these term lists add."""
    lengths, places, queries, scores = (_values(state, name).to_numpy() for name in ("lengths", "places", "queries", "scores"))
    total = np.zeros((len(lengths), len(bundle.ids)), np.int64)
    total[places, queries] = scores
    norm = 25 + 75 * lengths * documents // max(length, 1)
    for term, places, counts in zip(lists["term"].to_pylist(), lists["places"], lists["counts"]):
        at, often = places.values.to_numpy(), counts.values.to_numpy()
        gained = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * norm[at]))
        queries, repeats = bundle.uses[term]
        total[np.ix_(at, queries)] += np.outer(gained, repeats)
    return total


def _best(scores: np.ndarray, ids: pa.Array, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the places of its best documents, ties by identifier."""
    order = np.empty(len(ids), np.int64)
    order[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
    for query, column in enumerate(scores.T):
        least = max(1, np.partition(column, -most)[-most]) if len(column) > most else 1
        places = np.flatnonzero(column >= least)
        yield query, places[np.lexsort((order[places], -column[places]))][:most]


def _search_bundle(documents: DataFrame, bundle: Bundle, most: int) -> DataFrame:
    index = saved(index_documents(documents, bundle.vocabulary), "term-lists")
    blocks, lists = index.where("term is null"), index.where("term is not null").select(F.col("block").alias("in_block"), "term", "places", "counts")
    sizes = blocks.select(
        F.size(F.filter("lengths", lambda n: n > 0)).alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("l")
    ).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
    total, length = sizes
    # One row for each term of the bundle.
    found = {row[0]: row[1] for row in lists.groupBy("term").agg(F.sum(F.size("places"))).collect()}
    weights = {term: math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for term, df in found.items()}
    owner = {term: next(k for k, share in enumerate(OWNERS) if df * share <= total) for term, df in found.items()}
    owners = F.broadcast(documents.sparkSession.createDataFrame([*owner.items()], "term int, owner int"))
    owned = lists.join(owners, "term")

    kind = documents.schema[0].dataType.simpleString()
    carried_schema = f"block long, ids array<{kind}>, lengths array<long>, places array<int>, queries array<int>, scores array<long>"
    carried_types = {"places": pa.list_(pa.int32()), "queries": pa.list_(pa.int32()), "scores": pa.list_(pa.int64())}

    def add(state: pa.Table, postings: pa.Table) -> pa.Table:
        scores = _scored(state, postings, bundle, weights, total, length)
        places, queries = np.nonzero(scores)
        for name, values in (("places", places), ("queries", queries), ("scores", scores[places, queries])):
            at = state.column_names.index(name)
            state = state.set_column(at, name, pa.array([values], carried_types[name]))
        return state

    def select(state: pa.Table, postings: pa.Table) -> pa.Table:
        scores = _scored(state, postings, bundle, weights, total, length)
        ids = _values(state, "ids")
        best = [*_best(scores, ids, most)]
        places = np.concatenate([found for _, found in best])
        queries = np.repeat([query for query, _ in best], [len(found) for _, found in best])
        return pa.table({"query": pa.array(queries, pa.int32()), "id": ids.take(pa.array(places)), "score": scores[places, queries]})

    nothing = [F.array().cast(f"array<{x}>").alias(name) for name, x in (("places", "int"), ("queries", "int"), ("scores", "long"))]
    carried = blocks.select("block", "ids", "lengths", *nothing)
    for k in range(len(OWNERS)):
        last = k == len(OWNERS) - 1
        met = carried.groupBy("block").cogroup(owned.where(F.col("owner") == k).drop("owner").groupBy("in_block"))
        carried = met.applyInArrow(select if last else add, f"query int, id {kind}, score long" if last else carried_schema)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return carried.withColumn("rank", rank).where(F.col("rank") <= most)


def search(documents: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of each query: query_id, rank (from 1), id and score.

    Both tables are given as (identifier, text). Up to ``BUNDLE_QUERIES`` queries
    share one pass over the documents; more of them take more passes.
    """
    names = [("id", documents), ("query_id", queries)]
    given, asked = (df.select(df[df.columns[0]].alias(name), df[df.columns[1]].cast("string").cast("binary").alias("text")) for name, df in names)
    spark, kind = documents.sparkSession, asked.schema[0].dataType.simpleString()
    rows, parts = asked.toLocalIterator(), []
    while held := [*islice(rows, BUNDLE_QUERIES)]:
        bundle = Bundle.of(held)
        if bundle.vocabulary:
            labels = spark.createDataFrame([*enumerate(bundle.ids)], f"query int, query_id {kind}")
            parts.append(_search_bundle(given, bundle, most).join(F.broadcast(labels), "query"))
    columns = ["query_id", "rank", "id", "score"]
    if not parts:
        return spark.createDataFrame([], f"query_id {kind}, rank int, id {given.schema[0].dataType.simpleString()}, score long")
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])
