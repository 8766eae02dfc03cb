"""Near-duplicate documents by SimHash and pivot distance tables.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it. Texts whose fingerprints differ in at most ``distance``
bits are linked; linked texts form groups.

Links are found exactly. Two fingerprints that differ in three bits agree on at
least three of six blocks of bits, so every fingerprint is filed under each
choice of agreeing blocks. Inside one file, a table of Hamming distances to
fixed reference fingerprints (pivots) discards most pairs: by the triangle
inequality, a pair within ``distance`` bits differs by no more in any column.
The rest is verified bit by bit.

A file that holds too many fingerprints isn't compared. Two of them within three
bits also agree on at least one of four parts of the bits that are still free, so
its fingerprints are dealt on by each of these parts, again until no file is too
large. Tasks pass such files on piece by piece and never hold one whole.

A null text counts as empty and has fingerprint zero. Equal fingerprints are
compared once, whatever their number of copies. A null identifier takes part,
but never names a group that has another member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.components import component_roots
from parcelcap.llm.tables import pieces, saved, text_or_empty

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Fingerprints that are compared in one file, in about a minute. The variants of one
#: text differ in a dozen bits at most, so they stay below this; what exceeds it is
#: spread over many bits, and dealing it on takes it apart.
FILE_FINGERPRINTS = 1 << 16
#: Reference fingerprints; more of them discard more pairs before the last check.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words (A-Z only); zero if there are none."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)), "<u8", len(last)
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """(identifier, fingerprint) of every row; fingerprints are signed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    given = documents.select(documents[id_column].alias("id"), text_or_empty(documents, text_column).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {kind}, fingerprint long")


def _block_masks(distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` bits agree on one."""
    edges = np.linspace(0, 64, 2 * distance + 1).astype(int) if distance else np.array([0, 64])
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(blocks, len(blocks) - distance)]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each node and the least one it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among the values of each key that differ in at most ``distance`` bits."""
    none = np.empty(0, values.dtype)
    shared = np.zeros(len(keys), bool)
    same = keys[1:] == keys[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    keys, values = keys[shared], values[shared]
    if not len(keys):
        return none, none
    table = np.stack([np.bitwise_count(values ^ pivot) for pivot in PIVOTS]).astype(np.int8)
    order = np.lexsort((table[0], keys))
    keys, values, table = keys[order], values[order], table[:, order]
    links, held = [(none, none)], 0
    first, ahead = np.arange(len(keys) - 1), 1
    while len(first):
        second = first + ahead
        near = (keys[first] == keys[second]) & (table[0, second] - table[0, first] <= distance)
        first = first[near]
        left = first
        for column in table[1:]:
            left = left[np.abs(column[left] - column[left + ahead]) <= distance]
        left = left[np.bitwise_count(values[left] ^ values[left + ahead]) <= distance]
        links.append((values[left], values[left + ahead]))
        held += len(left)
        if held > 1 << 20:
            links, held = [spanning_links(*map(np.concatenate, zip(*links, strict=True)))], 0
        ahead += 1
        first = first[first + ahead < len(keys)]
    return spanning_links(*map(np.concatenate, zip(*links, strict=True)))


def finer_masks(mask: int, distance: int) -> list[int]:
    """The mask with each of ``distance + 1`` parts of its free bits: fingerprints within ``distance`` bits that agree on it agree on one of these."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    parts = [free[i :: distance + 1] for i in range(distance + 1)]
    return [mask | sum(1 << bit for bit in part) for part in parts]


def files_up_to(batches: Iterator[pa.RecordBatch], most: int, rows: int = 1 << 16) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by file (the first column), with a flag for those of files with more than ``most`` rows.

    Files up to that size are never split; larger ones come in pieces.
    """
    held: list[pa.RecordBatch] = []
    count, large = 0, None

    def flagged(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        files, places, sizes = np.unique(table.column(0).to_numpy(), return_inverse=True, return_counts=True)
        return table, (sizes > most)[places] | (files == large)[places] if large is not None else (sizes > most)[places]

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        files = table.column(0).to_numpy()
        last = int((files == files[-1]).argmax())
        # What is held of the last file already shows whether it is too large.
        cut = len(files) if len(files) - last > most or files[-1] == large else last
        if cut:
            yield flagged(table.slice(0, cut))
        large = files[-1] if cut == len(files) else None
        held = table.slice(cut).to_batches()
        count = len(files) - cut
    if held:
        yield flagged(pa.Table.from_batches(held))


def _compared(filed: DataFrame, distance: int, most: int) -> DataFrame:
    """Links within each file (file, mask, fingerprint) as (node, other, null), and the rows of large files as (fingerprint, null, mask)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, large in files_up_to(batches, most):
            keys, values = (table.column(i).to_numpy()[~large] for i in (0, 2))
            node, other = (pa.array(side.view(np.int64)) for side in close_pairs(keys, values.view(np.uint64), distance))
            yield pa.RecordBatch.from_arrays([node, other, pa.nulls(len(node), pa.int64())], ["node", "other", "mask"])
            if large.any():
                left = table.filter(pa.array(large)).combine_chunks()
                columns = [left["fingerprint"].combine_chunks(), pa.nulls(len(left), pa.int64()), left["mask"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(columns, ["node", "other", "mask"])

    return filed.repartition("file").sortWithinPartitions("file").mapInArrow(run, "node long, other long, mask long")


def _filed(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Every fingerprint in one file for each mask: all that agree with it on the mask's bits."""
    value, mask = F.col("fingerprint"), F.col("mask")
    file = F.xxhash64(mask, value.bitwiseAND(mask)).alias("file")
    return fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(file, "mask", "fingerprint")


def _signed(masks: list[int]) -> list[int]:
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE, most: int = FILE_FINGERPRINTS) -> DataFrame:
    """(node, other): links that join all fingerprints within ``distance`` bits, directly or in steps."""
    # Fingerprints that agree on all but ``distance`` bits always fit into one file.
    most = max(most, 2**distance)
    masks = F.array(*map(F.lit, _signed(_block_masks(distance))))
    rounds = []
    filed = _filed(distinct.select("fingerprint"), masks)
    while True:
        found = saved(_compared(filed, distance, most), "close-fingerprints")
        rounds.append(found.where("other is not null").select("node", "other"))
        large = found.where("mask is not null").select(F.col("node").alias("fingerprint"), "mask").distinct()
        # One row for each way in which bits were chosen so far.
        chosen = [row.mask for row in large.select("mask").distinct().collect()]
        if not chosen:
            return reduce(DataFrame.unionByName, rounds).distinct()
        finer = distinct.sparkSession.createDataFrame([(mask, _signed(finer_masks(mask % 2**64, distance))) for mask in chosen], "mask long, finer array<long>")
        filed = _filed(large.join(F.broadcast(finer), "mask").drop("mask"), F.col("finer"))


def near_copy_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """(identifier, fingerprint, component_id) of every row; component_id is the
    smallest identifier of the row's group."""
    marked = saved(fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = component_roots(close_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = saved(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "near-copy-groups")
    by_fingerprint = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """``documents`` with the row of the smallest identifier of each group.

    Rows that share that identifier all stay; rows without an identifier stay
    only if their whole group has none.
    """
    groups = near_copy_groups(documents, id_column, text_column, shingle, distance)
    stay = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("staying_id")).distinct()
    return documents.join(stay, documents[id_column].eqNullSafe(stay["staying_id"]), "left_semi")
