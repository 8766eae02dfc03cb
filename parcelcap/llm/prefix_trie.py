"""Which conversations start alike: a trie over turns, from vertical bitmaps.

Conversations are numbered by identifier and cut into shards of 256 neighbours.
A shard's index holds, for each position and turn, the bits of the conversations
that have this turn there. From the root a task goes down depth first: the bits
of a node, cut with the bits of a turn at the next position, are a child. The
shards' nodes are then added up by the hash of the turns that lead to them.

Sums over subtrees need one more pass. A node's smallest conversation also goes
through all nodes above it, so each node's values are summed up within the shard
of that conversation, and the shards' sums are added per node.

Turns are ordered by their number, null first, then by role and text hash. Null
roles and texts count as empty. Turns without a conversation are left out. Tasks
hold ``BAND`` positions of a shard at a time, so long conversations fit too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcap.llm.tables import saved

SHARD_BITS = 8
BAND = 256
#: Rows that a task collects before it passes them on.
OUTPUT_ROWS = 10_000

_NODE = "node binary, parent binary, depth long, words long, conv_id long, n_convs long, ends array<long>"
_SUMS = "node binary, n_leaves long, saved_tokens long"


def _shard(conversation: str) -> Column:
    return F.shiftright(conversation, SHARD_BITS)


def placed_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, place, turn, words, last) for every turn; a conversation without turns has one row with place 0."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"), role.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("number"), "role", "turn")
    placed = rows.select("conv_id", F.row_number().over(order).alias("place"), "turn", "words", F.lead("conv_id").over(order).isNull().alias("last"))
    if conversations is None:
        return placed
    silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
    return placed.unionByName(silent.withColumns({"place": F.lit(0), "turn": F.lit(None).cast("binary"), "words": F.lit(0).cast("long"), "last": F.lit(True)}))


class _Shard:
    """The walk through one shard, band by band."""

    def __init__(self, number: int, bits: int, band: int):
        self.first, self.band = number << bits, band
        self.open: list[tuple[int, int, bytes]] | None = None
        self._clear()

    def _clear(self) -> None:
        self.having: dict[tuple[int, bytes], int] = {}
        self.turns: dict[tuple[int, int], tuple[bytes, int]] = {}
        self.ending: dict[int, int] = {}

    def add(self, conversation: int, place: int, turn: bytes, words: int, last: bool) -> None:
        at = conversation - self.first
        self.having[place, turn] = self.having.get((place, turn), 0) | 1 << at
        self.turns[place, at] = turn, words
        if last:
            self.ending[place] = self.ending.get(place, 0) | 1 << at

    def _ids(self, bits: int) -> list[int]:
        found = []
        while bits:
            found.append(self.first + (bits & -bits).bit_length() - 1)
            bits &= bits - 1
        return found

    def _row(self, node: bytes, parent: bytes | None, depth: int, words: int, bits: int) -> tuple:
        lowest = (bits & -bits).bit_length() - 1
        return node, parent, depth, words, self.first + lowest, bits.bit_count(), self._ids(bits & self.ending.get(depth, 0))

    def nodes(self) -> Iterator[tuple]:
        """The nodes at the depths of the band just read, from those at the end of the band before."""
        if self.open is None:
            everyone = 0
            for (place, _), bits in self.having.items():
                everyone |= bits if place <= 1 else 0
            yield self._row(b"", None, 0, 0, everyone)
            self.open = [(everyone & ~self.ending.get(0, 0), 0, b"")]
        stack, self.open = self.open, []
        while stack:
            bits, depth, node = stack.pop()
            depth += 1
            while bits:
                turn, words = self.turns[depth, (bits & -bits).bit_length() - 1]
                child = bits & self.having[depth, turn]
                bits ^= child
                name = hashlib.blake2b(node + turn, digest_size=16).digest()
                yield self._row(name, node, depth, words, child)
                if going_on := child & ~self.ending.get(depth, 0):
                    (self.open if depth % self.band == self.band - 1 else stack).append((going_on, depth, name))
        self._clear()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def shard_nodes(placed: DataFrame) -> DataFrame:
    """Every node of every shard: its smallest conversation there, how many it has, and those that end at it."""
    bits, width = SHARD_BITS, BAND

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def walk() -> Iterator[tuple]:
            shard, at = None, (None, None)
            for number, band, *row in _rows(batches):
                if (number, band) != at:
                    if shard:
                        yield from shard.nodes()
                    shard = shard if number == at[0] else _Shard(number, bits, width)
                    at = number, band
                shard.add(*row)
            if shard:
                yield from shard.nodes()

        binary, long = pa.binary(), pa.int64()
        yield from _batches(walk(), pa.schema([("node", binary), ("parent", binary), ("depth", long), ("words", long), ("conv_id", long), ("n_convs", long), ("ends", pa.list_(long))]))

    banded = placed.select(_shard("conv_id").alias("shard"), F.floor(F.col("place") / width).alias("band"), "conv_id", "place", "turn", "words", "last")
    return banded.repartition("shard").sortWithinPartitions("shard", "band").mapInArrow(run, _NODE)


def _subtree_sums(parts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens at and below every node that several conversations share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def climb() -> Iterator[tuple]:
            # Sums of the nodes at one depth, which then go to the depth above.
            at, level, below = (None, None), {}, {}
            for shard, depth, node, parent, leaves, tokens, shared in _rows(batches):
                if (shard, depth) != at:
                    below = {}
                    for name, (above, n, saved_tokens, several) in level.items():
                        if several:
                            yield name, n, saved_tokens
                        if shard == at[0]:
                            sums = below.get(above, (0, 0))
                            below[above] = sums[0] + n, sums[1] + saved_tokens
                    at, level = (shard, depth), {}
                _, n, saved_tokens, several = level.get(node) or (parent, *below.get(node, (0, 0)), True)
                level[node] = parent, n + leaves, saved_tokens + tokens, several and shared
            yield from ((name, n, saved_tokens) for name, (_, n, saved_tokens, several) in level.items() if several)

        yield from _batches(climb(), pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]))

    nothing = F.lit(0).cast("long")
    path = parts.select(_shard("conv_id").alias("shard"), "depth", "node", "parent", nothing.alias("leaves"), nothing.alias("tokens"), F.lit(True).alias("shared"))
    own = nodes.select(
        _shard("conv_id"), "depth", "node", "parent", (F.col("n_children") == 0).cast("long"),
        (F.col("n_convs") - 1) * F.col("words"), F.col("n_convs") > 1,
    )
    climbed = path.union(own).repartition("shard").sortWithinPartitions("shard", F.desc("depth")).mapInArrow(run, _SUMS)
    return climbed.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text), as its nodes and its ends.

    A node stands for all conversations that start with the same turns; the root has
    all of them. Nodes have ``node`` (a hash of the turns), ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, and the
    ``n_leaves`` and ``saved_tokens`` of their subtree: the words that needn't be
    read again if shared starts are kept. Ends have, for each node and shard, the
    conversations without further turns, in parts of at most 256.

    ``conversations`` (conv_id) adds conversations that have no turns.
    """
    parts = saved(shard_nodes(placed_turns(turns, conversations)), "trie-parts")
    same = ["node", "parent", "depth", "words"]
    merged = parts.groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    # Saved, so that joins deal both sides anew and Spark can split a node with many children.
    nodes = saved(merged.join(children, "node", "left").na.fill(0, ["n_children"]), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node with a single conversation has one leaf below it and saves nothing.
    summed = nodes.join(_subtree_sums(parts, nodes), "node", "left").na.fill({"n_leaves": 1, "saved_tokens": 0})
    result = summed.join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return result, parts.where(F.size("ends") > 0).select("node", "ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ending conversations' identifiers, ascending and joined by commas.

    The lists are read part by part, so a node may end any number of conversations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            current, digest = None, None
            for node, _, ids in _rows(batches):
                text = ",".join(map(str, ids)).encode()
                if node == current:
                    digest.update(b"," + text)
                    continue
                if digest:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256(text)
            if digest:
                yield current, digest.hexdigest()

        yield from _batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    parts = ends.select("node", F.element_at("ends", 1).alias("first"), "ends")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(run, "node binary, ends_sha256 string")
