"""Packing of documents into training sequences of a fixed length.

Documents are tokenised and closed with an end token; only those longer than a
sequence are cut. Packing then works in rounds over item lengths alone. Each
task packs its items best-fit: longest first, each into the fullest sequence
that still has room. Nearly full sequences are final; the others go on as items
of the next round, in fewer tasks, until one task's worth is left or a round no
longer joins anything. No task ever takes more than its share of items.

Null and empty texts give a sequence part that holds just the end token.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.tables import pieces, saved, text_or_empty

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: A sequence with at most this many free tokens is final at once.
SLACK = 8
#: Items that one packing task takes.
TASK_ITEMS = 1 << 16
#: Distinct words whose ids one Python worker remembers, and their bytes: text without blanks makes long words.
REMEMBERED_WORDS = 500_000
REMEMBERED_BYTES = 16 << 20


#: Signs that, after a letter or digit, are tokenised apart from what precedes them.
_CLOSING_SIGNS = b".,;:!?*$%&#|"


class WordTokenizer(dict):
    """Token ids by word, for lower-casing tokenizers that split words at white
    space and between letters and signs.

    The library is asked once for each word; the words met since are remembered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.size = 0
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_CLOSING_SIGNS)
        if len(core) < len(word) and core[-1:].isalnum() and b"<|" not in word:
            ids = self[core] + self[word[len(core) :]]
        elif word.isalpha():
            ids = array("I", [token.id for token in self._model.tokenize(word.lower().decode())]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.size += len(word)
        return ids

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if len(self) > REMEMBERED_WORDS or self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        # Bytes split at ASCII white space only; other white space is left to the library.
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split())), np.uint32)


@lru_cache(maxsize=2)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(identifier, piece, start, length, ids) of every document, cut only where it exceeds ``length``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_tokenizer(tokenizer)
        end = np.array([end_token], "<u4")
        for batch in pieces(batches, 4 << 20):
            owners, numbers, starts, lengths, ids = [], [], [], [], []
            for owner, text in enumerate(batch.column(1)):
                made = np.concatenate((known.ids(text.as_py()), end)).astype("<u4")
                for number, start in enumerate(range(0, len(made), length)):
                    part = made[start : start + length]
                    owners.append(owner)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(len(part))
                    ids.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                [id_column, "piece", "start", "length", "ids"],
            )

    given = documents.select(documents[id_column], text_or_empty(documents, text_column).alias("text"))
    return given.mapInArrow(
        run, f"`{id_column}` {given.schema[0].dataType.simpleString()}, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of every item: longest first, each into the fullest one with room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some sequence has exactly r free tokens
    placed = np.empty(len(lengths), np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = open_rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, number, made = capacity, made, made + 1
        placed[item] = number
        by_room[room - size].append(number)
        open_rooms |= 1 << (room - size)
    return placed


def _packed(table: pa.Table, capacity: int, slack: int) -> pa.RecordBatch:
    """Best-fit sequences of one task's items, themselves as items: (item, length, members, final)."""
    lengths = table.column("length").to_numpy()
    placed = best_fit(lengths, capacity)
    order = np.argsort(placed, kind="stable")
    firsts = np.flatnonzero(np.diff(placed[order], prepend=-1))
    totals = np.add.reduceat(lengths[order], firsts)
    # Where each item starts in its new sequence; its members move along.
    starts = np.cumsum(lengths[order]) - lengths[order]
    starts -= np.repeat(starts[firsts], np.diff(firsts, append=len(order)))
    members = table.column("members").combine_chunks().take(pa.array(order))
    counts = members.value_lengths().to_numpy()
    member, offset = members.flatten().flatten()
    moved = pa.StructArray.from_arrays([member, pa.array(offset.to_numpy() + np.repeat(starts, counts))], ["item", "offset"])
    # The items of one sequence are neighbours now, so their member lists join end to end.
    bounds = np.concatenate(([0], np.cumsum(counts)))[np.append(firsts, len(order))].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            table.column("item").combine_chunks().take(pa.array(order[firsts])), pa.array(totals),
            pa.ListArray.from_arrays(pa.array(bounds), moved), pa.array(totals >= capacity - slack),
        ],
        ["item", "length", "members", "final"],
    )


def pack(lengths: DataFrame, capacity: int = SEQUENCE_TOKENS, slack: int = SLACK) -> DataFrame:
    """(item, sequence_id, offset): where each item lies.

    ``lengths`` has a unique long ``item`` and its ``length``, from 1 to
    ``capacity``. A sequence is named after one of its items.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield _packed(pa.Table.from_batches(held), capacity, slack)

    schema = "item long, length long, members array<struct<item: long, offset: long>>, final boolean"
    start = F.struct("item", F.lit(0).cast("long").alias("offset"))
    items = lengths.select("item", "length", F.array(start).alias("members"))
    tasks = max(1, -(-lengths.count() // TASK_ITEMS))
    done = []
    while True:
        # A hash of the item decides its task, so a rerun task gets the same items.
        spread = items.repartition(tasks, F.xxhash64("item", F.lit(tasks))).sortWithinPartitions("item")
        packed = saved(spread.mapInArrow(run, schema), "sequences")
        items = packed.where("not final").drop("final")
        fewer = -(-items.count() // TASK_ITEMS)
        if fewer >= tasks or tasks == 1:
            done.append(packed)
            break
        done.append(packed.where("final"))
        tasks = max(1, fewer)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    return sequences.select(F.col("item").alias("sequence_id"), F.explode("members").alias("member")).select(
        "member.item", "sequence_id", "member.offset"
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every piece of every document with its place in a sequence and a CRC-32 of its ids."""
    made = token_pieces(documents, tokenizer, length, end_token, id_column, text_column)
    made = made.select(id_column, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Numbered once and saved: the numbers must not change when a task reruns.
    numbered = saved(made.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return numbered.join(pack(numbered.select("item", "length"), length), "item").select(
        id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
