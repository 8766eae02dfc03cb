"""Removal of every long byte string that occurs twice anywhere in the corpus.

Candidate strings (see ``repeated_windows``) form a collection that is indexed
column by column. They are aligned at their shared minimiser, so equal windows
start in the same column. From the last column to the first, each round puts
one symbol in front of every string's suffix: the symbols, read in suffix
order, are that column of the collection's Burrows-Wheeler transform, and a
stable sort by them gives the next suffix order and its longest common
prefixes. A prefix as long as a window marks a repeated string. The columns are
kept in an external file that each pass reads in sequence.
"""

from __future__ import annotations

import tempfile
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcap.llm.repeated_windows import Windows, without_repeats
from parcelcap.llm.windows import mixed

STRING_BYTES = 200
_GRAM = 16
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def _write_columns(strings: pa.Array, starts: np.ndarray, columns: np.ndarray) -> None:
    """Each string's bytes, plus one, into its column places; zero stands for none."""
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    for part in range(0, len(strings), 1 << 12):
        bounds = ends[part : part + (1 << 12) + 1]
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(part, part + len(sizes)), sizes)
        place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1] - starts[part : part + len(sizes)], sizes)
        columns[place, row] = data[bounds[0] : bounds[-1]] + np.uint8(1)


def repeated_windows(strings: pa.Array, starts: np.ndarray, size: int) -> np.ndarray:
    """Table of (string, column): whether the ``size`` bytes from there occur in
    another string at the same column."""
    lengths = np.diff(np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1])
    width = int((starts + lengths).max())
    found = np.zeros((width, len(strings)), bool)
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, np.uint8, "w+", shape=found.shape)
        _write_columns(strings, starts, columns)
        order = np.arange(len(strings))
        common = np.zeros(len(strings) + 1, np.uint8 if size < 255 else np.int32)
        for column in range(width - 1, -1, -1):
            transform = columns[column][order]
            moved = np.argsort(transform, kind="stable")
            symbols = transform[moved]
            # The least common prefix between neighbours of equal symbol, one symbol longer.
            longer = np.minimum(np.minimum.reduceat(common, moved + 1)[:-1], size - 1) + 1
            common[1:-1] = np.where((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0), longer, 0)
            order = order[moved]
            long = common >= size
            found[column, order] = long[:-1] | long[1:]
        del columns
    return found.T


def _judge(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    place, count = table.column("place").to_numpy(), table.column("count").to_numpy()
    starts = (place.max() - place).astype(np.int64)
    found = repeated_windows(table.column("packed").combine_chunks(), starts, size)
    copied = np.flatnonzero(table.column("copies").to_numpy() > 1)
    for row in copied.tolist():
        found[row, starts[row] : starts[row] + count[row]] = True
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, begins = np.nonzero(edges == 1)
    ends = np.nonzero(edges == -1)[1]
    return rows, begins - starts[rows], ends - starts[rows], table.column("first").combine_chunks().take(pa.array(rows))


def _windows(size: int) -> Windows:
    gram = min(_GRAM, 1 << (size.bit_length() - 1))
    return Windows(
        size, gram, units=bytes, codes=lambda text: _BYTE_CODES[np.frombuffer(text, np.uint8)], packed=bytes, judge=partial(_judge, size=size)
    )


def remove_repeated_bytes(
    documents: DataFrame, size: int = STRING_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the bytes that a repeated ``size``-byte string covers.

    All occurrences go, the first included, also within one document. Returns
    the identifier, n_units (bytes), n_removed, n_spans and the remaining bytes.
    """
    return without_repeats(documents, _windows(size), False, id_column, text_column)
