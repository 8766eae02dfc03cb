"""Removal of word passages that an earlier document already has.

Consecutive windows that share a minimiser travel as one packed string to the
task of that minimiser (see ``repeated_windows``). There the windows are sorted,
which brings equal ones together and gives the first document of each.
"""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from parcelcap.llm.repeated_windows import Windows, without_repeats

PASSAGE_WORDS = 50
_GRAM = 8


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _first_documents(strings: list[bytes], places: list[int], counts: list[int], firsts: list, size: int) -> dict[tuple[int, int], object]:
    """First document of each (string, window) that occurs in several of these strings.

    Equal windows have their minimiser at the same place, so only windows at
    one distance from it are held and sorted at a time.
    """
    ends = []
    for string in strings:
        breaks = np.flatnonzero(np.frombuffer(string, np.uint8) == 32)
        ends.append([-1, *breaks.tolist(), len(string)])
    found = {}
    for distance in range(max(places), min(p - n for p, n in zip(places, counts, strict=True)), -1):
        here = [
            (strings[i][ends[i][at] + 1 : ends[i][at + size]], i, at)
            for i, place in enumerate(places)
            if 0 <= (at := place - distance) < counts[i]
        ]
        here.sort()
        for _, equal in groupby(here, key=lambda w: w[0]):
            equal = list(equal)
            if len(equal) > 1:
                first = min((firsts[i] for _, i, _ in equal if firsts[i] is not None), default=None)
                found.update(((i, at), first) for _, i, at in equal)
    return found


def _judge_size(size: int):
    def judge(table: pa.Table) -> tuple[list[int], list[int], list[int], list]:
        keys = table.column("key").to_numpy()
        columns = {name: table.column(name).to_pylist() for name in ("place", "count", "first", "copies")}
        rows, begins, stops, earliest = [], [], [], []
        bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in pairwise(bounds):
            firsts, counts = columns["first"][a:b], columns["count"][a:b]
            found = _first_documents(table.column("packed")[a:b].to_pylist(), columns["place"][a:b], counts, firsts, size) if b - a > 1 else {}
            for i, count in enumerate(counts):
                own = firsts[i] if columns["copies"][a + i] > 1 else None
                for first, equal in groupby(range(count), key=lambda at, i=i, own=own: found.get((i, at), own)):
                    equal = list(equal)
                    if first is not None:
                        rows.append(a + i)
                        begins.append(equal[0])
                        stops.append(equal[-1] + 1)
                        earliest.append(first)
        return rows, begins, stops, earliest

    return judge


def _windows(size: int) -> Windows:
    gram = min(_GRAM, 1 << (size.bit_length() - 1))
    return Windows(size, gram, units=bytes.split, codes=_codes, packed=b" ".join, judge=_judge_size(size))


def remove_repeated_passages(
    documents: DataFrame, size: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words that a window of ``size`` words covers
    which also starts in a document with a smaller identifier.

    Returns the identifier, n_units (words), n_removed, n_spans and the
    remaining words, joined by single spaces.
    """
    return without_repeats(documents, _windows(size), True, id_column, text_column)
