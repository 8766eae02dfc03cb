"""Minimiser runs: content-defined grouping of fixed-size windows.

A window is ``window`` consecutive units (bytes or words). Its minimiser is
the leftmost smallest hash among its ``gram``-unit substrings, so two equal
windows always have equal minimisers, wherever they stand. Neighbouring
windows mostly share one; such a run is described by its first window and its
number of windows, and can travel as one string instead of window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Odd multipliers of the gram hash, from the golden ratio and splitmix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Low bits of a sort key that hold a gram's place; the rest holds its hash.
_PLACE_BITS = 24
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
#: Longest stretch handled at once, which bounds memory on any text.
STRETCH = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    out = values * _STEP
    out ^= out >> np.uint64(31)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every ``gram`` consecutive codes; ``gram`` is a power of two."""
    hashes, width = codes, 1
    while width < gram:
        hashes = mixed(hashes[:-width] * _MIX + hashes[width:])
        width *= 2
    return hashes


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, in linear time."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1 : size - 1 + count])


def minimiser_runs(
    codes: np.ndarray, window: int, gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, number of windows, place of the minimiser in the first
    window, its hash) of each run of one text.

    A text shorter than a window has none. Long texts are taken in
    overlapping stretches; every window belongs to exactly one.
    """
    for begin in range(0, len(codes) - window + 1, STRETCH):
        hashes = gram_hashes(codes[begin : begin + STRETCH + window - 1], gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = sliding_minimum((hashes & ~_PLACE) | places, window - gram + 1) & _PLACE
        first = np.flatnonzero(np.diff(least, prepend=_PLACE))
        count = np.diff(first, append=len(least))
        place = least[first].astype(np.int64)
        yield first + begin, count, place - first, hashes[place].view(np.int64)
