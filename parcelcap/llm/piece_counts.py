"""Token counts by greedy longest match, without building the tokens.

A word is cut from the left into the longest pieces that a vocabulary holds. A
trie of the vocabulary gets failure links: where no piece goes on with the next
byte, the link leads to the node of what is left after the pieces that must be
cut off by then, and their number is stored with it. Reading a word once,
byte by byte, and adding these numbers gives its length in pieces in linear
time. All words that a task has not met before are read side by side.

A word that the vocabulary cannot cover counts as one piece. Null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcap.llm.byte_pairs import byte_pairs
from parcelcap.llm.tables import pieces, text_or_empty

#: Distinct words whose counts one Python worker remembers, and their bytes: text without blanks makes long words.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 32 << 20
#: Words are read together, a byte of each at a time; longer ones are read alone.
LONG_WORD = 2000
_NOWHERE = -1


class PieceCounter:
    """Longest-match automaton over a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = bool(node)
        link, popped = [_NOWHERE] * len(children), [0] * len(children)
        level = [(0, byte, node) for byte, node in children[0].items()]
        while level:
            for parent, byte, node in level:
                if whole[node]:
                    link[node], popped[node] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at != _NOWHERE and byte not in children[at]:
                    at, count = link[at], count + popped[at]
                if at != _NOWHERE:
                    link[node], popped[node] = children[at][byte], count
            level = [(node, byte, child) for _, _, node in level for byte, child in children[node].items()]
        steps = sorted((node * 256 + byte, child) for node, found in enumerate(children) for byte, child in found.items())
        self._steps, self._goals = (np.array(column, np.int64) for column in zip(*steps, strict=True)) if steps else (np.array([-1]), np.array([0]))
        self._link, self._popped = np.array(link), np.array(popped)
        self._alone = dict(zip(self._steps.tolist(), self._goals.tolist())), link, popped

    def count_alone(self, word: bytes) -> int:
        """Number of pieces of one word, in time that grows with its length."""
        steps, link, popped = self._alone
        node = total = 0
        for byte in word:
            while node != _NOWHERE and (goal := steps.get(node * 256 + byte)) is None:
                total += popped[node]
                node = link[node]
            if node == _NOWHERE:
                return 1
            node = goal
        while node > 0:
            total += popped[node]
            node = link[node]
        return 1 if node == _NOWHERE else total

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of pieces of every word."""
        counts = np.zeros(len(words), np.int64)
        long = np.fromiter((len(word) > LONG_WORD for word in words), bool, len(words))
        counts[~long] = self._count_together([word for word in words if len(word) <= LONG_WORD])
        counts[long] = [self.count_alone(word) for word in words if len(word) > LONG_WORD]
        return counts

    def _count_together(self, words: list[bytes]) -> np.ndarray:
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        data = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        sizes = np.array([len(words[i]) for i in order], np.int64)
        starts = np.cumsum(sizes) - sizes
        node, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        longest = int(sizes[0]) if len(sizes) else 0
        reach = np.searchsorted(-sizes, -np.arange(longest), side="left")
        for column in range(longest):
            going = np.arange(reach[column])
            going = going[node[going] != _NOWHERE]
            while len(going):
                wanted = node[going] * 256 + data[starts[going] + column]
                place = np.minimum(np.searchsorted(self._steps, wanted), len(self._steps) - 1)
                there = self._steps[place] == wanted
                node[going[there]] = self._goals[place[there]]
                going = going[~there]
                total[going] += self._popped[node[going]]
                node[going] = self._link[node[going]]
                going = going[node[going] != _NOWHERE]
        going = np.flatnonzero(node > 0)
        while len(going):
            total[going] += self._popped[node[going]]
            node[going] = self._link[node[going]]
            going = going[node[going] > 0]
        out = np.empty(len(words), np.int64)
        out[order] = np.where(node == _NOWHERE, 1, total)
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> tuple[PieceCounter, dict[bytes, int]]:
    return PieceCounter(byte_pairs(path).spelling), {}


def count_pieces(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(identifier, n_words, n_pieces) of every document.

    The vocabulary is that of a byte-level tokenizer file, in which pieces that
    begin a word start with a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(tokenizer)
        size = sum(map(len, known))
        for batch in pieces(batches):
            split = [text.as_py().encode("utf-8", "replace").split() for text in batch.column(1)]
            if len(known) > REMEMBERED_WORDS or size > REMEMBERED_BYTES:
                known.clear()
                size = 0
            new = list({word for words in split for word in words if word not in known})
            known.update(zip(new, counter.count([b" " + word for word in new]).tolist(), strict=True))
            size += sum(map(len, new))
            totals = [sum(map(known.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, split), pa.int64()), pa.array(totals, pa.int64())], [id_column, "n_words", "n_pieces"]
            )

    given = documents.select(documents[id_column], text_or_empty(documents, text_column).alias("text"))
    return given.mapInArrow(run, f"`{id_column}` {given.schema[0].dataType.simpleString()}, n_words long, n_pieces long")
