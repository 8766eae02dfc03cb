"""Byte-pair encoding and decoding of whole texts.

Encoding follows the merge rules of a byte-level tokenizer file. The words that
a task meets are encoded together: an index maps each adjacent pair of tokens to
all its positions, and the pairs are merged in ascending rank. A merge touches
only the neighbouring pairs, which move to the lists of their new ranks; these
are always higher, so one pass over the active ranks ends the encoding. Words
met before are looked up.

Null texts count as empty. Special tokens inside a text keep their own id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from parcelcap.llm.tables import pieces, text_or_empty

#: Distinct words whose ids one Python worker remembers, and their characters: text without blanks makes long words.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARACTERS = 8 << 20
#: Text whose new words are encoded together.
LEARNED_BYTES = 16 << 20

#: Unicode white space, as the tokenizer's rules see it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Stretches that the word pattern never crosses: a word with one leading space, or white space.
_STRETCH = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The word pattern of byte-level tokenizers: endings, letters, digits, other signs.
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is
    visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class BytePairs:
    """Vocabulary and merge rules of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        vocabulary = content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        spelled = {number: bytes(map(letters.__getitem__, token)) for token, number in vocabulary.items() if token not in self.special}
        spelled |= {number: token.encode() for token, number in self.special.items()}
        self.spelling = [spelled.get(number, b"") for number in range(max(spelled) + 1)]
        self._single = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._single[byte] = vocabulary[letter]
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in content["model"]["merges"]]
        self._left, self._right, self._made = (
            np.array([vocabulary[token] for token in tokens]) for tokens in zip(*((a, b, a + b) for a, b in pairs), strict=True)
        )
        codes = self._left * len(self.spelling) + self._right
        self._ranks = np.argsort(codes, kind="stable")
        self._codes = codes[self._ranks]
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where no rule merges it."""
        codes = left * len(self.spelling) + right
        place = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return np.where(self._codes[place] == codes, self._ranks[place], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of every non-empty word, as little-endian 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        tokens = self._single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        after[ends - 1] = -1
        before[np.append(0, ends[:-1])] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(found: np.ndarray) -> None:
            """Put the pairs that start at these positions into the lists of their ranks."""
            ranks = self._rank(tokens[found], tokens[after[found]])
            found, ranks = found[ranks >= 0], ranks[ranks >= 0]
            if not len(found):
                return
            order = np.argsort(ranks, kind="stable")
            found, ranks = found[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(found, cuts), strict=True):
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(part)

        file(np.flatnonzero(after >= 0))
        while active:
            rank = heappop(active)
            at = np.unique(np.concatenate(places.pop(rank)))
            left, right = self._left[rank], self._right[rank]
            # Earlier merges may have taken either token away.
            at = at[(tokens[at] == left) & (after[at] >= 0)]
            at = at[tokens[after[at]] == right]
            if left == right and len(at) > 1:
                # In a row of equal tokens every second pair merges, from the left.
                run = np.append(True, after[at[:-1]] != at[1:])
                inside = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[inside % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follows = after[gone]
            tokens[at], tokens[gone] = self._made[rank], -1
            after[at] = follows
            before[follows[follows >= 0]] = at[follows >= 0]
            file(np.concatenate((at[follows >= 0], before[at][before[at] >= 0])))
        left = tokens >= 0
        counts = np.cumsum(left)[ends - 1] * 4
        ids = tokens[left].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *counts[:-1].tolist()], counts.tolist(), strict=True)]

    def _stretches(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return _STRETCH.findall(text)
        parts = self._split.split(text)
        return [stretch for part in parts for stretch in ([part] if part in self.special else _STRETCH.findall(part))]

    def learn(self, texts: Iterable[str]) -> None:
        """Encode every word of these texts that is not remembered, all at once."""
        known = self._known
        if len(known) > REMEMBERED_WORDS or self._characters > REMEMBERED_CHARACTERS or not known:
            known.clear()
            self._characters = 0
            known.update((token, np.array([number], "<u4").tobytes()) for token, number in self.special.items())
        new: set[str] = set()
        for text in texts:
            new.update(self._stretches(text))
        new.difference_update(known)
        words = {word for stretch in new for word in _WORD.findall(stretch)}
        words.difference_update(known)
        ordered = list(words)
        known.update(zip(ordered, self.encode_words([word.encode("utf-8", "replace") for word in ordered]), strict=True))
        self._characters += sum(map(len, new)) + sum(map(len, ordered))
        for stretch in new.difference(words):
            known[stretch] = b"".join(map(known.__getitem__, _WORD.findall(stretch)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text whose words were learned."""
        return np.frombuffer(b"".join(map(self._known.__getitem__, self._stretches(text))), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of a file, read once in each Python worker."""
    return BytePairs(path)


def encode_texts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(identifier, ids) of every document; ``tokenizer`` is a file that every executor can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer)
        for learned in pieces(batches, LEARNED_BYTES):
            coder.learn(text.as_py() for text in learned.column(1))
            for batch in pieces(iter([learned]), 2 << 20):
                made = [coder.encode(text.as_py()) for text in batch.column(1)]
                bounds = np.cumsum([0, *map(len, made)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(made)))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_column, "ids"])

    given = documents.select(documents[id_column], text_or_empty(documents, text_column).alias("text"))
    return given.mapInArrow(run, f"`{id_column}` {given.schema[0].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """(identifier, ids, text) of token ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(byte_pairs(tokenizer).spelling, pa.large_binary())
        for batch in pieces(batches, 4 << 20):
            # The bytes of all tokens stand in one buffer, in which each document is one stretch.
            lengths = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            found = spelling.take(batch.column(1).flatten())
            _, places, data = found.buffers()
            places = np.frombuffer(places, np.int64, len(found) + 1)[np.append(0, np.cumsum(lengths))] if len(found) else np.zeros(len(lengths) + 1, np.int64)
            data = memoryview(data) if data else b""
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(places.tolist(), places[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_column, "ids", "text"])

    given = encoded.select(encoded[id_column], "ids")
    return given.mapInArrow(run, f"`{id_column}` {given.schema[0].dataType.simpleString()}, ids array<int>, text string")
