"""Document quality by labelling lines as content or boilerplate.

Every line gets a few counted features. A linear-chain conditional random
field, fitted on the lines of labelled documents, scores each line and each
change between neighbouring lines; Viterbi decoding then finds the best
labelling of the whole document. A document is kept if enough of its words
stand in content lines and if it passes two base rules: it has at least
``LEAST_WORDS`` words, and repeated three-word windows cover at most half.

A null text counts as empty and so fails the base rules. Labels that are null
are not learned from. Documents take part whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.tables import pieces

LEAST_WORDS = 50
#: Most percent of a document's words that repeated windows may cover.
MOST_REPEATED = 50
#: Labelled documents that the model is fitted on, chosen by a hash of their identifier.
TRAINING_DOCUMENTS = 1500
#: Least share of a document's words in content lines.
CONTENT_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
BLANKS = "\t\n\v\f\r "
_KINDS = [
    SYMBOLS.encode(),
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b".,;:!?",
    b"!",
    b"()[]{}=+_/\\\"'`~^@",
]
#: Lines of one training sequence; longer documents give several.
_SEQUENCE = 32


def line_features(line: bytes, repeated: bool) -> list[float]:
    """Rates of character kinds, word length and count, and whether the line repeats."""
    words = line.split()
    letters = sum(map(len, words)) or 1
    size = len(line)
    rates = [(size - len(line.translate(None, kind))) / letters for kind in _KINDS]
    return [1.0, *rates, min(letters / (len(words) or 1), 30) / 10, min(len(words), 100) / 50, float(repeated), 1 - len(set(words)) / (len(words) or 1)]


def content_lines(text: str) -> tuple[list[int], np.ndarray, int]:
    """Word counts and features of the lines that have a word, and how many equal an earlier one."""
    seen: set[bytes] = set()
    sizes, rows, repeats = [], [], 0
    for line in text.encode("utf-8", "replace").split(b"\n"):
        if words := len(line.split()):
            again = line in seen
            seen.add(line)
            repeats += again
            sizes.append(words)
            rows.append(line_features(line, again))
    return sizes, np.array(rows).reshape(len(sizes), len(_KINDS) + 5), repeats


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words covered by a window of words that occurs at least twice in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    grams = codes
    for width in range(1, window):
        # Renumbering keeps the next product within 64 bits for any text.
        grams = np.unique(grams, return_inverse=True)[1] if len(numbers) ** (width + 1) >= 2**63 else grams
        grams = grams[:-1] * len(numbers) + codes[width:]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(words), bool)
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    for shift in range(window):
        again[starts + shift] = True
    return int(again.sum())


@dataclass(frozen=True)
class LineModel:
    """Weights of the two labels (boilerplate, content) and of changes between them."""

    weights: np.ndarray
    changes: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The best labelling of a document's lines: 1 for content."""
        scores = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.changes.tolist()
        best0, best1 = scores[0]
        back = []
        for own0, own1 in scores[1:]:
            from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
            back.append((from0, from1))
            best0, best1 = max(best0 + stay0, best1 + to0) + own0, max(best0 + to1, best1 + stay1) + own1
        label = int(best1 > best0)
        labels = [label]
        for choice in reversed(back):
            label = int(choice[label])
            labels.append(label)
        return np.array(labels[::-1])


def fit_line_model(texts: list[str], labels: list[int], steps: int = 80, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights from documents whose lines all share a label.

    Plain gradient ascent with forward and backward sums over all sequences
    at once; the same documents in the same order give the same model.
    """
    parts = []
    for text, label in zip(texts, labels, strict=True):
        features = content_lines(text)[1]
        parts += [(features[i : i + _SEQUENCE], label) for i in range(0, len(features), _SEQUENCE)]
    width = len(_KINDS) + 5
    weights, changes = np.zeros((width, 2)), np.zeros((2, 2))
    if len({label for _, label in parts}) < 2:
        weights[0, 1] = 1.0 if not parts or parts[0][1] else -1.0
        return LineModel(weights, changes)
    longest = max(len(features) for features, _ in parts)
    x = np.zeros((len(parts), longest, width))
    there = np.zeros((len(parts), longest), bool)
    truth = np.array([label for _, label in parts])
    for i, (features, _) in enumerate(parts):
        x[i, : len(features)] = features
        there[i, : len(features)] = True
    # Either label weighs the same in total, and so does each document.
    share = np.where(truth == 1, 0.5 / (truth == 1).sum(), 0.5 / (truth == 0).sum())
    share = share / there.sum(1)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(changes), np.zeros_like(changes)]
    target = np.eye(2)[truth]
    for step in range(1, steps + 1):
        scores = np.where(there[..., None], x @ weights, 0.0)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            was = forward[:, t - 1, :, None] + changes
            moved = np.logaddexp(was[:, 0], was[:, 1]) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = changes + (scores[:, t + 1] + backward[:, t + 1])[:, None, :]
            moved = np.logaddexp(after[..., 0], after[..., 1])
            backward[:, t] = np.where(there[:, t + 1, None], moved, backward[:, t])
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        odds = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        gap = (target[:, None] * there[..., None] - odds) * share[:, None, None]
        slope = np.einsum("nld,nlk->dk", x, gap) - decay * weights
        follows = there[:, 1:]
        pairs = np.exp(
            forward[:, :-1, :, None] + changes + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        ) * follows[..., None, None]
        turn = np.einsum("n,nlab->ab", share, target[:, None, :, None] * target[:, None, None, :] * follows[..., None, None] - pairs)
        turn -= decay * changes
        for k, (value, gradient) in enumerate(((weights, slope), (changes, turn))):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * gradient
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * gradient**2
            value += rate * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-9)
    return LineModel(weights, changes)


def line_model(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> LineModel:
    """The model fitted on at most ``most`` labelled documents (quality 0 or 1)."""
    known = labels.select(labels[id_column].alias("known_id"), labels[label_column].cast("int").alias("label"))
    chosen = known.where("label in (0, 1) and known_id is not null").orderBy(F.xxhash64("known_id"), "known_id", "label").limit(most)
    rows = (
        documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("known_id"))
        .select("id", "text", "label").collect()
    )
    rows = sorted((r for r in rows if r.text), key=lambda r: (r.id, r.text, r.label))
    return fit_line_model([r.text for r in rows], [r.label for r in rows])


def judged(text: str | None, model: LineModel, least_share: float = CONTENT_SHARE) -> tuple[int, int, int, int, int, bool, bool]:
    """(words, word characters, symbols, repeated lines, repeated words, failed base rules, kept)."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    characters = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    again = repeated_words(words)
    sizes, features, repeats = content_lines(text)
    failed = len(words) < LEAST_WORDS or 100 * again > MOST_REPEATED * len(words)
    kept = not failed and float(np.dot(model.labels(features), sizes)) >= least_share * len(words)
    return len(words), characters, symbols, repeats, again, failed, kept


_RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def judge_documents(documents: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts and the verdict of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            columns = zip(*(judged(x.as_py(), model) for x in batch.column(1)), strict=True)
            names = [id_column, *(field.split()[0] for field in _RESULT.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    given = documents.select(documents[id_column], documents[text_column].cast("string").alias("text"))
    return given.mapInArrow(run, f"`{id_column}` {given.schema[0].dataType.simpleString()}, {_RESULT}")


def keep_good_documents(documents: DataFrame, model: LineModel, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text is kept, all columns unchanged."""
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array([judged(x.as_py(), model)[-1] for x in batch.column(place)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
