"""Score documents by a linear-chain conditional random field that labels every line good or bad.

A line's label depends on its own features, on those of the lines beside it and
on the labels beside it. With two labels, the forward and backward messages are
single log odds, computed for all documents of a slice side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import BYTE_VALUES, span_hashes, text_slices, word_bounds

LINE_FEED = 10

#: Byte classes whose share of a line is a feature.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>=+~^@_\\/{}[]", b"|", b"!?", b".,;:'\"()-")
OWN_FEATURES = len(BYTE_CLASSES) + 4


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and where each text's lines begin (and the last one's end).

    A line has its own features, then those of the line before and after it in
    its text; they are 0 where there is none.
    """
    data = b"\n".join(texts) + b"\n"
    values = np.frombuffer(data, dtype=np.uint8)
    end = np.flatnonzero(values == LINE_FEED)
    start = np.concatenate(([0], end[:-1] + 1))
    first = np.searchsorted(start, np.cumsum([0] + [len(t) + 1 for t in texts]))
    size = end - start

    def shares() -> Iterator[np.ndarray]:
        for members in BYTE_CLASSES:
            yield np.add.reduceat(np.isin(np.arange(256), list(members))[values], start, dtype=np.int32) / np.maximum(size, 1)

    begin, stop = word_bounds(data)
    words = span_hashes(BYTE_VALUES[values], begin, stop)
    again = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(words[1:] == words[:-1], out=again[2:] if len(words) else again[1:])
    edge = np.searchsorted(begin, np.append(start, len(data)))
    count = np.diff(edge)
    repeats = again[edge[1:]] - again[np.minimum(edge[:-1] + 1, edge[1:])]
    own = np.column_stack([*shares(), np.log1p(size), np.log1p(count), size / np.maximum(count, 1) / 10, repeats / np.maximum(count, 1)]).astype(np.float32)

    padded = np.zeros((len(own) + 2, own.shape[1]), dtype=np.float32)
    padded[1:-1] = own
    before, after = padded[:-2].copy(), padded[2:].copy()
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after]), size, first


def _pass_on(odds: np.ndarray, good: float, bad: float) -> np.ndarray:
    """Log odds that a line lends to the one beside it; ``good`` and ``bad`` are the weights of staying so."""
    return np.logaddexp(0, good + odds) - np.logaddexp(bad, odds)


def messages(odds: np.ndarray, first: np.ndarray, good: float, bad: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds of every line (its own included) and backward ones (without its own)."""
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    begin, stop = first[:-1][order], first[1:][order]
    alive = np.searchsorted(-n[order], -np.arange(n.max(initial=0)), side="left")  # texts with more than i lines
    forward, backward = odds.astype(float), np.zeros(len(odds))
    for i in range(1, len(alive)):
        at = begin[: alive[i]] + i
        forward[at] += _pass_on(forward[at - 1], good, bad)
        at = stop[: alive[i]] - 1 - i
        backward[at] = _pass_on(odds[at + 1] + backward[at + 1], good, bad)
    return forward, backward


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass(frozen=True)
class LineModel:
    """Feature weights (the constant last) and the weights of two good or two bad lines in a row."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    good: float
    bad: float

    def line_scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance that each line is good."""
        odds = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        forward, backward = messages(odds, first, self.good, self.bad)
        return chance(forward + backward)


def fit_lines(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.05, penalty: float = 1e-3) -> LineModel:
    """Fit by maximum likelihood (Adam); every line of a text has the text's label, and all texts count alike."""
    mean, scale = features.mean(0), np.maximum(features.std(0), 1e-3)
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    n = np.diff(first)
    label, share = np.repeat(labels, n), np.repeat(1 / n / len(n), n)
    inner = np.ones(len(x), dtype=bool)
    inner[first[1:] - 1] = False
    inner = np.flatnonzero(inner)  # lines with a next one
    theta, m, v = (np.zeros(x.shape[1] + 2) for _ in range(3))
    for step in range(1, steps + 1):
        odds = x @ theta[:-2]
        good, bad = theta[-2:]
        forward, backward = messages(odds, first, good, bad)
        left, right = forward[inner], (odds + backward)[inner + 1]
        pairs = np.stack([good + left + right, np.full(len(left), bad), left, right])
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0))
        gap = share * (label - chance(forward + backward))
        stays = [(share[inner] * (label[inner] == y) - share[inner] * p).sum() for y, p in ((1, pairs[0]), (0, pairs[1]))]
        slope = np.concatenate([gap @ x, stays]) - penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LineModel(mean, scale, theta[:-2], *theta[-2:].tolist())


def fit_line_model(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000, id: str = "doc_id", text: str = "text") -> LineModel:
    """Learn from at most ``most`` of the labelled documents, drawn by a hash of their id.

    ``labels`` has a row (id, label 0 or 1) for each document to learn from.
    Null labels and documents without text are left out. Only line features of
    the drawn documents reach the driver.
    """
    drawn = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0).join(F.broadcast(drawn), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            features, _, first = line_features(texts)
            parts = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("label"), pa.array(parts, pa.binary())], ["id", "label", "features"])

    rows = sorted(known.mapInArrow(extract, "id string, label int, features binary").collect())
    if not rows:
        raise ValueError("no labelled document to learn from")
    parts = [np.frombuffer(r["features"], np.float32).reshape(-1, 3 * OWN_FEATURES) for r in rows]
    return fit_lines(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array([r["label"] for r in rows]))


def score_documents(docs: DataFrame, model: LineModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality of every document: the mean chance of its lines to be good, weighted by their length.

    Returns one row per row of ``docs``: the id, ``score`` and ``line_scores``
    (one for each line). Null and empty texts, and those of empty lines only,
    score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            features, size, first = line_features(texts)
            lines = model.line_scores(features, first)
            total = np.add.reduceat(size, first[:-1])
            scores = np.add.reduceat(size * lines, first[:-1]) / np.maximum(total, 1)
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.clip(scores, 0, 1)), pa.ListArray.from_arrays(offsets, pa.array(lines, pa.float32()))], ["id", "score", "line_scores"]
            )

    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return slim.mapInArrow(score, f"id {slim.schema['id'].dataType.simpleString()}, score double, line_scores array<float>").withColumnRenamed("id", id)
