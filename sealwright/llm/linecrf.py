"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are features of the line and of its two neighbours;
a transition weight ties the labels of successive lines. Forward and backward messages give each line's
chance of being good, and a document's score is their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.ragged import offsets, text_groups

SEGMENT = 64     # lines of one training sequence
KINDS = np.zeros(256, np.int64)  # byte classes: 0 small letter, 1 capital, 2 digit, 3 space, 4 sentence mark, 5 other sign, 6 not ASCII
KINDS[33:127], KINDS[128:] = 5, 6
KINDS[97:123], KINDS[65:91], KINDS[48:58] = 0, 1, 2
KINDS[[32, 9, 10, 11, 12, 13]], KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 3, 4
OWN = 11         # features of a line by itself


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (own, previous line's, next line's, one constant), bytes of each line, and
    lines of each text. A text has one line more than line ends, so an empty one has one line."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    lines = np.array([t.count("\n") + 1 for t in texts])
    ends = np.flatnonzero(data == 10)
    sizes = np.diff(ends, prepend=-1) - 1
    line = np.repeat(np.arange(len(ends)), sizes + 1)
    kinds = KINDS[data]
    counts = np.bincount(line * 7 + kinds, minlength=7 * len(ends)).reshape(-1, 7).astype(np.float32)
    counts[:, 3] -= 1  # the line end
    gap = kinds == 3
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    stops = np.flatnonzero(~gap & np.concatenate((gap[1:], [True])))
    mark = (stops - starts) * 65536 + data[starts].astype(np.int64) * 256 + data[stops]
    of = line[starts]
    same = np.concatenate(([False], (mark[1:] == mark[:-1]) & (of[1:] == of[:-1])))
    words = np.bincount(of, minlength=len(ends))
    again = np.bincount(of[same], minlength=len(ends))
    seen_before = np.concatenate([_repeats(t) for t in texts]) if texts else np.zeros(0)
    own = np.column_stack((counts / np.maximum(sizes, 1)[:, None], np.log1p(sizes) / 8, again / np.maximum(words, 1),
                           np.minimum(sizes / np.maximum(words, 1) / 20, 2), seen_before)).astype(np.float32)
    first = np.zeros(len(ends), bool)
    first[offsets(lines)[:-1]] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[np.roll(first, -1)] = 0, 0
    return np.column_stack((own, before, after, np.ones(len(own), np.float32))), sizes, lines


def _repeats(text: str) -> np.ndarray:
    seen: set[str] = set()
    lines = text.split("\n")
    return np.array([bool(x) and (x in seen or seen.add(x) is not None) for x in lines], np.float32)


@dataclass
class LineField:
    """Weights of a trained field: for good against bad lines, and ``steps[i, j]`` from label i to j."""

    weights: np.ndarray
    steps: np.ndarray

    def odds(self, evidence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds (texts by lines) from padded evidence; longest texts first."""
        s, (rows, steps) = self.steps, evidence.shape
        active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more than t lines
        ahead, back = evidence.copy(), np.zeros_like(evidence)
        for t in range(1, steps):
            x = ahead[:active[t], t - 1]
            ahead[:active[t], t] += np.logaddexp(x + s[1, 1], s[0, 1]) - np.logaddexp(x + s[1, 0], s[0, 0])
        for t in range(steps - 2, -1, -1):
            x = evidence[:active[t + 1], t + 1] + back[:active[t + 1], t + 1]
            back[:active[t + 1], t] = np.logaddexp(x + s[1, 1], s[1, 0]) - np.logaddexp(x + s[0, 1], s[0, 0])
        return ahead, back

    def scores(self, texts: list[str]) -> np.ndarray:
        features, sizes, lines = line_features(texts)
        evidence, begin = features @ self.weights, offsets(lines)[:-1]
        result, order, at = np.zeros(len(texts)), np.argsort(-lines, kind="stable"), 0
        while at < len(order):  # texts of similar length together, so that padding stays small
            stop = at + max(1, int(np.searchsorted(-lines[order[at:]], -lines[order[at]] // 2, "right")))
            some = order[at:stop]
            places = np.arange(lines[some[0]])
            inside = places < lines[some][:, None]
            index = np.where(inside, begin[some][:, None] + places, 0)
            ahead, back = self.odds(np.where(inside, evidence[index], 0.0), lines[some])
            good = 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))
            weight = np.where(inside, np.maximum(sizes[index], 1), 0)
            result[some], at = (good * weight).sum(1) / weight.sum(1), stop
        return result


def train(sequences: list[np.ndarray], labels: np.ndarray, rounds: int = 100, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit a field by gradient ascent to sequences of line features whose lines all have one label."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths, y = np.array([len(sequences[i]) for i in order]), labels[order].astype(float)
    padded = np.zeros((len(order), lengths[0], sequences[0].shape[1]), np.float32)
    for row, i in enumerate(order):
        padded[row, :lengths[row]] = sequences[i]
    inside = np.arange(lengths[0]) < lengths[:, None]
    share = inside / lengths[:, None] / len(order)  # every sequence counts the same
    pair = (inside[:, 1:] / lengths[:, None] / len(order))[..., None, None]
    truth = np.zeros((len(order), 1, 2, 2))
    truth[np.arange(len(order)), 0, y.astype(int), y.astype(int)] = 1
    field = LineField(np.zeros(padded.shape[2]), np.zeros((2, 2)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.steps)]
    flat = padded.reshape(-1, padded.shape[2])
    for n in range(1, rounds + 1):
        evidence = (flat @ field.weights).reshape(inside.shape) * inside
        ahead, back = field.odds(evidence, lengths)
        good = 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))
        following = evidence[:, 1:] + back[:, 1:]
        joint = field.steps + np.stack((np.zeros_like(ahead[:, 1:]), ahead[:, :-1]), -1)[..., None] \
            + np.stack((np.zeros_like(following), following), -1)[..., None, :]
        joint = np.exp(joint - joint.max((2, 3), keepdims=True))
        joint /= joint.sum((2, 3), keepdims=True)
        slopes = (flat.T @ ((y[:, None] - good) * share).ravel() - decay * field.weights,
                  ((truth - joint) * pair).sum((0, 1)) - 10 * decay * field.steps)
        for value, slope, (mean, square) in zip((field.weights, field.steps), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value += rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.999 ** n)) + 1e-9)
    return field


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        documents: int = 2_500, segments: int = 3_000) -> LineField | None:
    """Train on the labelled texts: at most ``documents`` of them, chosen by hash, and at most ``segments``
    runs of ``SEGMENT`` lines from them. Rows with a null key, text or label are left out. None if nothing is left."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key"))
              .agg(F.max(F.col(label).cast("int")).alias("label")).orderBy(F.xxhash64("key"), "key").limit(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for part in text_groups(texts):
                features, _, lines = line_features(texts[part])
                at, rows = offsets(lines), []
                for i, mark in enumerate(marks[part]):
                    rows += [(mark, features[a:min(a + SEGMENT, at[i + 1])].tobytes()) for a in range(at[i], at[i + 1], SEGMENT)]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["label", "lines"])

    joined = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key")
    rows = joined.select("label", "text").mapInArrow(run, "label int, lines binary").orderBy(F.xxhash64("lines")).limit(segments).collect()
    if not rows:
        return None
    sequences = [np.frombuffer(r["lines"], np.float32).reshape(-1, 3 * OWN + 1) for r in rows]
    return train(sequences, np.array([r["label"] for r in rows]))


def score(docs: DataFrame, field: LineField | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row; a null text counts as empty. Without a
    trained field every score is 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_groups(texts):
                some = texts[part]
                scores = field.scores(some) if field else np.full(len(some), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], pa.array(scores)], ["key", "score"])

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInArrow(run, f"key {dict(narrow.dtypes)['key']}, score double").withColumnRenamed("key", key)
