"""Packing of pieces of text into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths). Pieces
are placed longest first. Of the open sequences with room under all three, a piece goes to the one with
the least weighted residual norm after it, or with the greatest weighted dot product of what is left
and what the piece takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_AT_ONCE = 32_768   # pieces packed together by one task; each such share ends in one part-filled sequence


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``capacity`` and ``weights`` are for tokens, documents
    and attention cost. A piece that no empty sequence can hold raises ``ValueError``."""
    needs = np.stack((lengths, np.ones_like(lengths), lengths * lengths), 1).astype(np.float64)
    if (needs > capacity).any():
        raise ValueError("a piece exceeds the capacity of a sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, names, used, made = np.zeros((1024, 3)), np.zeros(1024, np.int64), 0, 0
    shortest = lengths.min(initial=0)
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[i]
        room = left[:used] - need
        fits = np.flatnonzero(room.min(1) >= 0) if used else np.zeros(0, np.int64)
        if len(fits):
            if rule == "norm":
                at = fits[np.square(room[fits] / capacity).dot(weights).argmin()]
            else:
                at = fits[(left[fits] / capacity * (need / capacity)).dot(weights).argmax()]
        else:
            if used == len(left):
                left, names = np.concatenate((left, np.zeros_like(left))), np.concatenate((names, np.zeros_like(names)))
            at, used, made = used, used + 1, made + 1
            left[at], names[at] = capacity, made - 1
        sequence[i], offset[i] = names[at], capacity[0] - left[at, 0]
        left[at] -= need
        if left[at, 0] < max(1, shortest) or left[at, 1] < 1:  # full: the last open one takes its place
            used -= 1
            left[at], names[at] = left[used], names[used]
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", tokens: int = 4096, documents: int = 4096,
         attention: int = 4096 * 4096, weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
         rule: str = "norm") -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset`` (both long) added.

    ``pieces`` should be a stored table: it is counted, and its rows are dealt to shares by their place in
    it. Every share is packed in a task of its own, so the work spreads at any size and one sequence of a
    share at most stays part-filled for want of pieces. ``length`` must be from 1 to ``tokens``.
    """
    shares = max(1, round(pieces.count() / PIECES_AT_ONCE))
    capacity, weight = np.array([tokens, documents, attention], np.float64), np.array(weights)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*(F.col(f"`{c}`") for c in names))
    dealt = pieces.select(row.alias("row"), F.col(f"`{length}`").cast("long").alias("size"),
                          F.pmod(F.monotonically_increasing_id(), F.lit(shares)).alias("share"))

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["size"].to_numpy(), capacity, weight, rule)
        share = table["share"][0].as_py()
        return pa.table({"row": table["row"], "sequence_id": pa.array(sequence + (share << 32)), "offset": pa.array(offset)})

    kind = dealt.schema["row"].dataType.simpleString()
    return dealt.groupBy("share").applyInArrow(run, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")
