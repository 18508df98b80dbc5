"""Rows of unequal length kept as one flat array with offsets, and token ids looked up by text chunk."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

CHUNK_LIMIT = 1_000_000     # chunks remembered by one Python worker
CHARS_AT_ONCE = 4_000_000   # characters encoded together


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given slices of ``flat``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class _Slots(dict):
    def __missing__(self, chunk: str) -> int:
        slot = self[chunk] = len(self)
        return slot


class ChunkIds:
    """Token ids of texts whose chunks can be encoded apart; each new chunk is encoded once.

    ``encode`` takes a list of chunks and returns all their ids as a flat array and the count of each.
    The memory of chunks starts anew when it holds more than ``limit``, so it stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = CHUNK_LIMIT):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.slots, self.flat, self.ends = _Slots(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids (int32) of the texts, given as lists of chunks, and the number of ids of each.

        Texts may be cut while they are taken: then only the chunks of one are held at a time.
        """
        if len(self.slots) > self.limit:
            self._forget()
        known, sizes = len(self.slots), []

        def counted() -> Iterator[list[str]]:
            for chunks in texts:
                sizes.append(len(chunks))
                yield chunks

        index = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(counted())), np.int64)
        sizes = np.array(sizes, np.int64)
        if len(self.slots) > known:
            ids, counts = self.encode(list(self.slots)[known:])
            self.flat = np.concatenate((self.flat, ids.astype(np.int32)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts, dtype=np.int64)))
        lengths = np.diff(self.ends)[index]
        total = offsets(lengths)
        return take(self.flat, self.ends[index], lengths), np.diff(total[offsets(sizes)])


def text_groups(texts: list[str]) -> Iterator[slice]:
    """Slices of consecutive texts of about ``CHARS_AT_ONCE`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """An object that later tasks of the same Python worker find again.

    Functions reach the workers by value, so their module's globals do not outlive a task; a module
    registered in the worker does.
    """
    shelf = sys.modules.setdefault("_sealwright_worker", types.ModuleType("_sealwright_worker")).__dict__
    if name not in shelf:
        shelf[name] = make()
    return shelf[name]
