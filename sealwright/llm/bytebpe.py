"""Byte-level BPE with the ranks of a ``.tiktoken`` file, merged in numpy matrices.

The pieces of a batch are grouped by length into padded matrices of token ids. In every round each row
merges its leftmost pair of lowest rank; pairs are found in a hash table, rows without a pair leave.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.ragged import ChunkIds, kept_by_worker, offsets, take, text_groups

# The split pattern that belongs to the rank files; white space is Unicode's White_Space property.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
         r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
NONE = np.int32(2**31 - 1)
WIDEST = 256     # longer pieces merge through a heap, as a matrix row would take a round for each merge
CELLS = 200_000  # ids in one matrix, half of what it may hold where lengths differ
IDS_AT_ONCE = 200_000  # ids decoded together: each of their bytes takes dozens more while it is looked up
REMEMBERED = 500_000   # chunks remembered by one Python worker, which shares its machine's memory with one that decodes
START = "\udfff"  # marks a text's first chunk, which has no space before it; never part of a text


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(pairs)) * 3))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slots = self._slot(pairs)
        while len(pairs):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = pairs[free]
            mine = free & (self.keys[slots] == pairs)
            self.values[slots[mine]] = merged[mine]
            pairs, merged, slots = pairs[~mine], merged[~mine], (slots[~mine] + 1) & ((1 << self.bits) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``NONE`` where the pair does not merge or one side is padding (-1)."""
        pairs = (left.astype(np.int64) << 32) | right
        slots = self._slot(pairs)
        out = np.where((left >= 0) & (right >= 0), self.values[slots], NONE)
        found = self.keys[slots]
        open_ = np.flatnonzero((found != pairs) & (found >= 0))
        out[(found != pairs)] = NONE
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == pairs[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class ByteBpe:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        found = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        left, right, merged = np.array(found, np.int64).reshape(-1, 3).T
        self.pairs = PairTable((left << 32) | right, merged.astype(np.int32))
        size = max(self.ranks.values()) + 1
        words = [b""] * size
        for token, rank in self.ranks.items():
            words[rank] = token
        self.bytes, self.byte_ends = np.frombuffer(b"".join(words), np.uint8), offsets(np.array([len(w) for w in words]))
        self.split = regex.compile(SPLIT)
        self.chunks = ChunkIds(self.encode_chunks, REMEMBERED)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and counts of pieces that are merged apart from each other."""
        done: list[np.ndarray | None] = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                done[i] = np.array([whole], np.int32)
            elif len(piece) > WIDEST:
                done[i] = self._merge_long(piece)
            else:
                rest.append(i)
        rest.sort(key=lambda i: len(pieces[i]))
        at = 0
        while at < len(rest):
            some = rest[at:at + CELLS // len(pieces[rest[at]])]
            while len(some) * len(pieces[some[-1]]) > 2 * CELLS:  # much longer pieces follow
                some = some[:len(some) // 2]
            at += len(some)
            rows, lengths = self._merge([pieces[i] for i in some])
            for i, row, n in zip(some, rows, lengths.tolist()):
                done[i] = row[:n]
        counts = np.fromiter(map(len, done), np.int64, len(done))
        return (np.concatenate(done) if done else np.zeros(0, np.int32)), counts

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.single[raw], np.int32(-1))
        result, row, tokens = np.full_like(ids, -1), np.arange(len(ids)), lengths.copy()
        while len(row):
            merged = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(row), -1) if ids.shape[1] > 1 \
                else np.full((len(row), 1), NONE)
            at = merged.argmin(1)
            best = merged[np.arange(len(row)), at]
            over = best == NONE
            result[row[over], :ids.shape[1]] = ids[over]
            ids, row, at, best = ids[~over], row[~over], at[~over], best[~over]
            if len(row):
                ids[np.arange(len(row)), at] = best
                place = np.arange(ids.shape[1] - 1)
                ids = np.take_along_axis(ids, place + (place > at[:, None]), 1)  # close the gap after the merge
                tokens[row] -= 1
        return result, tokens

    def _merge_long(self, piece: bytes) -> np.ndarray:
        ids = self.single[np.frombuffer(piece, np.uint8)]
        heap = [(int(m), i, i + 1) for i, m in enumerate(self.pairs(ids[:-1], ids[1:])) if m != NONE]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        lookup = lambda i, j: int(self.pairs(np.array([ids[i]], np.int32), np.array([ids[j]], np.int32))[0])
        while heap:
            merged, i, j = heapq.heappop(heap)
            if ids[i] < 0 or j >= len(ids) or ids[j] < 0 or after[i] != j or lookup(i, j) != merged:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (rank := lookup(a, b)) != NONE:
                    heapq.heappush(heap, (rank, a, b))
        return np.array([x for x in ids if x >= 0], np.int32)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split.findall(c[1:] if c[:1] == START else " " + c) for c in chunks]
        index: dict[str, int] = {}
        which = np.array([index.setdefault(p, len(index)) for pieces in split for p in pieces], np.int64)
        ids, counts = self.encode_pieces([p.encode("utf-8", "replace") for p in index])
        sizes = counts[which]
        total = offsets(sizes)[offsets(np.array([len(x) for x in split]))]
        return take(ids, offsets(counts)[which], sizes), np.diff(total)

    @staticmethod
    def cut(text: str) -> list[str]:
        """Chunks at whose borders the split pattern always ends a match: before a space that a
        character other than white space follows."""
        if not text:
            return []
        parts = text.split(" ")
        parts[0] = START + parts[0]
        if "" in parts or any(p[0].isspace() for p in parts):
            chunks = parts[:1]
            for part in parts[1:]:
                if not part or part[0].isspace():
                    chunks[-1] += " " + part
                else:
                    chunks.append(part)
            return chunks
        return parts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and the number of ids of each."""
        return self.chunks(map(self.cut, texts))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each id, one after another, and their lengths."""
        lengths = np.diff(self.byte_ends)[ids]
        parts = [take(self.bytes, self.byte_ends[ids[i:i + IDS_AT_ONCE]], lengths[i:i + IDS_AT_ONCE]) for i in range(0, len(ids), IDS_AT_ONCE)]
        return np.concatenate([*parts, np.zeros(0, np.uint8)]), lengths


def _codec(ranks: bytes) -> ByteBpe:
    return kept_by_worker("bpe-" + hashlib.md5(ranks).hexdigest(), lambda: ByteBpe(ranks))


def encode_texts(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row of ``docs``, without special tokens.

    ``ranks_file`` is read once, where the job is started. Null and empty texts have no ids; repeated
    rows stay repeated; other columns of ``docs`` are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_groups(texts):
                ids, counts = codec.encode(texts[part])
                rows = pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], rows], ["key", "ids"])

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(narrow.dtypes)["key"]
    return narrow.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def id_groups(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose second column, of arrays, holds up to ``most`` ids, one row at least."""
    places, at = batch.column(1).offsets.to_numpy(), 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(places, int(places[at]) + most, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def decode_ids(encoded: DataFrame, ranks_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and ``bytes``: what the ids stand for. Null arrays count as empty."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for part in chain.from_iterable(map(id_groups, batches)):
            rows = part.column(1)
            places = rows.offsets.to_numpy()
            data, lengths = codec.decode(rows.values.to_numpy()[places[0]:places[-1]])
            ends = offsets(lengths)[places - places[0]].astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([part.column(0), rows, text], ["key", "ids", "bytes"])

    narrow = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))
    kind = dict(narrow.dtypes)["key"]
    return (narrow.mapInArrow(run, f"key {kind}, ids array<int>, bytes binary")
            .withColumnRenamed("key", key).withColumnRenamed("ids", ids))
