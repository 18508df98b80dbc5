"""Compression of token ids by an adaptive range coder, from order-2 and order-1 guesses and order-0 frequencies.

A block of ids is laid out as lanes of consecutive ids that advance side by side, each with a coder of
its own, so that every step is a few numpy operations. For each id the models name a guess from the two
ids before it (order 2) and from the one before it (order 1); how often guesses of the same standing
came true so far sets the odds that the coder gives them. Other ids are coded by their frequency in the
block (order 0); new ones are only marked there and follow in full. All models start empty in each
block and learn after rounds of steps, from ids that the decoder then knows as well.

Block: ``SWT1``, then as unsigned 32-bit little-endian numbers: count of ids, lanes, CRC-32 of the ids in
that form, count of new ids, the length of each lane, the new ids, the lanes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"SWT1"
LANES, STEPS_LEARNT = 2048, 64     # lanes of a full block; steps between two updates once warmed up
BITS = np.uint64(16)
WHOLE = 1 << 16
KNOWN = 1 << 16                    # ids from here on are always coded in full
GUESSED = KNOWN + 1
PAIRS = 1 << 17                    # slots for order-2 guesses
U = np.uint64
HALF, WORD = U(1 << 32), U(32)
FIELD = U((1 << 20) - 1)


def _share(ids: np.ndarray | int, start: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    return np.asarray(ids | start << 20 | size << 40, np.uint64)


def _parts(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (shares & FIELD).view(np.int64), (shares >> U(20)) & FIELD, shares >> U(40)


class _Models:
    def __init__(self, largest: int) -> None:
        # Small tables stay in the processor's cache. Places are the same, as they take only the low bits of a product.
        self.kind = kind = np.int32 if largest < 1 << 29 else np.int64
        self.counts = np.zeros(KNOWN, np.int64)
        self.one, self.two = np.zeros(KNOWN, kind), np.zeros(PAIRS, kind)  # guessed id * 4 + trust (0 to 3)
        self.came_true = np.tile(np.array([1, 1, 2], np.int64), (16, 1))
        self._odds()

    def _odds(self) -> None:
        share = self.came_true * (WHOLE - 3) // self.came_true.sum(1, keepdims=True) + 1
        share[:, 2] = WHOLE - share[:, 0] - share[:, 1]
        self.choice = share.astype(np.uint64)
        self.choice_start = self.choice.cumsum(1) - self.choice
        self.guessed = np.ascontiguousarray(self.choice_start[:, 1:].T)  # where the odds of the first guess end, and of both
        least, seen = 1, self.counts > 0
        while seen.sum() > WHOLE // 2 + WHOLE // 4:
            least *= 2
            seen = self.counts >= least
        ids, counts = np.flatnonzero(seen), self.counts[seen]
        sizes = 1 + counts * (WHOLE - 1 - len(ids)) // max(1, int(counts.sum()))
        new_start = int(sizes.sum())
        # Id, start and size of its share in one number. New ids, and KNOWN for all larger ones, have the rest;
        # GUESSED stands for an id that needs no code here.
        self.shares = np.full(KNOWN + 2, _share(KNOWN, new_start, WHOLE - new_start))
        self.shares[ids] = _share(ids, np.cumsum(sizes) - sizes, sizes)
        self.shares[GUESSED] = _share(GUESSED, 0, WHOLE)
        self.slots = np.full(WHOLE, self.shares[KNOWN])
        self.slots[:new_start] = np.repeat(self.shares[ids], sizes)

    @staticmethod
    def places(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (before * 40503 + last * 69069) & (PAIRS - 1), last & (KNOWN - 1)

    def look(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 guess, order-1 guess and the standing of the two."""
        two, one = (table.take(place) for table, place in zip((self.two, self.one), self.places(before, last)))
        return two >> 2, one >> 2, ((two & 3) << 2) | (one & 3)

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray, looked: tuple) -> None:
        """Take in a round of ids; ``looked`` is what ``look`` said about them."""
        two, one, standing = looked
        self.came_true += np.bincount((standing * 3 + _outcome(ids, two, one)).ravel(), minlength=48).reshape(16, 3)
        self.counts += np.bincount(np.minimum(ids, KNOWN).ravel(), minlength=KNOWN + 1)[:KNOWN]
        for table, place, guess, shift in zip((self.two, self.one), self.places(before, last), (two, one), (2, 0)):
            trust = np.minimum(((standing >> shift) & 3) + 1, 3) * (guess == ids)
            table[place.ravel()] = ((ids << 2) | trust).ravel()
        self._odds()


def _outcome(ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.where(ids == two, 0, np.where(ids == one, 1, 2))


def _rounds(steps: int) -> list[tuple[int, int]]:
    ends, size = [0], 1
    while ends[-1] < steps:
        ends.append(min(steps, ends[-1] + size))
        size = min(size * 2, STEPS_LEARNT)
    return list(zip(ends, ends[1:]))


def _emit(low: np.ndarray, span: np.ndarray, ready: np.ndarray) -> np.ndarray:
    """Shift out the top 32 bits of the lanes whose span has shrunk below 32 bits, and return them.

    Where such a span still lies across a border of the top bits, it is cut to end there.
    """
    some, width = low[ready], span[ready]
    width = np.where((some ^ (some + width)) >= HALF, (U(0) - some) & (HALF - U(1)), width)
    low[ready], span[ready] = some << WORD, width << WORD
    return some >> WORD


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = int(min(LANES, max(1, len(ids) // 256)))
    steps = -(-len(ids) // lanes)
    models = _Models(int(ids.max(initial=0)))
    rows = np.zeros((lanes, steps + 2), models.kind)
    padded = np.zeros(lanes * steps, models.kind)
    padded[:len(ids)] = ids
    rows[:, 2:] = padded.reshape(lanes, steps)
    grid = np.ascontiguousarray(rows.T)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words, used, fresh = np.zeros((lanes, 2 * steps + 8), "<u4"), np.zeros(lanes, np.int64), [np.zeros(0, np.int64)]

    def put(start: np.ndarray, size: np.ndarray) -> None:
        nonlocal low, span
        part = span >> BITS
        low, span = low + part * start, part * size
        ready = np.flatnonzero(span < HALF)
        if len(ready):
            words[ready, used[ready]] = _emit(low, span, ready)
            used[ready] += 1

    for a, b in _rounds(steps):
        now, last, before = grid[a + 2:b + 2], grid[a + 1:b + 1], grid[a:b]
        two, one, standing = models.look(before, last)
        chosen = _outcome(now, two, one)
        picked = standing * 3 + chosen
        size, start = models.choice.take(picked), models.choice_start.take(picked)
        own = np.where(chosen == 2, np.minimum(now, KNOWN), GUESSED)
        coded, own_start, own_size = _parts(models.shares.take(own))
        for t in range(b - a):
            put(start[t], size[t])
            put(own_start[t], own_size[t])
        fresh.append(now[coded == KNOWN])
        models.learn(before, last, now, (two, one, standing))
    for _ in range(2):
        words[np.arange(lanes), used] = low >> WORD
        used += 1
        low <<= WORD
    fresh = np.concatenate(fresh).astype("<u4")
    head = struct.pack("<IIII", len(ids), lanes, zlib.crc32(ids.tobytes()), len(fresh)) + used.astype("<u4").tobytes()
    return MAGIC + head + fresh.tobytes() + words[np.arange(words.shape[1]) < used[:, None]].tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; ``ValueError`` if it is damaged."""
    if block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    count, lanes, check, new_ids = struct.unpack_from("<IIII", block, 4)
    steps = -(-count // lanes)
    numbers = np.frombuffer(block, "<u4", offset=20)
    used, fresh, stream = np.split(numbers, [lanes, lanes + new_ids])
    used, fresh, stream = used.astype(np.int64), fresh.astype(np.int64), np.append(stream, np.uint32(0)).astype(np.uint64)
    if len(used) < lanes or len(stream) - 1 != used.sum():
        raise ValueError("a block of token ids is cut off")
    at = np.cumsum(used) - used
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    ahead, at, taken = (stream[at] << WORD) | stream[at + 1], at + 2, 0   # how far the code lies above low

    def refill(ready: np.ndarray) -> None:
        if len(ready):
            # Cutting a span leaves low as it is, so the distance only takes in the next word.
            _emit(low, span, ready)
            ahead[ready] = (ahead[ready] << WORD) | stream[np.minimum(at[ready], len(stream) - 1)]
            at[ready] += 1

    models, nothing = _Models(int(fresh.max(initial=0))), U(0)
    grid = np.zeros((steps + 2, lanes), models.kind)
    for a, b in _rounds(steps):
        looked = []
        for t in range(a, b):
            looked.append(models.look(grid[t], grid[t + 1]))
            two, one, standing = looked[-1]
            part = span >> BITS
            first, second = (part * ends.take(standing) for ends in models.guessed)
            is_two, plain = ahead < first, ahead >= second
            passed = np.where(is_two, nothing, np.where(plain, second, first))
            span = np.where(is_two, first, np.where(plain, part << BITS, second)) - passed
            low += passed
            ahead -= passed
            refill(np.flatnonzero(span < HALF))
            now, place = np.where(is_two, two, one), np.flatnonzero(plain)
            part = span >> BITS
            span = part << BITS
            part, above = part[place], ahead[place]
            found, start, size = _parts(models.slots.take(np.minimum(above // part, U(WHOLE - 1)).view(np.int64)))
            passed, left = part * start, part * size
            low[place] += passed
            ahead[place] = above - passed
            span[place] = left
            refill(place[left < HALF])
            new = place[found == KNOWN]
            now[place] = found
            if len(new):
                now[new] = fresh[taken:taken + len(new)]
                taken += len(new)
            grid[t + 2] = now
        models.learn(grid[a:b], grid[a + 1:b + 1], grid[a + 2:b + 2], tuple(map(np.array, zip(*looked))))
    ids = np.ascontiguousarray(grid[2:].T).reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("the checksum of a block of token ids does not match")
    return ids
