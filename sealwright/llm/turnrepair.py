"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A conversation should be an optional system turn and pairs of user and assistant turns. The cheapest edits that lead
there are found from the end backwards. Only every square root of n-th vector of costs is kept; walking forwards, each
block's vectors are computed again from the one behind it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.staging import store

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3   # costs; CUT_OFF is added to a truncated turn that stays

# What the turns so far end with: nothing, a system, a user or an assistant turn. A conversation may end at the first or last.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = (USER, USER, ASSISTANT, USER)                  # the turn to insert, or to make of another, in each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
TURNS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LOST = 8                                                # code of a turn that must go; else its role, + 4 if truncated

PLANS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _next(state: int, turn: int) -> bool:
    return turn == WANTED[state] or (state == START and turn == SYSTEM)


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state on, before a turn, given the costs after it."""
    costs = [DELETE + c for c in after]
    if code != LOST:
        turn, more = code & 3, CUT_OFF * (code > 3)
        for state in range(4):
            if turn and _next(state, turn):
                costs[state] = min(costs[state], KEEP + more + after[turn])
            costs[state] = min(costs[state], REROLE + more + after[WANTED[state]])
    return _with_inserts(costs)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[WANTED[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 10**9, 10**9, 0])


def cheapest_edits(codes: bytes | bytearray) -> tuple[int, str]:
    """Cost and initials of the cheapest edits - Delete, Insert, Keep, Rerole - of several, the first by ASCII."""
    n = len(codes)
    step = isqrt(n) + 1
    known: dict = {}

    def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
        """Costs differ by little between states, so few shapes of vectors occur; each is worked out once."""
        low = min(after)
        shape = (code, *(c - low for c in after))
        if shape not in known:
            known[shape] = _before(code, shape[1:])
        return tuple(c + low for c in known[shape])

    marks, costs = {n: END}, END
    for i in range(n - 1, -1, -1):
        costs = before(codes[i], costs)
        if i % step == 0:
            marks[i] = costs
    total, state, audit = costs[START], START, bytearray()
    for start in range(0, n, step):
        end = min(start + step, n)
        block = [marks[end]]
        for i in range(end - 1, start - 1, -1):
            block.append(before(codes[i], block[-1]))
        for i in range(start, end):
            here, after = block.pop(), block[-1]
            code = codes[i]
            more = CUT_OFF * (code != LOST and code > 3)
            while True:
                if here[state] == DELETE + after[state]:
                    audit += b"D"
                elif here[state] == INSERT + here[WANTED[state]]:
                    audit += b"I"
                    state = WANTED[state]
                    continue
                elif code != LOST and code & 3 and _next(state, code & 3) and here[state] == KEEP + more + after[code & 3]:
                    audit += b"K"
                    state = code & 3
                else:
                    audit += b"R"
                    state = WANTED[state]
                break
    while state not in (START, ASSISTANT):
        audit += b"I"
        state = WANTED[state]
    return total, audit.decode()


class _Conversation:
    """Counts and one byte for each turn, of turns that arrive in order."""

    def __init__(self):
        self.codes = bytearray()
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.least = self.greatest = self.last = None

    def add(self, turn: int | None, initial: str, letter: str, copies: int, first: bool) -> None:
        """``copies`` equal turns that end with ``letter``; ``first`` if their role and text are new."""
        if turn is not None and turn != self.greatest:
            self.distinct += 1
            self.least, self.greatest = turn if self.least is None else self.least, turn
        self.illegal += copies - 1 + (self.last is not None and self.last + initial not in ("su", "ua", "au"))
        self.last = initial
        if not letter:
            first = False
            self.blank += copies
        else:
            self.duplicate += copies - first
        if first:
            cut_off = letter not in ".!?"
            self.truncated += cut_off
            self.codes.append(TURNS.get(initial, 0) + 4 * cut_off)
        self.codes += bytes([LOST]) * (copies - first)

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.greatest - self.least + 1 - self.distinct
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(self.codes))


def _turns(conversations: DataFrame) -> DataFrame:
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return rows.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole conversations in one partition, their turns in order; rows without a role come first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "kind")


def plan_repairs(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one space. Turns go by
    ``turn``, nulls first, and among equal numbers by role and a digest of role and text. Returns ``conv_id`` with
    ``gaps`` (numbers missing between the least and the greatest turn), ``blank``, ``duplicate`` (role and text came before) and
    ``truncated`` turns (no full stop, exclamation or question mark at the end), each turn counted for its first fault,
    ``illegal`` (neighbours other than system-user, user-assistant and assistant-user, by initials), ``cost`` and
    ``audit``: the initial of each edit. Ids that only ``ids`` has get zeros and an empty audit; an empty table gives no rows.

    Texts stay behind: a task holds one byte for each turn of one conversation, as ``audit`` is one value too.
    """
    letter = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("letter")
    turns = _turns(conversations).select("conv_id", "turn", "role", "digest", letter)
    counted = turns.groupBy(turns.columns).agg(F.count("*").alias("copies")).withColumn("kind", F.lit(1))
    nothing = [F.lit(None).cast("string").alias("letter"), F.lit(0).cast("long").alias("copies")]
    # The row before a turn says that its role and text come for the first time.
    news = turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at")).select(
        "conv_id", "at.turn", "role", "digest", *nothing, F.lit(0).alias("kind"))
    events = counted.union(news)
    if ids is not None:
        blank = [F.lit(None).cast(kind).alias(name) for name, kind in events.dtypes[1:4]]
        events = events.union(ids.select("conv_id").distinct().select("conv_id", *blank, *nothing, F.lit(0).alias("kind")))
    schema = f"conv_id {dict(events.dtypes)['conv_id']}, {PLANS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, own, fresh = [], None, None, False
        for batch in batches:
            for conv, turn, initial, last, copies, kind in zip(*(c.to_pylist() for c in batch.columns)):
                if own is None or conv != current:
                    if own is not None:
                        done.append((current, *own.row()))
                    current, own = conv, _Conversation()
                if kind == 1:
                    own.add(turn, initial, last, copies, fresh)
                fresh = kind == 0
            yield from _batches(done, schema)
            done = []
        if own is not None:
            yield from _batches([(current, *own.row())], schema)

    return _in_order(events).select("conv_id", "turn", F.left("role", F.lit(1)), "letter", "copies", "kind").mapInArrow(run, schema)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`plan_repairs`: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    The turns of a conversation lie in one partition, in order; the texts stream through.
    """
    turns = _turns(conversations).withColumn("kind", F.lit(1))
    edits = plans.select("conv_id", F.lit(None).cast("long"), F.lit(None).cast("string"), "audit", F.lit(None).cast("binary"), F.lit(0))
    rows = _in_order(turns.union(edits))
    schema = f"conv_id {dict(rows.dtypes)['conv_id']}, position long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position = None, "", 0, START, 0
        for batch in batches:
            out = []
            for new, role, text, kind in zip(*(c.to_pylist() for c in batch.columns)):
                while at < len(audit) and (kind == 0 or audit[at] == "I"):  # after the last turn only inserts are left
                    out.append((conv, position, ROLES[WANTED[state]], ""))
                    state, at, position = WANTED[state], at + 1, position + 1
                if kind == 0:
                    conv, audit, at, state, position = new, text, 0, START, 0
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = TURNS[role[0]] if edit == "K" else WANTED[state]
                    out.append((conv, position, role if edit == "K" else ROLES[state], text))
                    position += 1
            yield from _batches(out, schema)
        out = []
        for _ in audit[at:]:
            out.append((conv, position, ROLES[WANTED[state]], ""))
            state, position = WANTED[state], position + 1
        yield from _batches(out, schema)

    return rows.select("conv_id", "role", "text", "kind").mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 (``sha256``, hex) of each conversation's ``role:text`` lines, for rows as
    :func:`repaired_turns` gives them. Conversations without a turn have no row."""
    schema = f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for new, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = new, hashlib.sha256()
                digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
            yield from _batches(done, schema)
        if digest is not None:
            yield from _batches([(conv, digest.hexdigest())], schema)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, schema)


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What :func:`plan_repairs` returns, with ``repaired_sha256``: the digest of the repaired conversation."""
    plans = store(plan_repairs(conversations, ids))
    digests = conversation_digests(repaired_turns(conversations, plans)).withColumnRenamed("conv_id", "mended")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("mended")), "left")
    return joined.select(*plans.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in schema.split(", ")])
