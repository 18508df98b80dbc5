"""Removal of passages that an earlier document already holds, located with Aho-Corasick automata.

A window is ``width`` consecutive words. First, every window names an anchor: the least of the hashes of
the short word runs in it. Equal windows have equal anchors, so only windows whose anchor occurs in several
documents can recur, and about one word in five has to be shuffled as a hash. Those windows then travel with
their words to the shard of their anchor. A shard confirms which windows recur, compiles them into an
automaton and streams its passages through it, which gives every occurrence after the first document.

An anchor that very many documents share would fill its shard; its windows are compared by a 128-bit hash
in a plain aggregation instead, which no group size can overload.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sealwright.llm.ragged import offsets, text_groups
from sealwright.llm.staging import box, quoted, store, unboxed
from sealwright.operators.marks import split_by_keys

RUN = 5                 # words of an anchor
CROWDED = 4_000         # documents from which on an anchor gets no shard
PASSAGES = 20_000       # passages that share one automaton, about
MARKS = 1 << 26         # bits (8 MB) that tell which texts may be copies
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(29))


class Words:
    """The words of some texts, as places in their bytes and as hashes."""

    def __init__(self, texts: list[str]):
        coded = [t.encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
        self.text_at = offsets(np.array([len(c) + 1 for c in coded]))[:-1]
        gap = SPACE[self.data]
        self.start = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        self.stop = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
        self.first = np.searchsorted(self.start, np.append(self.text_at, len(self.data)))  # of each text
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word: its first 16 bytes, then those that follow, 16 at a time."""
        sizes = self.stop - self.start
        padded = np.concatenate((self.data, np.zeros(16, np.uint8)))
        halves = np.lib.stride_tricks.sliding_window_view(padded, 8)
        masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
        out, live, at = sizes.astype(np.uint64) * BASE, np.arange(len(sizes)), 0
        while len(live):
            piece = np.ascontiguousarray(halves[self.start[live] + at]).view("<u8")[:, 0] & masks[np.minimum(sizes[live] - at, 8)]
            out[live] = _mix((out[live] ^ piece) * BASE + U(1))
            at += 8
            live = live[sizes[live] > at]
        return out

    def windows(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and anchor of every window that lies within one text."""
        count = len(words) - width + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        runs = combine(words, RUN)
        least, span, wanted = runs, 1, width - RUN + 1
        while span * 2 <= wanted:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        least = np.minimum(least[:count], least[wanted - span:][:count])
        own = np.flatnonzero(self.owner[:count] == self.owner[width - 1:])
        return own, least[own]


def combine(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    out = np.full(len(words) - width + 1, seed, np.uint64)
    for i in range(width):
        out = _mix((out ^ words[i:i + len(out)]) * BASE + U(i + 1))
    return out


def anchors(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            for part in text_groups(texts):
                words = Words(texts[part])
                at, least = words.windows(words.hashes(), width)
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (words.owner[at[1:]] != words.owner[at[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(least[new].view(np.int64)), pa.array(keys[part][words.owner[at[new]]])], ["anchor", "doc"])

    return docs.select("doc", "text").mapInArrow(run, "anchor long, doc long")


def passages(marked: DataFrame, width: int, crowded: bool) -> DataFrame:
    """The windows under a shared anchor: ``anchor``, ``row``, ``doc``, ``start`` and ``words`` (32 bits each), one row for
    successive windows with one anchor; or, for crowded anchors, ``a``, ``b`` (hashes) and no words, one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys, rows, lists = batch.column(2).to_pylist(), batch.column(1).to_numpy(), batch.column(0).to_numpy(), batch.column(3)
            for part in text_groups(texts):
                words = Words(texts[part])
                codes = words.hashes()
                at, least = words.windows(codes, width)
                shared = np.isin(least, lists[part.start:part.stop].flatten().to_numpy().view(np.uint64))
                at, least = at[shared], least[shared]
                owner = words.owner[at]
                inside, of = at - words.first[owner], (pa.array(rows[part][owner]), pa.array(keys[part][owner]))
                if crowded:
                    pair = [pa.array(combine(codes, width, seed)[at].view(np.int64) if len(at) else at) for seed in (1, 2)]
                    yield pa.RecordBatch.from_arrays([*pair, *of, pa.array(inside)], ["a", "b", "row", "doc", "start"])
                    continue
                new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (np.diff(at) != 1) | (np.diff(owner) != 0)))) if len(at) else at
                sizes = np.diff(np.append(new, len(at))) + width - 1
                small = (codes >> U(32)).astype("<u4")
                text = [small[a:a + n].tobytes() for a, n in zip(at[new].tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[new].view(np.int64)), of[0].take(pa.array(new)), of[1].take(pa.array(new)), pa.array(inside[new]),
                     pa.array(text, pa.binary())], ["anchor", "row", "doc", "start", "words"])

    kind = "a long, b long, row long, doc long, start long" if crowded else "anchor long, row long, doc long, start long, words binary"
    return marked.select("row", "doc", "text", "anchors").mapInArrow(run, kind)


def locate(found: list[tuple[int, int, int, bytes]], width: int) -> Iterator[tuple[int, int, int]]:
    """``row``, first and last word (exclusive) of what the passages repeat from smaller documents.

    ``found`` has ``row``, ``doc``, ``start`` and ``words`` of passages.
    """
    first: dict[bytes, int] = {}
    recurring = set()
    size = 4 * width
    for _, doc, _, words in found:
        for at in range(0, len(words) - size + 1, 4):
            window = words[at:at + size]
            known = first.setdefault(window, doc)
            if known != doc:
                recurring.add(window)
                first[window] = min(known, doc)
    if not recurring:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window in recurring:
        automaton.add_word(tuple(np.frombuffer(window, "<u4").tolist()), first[window])
    automaton.make_automaton()
    for row, doc, start, words in found:
        low = high = -1
        for end, owner in automaton.iter(tuple(np.frombuffer(words, "<u4").tolist())):
            if owner < doc:
                begin = start + end - width + 1
                if begin > high:
                    if high >= 0:
                        yield row, low, high
                    low = begin
                high = begin + width
        if high >= 0:
            yield row, low, high


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``row``, ``low``, ``high``: runs of words that repeat a window of a smaller ``doc``."""
    named = docs.where("doc is not null and text is not null")
    every = anchors(named, width)
    shared = every.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("n")).where("least < most")
    lists = store(every.join(shared.select("anchor", "n"), "anchor").groupBy("doc").agg(
        F.collect_set(F.when(F.col("n") <= CROWDED, F.col("anchor"))).alias("few"),
        F.collect_set(F.when(F.col("n") > CROWDED, F.col("anchor"))).alias("many")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last = None

        def spans(some: list[tuple]) -> pa.RecordBatch:
            out = list(zip(*locate(some, width))) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["row", "low", "high"])

        for batch in batches:
            for anchor, *passage in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and len(held) >= PASSAGES:
                    yield spans(held)
                    held = []
                held.append(tuple(passage))
                last = anchor
        yield spans(held)

    few = passages(named.join(lists.where(F.size("few") > 0).select("doc", F.col("few").alias("anchors")), "doc"), width, False)
    spans = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "row long, low long, high long")
    if lists.where(F.size("many") > 0).isEmpty():
        return spans
    many = store(passages(named.join(lists.where(F.size("many") > 0).select("doc", F.col("many").alias("anchors")), "doc"), width, True))
    owners = many.groupBy("a", "b").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    again = many.join(owners, ["a", "b"]).where("doc > least").select("row", F.col("start").alias("low"), (F.col("start") + width).alias("high"))
    return spans.union(again)


def later_copies(docs: DataFrame) -> DataFrame:
    """``row`` of each text that is equal, by SHA-256, to one of a smaller ``doc``. A passage of theirs that another
    document holds is also in the first copy, so the search can leave them out."""
    every = store(docs.where("doc is not null and text is not null").select("row", "doc", F.unhex(F.sha2("text", 256)).alias("digest")))
    first = every.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return store(every.join(first, "digest").where("doc > first").select("row").distinct())


def cut_text(text: str, spans: list[tuple[int, int | None]], width: int) -> tuple[str, int, int]:
    """The text without the words of the spans, how many words it had and how many went. A span without an end
    covers a whole text, if that holds a window of ``width`` words."""
    words = Words([text])
    gone = np.zeros(len(words.start) + 1, np.int64)
    for low, high in spans:
        if high is None:
            high = len(words.start) if len(words.start) >= width else low
        gone[low] += 1
        gone[high] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    if not gone.any():
        return text, len(gone), 0
    edge = np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))
    data, at, kept = words.data[:-1].tobytes(), 0, []
    for low, high in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        kept.append(data[at:words.start[low]])
        at = words.stop[high - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8"), len(gone), int(gone.sum())


def remove_repeats(docs: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` free of every word in a window that also starts in a document of smaller ``key``.

    ``n_words`` and ``n_removed`` (long) are added. Windows are judged on the input, not on what is left; the white
    space around removed words stays. Words are split at ASCII white space. Rows with a null key or text stay as
    they are and lend nothing; rows that share a key do not shorten each other.
    """
    if width <= RUN:
        raise ValueError(f"a window needs more than {RUN} words")
    columns = [c for c in docs.columns if c in (key, text) or c not in ("n_words", "n_removed")]
    boxed = box(docs.select(*map(quoted, columns)), text, key=key).withColumn("row", F.xxhash64("key", "text"))
    narrow = boxed.select("row", F.col("key").cast("long").alias("doc"), "text")
    copies = later_copies(narrow)
    perhaps, others = split_by_keys(narrow, copies, {"row": "row"}, MARKS)
    spans = repeated_spans(others.union(perhaps.join(copies, "row", "left_anti")), width).union(
        copies.select("row", F.lit(0).cast("long"), F.lit(None).cast("long")))
    packed = boxed.join(spans.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spans")), "row", "left").select("rest", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0, 0) if t is None else cut_text(t, [(s["low"], s["high"]) for s in spans or []], width)
                    for t, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = list(zip(*done)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             ["rest", "text", "n_words", "n_removed"])

    cut = packed.mapInArrow(run, StructType([*packed.schema[:2], StructField("n_words", LongType()), StructField("n_removed", LongType())]))
    return cut.select(*unboxed(columns, text), "n_words", "n_removed")
