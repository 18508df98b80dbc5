"""Collocations: phrases whose words meet far more often than chance would have it.

Phrases are counted in burst tries: a shallow trie of word ids with hash tables below it, which burst into deeper
nodes as they grow. A task whose trie is full spills its largest subtrees as sorted runs, and Spark merges the runs of
all tasks by ranges of phrases. No phrase is more frequent than a part of it. So words are counted first, then 32-bit
codes of the pairs of frequent words; only phrases all of whose pairs have a frequent code reach the tries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.ragged import text_groups
from sealwright.llm.staging import store

BURST = 2048            # phrases in one hash table
TRIE_LIMIT = 400_000    # phrases in one task's trie
WORD_LIMIT = 600_000    # words that one task numbers before it starts anew
PAIR_LIMIT = 3_000_000  # pair codes that one task sums up
BITS = 1 << 26          # bitmap of frequent words or pairs: 8 MB
SLOT = 1 << 15          # bits in one row of Spark's bitmaps
RUN_ROWS = 100_000
COUNTS = "lang string, phrase string, n long"
# After upper-case ASCII letters have become lower case: pieces end at these characters, words also at tabs.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


class WordIds(dict):
    """Numbers for the words of one language in one task, from 2 on; 0 ends a piece, 1 is no word at all."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def read(self, texts: list[bytes]) -> np.ndarray:
        """The words of the texts, one after another, with a 0 between pieces."""
        words = b"\n".join(texts).lower().translate(PIECE_ENDS).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers[numbers != 1]


class PhraseTrie:
    """Counts of phrases, given as tuples of word ids. A node maps a word id to a node or to a hash table of whole phrases."""

    class Table(dict):
        pass

    def __init__(self, burst: int = BURST):
        self.root, self.burst, self.size = {}, burst, 0

    def add(self, phrase: tuple[int, ...], n: int) -> None:
        node, depth = self.root, 0
        while True:
            word = phrase[depth] if depth < len(phrase) else None  # a phrase may end at an inner node
            child = node.get(word)
            if child is None:
                child = node[word] = self.Table()
            if type(child) is self.Table:
                break
            node, depth = child, depth + 1
        known = child.get(phrase)
        child[phrase] = n + (known or 0)
        if known is None:
            self.size += 1
            if len(child) > self.burst and word is not None:
                node[word] = burst = {}
                for other, count in child.items():
                    burst.setdefault(other[depth + 1] if depth + 1 < len(other) else None, self.Table())[other] = count

    def _below(self, child: dict) -> Iterator[tuple[tuple[int, ...], int]]:
        if type(child) is self.Table:
            yield from child.items()
        else:
            for grandchild in child.values():
                yield from self._below(grandchild)

    def spill(self, keep: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Take the largest subtrees out, until ``keep`` phrases are left at most."""
        sizes = {word: sum(1 for _ in self._below(child)) for word, child in self.root.items()}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            yield from self._below(self.root.pop(word))
            self.size -= sizes[word]


class TaskCounter:
    """What one task counts, language by language; ``take`` gives the rows that leave memory."""

    def __init__(self, marks: bytes | None = None):
        self.marks = None if marks is None else np.frombuffer(marks, np.uint8)
        self.forget()

    def forget(self) -> None:
        self.ids, self.codes = defaultdict(WordIds), defaultdict(lambda: np.zeros(2, np.uint64))

    def full(self) -> bool:
        return sum(map(len, self.ids.values())) > WORD_LIMIT

    def marked(self, codes: np.ndarray) -> np.ndarray:
        bits = codes % np.uint64(BITS)
        return (self.marks[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def word_codes(self, lang: str) -> np.ndarray:
        """A 64-bit code of each word by its number."""
        known, words = self.codes[lang], self.ids[lang]
        if len(words) > len(known):
            start = lang.encode() + b"\n"
            new = [xxhash.xxh64_intdigest(start + w, 42) for w in islice(words, len(known), None)]
            known = self.codes[lang] = np.concatenate((known, np.array(new, np.uint64)))
        return known

    def pair_codes(self, lang: str, words: np.ndarray) -> np.ndarray:
        """A 32-bit code of each word and the next one."""
        codes = self.word_codes(lang)[words]
        return (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) >> np.uint64(32)


class WordCounter(TaskCounter):
    """Occurrences of each word, and of all words as the phrase ''."""

    def forget(self) -> None:
        super().forget()
        self.counts = defaultdict(lambda: np.zeros(0, np.int64))

    def add(self, lang: str, texts: list[bytes]) -> None:
        found = np.bincount(self.ids[lang].read(texts), minlength=len(self.ids[lang]))
        found[:len(self.counts[lang])] += self.counts[lang]
        self.counts[lang] = found

    def take(self, everything: bool) -> Iterator[pa.RecordBatch]:
        if not everything and not self.full():
            return
        for lang, counts in self.counts.items():
            words = pa.array(list(self.ids[lang])[1:], pa.binary()).cast(pa.string())  # the second stands for no word
            counts[1] = counts[2:].sum()
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(words)), words, pa.array(counts[1:])], ["lang", "phrase", "n"])
        self.forget()


class PairCounter(TaskCounter):
    """Sums by pair code, of pairs whose words are both marked."""

    sums: tuple = ()

    def add(self, lang: str, texts: list[bytes]) -> None:
        words = self.ids[lang].read(texts)
        good = self.marked(self.word_codes(lang))[words] & (words > 0)
        self.sums += (np.unique(self.pair_codes(lang, words)[good[1:] & good[:-1]], return_counts=True),)

    def take(self, everything: bool) -> Iterator[pa.RecordBatch]:
        if self.full():
            self.forget()
        if self.sums and (everything or sum(len(codes) for codes, _ in self.sums) > PAIR_LIMIT):
            codes, each = np.unique(np.concatenate([c for c, _ in self.sums]), return_inverse=True)
            counts = np.bincount(each, np.concatenate([n for _, n in self.sums])).astype(np.int64)
            self.sums = ((codes, counts),)
            if everything or len(codes) > PAIR_LIMIT // 2:
                self.sums = ()
                yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.uint32).view(np.int32)), pa.array(counts)], ["code", "n"])


class PhraseCounter(TaskCounter):
    """Phrases of two words and more, all of whose pairs are marked."""

    longest = 5

    def forget(self) -> None:
        super().forget()
        self.tries = defaultdict(PhraseTrie)

    def add(self, lang: str, texts: list[bytes]) -> None:
        words = self.ids[lang].read(texts)
        good = self.marked(self.pair_codes(lang, words)) & (words[1:] > 0) & (words[:-1] > 0)
        starts = np.flatnonzero(good)
        for length in range(2, self.longest + 1):
            found = Counter(zip(*(words[starts + i].tolist() for i in range(length))))
            for phrase, n in found.items():
                self.tries[lang].add(phrase, n)
            starts = starts[starts + length - 1 < len(good)]
            starts = starts[good[starts + length - 1]]

    def take(self, everything: bool) -> Iterator[pa.RecordBatch]:
        everything = everything or self.full()
        if not everything and sum(t.size for t in self.tries.values()) <= TRIE_LIMIT:
            return
        for lang, trie in self.tries.items():
            names = list(self.ids[lang])
            run = sorted((b" ".join([names[i] for i in phrase]), n) for phrase, n in trie.spill(0 if everything else trie.size // 2))
            for i in range(0, len(run), RUN_ROWS):
                phrases, counts = zip(*run[i:i + RUN_ROWS])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()),
                                                  pa.array(counts, pa.int64())], ["lang", "phrase", "n"])
        if everything:
            self.forget()


def _count(docs: DataFrame, kind: type[TaskCounter], schema: str, marks: bytes | None = None) -> DataFrame:
    """The rows that ``kind`` gives, task by task. ``docs`` has ``lang`` and ``text`` without nulls."""
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kind(marks.value)
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                for part in text_groups(own):
                    counter.add(lang, own[part])
                    yield from counter.take(everything=False)
        yield from counter.take(everything=True)

    return docs.select("lang", F.col("text").cast("binary")).mapInArrow(run, schema)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of one to five words that occur ``least`` times or more in ``docs``
    (``lang`` and ``text`` without nulls). The phrase '' has the number of all words."""
    words = store(_count(docs, WordCounter, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= least) | (F.col("phrase") == "")))
    pairs = _count(docs, PairCounter, "code int, n long", _bitmap(words.select(F.xxhash64(F.concat_ws("\n", "lang", "phrase")))))
    frequent = pairs.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    runs = store(_count(docs, PhraseCounter, COUNTS, _bitmap(frequent.select(F.pmod(F.col("code").cast("long"), F.lit(1 << 32))))))
    phrases = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return words.union(store(phrases.where(F.col("n") >= least)))


def _bitmap(codes: DataFrame) -> bytes:
    """A bitmap of fixed size with a bit for each code, in the only column of ``codes``."""
    code = F.pmod(F.col(codes.columns[0]), F.lit(BITS)) + 1
    slots = codes.select(code.alias("code")).groupBy(F.bitmap_bucket_number("code").alias("slot")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("code")).alias("bits"))
    marks = bytearray(BITS // 8)
    for row in slots.toLocalIterator():  # BITS / SLOT rows at most
        start = (row.slot - 1) * SLOT // 8
        marks[start:start + len(row.bits)] = row.bits
    return bytes(marks)


def collocations(docs: DataFrame, least: int, absorbed: int, top: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how far they exceed chance.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs; A-Z count as
    lower case. A phrase is a candidate if it occurs ``a`` >= ``least`` times within pieces. Cut after some word, its
    parts occur ``l`` and ``r`` times, of ``n`` words in all: its score is floor(1000 a n / (l r)) of the cut that
    gives least (of several, the first). A candidate goes if a longer one holds it and occurs ``absorbed`` % as often or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. A null language counts as ``und``, a null
    text as empty; repeated rows count each time; an empty table gives no rows; other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = count_phrases(docs, least)
    return _ranked(_scored(_without_absorbed(counts.where("instr(phrase, ' ') > 0"), absorbed), counts), top)


def _without_absorbed(found: DataFrame, percent: int) -> DataFrame:
    """Any phrase between a candidate and a longer one around it is as frequent as the longer one at least, so it
    is enough to look at candidates with one word more."""
    ends = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"))
    around = found.select("lang", F.explode(ends).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = found.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("n")))
    return kept.select("lang", "phrase", F.col("n").alias("a"))


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))")})
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    parts = parts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    # Whole numbers of up to 38 digits: exact where 64 bits overflow.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
