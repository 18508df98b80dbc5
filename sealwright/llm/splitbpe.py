"""BPE with word ends: words are cut wherever two bytes meet that no token holds side by side.

A merge joins neighbours into a token, so it can never reach over such a border: the fragments between borders
are encoded apart from each other, all at once in flat arrays, and their ids are put one after another.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sealwright.llm.bytebpe import NONE, PairTable
from sealwright.llm.ragged import ChunkIds, kept_by_worker, offsets, take, text_groups

LONGEST = 256                # bytes of a chunk above which the library encodes it, which merges through a heap
IDS_AT_ONCE = 200_000      # ids decoded together


class UnsupportedTokenizer(ValueError):
    """The tokenizer file asks for steps that this encoder does not take."""


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it prints, else the next free one from U+0100."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or 174 <= b for b in range(256)]
    return [chr(b) if prints[b] else chr(256 + b - sum(prints[:b])) for b in range(256)]


def word_pattern(settings: dict) -> str:
    """The pattern of words, of a tokenizer that normalises to lower-case NFC and drops what lies between words."""
    steps = [s.get("type") for s in (settings.get("normalizer") or {}).get("normalizers", [])]
    split, *rest = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
    if (steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert") or split.get("behavior") != "Removed"
            or len(rest) != 1 or any(rest[0].get(k) != v for k, v in plain.items())
            or settings["model"]["type"] != "BPE" or settings["model"].get("dropout") or not settings["model"].get("end_of_word_suffix")):
        raise UnsupportedTokenizer("this tokenizer file does not describe lower-case words of a BPE with word ends")
    return split["pattern"]["Regex"]


class SplitBpe:
    """Encoder and decoder for one file of the ``tokenizers`` library, without added special tokens."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        settings = json.loads(spec)
        self.words = regex.compile("\n|" + word_pattern(settings))
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in settings.get("added_tokens", [])]
        vocab, end = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + end] for c in letters], np.int32)
        self.joined = self._pairs_inside([t.removesuffix(end) for t in vocab], letters)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.ranks = PairTable(keys, np.arange(len(keys), dtype=np.int32))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.chunks = ChunkIds(self._encode_chunks)
        if settings.get("decoder"):
            raise UnsupportedTokenizer("only tokens that decode to their own text, one space apart, are supported")
        names = {i: t for t, i in self.library.get_vocab().items()}
        tokens = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.text, self.ends = np.frombuffer(b"".join(tokens), np.uint8), offsets(np.array([len(t) for t in tokens]))

    @staticmethod
    def _pairs_inside(tokens: list[str], letters: list[str]) -> np.ndarray:
        """Whether some token holds two bytes side by side."""
        code = {c: b for b, c in enumerate(letters)}
        inside = np.zeros((256, 256), bool)
        for token in tokens:
            codes = [code[c] for c in token]
            inside[codes[:-1], codes[1:]] = True
        return inside

    def _merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every fragment's leftmost pair of lowest rank until none is left. ``owner`` numbers the fragments."""
        rank = np.full(len(ids), NONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < NONE
            if not going.all():
                stay = np.repeat(going, sizes)
                done.append((ids[~stay], owner[~stay]))
                ids, owner, rank, lowest, sizes = ids[stay], owner[stay], rank[stay], lowest[going], sizes[going]
                if not len(ids):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = hits[np.concatenate(([True], owner[hits[1:]] != owner[hits[:-1]]))]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            for place in (at, at[at > 0] - 1):
                rank[place] = NONE
                place = place[place + 1 < len(ids)]
                place = place[owner[place] == owner[place + 1]]
                rank[place] = self.ranks(ids[place], ids[place + 1])
        if not done:
            return ids, owner
        ids, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of chunks without line ends, and the number of ids of each."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        odd, starts = lengths > LONGEST, offsets(lengths + 1)
        plain = "\n".join(chunks)
        for token in self.special:
            at = plain.find(token)
            while at >= 0:
                holder = int(np.searchsorted(starts, at, "right")) - 1
                odd[holder] = True
                at = plain.find(token, int(starts[holder + 1]))
        if odd.any():
            plain = "\n".join("" if o else c for c, o in zip(chunks, odd))
        # Lower case letter by letter: a sigma at the end of a word keeps its usual form.
        found = self.words.findall(unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower())
        breaks = np.fromiter((w == "\n" for w in found), bool, len(found))
        chunk = np.cumsum(breaks)[~breaks]                       # of each word
        data = np.frombuffer(("\n".join(w for w in found if w != "\n") + "\n").encode(), np.uint8)
        if not len(chunk):
            data = data[:0]
        ends = np.flatnonzero(data == 10)
        word = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
        ids = self.first[data]
        ids[ends - 1] = self.final[data[ends - 1]]
        held = data != 10
        ids, word, data = ids[held], word[held], data[held]
        border = np.ones(len(ids), bool)
        border[1:] = (word[1:] != word[:-1]) | ~self.joined[data[:-1], data[1:]]
        ids, fragment = self._merge(ids, np.cumsum(border) - 1)
        counts = np.bincount(chunk[word[border]][fragment], minlength=len(chunks)) if len(ids) else np.zeros(len(chunks), np.int64)
        if odd.any():
            where = np.flatnonzero(odd)
            extra = [np.array(self.library.encode(chunks[i], add_special_tokens=False).ids, np.int32) for i in where]
            ids = np.insert(ids, np.repeat(offsets(counts)[where], [len(x) for x in extra]), np.concatenate(extra))
            counts[where] = [len(x) for x in extra]
        return ids, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and the number of ids of each. No word reaches over a space or a line end."""
        return self.chunks(t.replace("\n", " ").split(" ") for t in texts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 text of rows of ids, given flat, and the number of bytes of each: the tokens, one space apart."""
        sizes = np.diff(self.ends)[ids]
        sizes[np.cumsum(counts)[counts > 0] - 1] -= 1  # no space after the last token of a row
        parts = [take(self.text, self.ends[ids[i:i + IDS_AT_ONCE]], sizes[i:i + IDS_AT_ONCE]) for i in range(0, len(ids), IDS_AT_ONCE)]
        return np.concatenate([*parts, np.zeros(0, np.uint8)]), np.diff(offsets(sizes)[offsets(counts)])


def _codec(spec: str) -> SplitBpe:
    return kept_by_worker("split-bpe-" + hashlib.md5(spec.encode()).hexdigest(), lambda: SplitBpe(spec))


def _text_rows(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets(sizes)), pa.py_buffer(data)]).cast(pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row of ``docs``, as the ``tokenizers`` library gives them.

    Special tokens are not added, but a text that spells one gets its id. Null and empty texts have no ids;
    repeated rows stay repeated; other columns of ``docs`` are not read. ``tokenizer_file`` is read where the job starts.
    With ``decoded``, the text that the ids stand for comes along, made in the same pass.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_groups(texts):
                ids, counts = codec.encode(texts[part])
                rows = pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(ids, pa.int32()))
                columns = {"key": batch.column(0)[part.start:part.stop], "ids": rows}
                if decoded:
                    columns["decoded"] = _text_rows(*codec.decode(ids, counts))
                yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {dict(narrow.dtypes)['key']}, ids array<int>" + (", decoded string" if decoded else "")
    return narrow.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and ``decoded``: the tokens' texts, one space apart. Null arrays count as empty."""
    spec = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            rows = batch.column(1)
            places = rows.offsets.to_numpy().astype(np.int64)
            text = _text_rows(*codec.decode(rows.values.to_numpy()[places[0]:places[-1]], np.diff(places)))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, text], ["key", "ids", "decoded"])

    narrow = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))
    return (narrow.mapInArrow(run, f"key {dict(narrow.dtypes)['key']}, ids array<int>, decoded string")
            .withColumnsRenamed({"key": key, "ids": ids}))
