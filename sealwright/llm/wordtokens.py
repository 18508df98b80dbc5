"""Token ids of whole texts from a file of the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sealwright.llm.ragged import kept_by_worker, offsets, text_groups
from sealwright.llm.splitbpe import SplitBpe, UnsupportedTokenizer


class WholeTexts:
    """Encoder for a tokenizer file whose words cannot be told apart: the library gets each text as a whole."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(spec)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


def text_encoder(spec: str) -> SplitBpe | WholeTexts:
    """The encoder that the settings in a tokenizer file allow."""
    try:
        return SplitBpe(spec)
    except UnsupportedTokenizer:
        return WholeTexts(spec)


def batch_encoder(docs: DataFrame, tokenizer_file: str, end_id: int) -> Callable[[list], Iterator[tuple]]:
    """A function for tasks: it takes texts (None counts as empty) and gives, for consecutive groups of
    them, a slice, their flat ids as little-endian unsigned 32-bit numbers, each text closed by
    ``end_id``, and the number of ids of each."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def encode(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        name = "words-" + hashlib.md5(spec.value.encode()).hexdigest()
        tokens = kept_by_worker(name, lambda: text_encoder(spec.value))
        texts = [t or "" for t in texts]
        for part in text_groups(texts):
            ids, counts = tokens.encode(texts[part])
            full = np.full(len(ids) + len(counts), end_id, "<u4")
            ends = np.cumsum(counts + 1) - 1
            own = np.ones(len(full), bool)
            own[ends] = False
            full[own] = ids
            yield part, full, counts + 1

    return encode


def binary_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Ids as one binary value for each row: unsigned, 32 bits, little-endian."""
    ends = (offsets(counts) * 4).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The token ids of every text, closed by ``end_id``, in pieces of at most ``longest`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the text before the piece) and ``ids``
    (binary: unsigned, 32 bits, little-endian). Only texts above ``longest`` ids are cut, the last piece
    may be shorter. A null or empty text is its end id alone; repeated rows stay repeated.
    """
    encode = batch_encoder(docs, tokenizer_file, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, counts in encode(batch.column(1).to_pylist()):
                pieces = -(-counts // longest)
                row = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sizes = np.minimum(counts[row] - number * longest, longest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop].take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(number * longest, pa.int64()), binary_rows(ids, sizes)], ["key", "piece", "start", "ids"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {dict(narrow.dtypes)['key']}, piece int, start long, ids binary").withColumnRenamed("key", key)
