"""Removal of multi-line chunks that an earlier document already holds.

A rolling hash over the hashes of the last lines decides after which line a chunk ends, so the borders
follow the content: text inserted further up does not shift them. Every chunk has two lines and more that are
not blank, so a copy of a whole text goes completely; only texts of a single line stay. Where just a part of a
text is repeated, chunks that reach beyond that part stay. Chunks whose digest several documents share are
fetched and compared byte for byte with the first document's before they go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sealwright.llm.staging import box, store, unboxed
from sealwright.operators.marks import split_by_keys

ROLLING = 3       # lines that the rolling hash sees
MARKS = 1 << 26   # bits (8 MB) that tell which texts take part in a join; all others stay where they are


def chunks(text: str) -> list[str]:
    """The lines of a text in chunks with content-defined borders; joined by line ends they give the text.

    A chunk ends where a bit of the rolling hash turns from 0 to 1: after every fourth line on average, and never
    after two lines in a row. Blank lines do not count, and a single line at the end joins the chunk before it.
    """
    out, open_, seen, last = [], [], [], 1
    for line in text.split("\n"):
        open_.append(line)
        if not line.strip():
            continue
        seen = [*seen[1 - ROLLING:], xxhash.xxh64_intdigest(line.encode("utf-8", "replace"))]
        bit = sum(h >> i for i, h in enumerate(seen)) * 0x9E3779B97F4A7C15 >> 40 & 1
        if bit > last:
            out.append("\n".join(open_))
            open_ = []
        last = bit
    if open_:
        rest = "\n".join(open_)
        if out and not _long(rest):
            rest = out.pop() + "\n" + rest
        out.append(rest)
    return out


def _long(chunk: str) -> bool:
    """Whether two lines or more are not blank."""
    return "\n" in chunk.strip()


def _digest(chunk: str) -> int:
    return xxhash.xxh3_64_intdigest(chunk.encode("utf-8", "replace")) - (1 << 63)


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns it has, its texts free of multi-line chunks that a document of smaller ``key`` holds.

    Repeats inside one document stay. Rows with a null key or text stay as they are; rows that share a key do
    not shorten each other.
    """
    boxed = box(docs, text, key=key).withColumn("row", F.xxhash64("key", "text"))
    named = boxed.where("key is not null and text is not null").select("row", F.col("key").cast("long").alias("doc"), "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, d) for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for d in {_digest(c) for c in chunks(t) if _long(c)}]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["doc", "digest"])

    every = named.select("doc", "text").mapInArrow(digests, "doc long, digest long")
    shared = every.groupBy("digest").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    lists = store(every.join(shared.select("digest"), "digest").groupBy("doc").agg(F.collect_set("digest").alias("digests")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                wanted = set(wanted)
                found += [(row, doc, n, d, c) for n, c in enumerate(chunks(text)) if _long(c) and (d := _digest(c)) in wanted]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], k) for i, k in enumerate(kinds)],
                                             ["row", "doc", "number", "digest", "chunk"])

    holders, _ = split_by_keys(named, lists, {"doc": "doc"}, MARKS)
    copies = store(holders.join(lists, "doc").select("row", "doc", "text", "digests").mapInArrow(
        fetch, "row long, doc long, number int, digest long, chunk string"))
    least = copies.groupBy("digest").agg(F.min(F.struct("doc", "row", "number")).alias("first"))
    firsts = (copies.join(least.select("digest", "first.*"), ["digest", "doc", "row", "number"])
              .select("digest", F.col("doc").alias("owner"), F.col("chunk").alias("original")).dropDuplicates(["digest"]))
    gone = store(copies.join(firsts, "digest").where("doc > owner and chunk = original").groupBy("row").agg(F.collect_set("number").alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(c for n, c in enumerate(chunks(t)) if n not in gone) if gone else t
                     for t, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["rest", "text"])

    shortened, whole = split_by_keys(boxed, gone, {"row": "row"}, MARKS)
    packed = shortened.join(gone, "row", "left").select("rest", "text", "gone")
    done = packed.mapInArrow(cut, StructType(packed.schema[:2]))
    return done.union(whole.select("rest", "text")).select(*unboxed(docs.columns, text))
