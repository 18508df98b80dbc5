"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a text's word shingles.
Two fingerprints that differ in at most ``max_distance`` bits are linked. Cut into ``BLOCKS`` blocks,
such a pair agrees on at least ``BLOCKS - max_distance`` of them, so a join on every choice of that
many blocks meets each pair; the exact distance is checked inside the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.components import connected_components
from sealwright.llm.staging import store

SEED = 42
SLICE = 1 << 16       # shingles counted at a time, which bounds memory on very long texts
BUCKET_PART = 2048    # fingerprints of one bucket that a single comparison takes from each part


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1)).tolist()
    ends = np.append(gaps, len(line)).tolist()
    width = min(shingle, len(words))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    total = len(words) - width + 1
    for at in range(0, total, SLICE):
        spans = zip(starts[at:min(at + SLICE, total)], ends[at + width - 1:at + width - 1 + SLICE])
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


def links_within(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join what is connected among these distinct fingerprints: at most one for each."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_distance  # of signed numbers it would count the absolute
            if near.any():
                links += [(int(one), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, max_distance: int, blocks: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    A bucket with more than ``BUCKET_PART`` fingerprints is split into parts and every pair of parts
    is compared in a task of its own, so no bucket has to fit into one task.
    """
    if not 0 <= max_distance < blocks <= 64:
        raise ValueError("max_distance must be less than the number of blocks")
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = [int(np.array([sum(chosen)], np.uint64).view(np.int64)[0]) for chosen in combinations(masks, blocks - max_distance)]
    cells = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(keys)))).alias("cell")
    ).select("fingerprint", "cell.choice", "cell.bits")
    sizes = cells.groupBy("choice", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = (cells.join(sizes, ["choice", "bits"]).withColumn("parts", parts)
             .withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("choice", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {x for cell in batch.column(0) for x in links_within(cell.values.to_numpy(), max_distance)}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return pairs.select("prints").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest key reachable over links between fingerprints at most ``max_distance`` bits apart.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. A text of fewer words than a
    shingle is one shingle; null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated keys stay repeated; null keys get the component of their fingerprint's others, or
    null if there is none. Exact copies share a fingerprint and meet as one row.
    """
    every = store(with_fingerprints(docs, key, text, shingle))
    distinct = every.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    rooted = store(rooted)
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(component, "root").select("fingerprint", "component_id")
    return every.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
