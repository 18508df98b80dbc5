"""Bodies sealed in chunks, so that no reader has to hold a whole one and byte ranges open by themselves.

Each chunk has an IV of its own and is bound, as associated data, to its object, its place and the number of chunks. A
chunk that is missing, repeated, moved or taken from another object makes its object refuse to open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import crypto
from .keys import resolve_keys

CHUNK_BYTES = 65_536


def _place() -> Column:
    return F.to_json(F.struct("bucket", "key", "chunk", "chunks"))


def seal_in_chunks(objects: DataFrame, keyring: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row for each chunk of each object whose (``label``, ``version``) the keyring holds. Lazy; each evaluation draws new
    keys, so write it once. An empty body is one empty chunk."""
    keyed = resolve_keys(objects, keyring, "label", "version", "_kek")
    drawn = keyed.withColumns({"_dek": crypto.random_dek(), "_iv_key": crypto.random_iv(),
                               "chunks": F.greatest(F.lit(1), F.ceil(F.length("content") / chunk_bytes)).cast("int")})
    wrapped = crypto.gcm_encrypt(F.col("_dek"), F.col("_kek"), F.col("_iv_key"), crypto.pair_aad(F.col("label"), F.col("version")))
    parts = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: F.substring(F.col("content"), i * chunk_bytes + 1, F.lit(chunk_bytes)))
    # Without a key there are no parts, so the object gives no row.
    cut = drawn.withColumn("wrapped_key", wrapped).select(
        "bucket", "key", "label", "version", "size", "wrapped_key", "_dek", "chunks",
        F.posexplode(F.when(F.col("wrapped_key").isNotNull(), parts)).alias("chunk", "_plain"))
    sealed = cut.withColumn("_iv", crypto.random_iv()).withColumn("content", crypto.gcm_encrypt(F.col("_plain"), F.col("_dek"), F.col("_iv"), _place()))
    return sealed.select("bucket", "key", "label", "version", "size", "chunk", "chunks", "wrapped_key", "content")


def open_chunks(sealed: DataFrame, keyring: DataFrame) -> DataFrame:
    """The chunks with ``plain``: null for one that is damaged, moved or foreign."""
    keyed = resolve_keys(sealed, keyring, "label", "version", "_kek")
    dek = crypto.gcm_open(F.col("wrapped_key"), F.col("_kek"), crypto.pair_aad(F.col("label"), F.col("version")))
    return keyed.withColumn("plain", crypto.gcm_open(F.col("content"), dek, _place())).drop("_kek")


def body_digests(sealed: DataFrame, keyring: DataFrame) -> DataFrame:
    """``bucket``, ``key``, ``plaintext_md5`` of each whole body, null for an object that does not open. Chunks stream by in
    order, so no body is held at once."""
    opened = open_chunks(sealed, keyring).select("bucket", "key", "chunk", "chunks", "plain")
    ordered = opened.repartition("bucket", "key").sortWithinPartitions("bucket", "key", "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, seen, total = None, None, 0, 0

        def row() -> pa.RecordBatch:
            md5 = digest.hexdigest() if digest and seen == total else None
            return pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (*current, md5)], ["bucket", "key", "plaintext_md5"])

        for batch in batches:
            for bucket, key, chunk, chunks, plain in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, key) != current:
                    if current:
                        yield row()
                    current, digest, seen, total = (bucket, key), hashlib.md5(), 0, chunks
                if digest and plain is not None and chunk == seen:
                    digest.update(plain)
                    seen += 1
                else:
                    digest = None
        if current:
            yield row()

    return ordered.mapInArrow(run, "bucket string, key string, plaintext_md5 string")


def read_ranges(sealed: DataFrame, keyring: DataFrame, start: Column, length: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``bucket``, ``key``, ``bytes``: of each object at most ``length`` bytes from offset ``start`` on, opened from only the chunks
    that hold them; null if one of them is missing or does not open."""
    first = F.floor(start / chunk_bytes)
    last = F.least(F.floor((start + length - 1) / chunk_bytes), F.col("chunks") - 1)
    wanted = sealed.withColumns({"_start": start.cast("long"), "_first": first, "_last": last}).where("chunk between _first and _last")
    parts = open_chunks(wanted, keyring).groupBy("bucket", "key", "_start", "_first", "_last").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "plain"))).alias("parts"))
    whole = (F.size("parts") == F.col("_last") - F.col("_first") + 1) & F.forall("parts", lambda p: p["plain"].isNotNull())
    joined = F.aggregate("parts", F.lit(b""), lambda held, p: F.concat(held, p["plain"]))
    place = (F.col("_start") - F.col("_first") * chunk_bytes + 1).cast("int")
    return parts.select("bucket", "key", F.when(whole, F.substring(joined, place, F.lit(length))).alias("bytes"))
