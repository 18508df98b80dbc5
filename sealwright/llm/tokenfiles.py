"""A corpus as files of compressed token ids, in ascending order of its documents.

Every row of the written table is one block: the ids of some consecutive documents, compressed apart
from all other blocks and checksummed (see ``rangecoder``), next to the keys and sizes of those documents.
Spark writes and commits the files, so a lost executor leaves no partial block behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealwright.llm.rangecoder import LANES, decode_block, encode_block
from sealwright.llm.wordtokens import batch_encoder, binary_rows

BLOCK = 512 * LANES   # ids after which a block ends, with the document that reaches it


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and write all ids to ``path``, which must not exist.

    Documents come in ascending order of ``key`` (long), null keys first; rows that share a key in the order
    of their text's hash. A null or empty text is written as its end id alone.
    """
    encode = batch_encoder(docs, tokenizer_file, end_id)

    def block(number: int, keys: list, sizes: list, ids: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
             pa.array([keys], pa.list_(pa.int64())), pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
             pa.array([encode_block(np.concatenate(ids))], pa.binary())], ["part", "block", "keys", "sizes", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, open_ = 0, 0, ([], [], [])
        for batch in batches:
            for part, ids, counts in encode(batch.column(1).to_pylist()):
                keys, ends, at = batch.column(0)[part.start:part.stop].to_pylist(), np.cumsum(counts), 0
                while at < len(keys):
                    before = int(ends[at - 1]) if at else 0
                    stop = min(len(keys), int(np.searchsorted(ends, before + BLOCK - held)) + 1)
                    open_[0].extend(keys[at:stop])
                    open_[1].append(counts[at:stop])
                    open_[2].append(ids[before:int(ends[stop - 1])])
                    held, at = held + int(ends[stop - 1]) - before, stop
                    if held >= BLOCK:
                        yield block(number, *open_)
                        number, held, open_ = number + 1, 0, ([], [], [])
        if open_[0]:
            yield block(number, *open_)

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie")
               .sortWithinPartitions("key", "tie").select("key", "text"))
    ordered.mapInArrow(run, "part int, block int, keys array<long>, sizes array<long>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row for each document of the files: ``key``, ``start`` (ids of all documents before it) and
    ``ids`` (binary: unsigned, 32 bits, little-endian). A damaged block raises an error."""
    blocks = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks_sizes = blocks.select("part", "block", size.alias("n"))
    parts = blocks_sizes.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = (blocks_sizes.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
             .join(parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead")), "part")
             .select("part", "block", (F.col("inside") + F.col("ahead")).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, keys, sizes = (batch.column(i)[row] for i in range(3))
                sizes = sizes.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(first.as_py() + np.cumsum(sizes) - sizes, pa.int64()),
                     binary_rows(decode_block(batch.column(3)[row].as_py()), sizes)], ["key", "start", "ids"])

    return (blocks.join(first, ["part", "block"]).select("first", "keys", "sizes", "ids")
            .mapInArrow(run, "key long, start long, ids binary").withColumnRenamed("key", key))
