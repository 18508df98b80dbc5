"""From crawled documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it as Parquet to the shared
checkpoint folder and hands the written table to the next stage. All stages but the last return documents with
the columns they came with. A null text counts as empty, and texts left without a word are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.llm import linechunks, phrases, queries, simhash
from sealwright.llm.staging import box, read_table, store, unboxed


def _with_words(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Boxed documents that still have a word, with the columns they came with and a fitting ``n_chars``."""
    kept = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = {"n_chars": F.length("text").cast("long").alias("n_chars")}
    return kept.select(*(length.get(name, column) for name, column in zip(columns, unboxed(columns, "text"))))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the counts and lie close to their language's histograms."""
    # The partition number keeps Spark from copying the rules into the filter, once for each use of a column.
    judged = queries.judge_quality(box(docs, "text", lang="lang")).withColumn("part", F.spark_partition_id())
    return judged.where("kept and part >= 0").select(*unboxed(docs.columns, "text"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the multi-line chunks of earlier documents."""
    return _with_words(linechunks.remove_repeated_chunks(box(docs, "text", doc_id="doc_id")), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each SimHash group: the one that kept what line dedup took from the others.

    Rows are told apart by id and text, as ids may repeat; of equal rows one stays. Null ids come last.
    """
    rows = box(docs, "text", doc_id="doc_id").withColumn("row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows, key="row", shingle=3, max_distance=3).select("row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*unboxed(docs.columns, "text"))


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 13 words and more that earlier documents hold."""
    return _with_words(phrases.remove_repeats(box(docs, "text", doc_id="doc_id"), width=13), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return queries.pack_documents(docs)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("substring dedup", substring_dedup), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
