"""One job for each operator over the tables of a corpus folder, each of ``(spark, folder)``.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.llm import bytebpe, divergence, linechunks, linecrf, packing, phrases, phrasetrie, simhash, splitbpe, tokenfiles, topk, urlmodel, wordtokens
from sealwright.llm.staging import read_table, store
from sealwright.session import shared_dir

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others, in steps of 1/1024."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = rows.where(F.coalesce(F.forall("e", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False)))
    vectors = finite.select("vec_id", F.transform("e", lambda x: F.floor(x * 1024)).alias("vector"))
    return topk.largest_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    decoded = bytebpe.decode_ids(bytebpe.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts behind the rules, ``base_failed`` and ``kept``."""
    judged = divergence.judge(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("diverges"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    judged = urlmodel.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 13 words and more that an earlier one holds."""
    cut = phrases.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), width=13)
    kept = F.concat_ws(" ", divergence.words_of(F.col("text")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier one holds."""
    return linechunks.remove_repeated_chunks(read_table(spark, folder, "documents"))


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model trained on three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = linecrf.fit(docs, labels.where(~held_out))
    return linecrf.score(docs, field).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and list where each document lies."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of at most 4096 tokens that hold all ``docs``, one row for each piece."""
    pieces = store(wordtokens.token_pieces(docs, tokenizer("word_bpe_49k.json"), end_id=1, longest=4096).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")))
    return packing.pack(pieces, tokens=4096)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"))


def split_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word BPE ids and of the text they decode to."""
    decoded = splitbpe.encode_texts(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), decoded=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases that occur most often beyond chance."""
    return phrasetrie.collocations(read_table(spark, folder, "documents"), least=100, absorbed=100, top=2000)
