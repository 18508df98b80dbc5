"""Rotation and round trips over objects stored as file trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crypto
from ..functions.paths import unsafe_reasons
from ..operators.keys import resolve_keys
from ..operators.selection import ROTATION_OUTPUT_PREFIX, match_rules
from ..sources import filetree
from .rotation import rotate_objects


def write_sealed_tree(sealed: DataFrame, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write sealed objects (metadata, ``wrapped_key``, ``content``) as files at bucket/key.
    Returns per row: path (null when refused or failed), written flag, error and ``keep``. Lazy."""
    return filetree.write_files(filetree.sealed_file_bytes(sealed), root, keep=keep)


def read_sealed_tree(spark: SparkSession, root: str) -> DataFrame:
    """List a sealed tree completely and split each file into metadata, wrapped key and body."""
    files = filetree.read_files(filetree.list_files(spark, root), root)
    return filetree.parse_sealed_files(files)


def open_tree_objects(tree: DataFrame, keyring: DataFrame) -> DataFrame:
    """bucket, key, size, label, version and the MD5 of each sealed file's body opened with its key."""
    opened = resolve_keys(tree, keyring, "label", "version", "_kek")
    plain = crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("_kek"), F.col("label"), F.col("version"))
    return opened.select("bucket", "key", "size", "label", "version", F.lower(F.md5(plain)).alias("plaintext_md5"))


def rotate_tree(spark: SparkSession, root: str, rules: DataFrame, keyring: DataFrame,
                dest_prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Rotate a sealed file tree in place: every file is listed (hidden and empty ones too), each
    selected object is re-sealed and written to bucket/``dest_prefix``+key. Rules apply to the listing, so
    only the bodies they select are read. Returns one row per selected object with its status (``unsafe_key``
    where source or target key cannot be a path) and, in ``error``, what is wrong with the key or the write."""
    listing = filetree.list_files(spark, root)
    selected = match_rules(listing, rules, skip_prefix=dest_prefix).select(*listing.columns, "rule_id", F.array_union(
        unsafe_reasons(F.col("key")), unsafe_reasons(F.concat(F.lit(dest_prefix), F.col("key")))).alias("reasons"))
    refused = selected.where(F.size("reasons") > 0)
    files = filetree.read_files(selected.where(F.size("reasons") == 0), root)
    # Files carry their key reference in their metadata; provenance fields of earlier runs are dropped.
    sealed = filetree.parse_sealed_files(files).drop("label", "version", "source_label", "source_version", "source_key", "rule_id")
    rotated = rotate_objects(sealed, rules, keyring, dest_prefix)
    # One pass: ok rows are written, every row's status comes back with the write result.
    written = filetree.write_files(filetree.sealed_file_bytes(rotated), root,
                                   keep=("source_key", "rule_id", "status", "label", "version", "size"),
                                   only_where=F.col("status") == "ok")
    unsafe = refused.select("bucket", F.concat(F.lit(dest_prefix), F.col("key")).alias("key"), F.col("key").alias("source_key"),
                            "rule_id", F.lit("unsafe_key").alias("status"), F.lit(False).alias("written"),
                            F.concat(F.lit("unsafe key: "), F.array_join("reasons", ", ")).alias("error"))
    return written.select("bucket", "key", "source_key", "rule_id", "status", "label", "version", "size", "written", "error").unionByName(
        unsafe, allowMissingColumns=True)


def rotated_tree_report(spark: SparkSession, report_path: str, root: str, keyring: DataFrame) -> DataFrame:
    """Join a saved rotation report with the re-read output files."""
    report = spark.read.parquet(report_path)
    # Paths compress well, so Spark takes these tables for smaller than they are: without the hints it may collect them to broadcast them.
    written = report.where("written").select("bucket", "key").hint("merge")
    listing = filetree.list_files(spark, root).join(written, ["bucket", "key"], "left_semi")
    outputs = open_tree_objects(filetree.parse_sealed_files(filetree.read_files(listing, root)), keyring).select(
        "bucket", "key", F.col("plaintext_md5"))
    j = report.join(outputs.hint("merge"), ["bucket", "key"], "left")
    ok = (F.col("status") == "ok") & F.col("written")
    status = F.when((F.col("status") == "ok") & ~F.coalesce("written", F.lit(False)), "write_failed").otherwise(F.col("status"))
    return j.select("bucket", "source_key", "key", "rule_id", status.alias("status"), "label", "version", "size",
                    F.when(ok, F.col("plaintext_md5")).alias("plaintext_md5"))
