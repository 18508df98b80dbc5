"""Exporting plaintext: open sealed objects and write them as a file tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import unsafe_reasons
from ..operators.envelope import decrypt_objects
from ..sources import filetree


def export_objects(sealed: DataFrame, keyring: DataFrame, root: str, prefix: str = "",
                   on_error: str = "report") -> DataFrame:
    """Open every sealed object whose key starts with ``prefix`` and write its plaintext to
    ``<root>/<bucket>/<key>``, in one pass over the bodies. Unsafe keys are refused before anything
    is opened; rows that are not ok get no file. Returns bucket, key, size, status and path (null
    unless written). Runs the export when the result is computed; compute it once. In ``fail`` mode
    the job stops at the first object that cannot be opened (files of finished tasks remain)."""
    selected = sealed.where(F.startswith(F.col("key"), F.lit(prefix)))
    safe = selected.withColumn("_unsafe", F.size(unsafe_reasons(F.col("key"))) > 0)
    opened = decrypt_objects(safe.where(~F.col("_unsafe")), keyring, on_error=on_error)
    written = filetree.write_files(opened, root, data="plaintext", keep=("size", "status"),
                                   only_where=F.col("status") == "ok")
    status = F.when((F.col("status") == "ok") & ~F.col("written"), "write_failed").otherwise(F.col("status"))
    report = written.select("bucket", "key", "size", status.alias("status"), "path")
    rejected = safe.where(F.col("_unsafe")).select("bucket", "key", "size", F.lit("unsafe_key").alias("status"),
                                                  F.lit(None).cast("string").alias("path"))
    return report.unionByName(rejected)


def exported_files(spark, root: str) -> DataFrame:
    """Read an exported tree back: bucket, key, file size and the MD5 of each file's bytes."""
    listing = filetree.list_files(spark, root)
    files = filetree.read_files(listing, root)
    return files.select("bucket", "key", F.length("raw").cast("bigint").alias("file_size"),
                        F.lower(F.md5("raw")).alias("plaintext_md5"))
