"""The public operators in one place, by what they do.

Sources: :func:`scan_objects`, :func:`read_objects`, :func:`read_object_metadata`,
:func:`read_rotation_rules`, :func:`read_load_rules`, :func:`read_keyring`. Transformations:
:func:`filter_objects`, :func:`extract_key_refs`, :func:`derive_targets`, :func:`stamp_metadata`,
:func:`keyring_from_arns`, :func:`match_rules`, :func:`resolve_keys`, :func:`encrypt_objects`,
:func:`decrypt_objects`. Reports: :func:`plan_rotation`, :func:`summarize_run`,
:func:`failed_objects`. Sink: :func:`write_objects`. Pipelines: :func:`rotate_objects`,
:func:`load_objects`, :func:`export_objects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators.envelope import decrypt_objects, encrypt_objects
from .operators.keys import resolve_keys
from .operators.metadata import extract_key_refs, stamp_metadata
from .operators.selection import derive_targets, filter_objects, match_rules
from .plans.export import export_objects
from .plans.load import load_objects, run_load
from .plans.rotation import failed_objects, plan_rotation, rotate_objects, run_rotation, summarize_run
from .plans.sinks import Run, commit_run
from .plans.trees import write_sealed_tree
from .sources import filetree, store
from .sources.keyring import keyring_from_arns, read_keyring
from .sources.manifests import read_load_rules, read_rotation_rules

__all__ = [
    "scan_objects", "read_objects", "read_object_metadata", "read_rotation_rules", "read_load_rules", "read_keyring",
    "filter_objects", "extract_key_refs", "derive_targets", "stamp_metadata", "keyring_from_arns", "match_rules",
    "resolve_keys", "encrypt_objects", "decrypt_objects", "plan_rotation", "summarize_run", "failed_objects",
    "write_objects", "rotate_objects", "load_objects", "export_objects", "run_rotation", "run_load",
]


def _is_tree(source: str) -> bool:
    return not source.rstrip("/").endswith(".parquet")


def scan_objects(spark: SparkSession, source: str, bucket: str | None = None, prefix: str = "") -> DataFrame:
    """Every object under (bucket, prefix), recursively, without bodies: a Parquet table of objects
    (latest version of each) or a file tree (every file, hidden and empty ones included)."""
    if _is_tree(source):
        listing = filetree.list_files(spark, source).withColumnRenamed("file_size", "size")
    else:
        listing = store.latest_objects(store.read_store(spark, source), ["bucket", "key", "size", "last_modified"])
    return store.scan_objects(listing, bucket, prefix)


def read_objects(spark: SparkSession, listing: DataFrame, source: str) -> DataFrame:
    """The whole body of each listed object as ``content``."""
    if _is_tree(source):
        if "file_size" not in listing.columns:
            listing = listing.withColumnRenamed("size", "file_size")
        return filetree.read_files(listing, source).withColumnRenamed("raw", "content")
    return store.read_objects(store.read_store(spark, source), listing)


def read_object_metadata(spark: SparkSession, source: str, bucket: str | None = None, prefix: str = "") -> DataFrame:
    """User metadata, declared MD5 and server-side key id of each object, without its body."""
    if _is_tree(source):
        return filetree.read_file_metadata(scan_objects(spark, source, bucket, prefix), source)
    return store.read_object_metadata(store.read_store(spark, source), bucket, prefix)


def write_objects(spark: SparkSession, df: DataFrame, dest: str, format: str = "parquet",
                  on_error: str = "fail") -> Run | DataFrame:
    """Write sealed objects with their metadata: a destination table partitioned by bucket
    (``parquet``; staged and published, see :mod:`sealwright.plans.sinks`) or one file per object
    (``tree``; returns the per-row write report, computed when collected)."""
    if format == "tree":
        return write_sealed_tree(df, dest)
    return commit_run(spark, df, dest, on_error)
