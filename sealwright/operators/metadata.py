"""Reading and writing key references in object metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keyrefs

OCTET_STREAM = "application/octet-stream"
# What tells the version of an object that a sealed copy was made of: the object's column, and the copy's.
SOURCE_MARKS = {"version_id": "source_version_id", "last_modified": "source_modified"}


def extract_key_refs(df: DataFrame, metadata: str = "user_metadata") -> DataFrame:
    """Add label, version, spelling and ref_status (ok, bad_key_ref, no_key_ref)."""
    ref = keyrefs.key_ref(F.col(metadata))
    return df.withColumn("_ref", ref).withColumns({
        "label": F.col("_ref.label"), "version": F.col("_ref.version"),
        "spelling": F.col("_ref.spelling"), "ref_status": F.col("_ref.ref_status"),
    }).drop("_ref")


def source_marks(objects: DataFrame) -> list[Column]:
    """Columns of a copy that name its source's version; null where ``objects`` doesn't know it."""
    kinds = {"version_id": "string", "last_modified": "timestamp"}
    return [(F.col(c) if c in objects.columns else F.lit(None)).cast(kinds[c]).alias(mark) for c, mark in SOURCE_MARKS.items()]


def stamp_metadata(df: DataFrame, label: str = "label", version: str = "version") -> DataFrame:
    """Output metadata of a re-sealed object: fixed content type, carried MD5 and SSE key id, and
    user metadata reduced to unrelated entries plus the canonical key reference. Every ``x-amz-``
    entry of the source is dropped, since the source envelope no longer applies."""
    return df.withColumns({
        "content_type": F.lit(OCTET_STREAM),
        "user_metadata": keyrefs.with_canonical_ref(F.col("user_metadata"), F.col(label), F.col(version), True),
    })


def canonicalize_key_refs(objects: DataFrame) -> DataFrame:
    """Metadata-only rewrite of legacy key references (``dpKek`` JSON or plain entries) into the
    canonical ``dpKeK`` JSON, keeping every other entry. Bodies are untouched."""
    refs = extract_key_refs(objects)
    legacy = refs.where((F.col("ref_status") == keyrefs.OK) & F.col("spelling").isin("dpKek", "plain"))
    return legacy.select(
        "bucket", "key", F.col("spelling").alias("old_spelling"),
        keyrefs.with_canonical_ref(F.col("user_metadata"), F.col("label"), F.col("version"), False).alias("user_metadata"))
