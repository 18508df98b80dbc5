"""Checks before a run: which files it can start from, and where lost keys may still be found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.metadata import extract_key_refs
from ..sources import keyring, manifests

KEYRING_PREFIX = "keyring/"


def preflight(documents: DataFrame) -> DataFrame:
    """Which manifests and keyrings among ``documents`` (``path``, ``body``) a run can use.

    Their kind follows from the path: ``rotation``, ``load`` or ``keyring``; other documents give no row. ``entries``
    counts rules or key entries, ``rejected`` those with a fault. One bad rule makes a manifest unusable, while a keyring
    only has to parse, as single bad entries are left out of it. An empty manifest is usable and selects nothing.
    """
    kind = (F.when(F.startswith("path", F.lit(manifests.ROTATION_PREFIX)), "rotation")
            .when(F.startswith("path", F.lit(manifests.LOAD_PREFIX)), "load")
            .when(F.startswith("path", F.lit(KEYRING_PREFIX)), "keyring"))
    files = documents.select("path", "body", kind.alias("kind")).where(F.col("kind").isNotNull())
    rules = manifests.validate_rotation_manifest(files).union(manifests.validate_load_manifest(files))
    faults = rules.select("path", F.col("error").isNotNull().alias("bad"), F.col("error").isNotNull().alias("fatal"))
    keys = keyring.validate_keyring(files.where(F.col("kind") == "keyring"))
    faults = faults.union(keys.select("path", F.col("status") != "ok", F.col("status") == "bad_document"))
    counted = faults.groupBy("path").agg(F.count(F.lit(1)).alias("entries"), F.count_if("bad").alias("rejected"), F.bool_or("fatal").alias("fatal"))
    return files.select("path", "kind").join(counted, "path", "left").select(
        "path", "kind", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("entries", "rejected")),
        (~F.coalesce("fatal", F.lit(False))).alias("usable"))


def recover_missing_keys(objects: DataFrame, documents: DataFrame, current: str) -> DataFrame:
    """Key pairs that objects name and the keyring document ``current`` lacks, with the documents that still hold them.

    Per pair: the ``objects`` and ``bytes`` that depend on it, the ``paths`` of all other documents that hold it as a valid
    entry, and the distinct fingerprints of their keys (``key_checks``): more than one means that they disagree.
    """
    refs = extract_key_refs(objects.select("user_metadata", "size")).where(F.col("ref_status") == "ok")
    used = refs.groupBy("label", "version").agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))
    # One pass over the documents says both which pairs are missing and who holds them.
    holders = keyring.keyring_holders(documents).groupBy("label", "version").agg(
        F.bool_or(F.col("path") == F.lit(current)).alias("held"),
        F.sort_array(F.collect_set("path")).alias("paths"), F.sort_array(F.collect_set("key_check")).alias("key_checks"))
    nothing = F.array().cast("array<string>")
    return (used.join(holders, ["label", "version"], "left").where(~F.coalesce("held", F.lit(False)))
            .select("label", "version", "objects", "bytes", *(F.coalesce(c, nothing).alias(c) for c in ("paths", "key_checks"))))
