"""Audits over every stored version: which bodies a reused IV exposes, and which ones depend on a single key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.metadata import extract_key_refs

ENVELOPE_KEY, ENVELOPE_IV = "x-amz-key-v2", "x-amz-iv"
VERSION = ["bucket", "key", "last_modified"]


def _versions(rows: DataFrame, raw: DataFrame, *columns: str | Column) -> DataFrame:
    """Each version once, with a digest of its body and whether it is its object's ``latest``. Digests are made in the scan, so
    no body is shuffled."""
    own = rows.select(*VERSION, "size", *columns, F.sha2("content", 256).alias("digest")).dropDuplicates(VERSION)
    newest = raw.groupBy("bucket", "key").agg(F.max("last_modified").alias("last_modified")).withColumn("_latest", F.lit(True))
    return own.join(newest, VERSION, "left").withColumn("latest", F.coalesce("_latest", F.lit(False))).drop("_latest")


def iv_reuse(raw: DataFrame) -> DataFrame:
    """Versions whose envelope - wrapped data key and IV, by their metadata entries - also seals another body.

    ``bodies`` counts the different contents under that envelope. Copies of one body are no reuse.
    """
    entry = lambda name: F.try_element_at("user_metadata", F.lit(name))
    sealed = raw.withColumns({"_wrapped": entry(ENVELOPE_KEY), "_iv": entry(ENVELOPE_IV)}).where("_wrapped is not null and _iv is not null")
    versions = _versions(sealed, raw, "_wrapped", "_iv")
    # Equal bodies are merged first, so an envelope that very many versions carry stays small.
    reused = versions.select("_wrapped", "_iv", "digest").distinct().groupBy("_wrapped", "_iv").agg(F.count(F.lit(1)).alias("bodies")).where("bodies > 1")
    return versions.join(reused, ["_wrapped", "_iv"]).select(*VERSION, "size", "bodies", "latest")


def key_destruction_impact(raw: DataFrame, keyring: DataFrame) -> DataFrame:
    """Per keyring pair, as if it alone were destroyed: the stored versions under it, and those ``lost`` because no version
    with the same content lies under another pair of the keyring (also in bytes, and ``lost_latest`` for current objects)."""
    pairs = keyring.select("label", "version").distinct()
    refs = extract_key_refs(raw).where(F.col("ref_status") == "ok")
    versions = _versions(refs, raw, "label", "version").join(pairs, ["label", "version"], "left_semi")
    bodies = versions.groupBy("digest", "label", "version").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("size").alias("bytes"), F.count_if("latest").alias("latest"))
    only = bodies.groupBy("digest").agg(F.count(F.lit(1)).alias("pairs")).where("pairs = 1").select("digest", F.lit(True).alias("alone"))
    alone = lambda c: F.sum(F.when(F.col("alone"), F.col(c)))
    impact = bodies.join(only, "digest", "left").groupBy("label", "version").agg(
        F.sum("versions").alias("versions"), alone("versions").alias("lost"), alone("bytes").alias("lost_bytes"), alone("latest").alias("lost_latest"))
    return pairs.join(impact, ["label", "version"], "left").select("label", "version", *(
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("versions", "lost", "lost_bytes", "lost_latest")))
