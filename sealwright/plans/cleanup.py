"""Removing plaintext that a load left behind, once its sealed copy is proven good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyrefs import NO_KEY_REF
from ..operators.marks import look_up
from ..operators.metadata import extract_key_refs
from ..operators.selection import LOAD_OUTPUT_PREFIX
from ..session import stored
from ..sources import store
from . import sinks
from .cutover import plaintext_digests
from .rotation import has_pair, key_pairs

REMOVED = "removed"


def plan_removal(raw: DataFrame, keyring: DataFrame, prefix: str = LOAD_OUTPUT_PREFIX) -> DataFrame:
    """One row for each plaintext object with a sealed copy at ``prefix`` + its key, and what becomes of it.

    ``outcome``, first that applies: ``no_key`` (the copy names no key of the keyring), ``outdated`` (it is older than the object),
    ``differs`` (another plaintext), ``removed``. ``versions`` counts the object's versions that go.
    """
    listing = extract_key_refs(store.latest_objects(raw, ["bucket", "key", "size", "last_modified", "user_metadata"]))
    is_copy = F.startswith("key", F.lit(prefix))
    copies = has_pair(listing.where(is_copy), key_pairs(keyring), "label", "version", "_known").select(
        F.col("bucket").alias("_cb"), F.col("key").alias("_copy"), (F.col("_known") & (F.col("ref_status") == "ok")).alias("_usable"),
        F.col("last_modified").alias("_copied"), F.col("size").alias("_size"))
    sources = listing.where(~is_copy & (F.col("ref_status") == NO_KEY_REF)).select("bucket", "key", "size", "last_modified")
    pairs = sources.join(copies, (F.col("bucket") == F.col("_cb")) & (F.concat(F.lit(prefix), F.col("key")) == F.col("_copy")))
    outcome = (F.when(~F.col("_usable"), "no_key").when(F.col("_copied") < F.col("last_modified"), "outdated")
               .when(F.col("size") != F.col("_size"), "differs"))
    pairs = stored(pairs.select("bucket", "key", "size", F.col("_copy"), outcome.alias("outcome")))
    both = pairs.where("outcome is null").select(F.col("bucket").alias("_b"), F.explode(F.array("key", "_copy")).alias("_k"))
    digests = plaintext_digests(raw, stored(both), keyring)
    for side in ("key", "_copy"):
        pairs = pairs.join(digests.select("bucket", F.col("key").alias(side), F.col("digest").alias(f"_of{side}")), ["bucket", side], "left")
    decided = F.coalesce("outcome", F.when(F.col("_ofkey") == F.col("_of_copy"), REMOVED).otherwise("differs"))
    versions = raw.select("bucket", "key", "last_modified").distinct().groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("_versions"))
    return pairs.withColumn("outcome", decided).join(versions, ["bucket", "key"], "left").select(
        "bucket", "key", "size", "outcome", F.when(F.col("outcome") == REMOVED, F.col("_versions")).otherwise(0).cast("long").alias("versions"))


def remove_loaded_plaintext(spark: SparkSession, raw: DataFrame, keyring: DataFrame, dest: str, prefix: str = LOAD_OUTPUT_PREFIX) -> DataFrame:
    """Write the store without the versions of all removed objects to ``dest``, as a whole or not at all, and return the plan.
    The store that is read does not change."""
    plan = stored(plan_removal(raw, keyring, prefix))
    gone = stored(plan.where(F.col("outcome") == REMOVED).select(F.col("bucket").alias("_b"), F.col("key").alias("_k")))
    left = look_up(raw, gone, {"bucket": "_b", "key": "_k"}).where(F.col("_k").isNull()).select(raw.columns)
    sinks.commit_run(spark, left.withColumn("status", F.lit("ok")), dest, replace=True)
    return plan
