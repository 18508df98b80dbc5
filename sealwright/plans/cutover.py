"""Cut-over: rotated copies take their sources' place, so that readers find objects under the new key at their old names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.envelope import open_objects
from ..operators.marks import look_up
from ..operators.metadata import extract_key_refs
from ..operators.selection import ROTATION_OUTPUT_PREFIX
from ..session import stored
from ..sources import store
from . import sinks
from .rotation import has_pair, key_pairs

PROMOTED = "promoted"


def plaintext_digests(raw: DataFrame, wanted: DataFrame, keyring: DataFrame) -> DataFrame:
    """SHA-256 of the plaintext of the objects in ``wanted`` (``_b``, ``_k``); sealed bodies are opened in flight."""
    sealed = "wrapped_key" in raw.columns
    columns = ["bucket", "key", "user_metadata"] + ["wrapped_key"] * sealed
    bodies = look_up(store.latest_objects(raw, columns, with_content=True), wanted, {"bucket": "_b", "key": "_k"}).where(F.col("_k").isNotNull())
    plain = F.col("content")
    if sealed:
        bodies = open_objects(extract_key_refs(bodies), keyring)
        plain = F.when(F.col("wrapped_key").isNotNull(), F.col("plaintext")).otherwise(plain)
    return stored(bodies.select("bucket", "key", F.sha2(plain, 256).alias("digest")))


def plan_cut_over(raw: DataFrame, keyring: DataFrame, prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """One row for each rotated copy in the store's listing: ``bucket``, ``key``, ``source_key`` and ``status``.

    A copy is ``promoted`` if its key is in the keyring, it is not older than its source and both have the same plaintext.
    Otherwise the status says why it stays, first that applies: ``no_source``, ``unknown_key``, ``outdated``, ``other_plaintext``.
    Bodies are read only of pairs that everything else allows.
    """
    listing = store.latest_objects(raw, ["bucket", "key", "size", "last_modified", "user_metadata"])
    is_copy = F.startswith("key", F.lit(prefix))
    copies = extract_key_refs(listing.where(is_copy)).withColumn("source_key", F.expr(f"substring(key, {len(prefix) + 1})"))
    copies = has_pair(copies, key_pairs(keyring), "label", "version", "_known")
    sources = listing.where(~is_copy).select(F.col("bucket").alias("_b"), F.col("key").alias("_k"), F.col("size").alias("_size"),
                                             F.col("last_modified").alias("_modified"))
    pairs = copies.join(sources, (F.col("bucket") == F.col("_b")) & (F.col("source_key") == F.col("_k")), "left")
    status = (F.when(F.col("_k").isNull(), "no_source").when(~F.col("_known") | (F.col("ref_status") != "ok"), "unknown_key")
              .when(F.col("last_modified") < F.col("_modified"), "outdated").when(F.col("size") != F.col("_size"), "other_plaintext"))
    pairs = stored(pairs.select("bucket", "key", "source_key", status.alias("status")))
    both = pairs.where(F.col("status").isNull()).select(F.col("bucket").alias("_b"), F.explode(F.array("key", "source_key")).alias("_k"))
    digests = plaintext_digests(raw, stored(both), keyring)
    for side in ("key", "source_key"):
        own = digests.select("bucket", F.col("key").alias(side), F.col("digest").alias(f"_{side}"))
        pairs = pairs.join(own, ["bucket", side], "left")
    same = F.when(F.col("_key") == F.col("_source_key"), PROMOTED).otherwise("other_plaintext")
    return pairs.select("bucket", "key", "source_key", F.coalesce("status", same).alias("status"))


def cut_over(spark: SparkSession, raw: DataFrame, keyring: DataFrame, dest: str,
             prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Write the store as it is after the cut-over to ``dest``, as a whole or not at all, and return the plan.

    Promoted copies stand at their sources' keys (``origin`` ``promoted``), every other object stays as it is (``kept``).
    The store that is read does not change; :func:`sealwright.plans.sinks.read_destination` reads the new state, which
    replaces whatever ``dest`` held, in the moment its commit record is written.
    """
    plan = stored(plan_cut_over(raw, keyring, prefix))
    promoted = plan.where(F.col("status") == PROMOTED)
    moves = promoted.select(F.col("bucket").alias("_b"), F.explode(F.array(
        F.struct(F.col("key").alias("k"), F.col("source_key").alias("to")),
        F.struct(F.col("source_key").alias("k"), F.lit(None).cast("string").alias("to")))).alias("_move"))
    moves = stored(moves.select("_b", F.col("_move.k").alias("_k"), F.col("_move.to").alias("_to")))
    columns = store.OBJECT_COLUMNS + [c for c in ("wrapped_key",) if c in raw.columns]
    after = look_up(store.latest_objects(raw, columns, with_content=True), moves, {"bucket": "_b", "key": "_k"})
    after = after.where(F.col("_k").isNull() | F.col("_to").isNotNull()).withColumns({
        "key": F.coalesce("_to", "key"), "origin": F.when(F.col("_to").isNotNull(), PROMOTED).otherwise("kept"), "status": F.lit("ok")})
    sinks.commit_run(spark, after.drop("_b", "_k", "_to"), dest, replace=True)
    return plan
