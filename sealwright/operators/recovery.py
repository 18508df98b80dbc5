"""Finding the key of sealed objects whose key reference was lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import crypto
from ..functions.keyrefs import with_canonical_ref
from ..session import stored

ORDER_SAMPLE = 1_000  # objects that decide in which order keys are tried


def with_opening_pair(sealed: DataFrame, keyring: DataFrame, *order: Column) -> DataFrame:
    """Add ``_pair``: label and version of the key that opens ``wrapped_key``, or null. Keys are tried by ``order`` up to the
    first that does."""
    keys = keyring.select(F.struct(*(c.alias(f"_{i}") for i, c in enumerate(order)), "label", "version", "kek",
                                   crypto.pair_aad(F.col("label"), F.col("version")).alias("aad")).alias("_key"))
    ring = keys.groupBy().agg(F.sort_array(F.collect_list("_key"))).scalar()
    pair = lambda k: F.struct(k["label"].alias("label"), k["version"].alias("version"))
    opens = lambda k: crypto.gcm_open(F.col("wrapped_key"), k["kek"], k["aad"]).isNotNull()
    found = F.reduce("_ring", F.lit(None).cast("struct<label:string,version:string>"),
                     lambda found, k: F.when(found.isNotNull(), found).when(opens(k), pair(k)))
    return sealed.select("*", ring.alias("_ring")).withColumn("_pair", found).drop("_ring")


def restore_key_refs(sealed: DataFrame, keyring: DataFrame) -> DataFrame:
    """Record again which keyring pair opens each object's ``wrapped_key``: ``status`` is ``restored``, or ``no_key`` if none does.

    Nothing in a wrapped key names its pair, so each object's 60 bytes are tried with the keys of the keyring, a document of
    bounded size that tasks get as one value, until one opens them. The envelope binds label and version, so pairs of
    equal key bytes are told apart. Keys that open many of a few objects are tried first on all; this order changes only
    the time it takes. Bodies are neither read nor changed.
    """
    few = sealed.select("wrapped_key").orderBy(F.xxhash64("wrapped_key")).limit(ORDER_SAMPLE).repartition(
        sealed.sparkSession.sparkContext.defaultParallelism)
    used = stored(with_opening_pair(few, keyring).groupBy("_pair.label", "_pair.version").agg(F.count(F.lit(1)).alias("_uses")))
    ordered = keyring.join(F.broadcast(used), ["label", "version"], "left").withColumn("_uses", F.coalesce("_uses", F.lit(0)))
    tried = with_opening_pair(sealed.select("bucket", "key", "user_metadata", "wrapped_key"), ordered, -F.col("_uses"))
    known = F.col("_pair").isNotNull()
    return tried.select(
        "bucket", "key", F.when(known, "restored").otherwise("no_key").alias("status"), "_pair.label", "_pair.version",
        F.when(known, with_canonical_ref(F.col("user_metadata"), F.col("_pair.label"), F.col("_pair.version"), False))
        .otherwise(F.col("user_metadata")).alias("user_metadata"))
