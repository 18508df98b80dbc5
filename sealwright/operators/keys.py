"""Looking up KEKs for rows by (label, version), exactly: case and white space count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.crypto import key_check
from ..session import broadcast_projection


def resolve_keys(df: DataFrame, keyring: DataFrame, label: str, version: str, out: str) -> DataFrame:
    """Attach the KEK named by columns (label, version) as column ``out`` (null on a miss).

    The keyring is bounded by its document and broadcast after a size check; key bytes never
    appear in the plan text, unlike literals.
    """
    keys = broadcast_projection(keyring, keyring.select(F.col("label").alias("_kl"), F.col("version").alias("_kv"),
                                                        F.col("kek").alias(out)))
    cond = (F.col(label) == F.col("_kl")) & (F.col(version) == F.col("_kv"))
    return df.join(keys, cond, "left").drop("_kl", "_kv")


def key_fingerprints(df: DataFrame, keyring: DataFrame, label: str, version: str, out: str) -> DataFrame:
    """Like :func:`resolve_keys` but attaches only the public fingerprint of the key."""
    resolved = resolve_keys(df, keyring, label, version, "_kek")
    return resolved.withColumn(out, key_check(F.col("_kek"))).drop("_kek")
