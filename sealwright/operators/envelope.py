"""Sealing and opening object bodies over tables.

The status of a row is computed first and guards the cipher expressions, so rows that cannot be
processed get a status and a null body rather than an exception or an empty object. KEK and DEK
columns are dropped before any result is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import crypto
from ..functions.keyrefs import BAD_KEY_REF, NO_KEY_REF
from .keys import resolve_keys
from .metadata import extract_key_refs

DECRYPT_FAILED, CHECKSUM_MISMATCH = "decrypt_failed", "checksum_mismatch"
UNKNOWN_SOURCE_KEY, UNKNOWN_TARGET_KEY = "unknown_source_key", "unknown_target_key"


class ObjectsRejected(RuntimeError):
    """Fail mode met rows that could not be processed; nothing was written."""


def encrypt_objects(df: DataFrame, keyring: DataFrame, label: str = "label", version: str = "version") -> DataFrame:
    """Seal ``content`` under the KEK named by (label, version) with a fresh DEK per row.

    Adds ``wrapped_key``; rows whose pair is not in the keyring keep a null content and wrapped key.
    """
    keyed = crypto.with_fresh_keys(resolve_keys(df, keyring, label, version, "_kek"))
    sealed = crypto.seal_columns(F.col("content"), F.col("_kek"), F.col(label), F.col(version),
                                 F.col("_kek").isNotNull())
    return keyed.withColumns(sealed).drop("_kek", "_dek", "_iv_body", "_iv_key")


def open_objects(df: DataFrame, keyring: DataFrame, label: str = "label", version: str = "version",
                 out: str = "plaintext") -> DataFrame:
    """Add ``out`` = the opened body (null if it does not open) and ``_source_kek_found``."""
    keyed = resolve_keys(df, keyring, label, version, "_kek")
    plain = crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("_kek"), F.col(label), F.col(version))
    return keyed.withColumns({out: plain, "_source_kek_found": F.col("_kek").isNotNull()}).drop("_kek")


def checksum_ok(plaintext: str = "plaintext") -> F.Column:
    """True unless a declared MD5 differs from the MD5 of the plaintext."""
    return F.col("content_md5").isNull() | (F.col("content_md5") == crypto.md5_base64(F.col(plaintext)))


def decrypt_objects(sealed: DataFrame, keyring: DataFrame, on_error: str = "report") -> DataFrame:
    """Open each sealed object with the key its metadata names and check the declared MD5.

    Status, first that applies: no_key_ref, bad_key_ref, unknown_source_key, decrypt_failed,
    checksum_mismatch, ok. Adds ``plaintext`` (null unless ok). In ``fail`` mode the first row
    that is not ok raises when the result is computed.
    """
    refs = extract_key_refs(sealed)
    opened = open_objects(refs, keyring)
    status = (F.when(F.col("ref_status") == NO_KEY_REF, NO_KEY_REF)
              .when(F.col("ref_status") == BAD_KEY_REF, BAD_KEY_REF)
              .when(~F.col("_source_kek_found"), UNKNOWN_SOURCE_KEY)
              .when(F.col("plaintext").isNull(), DECRYPT_FAILED)
              .when(~checksum_ok(), CHECKSUM_MISMATCH)
              .otherwise("ok"))
    out = opened.withColumn("status", status).drop("_source_kek_found")
    if on_error == "fail":
        out = out.withColumn("status", F.when(F.col("status") == "ok", F.col("status")).otherwise(
            F.raise_error(F.concat(F.lit("object cannot be opened: "), F.col("bucket"), F.lit("/"), F.col("key"),
                                   F.lit(": "), F.col("status")))))
    return out.withColumn("plaintext", F.when(F.col("status") == "ok", F.col("plaintext")))


def rewrap_objects(df: DataFrame, keyring: DataFrame) -> DataFrame:
    """Re-wrap each object's DEK from (source_label, source_version) to (label, version), leaving
    the sealed body byte for byte. Cheaper than re-sealing but keeps an exposed DEK in use."""
    src = resolve_keys(df, keyring, "source_label", "source_version", "_src_kek")
    tgt = resolve_keys(src, keyring, "label", "version", "_tgt_kek")
    dek = crypto.gcm_open(F.col("wrapped_key"), F.col("_src_kek"),
                          crypto.pair_aad(F.col("source_label"), F.col("source_version")))
    fresh = tgt.withColumn("_dek", dek).withColumn("_iv_key", crypto.random_iv())
    wrapped = F.when(F.col("_dek").isNotNull() & F.col("_tgt_kek").isNotNull(),
                     crypto.gcm_encrypt(F.col("_dek"), F.col("_tgt_kek"), F.col("_iv_key"),
                                        crypto.pair_aad(F.col("label"), F.col("version"))))
    return fresh.withColumn("wrapped_key", wrapped).drop("_src_kek", "_tgt_kek", "_dek", "_iv_key")
