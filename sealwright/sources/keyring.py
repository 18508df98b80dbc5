"""Keyring documents: JSON objects of label -> {version -> base64 key}.

Validation needs members in document order and repeated members kept, which both Spark's map
and VARIANT parsing lose, so one small Python helper walks each document (``mapInPandas``) and
emits its raw entries. Everything else - base64 checks, lengths, duplicates, fingerprints - is
Spark SQL. Key bytes exist only in :func:`keyring_keys`, which feeds the cipher expressions; no
reader output shows them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.crypto import VALID_KEY_LENGTHS, key_check
from ..session import mark_size
from .documents import documents as as_documents

ENTRY_SCHEMA = "path string, position int, label string, version string, kind string, text string"
# Standard base64: A-Z a-z 0-9 + /, '=' padding to a multiple of four, no white space.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


class Members(list):
    """A JSON object as its (name, value) pairs, in order, repeats kept."""


def reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _kind(value) -> str:
    if isinstance(value, Members):
        return "object"
    if isinstance(value, str):
        return "string"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    return "array"


def _document_entries(path: str, body: str) -> list[tuple]:
    try:
        doc = json.loads(body, object_pairs_hook=Members, parse_constant=reject_constant)
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, Members):
        return [(path, 0, None, None, "bad_document", None)]
    rows, position = [], 0
    for label, versions in doc:
        if not isinstance(versions, Members):
            position += 1
            rows.append((path, position, label, None, "not_object", None))
            continue
        for version, value in versions:
            position += 1
            rows.append((path, position, label, version, _kind(value), value if isinstance(value, str) else None))
    return rows


def _entries_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "position", "label", "version", "kind", "text"]
    for batch in batches:
        rows = []
        for path, body in zip(batch["path"], batch["body"]):
            rows.extend(_document_entries(path, body))
        yield pd.DataFrame(rows, columns=columns).astype({"position": "int32"})


def read_keyring_documents(spark: SparkSession, path: str) -> DataFrame:
    """Keyring documents table: one row per document with ``path`` and JSON ``body``."""
    return spark.read.parquet(path)


def validate_keyring(documents: DataFrame) -> DataFrame:
    """Every (label, version) member of every document with a status, first that applies:
    ``duplicate``, ``not_text``, ``bad_base64``, ``bad_length``, ``ok``; ``not_object`` for a label
    whose value is not an object and ``bad_document`` (position 0) for a document that does not
    parse. ``key_bytes`` is the decoded length of ok entries."""
    entries = documents.select("path", "body").mapInPandas(_entries_of, ENTRY_SCHEMA)
    copies = F.count(F.lit(1)).over(Window.partitionBy("path", "label", "version"))
    decoded = F.try_to_binary(F.col("text"), F.lit("base64"))
    status = (F.when(F.col("kind").isin("bad_document", "not_object"), F.col("kind"))
              .when(copies > 1, "duplicate")
              .when(F.col("kind") != "string", "not_text")
              .when(~F.col("text").rlike(BASE64_PATTERN), "bad_base64")
              .when(~F.length(decoded).isin(*VALID_KEY_LENGTHS), "bad_length")
              .otherwise("ok"))
    return (entries.withColumn("status", status)
            .withColumn("key_bytes", F.when(F.col("status") == "ok", F.length(decoded)).cast("int"))
            .select("path", "position", "label", "version", "status", "key_bytes"))


def _valid_entries(documents: DataFrame) -> DataFrame:
    """(path, label, version, kek) of every valid entry of every document. Secret, like :func:`keyring_keys`."""
    entries = documents.select("path", "body").mapInPandas(_entries_of, ENTRY_SCHEMA)
    copies = F.count(F.lit(1)).over(Window.partitionBy("path", "label", "version"))
    kek = F.try_to_binary(F.col("text"), F.lit("base64"))
    # Repeats are counted before anything is left out: a pair given twice is no valid entry, whatever its texts.
    return (entries.withColumns({"_copies": copies, "kek": kek})
            .where((F.col("kind") == "string") & F.col("text").rlike(BASE64_PATTERN))
            .where((F.col("_copies") == 1) & F.length("kek").isin(*VALID_KEY_LENGTHS))
            .select("path", "label", "version", "kek"))


def keyring_keys(documents: DataFrame | SparkSession, path: str) -> DataFrame:
    """(label, version, kek) of every valid entry of one document, of a table or, given a session, of the file
    at ``path``. Secret: feed it to ciphers only."""
    return _valid_entries(as_documents(documents, path).where(F.col("path") == F.lit(path))).drop("path")


def keyring_holders(documents: DataFrame) -> DataFrame:
    """Which documents hold each key pair as a valid entry, in one pass over all of them: ``label``, ``version``,
    ``path`` and the key's fingerprint ``key_check``. Documents that do not parse hold nothing."""
    return _valid_entries(documents).select("label", "version", "path", key_check(F.col("kek")).alias("key_check"))


def read_keyring(documents: DataFrame | SparkSession, path: str, fail_on_bad_document: bool = True) -> DataFrame:
    """One row per valid (label, version) of the document at ``path``, with a fingerprint
    (``key_check``, hex SHA-256) in place of key bytes. Fails if the document does not parse."""
    documents = as_documents(documents, path)
    keys = keyring_keys(documents, path)
    if fail_on_bad_document:
        mark_size(keys, assert_document_parses(documents, path))
    return keys.select("label", "version", F.length("kek").cast("int").alias("key_bytes"),
                       key_check(F.col("kek")).alias("key_check"))


def assert_document_parses(documents: DataFrame, path: str) -> int:
    """Raise unless the document at ``path`` exists and parses; return its entry count (one action)."""
    report = validate_keyring(documents.where(F.col("path") == F.lit(path)))
    row = report.agg(F.count(F.lit(1)).alias("entries"),
                     F.count_if(F.col("status") == "bad_document").alias("bad")).first()
    if row.bad:
        raise ValueError(f"keyring document {path!r} does not parse")
    if not row.entries and documents.where(F.col("path") == F.lit(path)).limit(1).count() == 0:
        raise ValueError(f"keyring document {path!r} not found")
    return int(row.entries)


def rejected_entries(documents: DataFrame, path: str) -> DataFrame:
    """Entries of one document that the keyring leaves out, with the reason."""
    return validate_keyring(documents.where(F.col("path") == F.lit(path))).where(F.col("status") != "ok")


def keyring_diff(documents: DataFrame, old_path: str, new_path: str) -> DataFrame:
    """Key versions added, removed, changed (other key bytes) or kept between two documents."""
    old = read_keyring(documents, old_path, fail_on_bad_document=False).select(
        "label", "version", F.col("key_check").alias("old_key_check"))
    new = read_keyring(documents, new_path, fail_on_bad_document=False).select(
        "label", "version", F.col("key_check").alias("new_key_check"))
    both = old.join(new, ["label", "version"], "full_outer")
    change = (F.when(F.col("old_key_check").isNull(), "added")
              .when(F.col("new_key_check").isNull(), "removed")
              .when(F.col("old_key_check") != F.col("new_key_check"), "changed")
              .otherwise("same"))
    return both.select("label", "version", change.alias("change"), "old_key_check", "new_key_check")


def keyring_from_arns(load_rules: DataFrame) -> DataFrame:
    """Opt-in key derivation from a key ARN, as older loads did: the UTF-8 bytes of the ARN's last
    '/' segment with '-' removed. Public input, so no secrecy; ``conflict`` flags a (label,
    version) that two rules derive differently."""
    derived = F.encode(F.replace(F.substring_index(F.col("key_arn"), "/", -1), F.lit("-"), F.lit("")), "UTF-8")
    keys = (load_rules.withColumn("kek", derived)
            .groupBy("label", "version", "kek")
            .agg(F.sort_array(F.collect_set("rule_id")).alias("rule_ids")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("label", "version"))
    return keys.select("label", "version", F.length("kek").cast("int").alias("key_bytes"),
                       key_check(F.col("kek")).alias("key_check"), "rule_ids",
                       (variants > 1).alias("conflict"), "kek")
