"""Audits of stored versions, chunked bodies, lost references, sealed logs and plaintext left by loads, on made-up objects."""

import gzip
import hashlib
import json

import pytest
import stores
from pyspark.sql import functions as F

from sealwright.operators import chunks, recovery
from sealwright.plans import cleanup, exposure, rotation, sealed_logs, sinks

KEYS = [("a_t1", "v1"), ("b_t1", "v1"), ("c_t1", "v1")]


def table(spark, scratch, *objects):
    stores.listing(spark, *objects).write.parquet(f"{scratch}/store")
    return spark.read.parquet(f"{scratch}/store")


def test_reused_ivs_expose_different_bodies_only(spark, scratch):
    envelope = lambda key, iv: {k: v for k, v in ((exposure.ENVELOPE_KEY, key), (exposure.ENVELOPE_IV, iv)) if v}
    objects = [("old", b"1", 1, envelope("K", "I")), ("old", b"2", 2, envelope("K", "J")), ("copy", b"1", 1, envelope("K", "I")),
               ("new", b"3", 1, envelope("K", "I")), ("alone", b"4", 1, envelope("K", None)), ("same", b"5", 1, envelope("L", "I")),
               ("same2", b"5", 1, envelope("L", "I")), ("new", b"3", 1, envelope("K", "I"))]
    listing = stores.listing(spark, *((k, b, None, h) for k, b, h, _ in objects)).collect()
    rows = [r[:8] + (m, r[9]) for r, (*_, m) in zip(listing, objects)] + [listing[0][:1] + ("no map",) + listing[0][2:8] + (None, b"")]
    spark.createDataFrame(rows, stores.SCHEMA).write.parquet(f"{scratch}/store")
    found = exposure.iv_reuse(spark.read.parquet(f"{scratch}/store")).collect()
    assert sorted((r.key, r.bodies, r.latest) for r in found) == [("copy", 2, True), ("new", 2, True), ("old", 2, False)]


def test_bodies_that_only_one_key_opens(spark, scratch):
    raw = table(spark, scratch, ("x", b"only", "a_t1", 1), ("x", b"newer", "a_t1", 2), ("y", b"both", "a_t1", 1), ("z", b"both", "b_t1", 1),
                ("z", b"both", "b_t1", 1), ("w", b"newer", "lost_t1", 1), ("v", b"only", None, 1))
    found = exposure.key_destruction_impact(raw, stores.keyring(spark, *KEYS)).collect()
    assert {r.label: tuple(r)[2:] for r in found} == {"a_t1": (3, 2, 9, 1), "b_t1": (1, 0, 0, 0), "c_t1": (0, 0, 0, 0)}


def test_chunks_open_whole_in_ranges_or_not_at_all(spark, scratch):
    keys = stores.keyring(spark, *KEYS)
    bodies = {"empty": b"", "one": b"12345678", "many": bytes(range(256)) * 3 + b"end", "lost": b"x"}
    objects = stores.listing(spark, *((k, b, "lost_t1" if k == "lost" else "a_t1", 1) for k, b in bodies.items()))
    objects = objects.withColumns({"label": F.when(F.col("key") == "lost", "lost_t1").otherwise("a_t1"), "version": F.lit("v1")})
    chunks.seal_in_chunks(objects, keys, 8).write.parquet(f"{scratch}/chunks")
    written = spark.read.parquet(f"{scratch}/chunks")
    rows = written.collect()
    assert len(rows) == 1 + 1 + 97 and len({bytes(r.content)[:12] for r in rows}) == len(rows) and len({bytes(r.wrapped_key) for r in rows}) == 3
    digests = lambda df: {r.key: r.plaintext_md5 for r in chunks.body_digests(df, keys).collect()}
    whole = {k: hashlib.md5(b).hexdigest() for k, b in bodies.items() if k != "lost"}
    assert digests(written) == whole
    for start, length in ((0, 5), (7, 2), (380, 30), (770, 99)):
        got = {r.key: bytes(r.bytes) for r in chunks.read_ranges(written, keys, F.lit(start), length, 8).collect()}
        assert got["many"] == bodies["many"][start:start + length]
    many = F.col("key") == "many"
    moved = written.withColumn("chunk", F.when(many & F.col("chunk").isin(3, 4), 7 - F.col("chunk")).otherwise(F.col("chunk")))
    renamed = written.where("key = 'one'").withColumn("key", F.lit("many")).unionByName(written.where(many & (F.col("chunk") > 0)))
    for damaged in (written.where(~many | (F.col("chunk") != 5)), written.where(~many | (F.col("chunk") < 96)), moved, written.union(written.where(many & (F.col("chunk") == 2))), renamed):
        assert digests(damaged)["many"] is None


def test_lost_references_are_found_by_trial(spark, scratch):
    twins = spark.createDataFrame([("a_t1", "v1", b"k" * 32), ("a_t1", "v1 ", b"k" * 32), ("b_t1", "v1", b"z" * 16)], "label string, version string, kek binary")
    raw = stores.sealed(spark, f"{scratch}/sealed", twins, ("x", b"1", "a_t1", 1), ("y", b"2", "b_t1", 1))
    lost = raw.withColumn("user_metadata", F.create_map(F.lit("owner"), F.lit("me")))
    found = recovery.restore_key_refs(lost, twins)
    assert {r.key: (r.status, r.label, r.version, r.user_metadata) for r in found.collect()} == {
        "x": ("restored", "a_t1", "v1", {"owner": "me", **stores.reference("a_t1")}), "y": ("restored", "b_t1", "v1", {"owner": "me", **stores.reference("b_t1")})}
    assert {r.status for r in recovery.restore_key_refs(lost, twins.where("label = 'c'")).collect()} == {"no_key"}
    plan = found._jdf.queryExecution().toString()
    assert (b"k" * 32).hex() not in plan.lower() and "k" * 32 not in plan and "content#" not in found._jdf.queryExecution().executedPlan().toString()


LINES = {b'{"ts":"2025-01-02T03","lvl":"info","svc":"a"}': ("a", "info", "2025-01-02"), b' {"svc":"\xc3\xa9","x":{"ts":1},"lvl":"","ts":"short"}\r': ("é", "", "short"),
         b'{"ts":"t","lvl":"i","svc":"a","n":' + b"9" * 5000 + b"}": ("a", "i", "t"), b'{"ts":"t","lvl":"i","svc":"a","svc":"a"}': None, b'{"ts":1,"lvl":"i","svc":"a"}': None,
         b'{"ts":"t","lvl":"i","svc":"a","n":NaN}': None, b'[{"ts":"t","lvl":"i","svc":"a"}]': None, b"a,b,c": None, b"\xff{}": None, b"": None}


def test_order_of_keys_changes_no_restored_reference(spark, scratch, monkeypatch):
    keys = stores.keyring(spark, *KEYS)
    used = ["c_t1"] * 5 + ["a_t1", "b_t1"]
    raw = stores.sealed(spark, f"{scratch}/sealed", keys, *((str(i), b"1", label, 1) for i, label in enumerate(used)))
    monkeypatch.setattr(recovery, "ORDER_SAMPLE", 2)  # some keys open none of the objects that decide the order
    assert {r.key: r.label for r in recovery.restore_key_refs(raw, keys).collect()} == {str(i): label for i, label in enumerate(used)}


def test_log_records_are_strict_json_lines():
    assert {line: sealed_logs.log_record(line) for line in LINES} == LINES
    text = b"\n".join(LINES)
    packed = gzip.compress(text)
    assert sealed_logs.count_records(text) == sealed_logs.count_records(packed) and sum(sealed_logs.count_records(text).values()) == 3
    assert not sealed_logs.count_records(packed[:-3])


def test_sealed_log_counts(spark):
    log = b"\n".join([json.dumps({"ts": "2025-01-02T", "lvl": "i", "svc": "a"}).encode()] * 2)
    opened = spark.createDataFrame([("b", "x", log), ("b", "y", gzip.compress(log)), ("b", "z", None)], "bucket string, key string, plaintext binary")
    assert [tuple(r) for r in sealed_logs.sealed_log_records(opened).collect()] == [("a", "i", "2025-01-02", 4, 2)]


def test_loaded_plaintext_goes_once_its_copy_is_good(spark, scratch):
    keys = stores.keyring(spark, *KEYS)
    raw = table(spark, scratch, ("in/a", b"1", None, 1), ("in/a", b"old", None, 0), ("encrypted/in/a", b"1", "a_t1", 2), ("in/b", b"2", None, 3),
                ("encrypted/in/b", b"2", "a_t1", 2), ("in/c", b"3", None, 1), ("encrypted/in/c", b"x", "a_t1", 2), ("in/d", b"4", None, 1),
                ("encrypted/in/d", b"4", "lost_t1", 2), ("in/e", b"5", None, 1), ("in/f", b"6", "a_t1", 1), ("encrypted/in/f", b"6", "a_t1", 2))
    plan = cleanup.remove_loaded_plaintext(spark, raw, keys, f"{scratch}/after")
    assert {r.key: (r.outcome, r.versions) for r in plan.collect()} == {"in/a": ("removed", 2), "in/b": ("outdated", 0), "in/c": ("differs", 0), "in/d": ("no_key", 0)}
    after = sinks.read_destination(spark, f"{scratch}/after")
    assert after.count() == 10 and after.where("key = 'in/a'").count() == 0
    after.select(raw.columns).write.parquet(f"{scratch}/again")
    assert cleanup.plan_removal(spark.read.parquet(f"{scratch}/again"), keys).where("outcome = 'removed'").count() == 0


def test_damaged_wrapped_keys_are_reported(spark, scratch):
    keys = stores.keyring(spark, ("old_t1", "v1"), ("new_t1", "v1"))
    raw = stores.sealed(spark, f"{scratch}/sealed", keys, ("x", b"1", "old_t1", 1), ("y", b"2", "old_t1", 1))
    raw = raw.withColumn("wrapped_key", F.when(F.col("key") == "y", F.lit(b"?" * 60)).otherwise(F.col("wrapped_key")))  # damaged on purpose
    rules = spark.createDataFrame([(1, "b", "", None, "new", "v1")], stores.RULES)
    rows = {r.source_key: r for r in rotation.rewrap_selected(raw, rules, keys).collect()}
    assert (rows["x"].status, rows["y"].status, rows["y"].content) == ("ok", "decrypt_failed", None)


@pytest.mark.parametrize("job", [exposure.iv_reuse])
def test_empty_stores(spark, scratch, job):
    assert job(table(spark, scratch)).count() == 0
