"""Cut-over, continuous rotation, preflight and lost keys on small made-up stores."""

import json
import os

import stores
from pyspark.sql import functions as F

from sealwright import jobs
from sealwright.plans import cutover, preflight, rotation, sinks
from sealwright.sources import filetree
from sealwright.streaming import continuous_rotation

KEYS = [("old_t1", "v1"), ("new_t1", "v1")]
OBJECTS = [("a", b"alpha", "old_t1", 1), ("re-encrypted/a", b"alpha", "new_t1", 2), ("re-encrypted/a", b"older", "new_t1", 1),
           ("b", b"beta", "old_t1", 5), ("re-encrypted/b", b"beta", "new_t1", 4), ("c", b"1", "old_t1", 1), ("re-encrypted/c", b"2", "new_t1", 1),
           ("re-encrypted/d", b"d", "new_t1", 1), ("e", b"", "old_t1", 1), ("re-encrypted/e", b"", "lost_t1", 1), ("f", b"", None, 1),
           ("re-encrypted/f", b"", "new_t1", 1), ("re-encrypted/re-encrypted/a", b"alpha", "new_t1", 9)]
STATUSES = {"a": "promoted", "b": "outdated", "c": "other_plaintext", "d": "no_source", "e": "unknown_key", "f": "promoted", "re-encrypted/a": "no_source"}


def test_cut_over_of_plain_and_sealed_stores(spark, scratch, monkeypatch):
    keys = stores.keyring(spark, *KEYS)
    stores.listing(spark, *OBJECTS).write.parquet(f"{scratch}/plain")
    for raw in (spark.read.parquet(f"{scratch}/plain"), stores.sealed(spark, f"{scratch}/sealed", keys, *OBJECTS)):
        dest = f"{scratch}/after{len(raw.columns)}"
        with monkeypatch.context() as stopped:
            stopped.setattr(sinks, "record_commit", lambda *_: None)
            cutover.cut_over(spark, raw, keys, dest)
        assert sinks.read_destination(spark, dest) is None
        assert {r.source_key: r.status for r in cutover.cut_over(spark, raw, keys, dest).collect()} == STATUSES
        after = {r.key: (r.origin, r.user_metadata.get("x-amz-matdesc")) for r in sinks.read_destination(spark, dest).collect()}
        kept = {k for k, *_ in OBJECTS} - {"a", "re-encrypted/a", "f", "re-encrypted/f"}
        assert {k for k, (origin, _) in after.items() if origin == "kept"} == kept and len(after) == len(kept) + 2
        assert after["a"] == after["f"] == ("promoted", stores.reference("new_t1")["x-amz-matdesc"])


def test_copies_follow_their_sources(spark, scratch):
    keys, dest, landing = stores.keyring(spark, *KEYS), f"{scratch}/dest", f"{scratch}/landing"
    raw = stores.sealed(spark, f"{scratch}/store", keys, *((k, k.encode(), "old_t1", 1) for k in ("x/a b", "x/gone", "x/back", "x/quiet")),
                        ("x/bad", b"", None, 1))
    rules = spark.createDataFrame([(1, "b", "x/", None, "new", "v1")], stores.RULES)
    created, removed = "ObjectCreated:Put", "ObjectRemoved:Delete"
    batches = [[("x/a+b", created, "1"), ("x/gone", created, "1"), ("x/back", removed, "9"), ("x/missing", created, "1"), ("x/bad", created, "1")],
               [("x/gone", removed, "2"), ("x/back", created, "10"), ("x/a+b", created, "1"), ("y/other", created, "1")],
               [("x/gone", created, "1"), ("x/back", removed, "9"), ("x/a+b", removed, "0")]]  # late and repeated events
    schema = "bucket string, key string, event_name string, sequencer string"
    seen = []
    for events in batches:  # each call is a restart from the checkpoint
        spark.createDataFrame([("b", *e) for e in events], schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        continuous_rotation.run_continuous_rotation(spark, stream, raw, rules, keys, dest, f"{scratch}/checkpoint")
        seen.append({r.source_key: r.run_id for r in sinks.read_destination(spark, dest).collect()})
    assert [set(s) for s in seen] == [{"x/a b", "x/gone"}, {"x/a b", "x/back"}, {"x/a b", "x/back"}]
    assert seen[0]["x/a b"] == seen[2]["x/a b"] and seen[1] == seen[2]  # current copies are not written again
    assert {(r.source_key, r.status) for r in sinks.read_rejected(spark, dest).collect()} == {("x/missing", "not_listed"), ("x/bad", "no_key_ref")}
    opened = rotation.verify_outputs(sinks.read_destination(spark, dest), keys)
    assert opened.where(F.col("plaintext_md5") == F.md5(F.encode("source_key", "UTF-8"))).count() == 2


def test_preflight_reads_a_folder_of_plain_files(spark, scratch):
    rule = {"bucket": "b", "dpKekLabel": "n", "dpKekVersion": "v1", "prefix": ""}
    files = {"manifests/rotate/a.jsonl": json.dumps(rule) + "\r\n\n" + json.dumps(rule), "manifests/rotate/deep/bad.jsonl": json.dumps(rule) + "\n{oops",
             "manifests/rotate/.empty": "", "manifests/load/x.jsonl": json.dumps(rule), "keyring/k.json": '{"é": {"v1": "?", "v2": "%s"}}' % ("A" * 32),
             "keyring/none.json": "", "keyring/braces.json": "{}", "notes/readme.txt": "x"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    assert {r.path: tuple(r)[1:] for r in jobs.preflight_files(spark, scratch).collect()} == {
        "manifests/rotate/a.jsonl": ("rotation", 2, 0, True), "manifests/rotate/deep/bad.jsonl": ("rotation", 2, 1, False),
        "manifests/rotate/.empty": ("rotation", 0, 0, True), "manifests/load/x.jsonl": ("load", 1, 1, False),
        "keyring/k.json": ("keyring", 2, 1, True), "keyring/none.json": ("keyring", 1, 1, False), "keyring/braces.json": ("keyring", 0, 0, True)}


def test_lost_keys_are_found_in_other_documents(spark):
    one, two = "A" * 31 + "B", "C" * 32
    documents = [("now", '{"here_t1": {"v1": "%s"}, "twice_t1": {"v1": "%s", "v1": null}}' % (one, one)), ("broken", '{"lost_t1"'),
                 ("old", '{"lost_t1": {"v1": "%s"}, "twice_t1": {"v1": "%s"}}' % (one, one)), ("older", '{"lost_t1": {"v1": "%s"}, "Lost_t1": {"v1": "?"}}' % two)]
    objects = stores.listing(spark, *((f"k{i}", b"x" * i, label, 1) for i, label in enumerate(["here_t1", "lost_t1", "lost_t1", "twice_t1", "Lost_t1", None])))
    found = preflight.recover_missing_keys(objects, spark.createDataFrame(documents, "path string, body string"), "now")
    assert {r.label: (r.objects, r.bytes, r.paths, len(r.key_checks)) for r in found.collect()} == {
        "lost_t1": (2, 3, ["old", "older"], 2), "twice_t1": (1, 3, ["old"], 1), "Lost_t1": (1, 4, [], 0)}
    assert one not in found._jdf.queryExecution().toString()


def test_large_folders_are_listed_in_rounds(spark, scratch):
    names = {f"{a}/{b}/{c}" for a in "xyz" for b in "123" for c in "pqr"} | {"top", "deep/er/still"}
    rows = spark.createDataFrame([(bucket, name, b"") for bucket in "mn" for name in names], "bucket string, key string, data binary")
    filetree.write_files(rows, scratch).collect()
    for most in (1, 4, 20_000):
        assert sorted((r.bucket, r.key) for r in filetree.list_files(spark, scratch, most).collect()) == sorted((b, n) for b in "mn" for n in names)
