"""What a destination holds after repeated, stopped, replaced and removed runs."""

import glob
import os

import stores
from pyspark.sql import functions as F

from sealwright.operators import marks
from sealwright.plans import rotation, sinks
from sealwright.sources import store

KEYS = [("old_t1", "v1"), ("new_t1", "v1"), ("new_t1", "v2")]


def copies(spark, dest, keys):
    rows = rotation.verify_outputs(sinks.read_destination(spark, dest), keys).collect()
    return {r.source_key: (r.label, r.version, r.plaintext_md5) for r in rows}


def test_rerun_replaces_copies_of_changed_sources_and_rules(spark, scratch):
    keys, dest = stores.keyring(spark, *KEYS), f"{scratch}/dest"
    first = [("data/same", b"same", "old_t1", 1), ("data/body", b"old!", "old_t1", 1), ("data/gone", b"gone", "old_t1", 1)]
    # Same size, no declared checksum: only the version tells the new body from the old one.
    second = [first[0], ("data/body", b"new!", "old_t1", 2), ("data/added", b"more", "old_t1", 2)]
    rules = spark.createDataFrame([(1, "b", "data/", None, "new", "v1")], stores.RULES)
    states = []
    for i, (objects, version) in enumerate([(first, "v1"), (second, "v1"), (second, "v1"), (second, "v2")]):
        objects = store.latest_objects(stores.sealed(spark, f"{scratch}/store{i}", keys, *objects), stores.COLUMNS, with_content=True)
        wanted = rules.withColumn("new_version", F.lit(version))
        before = None if i == 0 else spark.createDataFrame(rotation.verify_outputs(sinks.read_destination(spark, dest), keys).collect())
        run = rotation.run_rotation(spark, objects, wanted, keys, dest)
        report = rotation.rotation_report(spark, run, rotation.plan_rotation(objects.drop("content"), wanted, keys), keys)
        after = rotation.verify_outputs(sinks.read_destination(spark, dest), keys)
        states.append({r.source_key: r.change for r in rotation.copy_changes(before, after, report).collect()})
        if i == 2:  # nothing has changed, so nothing is written and no record is added
            assert sinks.read_run(spark, run, sinks.SEALED) is None and len(os.listdir(f"{dest}/_commits")) == 4
    assert states == [{"data/same": "added", "data/body": "added", "data/gone": "added"},
                      {"data/same": "same", "data/body": "replaced", "data/gone": "kept", "data/added": "added"},
                      {"data/same": "same", "data/body": "same", "data/gone": "kept", "data/added": "same"},
                      {"data/same": "replaced", "data/body": "replaced", "data/gone": "kept", "data/added": "replaced"}]
    held = copies(spark, dest, keys)
    assert held["data/body"][:2] == ("new_t1", "v2") and held["data/gone"][:2] == ("new_t1", "v1")


def rows(spark, *found):
    return spark.createDataFrame([("b", k, k, s, c, c) for k, s, c in found],
                                 "bucket string, key string, source_key string, status string, content binary, wrapped_key binary")


def test_a_run_counts_only_with_its_record(spark, scratch, monkeypatch):
    dest = f"{scratch}/dest"
    sinks.commit_run(spark, rows(spark, ("a", "ok", b"1"), ("b", "ok", b"1")), dest)
    held = lambda: {r.key: bytes(r.content) for r in sinks.read_destination(spark, dest).collect()}
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "record_commit", lambda *_: None)
        stray = sinks.commit_run(spark, rows(spark, ("a", "ok", b"2"), ("c", "ok", b"2")), dest)
    assert held() == {"a": b"1", "b": b"1"} and glob.glob(f"{stray.folder}/outcome=sealed/*/*.parquet")
    with open(f"{dest}/_commits/0000000007.json", "w") as cut_off:
        cut_off.write('{"folders": ["run=')
    assert held() == {"a": b"1", "b": b"1"}
    sinks.record_commit(spark, stray)
    assert held() == {"a": b"2", "b": b"1", "c": b"2"}
    sinks.commit_run(spark, rows(spark, ("a", "removed", None), ("c", "no_key_ref", None)), dest, on_error="report")
    assert held() == {"b": b"1", "c": b"2"}
    assert [(r.bucket, r.status) for r in sinks.read_rejected(spark, dest).select("bucket", "status").collect()] == [("b", "no_key_ref")]
    sinks.commit_run(spark, rows(spark, ("z", "ok", b"9")), dest, replace=True)
    assert held() == {"z": b"9"}


def test_two_jobs_do_not_lose_each_other(spark, scratch, monkeypatch):
    dest = f"{scratch}/dest"
    with monkeypatch.context() as waiting:
        waiting.setattr(sinks, "record_commit", lambda *_: None)
        runs = [sinks.commit_run(spark, rows(spark, (k, "ok", k.encode())), dest) for k in "xy"]
    numbers, stale = sinks._records, []

    def late(spark, dest):  # the second job sees the folder as it was before the first one's record
        stale.append(numbers(spark, dest))
        return stale[0] if len(stale) == 2 else stale[-1]

    monkeypatch.setattr(sinks, "_records", late)
    for run in runs:
        sinks.record_commit(spark, run)
    assert len(stale) == 3 and {r.key for r in sinks.read_destination(spark, dest).collect()} == {"x", "y"}


def test_bodies_are_scanned_once(spark, scratch):
    keys, dest = stores.keyring(spark, *KEYS), f"{scratch}/dest"
    objects = [("data/a", b"1", "old_t1", 1), ("data/a", b"2", "old_t1", 2), ("data/a", b"2", "old_t1", 2), ("data/b", b"3", "old_t1", 1)]
    raw = stores.sealed(spark, f"{scratch}/store", keys, *objects)
    rules = spark.createDataFrame([(1, "b", "data/", None, "new", "v1")], stores.RULES)
    latest = store.latest_objects(raw, stores.COLUMNS, with_content=True)
    rotation.run_rotation(spark, latest.where("key = 'data/a'"), rules, keys, dest)
    rerun = rotation.pending_objects(spark, latest, rules, dest, "re-encrypted/")
    assert [r.key for r in rerun.collect()] == ["data/b"]
    for frame in (latest, rerun):
        plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert sum("FileScan" in line and "content#" in line for line in plan.splitlines()) == 1
    assert "Exchange hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()


def test_throttled_runs_read_bodies_with_few_tasks(spark, scratch, monkeypatch):
    keys, dest, cap = stores.keyring(spark, *KEYS), f"{scratch}/dest", 2
    objects = [(f"{folder}/{i}", b"x", "old_t1", 1) for folder in ("data", "logs") for i in range(12)]
    stores.sealed(spark, f"{scratch}/few", keys, *objects).repartition(9).write.parquet(f"{scratch}/store")
    latest = store.latest_objects(spark.read.parquet(f"{scratch}/store"), stores.COLUMNS, with_content=True)
    rules = spark.createDataFrame([(1, "b", "data/", None, "new", "v1"), (2, "b", "logs/", None, "new", "v2")], stores.RULES)
    tasks, commit = [], sinks.commit_run

    def watched(spark, rows, *args, **named):
        tasks.append(rows.rdd.getNumPartitions())
        plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "EmptyRelation" in plan or "Coalesce 2" in plan and sum("FileScan" in line and "content#" in line for line in plan.splitlines()) == 1
        return commit(spark, rows, *args, **named)

    monkeypatch.setattr(sinks, "commit_run", watched)
    for _ in range(2):
        rotation.run_rotation_by_rule(spark, latest, rules, keys, dest, cap)
    assert len(tasks) == 4 and max(tasks) <= cap and len(copies(spark, dest, keys)) == 24
    assert len(os.listdir(f"{dest}/_commits")) == 4  # two records and their checksums: the second round had nothing to write


def test_throttled_runs_read_large_stores_in_passes(spark, scratch, monkeypatch):
    keys, dest = stores.keyring(spark, *KEYS), f"{scratch}/dest"
    stores.sealed(spark, f"{scratch}/few", keys, *((f"data/{i}", b"x", "old_t1", 1) for i in range(12))).repartition(4).write.parquet(f"{scratch}/store")
    latest = store.latest_objects(spark.read.parquet(f"{scratch}/store"), stores.COLUMNS + ["_file"], with_content=True)
    rules = spark.createDataFrame([(1, "b", "data/", None, "new", "v1")], stores.RULES)
    monkeypatch.setattr(sinks, "TASK_BYTES", 3)
    runs = rotation.run_rotation_by_rule(spark, latest, rules, keys, dest, max_concurrent_tasks=1)
    assert len(runs) == 4 and len(copies(spark, dest, keys)) == 12
    report = rotation.destination_report(spark, dest, rotation.plan_rotation(latest.drop("content"), rules, keys), keys, 1).collect()
    assert len(report) == 12 and {(r.status, r.sealed_size) for r in report} == {("ok", 29)}


def test_a_pass_opens_only_its_own_files(spark, scratch):
    stores.listing(spark, *((f"data/{i}", b"x" * 9, None, 1) for i in range(12))).repartition(4).write.parquet(f"{scratch}/store")
    listed = marks.locate(spark.read.parquet(f"{scratch}/store"))
    passes = marks.file_passes(marks.file_bytes(listed), 60)
    assert len(passes) == 2 and sorted(r.key for p in passes for r in listed.where(p).collect()) == sorted(f"data/{i}" for i in range(12))
    for p in passes:
        assert listed.where(p).select("_file").distinct().count() == 2 and listed.where(p).rdd.getNumPartitions() < listed.rdd.getNumPartitions()


def test_compaction_keeps_what_counts_in_few_files(spark, scratch, monkeypatch):
    dest = f"{scratch}/dest"
    sized = lambda *found: rows(spark, *found).withColumn("size", F.lit(10).cast("long"))
    for i in range(4):
        sinks.commit_run(spark, sized((f"own{i}", "ok", b"x"), ("all", "ok", str(i).encode()), ("gone", "removed" if i == 3 else "ok", b"y")), dest)
    held = lambda: {r.key: bytes(r.content) for r in sinks.read_destination(spark, dest).collect()}
    before, record = held(), sinks.record_commit

    def meanwhile(spark, run, replace=False):  # another run commits while the bodies are written anew
        monkeypatch.setattr(sinks, "record_commit", record)
        sinks.commit_run(spark, sized(("own0", "ok", b"later")), dest)
        record(spark, run, replace)

    monkeypatch.setattr(sinks, "record_commit", meanwhile)
    run = sinks.compact(spark, dest, file_bytes=30)
    assert "gone" not in before and held() == before | {"own0": b"later"}
    assert 1 <= len(glob.glob(f"{run.folder}/outcome=sealed/*/*.parquet")) <= 2
    assert len(sinks._folders(spark, dest, sinks._records(spark, dest))) == 2
    sinks.compact(spark, dest)
    assert held() == before | {"own0": b"later"} and sinks.compact(spark, dest) is None
