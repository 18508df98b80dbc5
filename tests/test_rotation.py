import base64
import datetime as dt
import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from sealwright.operators import envelope, metadata, selection
from sealwright.plans import rotation, sinks
from sealwright.sources import store

KEYS = {("old_t1", "v1"): "11" * 32, ("new_t1", "v1"): "22" * 32, ("old_t9", "v1"): "33" * 16}


def keyring(spark):
    # Made-up test keys.
    return spark.createDataFrame([(l, v, bytes.fromhex(k)) for (l, v), k in KEYS.items()],
                                 "label string, version string, kek binary")


def md5b64(b):
    return base64.b64encode(hashlib.md5(b).digest()).decode()


def ref(label, version="v1"):
    return {"x-amz-matdesc": '{"dpKeKLabel":"%s","dpKeKVersion":"%s"}' % (label, version), "owner-team": "t"}


def build(spark, scratch):
    """Sealed store: one object per status, plus selection edge cases."""
    t = dt.datetime(2025, 1, 1)
    objects = [
        ("b", "data/ok.txt", ref("old_t1"), b"hello", md5b64(b"hello")),
        ("b", "data/empty", ref("old_t1"), b"", None),
        ("b", "data/none", {}, b"x", None),
        ("b", "data/bad", {"x-amz-matdesc": "{oops"}, b"x", None),
        ("b", "data/v9", ref("old_t1", "v9"), b"x", None),
        ("b", "data/notarget", ref("old_t9"), b"x", None),
        ("b", "data/tampered", ref("old_t1"), b"x", None),
        ("b", "data/md5", ref("old_t1"), b"body", md5b64(b"other")),
        ("b", "tmp/skip", ref("old_t1"), b"x", None),
        ("b", "re-encrypted/data/ok.txt", ref("old_t1"), b"x", None),
        ("b", "Data/case", ref("old_t1"), b"x", None),
        ("c", "data/x", ref("old_t1"), b"x", None),
    ]
    rows = [(b, k, "v", t, len(c), None, m, "sse", md, c) for b, k, md, c, m in objects]
    schema = ("bucket string, key string, version_id string, last_modified timestamp, size long, content_type string, "
              "content_md5 string, sse_key_id string, user_metadata map<string,string>, content binary")
    raw = spark.createDataFrame(rows, schema)
    sealed = envelope.encrypt_objects(metadata.extract_key_refs(raw).withColumn("_plain", F.col("content")), keyring(spark))
    sealed = sealed.withColumn("content", F.when(F.col("wrapped_key").isNotNull(), F.col("content")).otherwise(F.col("_plain")))
    # One sealed body is corrupted on purpose, to check it is refused.
    sealed = sealed.withColumn("content", F.when(F.col("key") == "data/tampered", F.concat("content", F.lit(b"!")))
                               .otherwise(F.col("content")))
    sealed.select(*raw.columns, "wrapped_key").write.parquet(f"{scratch}/sealed")
    rules = spark.createDataFrame([(1, "b", "", "tmp/", "new", "v1"), (2, "b", "data/", None, "new", "v1"),
                                   (3, "zz", "", None, "new", "v1")],
                                  "rule_id int, bucket string, prefix string, exclude string, new_label string, new_version string")
    latest = store.latest_objects(spark.read.parquet(f"{scratch}/sealed"), store.OBJECT_COLUMNS + ["wrapped_key"], with_content=True)
    return latest, rules


def test_match_rules_last_rule_wins_and_skips_output(spark, scratch):
    latest, rules = build(spark, scratch)
    got = {(r.key, r.rule_id, tuple(r.matched_rules)) for r in selection.match_rules(latest, rules).collect()}
    assert ("data/ok.txt", 2, (1, 2)) in got
    assert ("Data/case", 1, (1,)) in got
    assert not any(k.startswith(("tmp/", "re-encrypted/")) for k, _, _ in got)
    assert len(got) == 9


def test_rotation_statuses_and_outputs(spark, scratch):
    latest, rules = build(spark, scratch)
    kr = keyring(spark)
    dest = f"{scratch}/dest"
    run = rotation.run_rotation(spark, latest, rules, kr, dest, on_error="report")
    plan = rotation.plan_rotation(latest.drop("content"), rules, kr)
    report = {r.source_key: r for r in rotation.rotation_report(spark, run, plan, kr).collect()}
    assert {k: r.status for k, r in report.items()} == {
        "data/ok.txt": "ok", "data/empty": "ok", "data/none": "no_key_ref", "data/bad": "bad_key_ref",
        "data/v9": "unknown_source_key", "data/notarget": "unknown_target_key", "data/tampered": "decrypt_failed",
        "data/md5": "checksum_mismatch", "Data/case": "ok"}
    assert report["data/ok.txt"].plaintext_md5 == hashlib.md5(b"hello").hexdigest()
    assert report["data/ok.txt"].sealed_size == 5 + 28 and report["data/empty"].sealed_size == 28
    assert report["data/ok.txt"].label == "new_t1" and report["data/ok.txt"].key == "re-encrypted/data/ok.txt"
    committed = sinks.read_destination(spark, dest)
    assert committed.count() == 3
    md = {r.key: r.user_metadata for r in committed.collect()}
    assert md["re-encrypted/data/ok.txt"] == {"owner-team": "t",
                                              "x-amz-matdesc": '{"dpKeKLabel":"new_t1","dpKeKVersion":"v1"}'}
    summary = {r.rule_id: r for r in rotation.summarize_run(rotation.rotation_report(spark, run, plan, kr), rules).collect()}
    assert (summary[2].objects, summary[2].ok, summary[3].objects) == (8, 2, 0)
    # A rerun commits nothing twice.
    rotation.run_rotation(spark, latest, rules, kr, dest, on_error="report")
    assert sinks.read_destination(spark, dest).count() == 3


def test_rerun_with_a_newer_key_replaces_outputs(spark, scratch):
    latest, rules = build(spark, scratch)
    latest = latest.withColumn("bucket", F.when(F.col("bucket") == "b", "007").otherwise("8"))
    rules = rules.withColumn("bucket", F.when(F.col("bucket") == "b", "007").otherwise(F.col("bucket")))
    # A made-up newer key.
    kr = keyring(spark).union(spark.createDataFrame([("newer_t1", "v1", bytes.fromhex("44" * 32))], "l string, v string, k binary"))
    dest = f"{scratch}/rerun"
    newer = rules.withColumn("new_label", F.lit("newer"))
    for wanted, expected in ((rules, "new_t1"), (newer, "newer_t1"), (newer, "newer_t1")):
        run = rotation.run_rotation(spark, latest, wanted, kr, dest, on_error="report")
        report = rotation.rotation_report(spark, run, rotation.plan_rotation(latest.drop("content"), wanted, kr), kr)
        ok = {r.source_key: (r.label, r.plaintext_md5) for r in report.where("status = 'ok'").collect()}
        assert ok["data/ok.txt"] == (expected, hashlib.md5(b"hello").hexdigest()) and len(ok) == 3
        stored = sinks.read_destination(spark, dest).collect()
        assert [(r.bucket, r.label) for r in stored] == [("007", expected)] * 3
    assert sinks.read_run(spark, run, sinks.SEALED) is None  # the unchanged rerun wrote no body


def test_fail_mode_writes_nothing(spark, scratch):
    latest, rules = build(spark, scratch)
    dest = f"{scratch}/strict"
    with pytest.raises(envelope.ObjectsRejected):
        rotation.run_rotation(spark, latest, rules, keyring(spark), dest, on_error="fail")
    assert sinks.read_destination(spark, dest) is None
    assert not glob.glob(f"{dest}/**/*.parquet", recursive=True)  # the dry run shows problems, so no body was sealed
    fine_until_opened = latest.where(F.col("key").isin("data/ok.txt", "data/tampered"))
    with pytest.raises(envelope.ObjectsRejected):
        rotation.run_rotation(spark, fine_until_opened, rules, keyring(spark), dest, on_error="fail")
    assert sinks.read_destination(spark, dest) is None
    assert not glob.glob(f"{dest}/_runs/*/outcome=sealed/**/*.parquet", recursive=True)


def test_destination_must_not_overlap_input():
    with pytest.raises(ValueError):
        sinks.check_destination("/data/store/out", ["/data/store"])


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dry_run_reads_no_bodies(spark, scratch):
    latest, rules = build(spark, scratch)
    raw = spark.read.parquet(f"{scratch}/sealed")
    plan = rotation.plan_rotation(store.latest_objects(raw), rules, keyring(spark))
    text = _plan_text(plan)
    assert "ReadSchema" in text
    for line in text.splitlines():
        if "ReadSchema" in line:
            assert "content:binary" not in line


def test_no_key_bytes_in_plans(spark, scratch):
    latest, rules = build(spark, scratch)
    rows = rotation.rotate_objects(latest, rules, keyring(spark))
    text = _plan_text(rows).lower()
    assert "11" * 32 not in text and "22" * 32 not in text
    assert "kek" not in [c.lower() for c in rows.columns]


def test_rotation_shuffles_no_bodies(spark, scratch):
    latest, rules = build(spark, scratch)
    text = _plan_text(rotation.rotate_objects(latest, rules, keyring(spark)))
    body_scans = [i for i, line in enumerate(text.splitlines()) if "FileScan" in line and "content" in line]
    assert body_scans
    lines = text.splitlines()
    for i in body_scans:
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        # Walk up the tree from the body scan: no Exchange may sit between it and the root.
        for line in reversed(lines[:i]):
            d = len(line) - len(line.lstrip(" :+-"))
            if d < depth:
                assert "Exchange" not in line, line
                depth = d


def test_rerun_under_small_broadcast_limit_writes_nothing_twice(spark, scratch):
    latest, rules = build(spark, scratch)
    kr = keyring(spark)
    dest = f"{scratch}/dest_small_limit"
    rotation.run_rotation(spark, latest, rules, kr, dest, on_error="report")
    spark.conf.set("sealwright.broadcast.maxRows", "2")
    try:
        sel = sinks.pending(spark, latest.withColumn("target_key", F.concat(F.lit("re-encrypted/"), "key")), dest)
        assert sel.count() == latest.count() - 3
        rotation.run_rotation(spark, latest, rules, kr, dest, on_error="report")
    finally:
        spark.conf.unset("sealwright.broadcast.maxRows")
    assert sinks.read_destination(spark, dest).count() == 3


def test_decrypt_fail_mode_stops_on_first_bad_row(spark, scratch):
    latest, _ = build(spark, scratch)
    kr = keyring(spark)
    report = envelope.decrypt_objects(latest, kr, on_error="report")
    assert report.where(F.col("status") != "ok").count() > 0
    ok_only = latest.where(F.col("key").isin("data/ok.txt", "data/empty"))
    assert envelope.decrypt_objects(ok_only, kr, on_error="fail").where(F.col("status") == "ok").count() == 2
    with pytest.raises(Exception, match="cannot be opened"):
        envelope.decrypt_objects(latest, kr, on_error="fail").collect()


def test_jobs_refuse_destination_inside_the_store(spark, data_dir):
    from sealwright import jobs
    folder = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError, match="overlaps"):
        jobs.load_into(spark, folder, f"{folder}/store_objects.parquet/out")


def test_prefix_tests_are_literal_and_empty_exclude_selects_nothing(spark):
    objects = spark.createDataFrame([("b", "data/x"), ("b", "dataXx"), ("b", "shared/_x%/a"), ("b", "shared/ax%/a"),
                                     ("b", "Data/x"), ("b", "incoming/tmp/x")], "bucket string, key string")
    rules = spark.createDataFrame([(1, "b", "data/", ""), (2, "b", "shared/_x%", None), (3, "b", "", "tmp/")],
                                  "rule_id int, bucket string, prefix string, exclude string")
    got = {(r.key, r.rule_id, tuple(r.matched_rules)) for r in selection.match_rules(objects, rules).collect()}
    assert got == {("shared/_x%/a", 3, (2, 3)), ("shared/ax%/a", 3, (3,)), ("dataXx", 3, (3,)),
                   ("data/x", 3, (3,)), ("Data/x", 3, (3,)), ("incoming/tmp/x", 3, (3,))}


def test_export_report_and_fail_modes(spark, scratch):
    from sealwright.plans import export
    latest, _ = build(spark, scratch)
    kr = keyring(spark)
    report = {r.key: r for r in export.export_objects(latest, kr, f"{scratch}/export").collect()}
    assert report["data/ok.txt"].status == "ok" and report["data/ok.txt"].path == "b/data/ok.txt"
    assert report["data/tampered"].status == "decrypt_failed" and report["data/tampered"].path is None
    with open(f"{scratch}/export/b/data/ok.txt", "rb") as f:
        assert f.read() == b"hello"
    with pytest.raises(Exception, match="cannot be opened"):
        export.export_objects(latest, kr, f"{scratch}/export_strict", on_error="fail").collect()


def test_load_reports_are_written_next_to_the_run(spark, data_dir, scratch):
    import glob

    from sealwright import jobs
    folder = f"{data_dir}/sf0.001"
    dest = f"{scratch}/loaded"
    report = jobs.load_into(spark, folder, dest)
    reports = glob.glob(f"{dest}/_reports/run=*")
    assert len(reports) == 1
    summary = {r.rule_id: r for r in spark.read.parquet(f"{reports[0]}/summary").collect()}
    rows = report.collect()
    for rid, s in summary.items():
        won = [r for r in rows if r.rule_id == rid]
        assert s.objects == len(won) and s.ok == sum(r.status == "ok" for r in won)
    assert spark.read.parquet(f"{reports[0]}/keyring_rejected").where(F.col("status") == "ok").count() == 0


def test_top_k_ranks_in_salted_slices_first(spark, data_dir):
    from sealwright import jobs
    text = jobs.largest_objects(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert len(windows) == 2
    assert any("_salt" in line for line in windows)
