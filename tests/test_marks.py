"""Splitting rows by a bitmap, plain-file documents, rule-by-rule loads and rotation costs, on made-up rows."""

from pyspark.sql import functions as F

from sealwright import api, jobs
from sealwright.operators.marks import split_by_keys
from sealwright.plans import reports


def test_split_never_misses_a_key_however_few_the_bits(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("key"), F.lit("x").alias("rest")).union(
        spark.createDataFrame([(None, "null")], "key string, rest string"))
    keys = rows.where("key is null or cast(key as int) % 100 = 0").select(F.col("key").alias("k"))
    wanted = {r.k for r in keys.collect()}
    for bits, most in ((64, 2001), (1 << 20, 60)):
        maybe, no = split_by_keys(rows, keys, {"key": "k"}, bits)
        maybe, no = [r.key for r in maybe.collect()], [r.key for r in no.collect()]
        assert len(maybe) + len(no) == 2001 and wanted <= set(maybe) and len(maybe) <= most
    maybe, no = split_by_keys(rows, keys.where("false"), {"key": "k"})
    assert maybe.count() == 0 and no.count() == 2001


def test_manifest_and_keyring_from_plain_files(spark, scratch):
    texts = {"r.jsonl": '{"bucket":"b","dpKekLabel":"n","dpKekVersion":"v1","prefix":"data/"}\r\n\n', "none.jsonl": "",
             "l.jsonl": '{"loadBucket":"b","prefix":"in/","keyArn":"a/b","dpKekLabel":"n","dpKekVersion":"v1"}',
             "k.json": '{"n_t1": {"v1": "QUFBQUFBQUFBQUFBQUFBQQ=="}}'}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    assert [tuple(r) for r in api.read_rotation_rules(spark, f"{scratch}/r.jsonl", strict=True).collect()] == [
        (1, "b", "data/", None, "n", "v1")]
    assert api.read_rotation_rules(spark, f"{scratch}/none.jsonl", strict=True).count() == 0
    assert [tuple(r) for r in api.read_load_rules(spark, f"{scratch}/l.jsonl").collect()] == [(1, "b", "in/", None, "a/b", "n", "v1")]
    assert [(r.label, r.version, r.key_bytes) for r in api.read_keyring(spark, f"{scratch}/k.json").collect()] == [("n_t1", "v1", 16)]


def test_rotation_costs(spark):
    plan = spark.createDataFrame([(1, "ok", 10), (1, "ok", 0), (1, "no_key_ref", 5)], "rule_id int, status string, size long")
    rules = spark.createDataFrame([(1, "b"), (2, "c")], "rule_id int, bucket string")
    assert sorted(tuple(r) for r in reports.rotation_costs(plan, rules).collect()) == [
        (1, "b", 3, 2, 3, 4, 2, 9, 66, 66), (2, "c", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_rule_by_rule_load_matches_the_one_shot_load(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.load_objects(spark, folder).collect()
    summary = jobs.throttled_load(spark, folder).collect()
    assert sum(r.ok for r in summary) > 0
    for r in summary:
        own = [x for x in rows if x.rule_id == r.rule_id]
        ok = [x for x in own if x.status == "ok"]
        assert tuple(r)[2:] == (len(own), len(ok), len(own) - len(ok), sum(x.size for x in own), sum(x.size for x in ok))
