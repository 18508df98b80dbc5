import shutil

from pyspark.sql import functions as F

from sealwright.sources import events as ev
from sealwright.streaming import events as streams


def test_restart_neither_repeats_nor_loses_events(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.01/object_events.parquet")
    staged = f"{scratch}/staged"
    table.repartitionByRange(4, "received_at").write.parquet(staged)
    files = sorted(p for p in __import__("os").listdir(staged) if p.endswith(".parquet"))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    __import__("os").makedirs(landing)
    for name in files[:2]:
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
    streams.run_dedupe(spark, landing, table.schema, out, ckpt, max_files_per_trigger=1)
    for name in files[2:]:
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
    result = streams.run_dedupe(spark, landing, table.schema, out, ckpt, max_files_per_trigger=1)
    expected = ev.first_deliveries(table)
    cols = expected.columns
    assert result.count() == expected.count()
    assert result.select(*cols).exceptAll(expected).count() == 0

    state_out, state_ckpt = f"{scratch}/state", f"{scratch}/state_ckpt"
    state = streams.run_current_state(spark, landing, table.schema, state_out, state_ckpt, max_files_per_trigger=1)
    batch_state = ev.current_state(ev.first_deliveries(table))
    assert state.select(*batch_state.columns).exceptAll(batch_state).count() == 0
    assert state.count() == batch_state.count()
    assert state.where(F.col("events") < 1).count() == 0

    hourly = streams.run_hourly_volume(spark, landing, table.schema, f"{scratch}/hourly", f"{scratch}/hourly_ckpt",
                                       max_files_per_trigger=1)
    batch_hourly = ev.hourly_volume(ev.first_deliveries(table))
    assert hourly.count() == batch_hourly.count()
    assert hourly.select(*batch_hourly.columns).exceptAll(batch_hourly).count() == 0


def test_continuous_load_restart_writes_each_object_once(spark, data_dir, scratch):
    import os

    from sealwright import jobs
    from sealwright.plans import load as load_plans
    from sealwright.plans import sinks
    from sealwright.sources import store
    from sealwright.streaming import continuous_load as cl

    folder = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{folder}/object_events.parquet")
    staged = f"{scratch}/staged"
    table.repartitionByRange(3, "received_at").write.parquet(staged)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    landing, dest, ckpt = f"{scratch}/landing", f"{scratch}/dest", f"{scratch}/ckpt"
    os.makedirs(landing)
    rules = jobs.load_rules(spark, folder, strict=True)
    kr = jobs.keyring(spark, folder)
    listing = store.latest_objects(jobs.raw_store(spark, folder), with_content=True)

    def run():
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        cl.run_continuous_load(spark, stream, jobs.raw_store(spark, folder), rules, kr, dest, ckpt, f"{scratch}/unlisted")

    shutil.copy(f"{staged}/{files[0]}", f"{landing}/{files[0]}")
    run()
    for name in files[1:]:
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
    run()
    committed = sinks.read_destination(spark, dest)
    keys = [(r.bucket, r.key) for r in committed.select("bucket", "key").collect()]
    assert len(keys) == len(set(keys)) > 0
    created = cl.created_keys_stream(table)
    plan = load_plans.plan_load(listing.drop("content").join(created, ["bucket", "key"], "left_semi"), rules, kr)
    report = cl.continuous_load_report(spark, dest, plan, kr)
    ok = {(r.bucket, r.key) for r in report.where(F.col("status") == "ok").collect()}
    assert ok == set(keys)
