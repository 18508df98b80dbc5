"""Ready-to-run jobs over a warehouse folder holding the store's tables as Parquet.

The folder holds ``store_objects`` (the listing with bodies), ``object_events`` (notifications),
``keyring_documents`` and ``manifests``. Each job takes ``(spark, warehouse)`` and returns a
DataFrame; jobs that write (load, encrypt, streams) stage their output under the session's shared
``spark.checkpoint.dir``. Parameters default to the documents in use: the current rotation and
load manifests and the current keyring.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import chunks, envelope, keys, metadata, selection
from .plans import load as load_plans
from .plans import cleanup, cutover, exposure, preflight, reports, rotation, sinks
from .session import mark_size, new_run_id, shared_dir
from .sources import events as event_sources
from .sources import keyring as keyring_sources
from .sources import manifests as manifest_sources
from .sources import documents, store
from .streaming import continuous_load as continuous
from .streaming import events as event_streams

LOG = logging.getLogger("sealwright")

ROTATION_MANIFEST = "manifests/rotate/current.jsonl"
PREVIOUS_ROTATION_MANIFEST = "manifests/rotate/2025-q4.jsonl"
LOAD_MANIFEST = "manifests/load/current.jsonl"
KEYRING = "keyring/current.json"
PREVIOUS_KEYRING = "keyring/archive/2025-11.json"
SCAN_BUCKET, SCAN_PREFIX = "dl-ingest-raw", "data/feed-1"


def table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def raw_store(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read_store(spark, table(warehouse, "store_objects"))


def objects(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.latest_objects(raw_store(spark, warehouse))


def keyring_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    return keyring_sources.read_keyring_documents(spark, table(warehouse, "keyring_documents"))


def manifests(spark: SparkSession, warehouse: str) -> DataFrame:
    return manifest_sources.read_manifest_table(spark, table(warehouse, "manifests"))


def keyring(spark: SparkSession, warehouse: str, path: str = KEYRING) -> DataFrame:
    """(label, version, kek) of the keyring in use; fails if its document does not parse."""
    docs = keyring_documents(spark, warehouse)
    keys = keyring_sources.keyring_keys(docs, path)
    # The entry count bounds the number of keys, so the keyring needs no separate size check.
    mark_size(keys, keyring_sources.assert_document_parses(docs, path))
    return keys


def rotation_rules(spark: SparkSession, warehouse: str, path: str = ROTATION_MANIFEST, strict: bool = False) -> DataFrame:
    return manifest_sources.read_rotation_rules(manifests(spark, warehouse), path, strict)


def load_rules(spark: SparkSession, warehouse: str, path: str = LOAD_MANIFEST, strict: bool = False) -> DataFrame:
    return manifest_sources.read_load_rules(manifests(spark, warehouse), path, strict)


def scratch(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/sealwright/{job}/{new_run_id()}"


# Listing -----------------------------------------------------------------------------------

def latest_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    return objects(spark, warehouse)


def scan_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    listing = store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size", "last_modified"])
    return store.scan_objects(listing, SCAN_BUCKET, SCAN_PREFIX)


def read_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read_objects(raw_store(spark, warehouse))


def read_object_metadata(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read_object_metadata(raw_store(spark, warehouse))


def filter_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    listing = store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size"])
    return selection.filter_objects(listing, "", "tmp/", selection.ROTATION_OUTPUT_PREFIX)


def extract_key_refs(spark: SparkSession, warehouse: str) -> DataFrame:
    refs = metadata.extract_key_refs(store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "user_metadata"]))
    return refs.select("bucket", "key", "label", "version", "spelling", "ref_status")


def unsafe_object_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.unsafe_object_keys(store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size"]))


# Keyrings and manifests --------------------------------------------------------------------

def validate_keyring(spark: SparkSession, warehouse: str) -> DataFrame:
    return keyring_sources.validate_keyring(keyring_documents(spark, warehouse))


def read_keyring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Valid keys of the keyring in use, as fingerprints; rejected entries are logged by reason."""
    docs = keyring_documents(spark, warehouse)
    ring = keyring_sources.read_keyring(docs, KEYRING)
    reasons = keyring_sources.rejected_entries(docs, KEYRING).groupBy("status").count().collect()
    if reasons:
        LOG.warning("keyring %s: entries left out: %s", KEYRING,
                    ", ".join(f"{r['status']}={r['count']}" for r in sorted(reasons, key=lambda r: r["status"])))
    return ring


def recover_missing_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    listing = store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size", "user_metadata"])
    return preflight.recover_missing_keys(listing, keyring_documents(spark, warehouse), KEYRING)


def preflight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the manifest and keyring files in ``folder`` a run can start from."""
    return preflight.preflight(documents.read_folder(spark, folder))


def keyring_diff(spark: SparkSession, warehouse: str) -> DataFrame:
    return keyring_sources.keyring_diff(keyring_documents(spark, warehouse), PREVIOUS_KEYRING, KEYRING)


def validate_rotation_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    return manifest_sources.validate_rotation_manifest(manifests(spark, warehouse))


def validate_load_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    return manifest_sources.validate_load_manifest(manifests(spark, warehouse))


def read_rotation_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    return rotation_rules(spark, warehouse)


def read_load_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    return load_rules(spark, warehouse)


def manifest_diff(spark: SparkSession, warehouse: str) -> DataFrame:
    m = manifests(spark, warehouse)
    return manifest_sources.manifest_diff(manifest_sources.read_rotation_rules(m, PREVIOUS_ROTATION_MANIFEST),
                                          manifest_sources.read_rotation_rules(m, ROTATION_MANIFEST))


def keyring_from_arns(spark: SparkSession, warehouse: str) -> DataFrame:
    return keyring_sources.keyring_from_arns(load_rules(spark, warehouse)).drop("kek")


# Rotation planning ---------------------------------------------------------------------------

def _metadata_objects(spark: SparkSession, warehouse: str, rules: DataFrame | None = None) -> DataFrame:
    raw = raw_store(spark, warehouse)
    if rules is not None:
        pushdown = selection.rule_pushdown(rules)
        if pushdown is not None:
            raw = raw.where(pushdown)
    return store.latest_objects(raw)


def match_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    m = selection.match_rules(_metadata_objects(spark, warehouse, rules), rules)
    return m.select("bucket", "key", "rule_id", "matched_rules")


def derive_targets(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    sel = rotation.selected_objects(_metadata_objects(spark, warehouse, rules), rules)
    return sel.select("bucket", F.col("key").alias("source_key"), "source_label", "rule_id", "label", "version",
                      F.col("target_key").alias("key"))


def resolve_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    kr = keyring(spark, warehouse)
    sel = rotation.selected_objects(_metadata_objects(spark, warehouse, rules), rules)
    sel = keys.key_fingerprints(sel, kr, "source_label", "source_version", "source_key_check")
    sel = keys.key_fingerprints(sel, kr, "label", "version", "target_key_check")
    return sel.select("bucket", F.col("key").alias("source_key"), "source_label", "source_version", "source_key_check",
                      "label", "version", "target_key_check")


def _plan(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    return rotation.plan_rotation(_metadata_objects(spark, warehouse, rules), rules, keyring(spark, warehouse))


def plan_rotation(spark: SparkSession, warehouse: str) -> DataFrame:
    return _plan(spark, warehouse).select(*rotation.PLAN_COLUMNS)


def stamp_metadata(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    plan = rotation.plan_rotation(_metadata_objects(spark, warehouse, rules), rules, keyring(spark, warehouse),
                                  carry=("content_md5", "sse_key_id", "user_metadata"))
    return metadata.stamp_metadata(plan.where(F.col("status") == "ok")).select("bucket", "key", "size", "content_type", "content_md5", "sse_key_id",
                                             "user_metadata")


def plan_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.plan_summary(_plan(spark, warehouse))


def plan_size_bands(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.plan_size_bands(_plan(spark, warehouse))


def missing_target_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.missing_target_keys(_plan(spark, warehouse))


def rotation_cost_estimate(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.rotation_costs(_plan(spark, warehouse), rotation_rules(spark, warehouse))


def rotation_backlog(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    listing = objects(spark, warehouse)
    plan = rotation.plan_rotation(listing, rules, keyring(spark, warehouse), carry=("last_modified",))
    return reports.rotation_backlog(plan, listing, rules)


def retirable_key_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    listing = objects(spark, warehouse)
    kr = keyring(spark, warehouse)
    plan = rotation.plan_rotation(listing, rotation_rules(spark, warehouse), kr)
    return reports.retirable_key_versions(listing, plan, kr)


def rule_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.rule_coverage(objects(spark, warehouse), rotation_rules(spark, warehouse))


def rule_overlap_report(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    return reports.rule_overlap_report(selection.match_rules(_metadata_objects(spark, warehouse, rules), rules))


def rule_processed_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    rules = rotation_rules(spark, warehouse)
    matched = selection.match_rules(_metadata_objects(spark, warehouse, rules), rules)
    return reports.rule_processed_counts(matched, rules)


def cut_over_rotation(spark: SparkSession, warehouse: str) -> DataFrame:
    """The store after its up-to-date rotated copies have taken their sources' place. The plan, with the reason why a copy
    was not promoted, is logged by status and stays next to the new state."""
    dest = scratch(spark, "cut_over")
    sinks.check_destination(dest, [table(warehouse, "store_objects")])
    plan = cutover.cut_over(spark, raw_store(spark, warehouse), keyring(spark, warehouse), dest)
    plan.write.parquet(f"{dest}/_reports/plan")
    LOG.info("cut-over: %s", {r["status"]: r["count"] for r in plan.groupBy("status").count().collect()})
    after = metadata.extract_key_refs(sinks.read_destination(spark, dest))
    named = F.col("ref_status") == "ok"
    return after.select("bucket", "key", "size", F.when(named, F.col("label")).alias("label"),
                        F.when(named, F.col("version")).alias("version"), "origin")


def remove_loaded_plaintext(spark: SparkSession, warehouse: str) -> DataFrame:
    """What becomes of each plaintext object that has a sealed copy; the store without the removed ones is written next to it."""
    dest = scratch(spark, "without_plaintext")
    sinks.check_destination(dest, [table(warehouse, "store_objects")])
    return cleanup.remove_loaded_plaintext(spark, raw_store(spark, warehouse), keyring(spark, warehouse), dest)


# Audits --------------------------------------------------------------------------------------

def key_usage_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.key_usage_audit(objects(spark, warehouse), keyring(spark, warehouse))


def key_destruction_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    return exposure.key_destruction_impact(raw_store(spark, warehouse), keyring(spark, warehouse))


def iv_reuse_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    return exposure.iv_reuse(raw_store(spark, warehouse))


def key_ref_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.key_ref_anomalies(store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "user_metadata"]))


def canonicalize_key_refs(spark: SparkSession, warehouse: str) -> DataFrame:
    return metadata.canonicalize_key_refs(store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "user_metadata"]))


def checksum_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    bodies = store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size", "content_md5"], with_content=True)
    return reports.checksum_audit(bodies)


def bucket_inventory_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.bucket_inventory_summary(objects(spark, warehouse))


def listing_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.listing_quality(raw_store(spark, warehouse))


def largest_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.largest_objects(objects(spark, warehouse))


def approx_size_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.approx_size_quantiles(store.latest_objects(raw_store(spark, warehouse), ["bucket", "key", "size"]))


def approx_distinct_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.approx_distinct_keys(raw_store(spark, warehouse))


def sse_key_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.sse_key_inventory(objects(spark, warehouse))


def orphaned_rotation_outputs(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.orphaned_rotation_outputs(objects(spark, warehouse))


# Loading -------------------------------------------------------------------------------------

def plan_load(spark: SparkSession, warehouse: str) -> DataFrame:
    return load_plans.plan_load(objects(spark, warehouse), load_rules(spark, warehouse), keyring(spark, warehouse))


def _reports_dir(dest: str, run_id: str) -> str:
    return f"{dest.rstrip('/')}/_reports/run={run_id}"


def _write_rejected_keyring_entries(spark: SparkSession, warehouse: str, folder: str) -> None:
    keyring_sources.rejected_entries(keyring_documents(spark, warehouse), KEYRING).write.parquet(
        f"{folder}/keyring_rejected")


def load_into(spark: SparkSession, warehouse: str, dest: str, on_error: str = "report",
              source: DataFrame | None = None) -> DataFrame:
    """Validate the load manifest, load into ``dest`` and report every planned object.

    Next to the run, ``<dest>/_reports/run=<id>/`` holds the keyring entries left out, the per-object
    report and the per-rule summary; the returned report is read back from there."""
    sinks.check_destination(dest, [table(warehouse, "store_objects")])
    rules = load_rules(spark, warehouse, strict=True)
    kr = keyring(spark, warehouse)
    run_id = new_run_id()
    folder = _reports_dir(dest, run_id)
    _write_rejected_keyring_entries(spark, warehouse, folder)
    listing = source if source is not None else store.latest_objects(raw_store(spark, warehouse), with_content=True)
    pushdown = selection.rule_pushdown(rules)
    if pushdown is not None:
        listing = listing.where(pushdown)
    run = load_plans.run_load(spark, listing, rules, kr, dest, on_error=on_error, run_id=run_id)
    plan = load_plans.plan_load(listing.drop("content"), rules, kr)
    load_plans.load_report(spark, run, plan, kr).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    rotation.summarize_run(report, rules).write.parquet(f"{folder}/summary")
    return report


def rotate_into(spark: SparkSession, warehouse: str, sealed: DataFrame, dest: str,
                on_error: str = "report") -> tuple[str, DataFrame]:
    """Validate the rotation manifest, rotate the sealed latest objects ``sealed`` into ``dest``
    and report every planned object. Returns the reports folder and the per-object report.

    ``<dest>/_reports/run=<id>/`` holds the keyring entries left out, the report and the per-rule
    summary, computed from what was written."""
    sinks.check_destination(dest, [table(warehouse, "store_objects")])
    rules = rotation_rules(spark, warehouse, strict=True)
    kr = keyring(spark, warehouse)
    run_id = new_run_id()
    folder = _reports_dir(dest, run_id)
    _write_rejected_keyring_entries(spark, warehouse, folder)
    pushdown = selection.rule_pushdown(rules)
    if pushdown is not None:
        sealed = sealed.where(pushdown)
    run = rotation.run_rotation(spark, sealed, rules, kr, dest, on_error=on_error, run_id=run_id)
    plan = rotation.plan_rotation(sealed.drop("content", "wrapped_key"), rules, kr)
    rotation.rotation_report(spark, run, plan, kr).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    rotation.summarize_run(report, rules).write.parquet(f"{folder}/summary")
    return folder, report


def load_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    return load_into(spark, warehouse, scratch(spark, "load"))


def throttled_load(spark: SparkSession, warehouse: str, max_concurrent_tasks: int = 4) -> DataFrame:
    """Load one rule after another with few tasks at the store at once, then count per rule what was written."""
    rules, kr = load_rules(spark, warehouse, strict=True), keyring(spark, warehouse)
    dest = scratch(spark, "throttled_load")
    bodies = store.latest_objects(raw_store(spark, warehouse), store.OBJECT_COLUMNS + ["_file"], with_content=True)
    load_plans.run_load_by_rule(spark, bodies, rules, kr, dest, max_concurrent_tasks)
    written = sinks.read_destination(spark, dest)
    if written is not None:
        written = written.withColumn("plaintext_md5", F.lit(None).cast("string"))
    plan = load_plans.plan_load(objects(spark, warehouse), rules, kr)
    return rotation.summarize_run(rotation.final_report(plan, None, written, ["rule_id", "status", "size"]), rules)


def encrypt_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Seal every object whose key reference resolves, write the sealed rows once, then prove
    each opens: the body and its wrapped key travel together in one written row."""
    kr = keyring(spark, warehouse)
    refs = metadata.extract_key_refs(store.latest_objects(raw_store(spark, warehouse), with_content=True))
    sealed = envelope.encrypt_objects(refs.where(F.col("ref_status") == "ok"), kr)
    out = scratch(spark, "encrypt")
    sealed.select("bucket", "key", "label", "version", "size", "content", "wrapped_key").write.parquet(out)
    # Rows whose key is unknown were written without a body: a filter before the write would seal each body twice.
    written = envelope.open_objects(spark.read.parquet(out).where(F.col("content").isNotNull()), kr)
    return written.select("bucket", "key", "label", "version", "size",
                          F.length("content").cast("bigint").alias("sealed_size"),
                          F.length("wrapped_key").cast("int").alias("wrapped_size"),
                          F.lower(F.md5("plaintext")).alias("plaintext_md5"),
                          F.lower(F.hex(F.substring("content", 1, 12))).alias("iv_hex"))


def seal_large_objects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Seal every object whose key reference resolves in chunks, write these once, and prove from what was written that whole
    bodies and a byte range from the middle of each open."""
    kr = keyring(spark, warehouse)
    refs = metadata.extract_key_refs(store.latest_objects(raw_store(spark, warehouse), with_content=True)).where(F.col("ref_status") == "ok")
    out = scratch(spark, "seal_large")
    chunks.seal_in_chunks(refs, kr).write.parquet(out)
    written = spark.read.parquet(out)
    objects = written.groupBy("bucket", "key", "label", "version", "size").agg(
        F.count(F.lit(1)).alias("chunks"), F.sum(F.length("content")).alias("sealed_size"))
    half = chunks.read_ranges(written, kr, F.floor(F.col("size") / 2), chunks.CHUNK_BYTES).select("bucket", "key", F.md5("bytes").alias("range_md5"))
    return objects.join(chunks.body_digests(written, kr), ["bucket", "key"], "left").join(half, ["bucket", "key"], "left").select(
        "bucket", "key", "label", "version", "size", "chunks", "sealed_size", "plaintext_md5", "range_md5")


# Notifications -------------------------------------------------------------------------------

def _events(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(table(warehouse, "object_events"))


def _event_stream_source(warehouse: str) -> str:
    # A glob lets the file stream source read a single-file table as well as a folder of files.
    return table(warehouse, "object_events") + "*"


def event_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """The store's notifications as a stream."""
    return event_streams.read_notifications(spark, _event_stream_source(warehouse), _events(spark, warehouse).schema)


def dedupe_events(spark: SparkSession, warehouse: str) -> DataFrame:
    out = scratch(spark, "dedupe_events")
    return event_streams.run_dedupe(spark, _event_stream_source(warehouse), _events(spark, warehouse).schema,
                                    f"{out}/result", f"{out}/checkpoint")


def hourly_landing_volume(spark: SparkSession, warehouse: str) -> DataFrame:
    out = scratch(spark, "hourly_landing_volume")
    return event_streams.run_hourly_volume(spark, _event_stream_source(warehouse), _events(spark, warehouse).schema,
                                           f"{out}/result", f"{out}/checkpoint")


def events_current_state(spark: SparkSession, warehouse: str) -> DataFrame:
    out = scratch(spark, "events_current_state")
    return event_streams.run_current_state(spark, _event_stream_source(warehouse), _events(spark, warehouse).schema,
                                           f"{out}/result", f"{out}/checkpoint")


def event_lateness(spark: SparkSession, warehouse: str) -> DataFrame:
    return event_sources.event_lateness(_events(spark, warehouse))


def events_listing_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    state = event_sources.current_state(event_sources.first_deliveries(_events(spark, warehouse)))
    return event_sources.listing_reconciliation(state, objects(spark, warehouse))


def continuous_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Seal objects as their creation notifications stream in; report the final state."""
    kr = keyring(spark, warehouse)
    rules = load_rules(spark, warehouse, strict=True)
    raw = raw_store(spark, warehouse)
    dest = scratch(spark, "continuous_load")
    continuous.run_continuous_load(spark, event_stream(spark, warehouse), raw, rules, kr, dest, f"{dest}_checkpoint", f"{dest}_unlisted")
    created = continuous.created_keys_stream(_events(spark, warehouse))
    plan = load_plans.plan_load(store.latest_objects(raw).join(created, ["bucket", "key"], "left_semi"), rules, kr)
    return continuous.continuous_load_report(spark, dest, plan, kr)


# Reference SQL (DuckDB dialect, tables as views by name) stating what some jobs compute. ---------

_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY last_modified DESC) AS rn
    FROM store_objects) WHERE rn = 1)"""

LATEST_OBJECTS_SQL = f"""WITH {_LATEST}
SELECT bucket, key, version_id, last_modified, size, content_type, content_md5, sse_key_id, user_metadata
FROM latest"""

SCAN_OBJECTS_SQL = f"""WITH {_LATEST}
SELECT bucket, key, size, last_modified FROM latest
WHERE bucket = 'dl-ingest-raw' AND starts_with(key, 'data/feed-1')"""

FILTER_OBJECTS_SQL = f"""WITH {_LATEST}
SELECT bucket, key, size FROM latest
WHERE NOT starts_with(key, 'tmp/') AND NOT starts_with(key, 're-encrypted/')"""

READ_OBJECTS_SQL = f"""WITH {_LATEST}
SELECT bucket, key, size, content FROM latest"""

LISTING_QUALITY_SQL = """SELECT bucket, count(*) AS rows,
  count(DISTINCT (key, last_modified)) AS distinct_rows,
  count(DISTINCT key) AS objects,
  count(*) - count(DISTINCT (key, last_modified)) AS repeated_rows,
  count(DISTINCT (key, last_modified)) - count(DISTINCT key) AS superseded,
  count(DISTINCT CASE WHEN user_metadata IS NULL THEN (key, last_modified) END) AS null_metadata
FROM store_objects GROUP BY bucket"""

CHECKSUM_AUDIT_SQL = f"""WITH {_LATEST}, m AS (
  SELECT *, content_md5 IS NOT NULL AS declared,
         content_md5 IS NOT NULL AND content_md5 = base64(unhex(md5(content))) AS matches FROM latest)
SELECT bucket, count(*) AS objects,
  count(*) FILTER (WHERE NOT declared) AS without_md5,
  count(*) FILTER (WHERE matches) AS matching,
  count(*) FILTER (WHERE declared AND NOT matches) AS mismatching,
  CAST(coalesce(sum(size) FILTER (WHERE declared AND NOT matches), 0) AS BIGINT) AS mismatching_bytes
FROM m GROUP BY bucket"""

LARGEST_OBJECTS_SQL = f"""WITH {_LATEST}, r AS (
  SELECT bucket, key, size, content_type,
         row_number() OVER (PARTITION BY bucket ORDER BY size DESC, encode(key)) AS rank FROM latest)
SELECT bucket, CAST(rank AS INTEGER) AS rank, key, size, content_type FROM r WHERE rank <= 5"""

ORPHANED_ROTATION_OUTPUTS_SQL = f"""WITH {_LATEST}
SELECT o.bucket, o.key, substr(o.key, 14) AS source_key, o.size, o.last_modified
FROM latest o
WHERE starts_with(o.key, 're-encrypted/')
  AND NOT EXISTS (SELECT 1 FROM latest s WHERE s.bucket = o.bucket AND s.key = substr(o.key, 14))"""

_EVENTS = """ev AS (
  SELECT * REPLACE (url_decode(replace(key, '+', ' ')) AS key) FROM object_events),
firsts AS (
  SELECT bucket, key, sequencer,
         arg_min(delivery_id, (received_at, delivery_id)) AS delivery_id,
         min(received_at) AS received_at,
         arg_min(event_time, (received_at, delivery_id)) AS event_time,
         arg_min(event_name, (received_at, delivery_id)) AS event_name,
         arg_min(version_id, (received_at, delivery_id)) AS version_id,
         arg_min(size, (received_at, delivery_id)) AS size,
         arg_min(etag, (received_at, delivery_id)) AS etag,
         count(*) AS deliveries
  FROM ev GROUP BY bucket, key, sequencer)"""

DEDUPE_EVENTS_SQL = f"""WITH {_EVENTS} SELECT * FROM firsts"""

EVENT_LATENESS_SQL = f"""WITH {_EVENTS}, l AS (
  SELECT *, epoch_us(received_at) - epoch_us(event_time) AS late_us FROM firsts)
SELECT bucket, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS events,
  CAST(sum(deliveries) - count(*) AS BIGINT) AS redeliveries,
  count(*) FILTER (WHERE late_us >= 3600000000) AS late_1h,
  count(*) FILTER (WHERE late_us >= 86400000000) AS late_1d,
  CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_s
FROM l GROUP BY bucket"""

EVENTS_CURRENT_STATE_SQL = f"""WITH {_EVENTS}, w AS (SELECT CAST(max(length(sequencer)) AS INTEGER) AS n FROM firsts),
last AS (
  SELECT bucket, key, arg_max(event_name, lpad(sequencer, w.n, '0')) AS last_event_name,
         arg_max(event_time, lpad(sequencer, w.n, '0')) AS last_event_time,
         arg_max(size, lpad(sequencer, w.n, '0')) AS last_size, count(*) AS events
  FROM firsts, w GROUP BY bucket, key)
SELECT bucket, key, starts_with(last_event_name, 'ObjectCreated:') AS exists, last_event_name, last_event_time,
  CASE WHEN starts_with(last_event_name, 'ObjectCreated:') THEN last_size END AS size, events
FROM last"""

HOURLY_LANDING_VOLUME_SQL = f"""WITH {_EVENTS}
SELECT bucket, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
  count(*) FILTER (WHERE starts_with(event_name, 'ObjectCreated:')) AS created,
  CAST(coalesce(sum(coalesce(size, 0)) FILTER (WHERE starts_with(event_name, 'ObjectCreated:')), 0) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE starts_with(event_name, 'ObjectRemoved:')) AS removed
FROM firsts GROUP BY ALL"""

READ_OBJECT_METADATA_SQL = f"""WITH {_LATEST}
SELECT bucket, key, content_type, content_md5, sse_key_id, user_metadata FROM latest"""

EVENTS_LISTING_RECONCILIATION_SQL = f"""WITH state AS ({EVENTS_CURRENT_STATE_SQL}), {_LATEST}
SELECT s.bucket, s.key,
  CASE WHEN s.exists THEN 'not_listed' ELSE 'removed_but_listed' END AS kind,
  s.last_event_name, s.last_event_time,
  CASE WHEN NOT s.exists THEN l.last_modified END AS listed_last_modified
FROM state s LEFT JOIN latest l ON l.bucket = s.bucket AND l.key = s.key
WHERE (s.exists AND l.key IS NULL) OR (NOT s.exists AND l.key IS NOT NULL)"""

REFERENCE_SQL = {
    "latest_objects": LATEST_OBJECTS_SQL,
    "scan_objects": SCAN_OBJECTS_SQL,
    "filter_objects": FILTER_OBJECTS_SQL,
    "read_objects": READ_OBJECTS_SQL,
    "listing_quality": LISTING_QUALITY_SQL,
    "checksum_audit": CHECKSUM_AUDIT_SQL,
    "largest_objects": LARGEST_OBJECTS_SQL,
    "orphaned_rotation_outputs": ORPHANED_ROTATION_OUTPUTS_SQL,
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "event_lateness": EVENT_LATENESS_SQL,
    "events_current_state": EVENTS_CURRENT_STATE_SQL,
    "hourly_landing_volume": HOURLY_LANDING_VOLUME_SQL,
    "read_object_metadata": READ_OBJECT_METADATA_SQL,
    "events_listing_reconciliation": EVENTS_LISTING_RECONCILIATION_SQL,
}


def key_version_rollout(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.key_version_rollout(objects(spark, warehouse))


def sse_key_mismatch(spark: SparkSession, warehouse: str) -> DataFrame:
    return reports.sse_key_mismatch(objects(spark, warehouse), load_rules(spark, warehouse))
