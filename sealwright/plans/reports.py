"""Audits and reports over the listing, the rules and the rotation plan.

All are aggregations with partial (map-side) combining, so a hot bucket holding a third of the
rows costs no more than its share; per-bucket rankings are computed in two salted steps for the
same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.crypto import ENVELOPE_OVERHEAD, md5_base64
from ..functions.json import is_object, member_string, member_type, strict_json
from ..functions.keyrefs import (CANONICAL_LABEL, LEGACY_LABEL, LEGACY_VERSION, MATDESC, key_ref)
from ..functions.paths import unsafe_reasons
from ..operators.metadata import extract_key_refs
from ..operators.selection import ROTATION_OUTPUT_PREFIX, match_rules
from ..session import broadcast_projection

SALT_BUCKETS = 64


def _bigint(*names: str) -> list:
    return [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct keys per bucket, straight from the raw listing."""
    return raw.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                     F.approx_count_distinct("key", rsd).cast("bigint").alias("keys_estimate"))


def approx_size_quantiles(objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of object size per bucket (each a size some object has)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = objects.groupBy("bucket").agg(F.count(F.lit(1)).alias("objects"), q.alias("_q"), F.max("size").alias("max_size"))
    return agg.select("bucket", "objects", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_size")


def bucket_inventory_summary(objects: DataFrame) -> DataFrame:
    """Per bucket and top-level prefix: objects, bytes, largest body, empty bodies, key reference health."""
    refs = extract_key_refs(objects).withColumn("top", F.substring_index("key", "/", 1))
    st = F.col("ref_status")
    return refs.groupBy("bucket", "top").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"), F.max("size").alias("max_size"),
        F.count_if(F.col("size") == 0).alias("empty"), F.count_if(st == "ok").alias("ref_ok"),
        F.count_if(st == "bad_key_ref").alias("ref_bad"), F.count_if(st == "no_key_ref").alias("ref_none"))


def checksum_audit(bodies: DataFrame) -> DataFrame:
    """Per bucket: objects, how many declare no MD5, and how many bodies match or miss it."""
    declared = F.col("content_md5").isNotNull()
    match = declared & (F.col("content_md5") == md5_base64(F.col("content")))
    agg = bodies.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(~declared).alias("without_md5"),
        F.count_if(match).alias("matching"), F.count_if(declared & ~match).alias("mismatching"),
        F.sum(F.when(declared & ~match, F.col("size"))).alias("mismatching_bytes"))
    return agg.select("bucket", *_bigint("objects", "without_md5", "matching", "mismatching", "mismatching_bytes"))


def key_ref_anomalies(objects: DataFrame) -> DataFrame:
    """Objects whose key reference has defects that would stop or mislead a rotation."""
    um = F.col("user_metadata")
    has_m = F.coalesce(F.map_contains_key(um, F.lit(MATDESC)), F.lit(False))
    doc = strict_json(F.try_element_at(um, F.lit(MATDESC)))
    ok_doc = is_object(doc)
    has_k = ok_doc & member_type(doc, CANONICAL_LABEL).isNotNull()
    has_l = ok_doc & member_type(doc, LEGACY_LABEL).isNotNull()
    pair_k = F.struct(member_string(doc, CANONICAL_LABEL), member_string(doc, "dpKeKVersion"))
    pair_l = F.struct(member_string(doc, LEGACY_LABEL), member_string(doc, LEGACY_VERSION))
    ref = key_ref(um)
    names = F.coalesce(F.map_keys(um), F.array().cast("array<string>"))
    plain_present = F.exists(names, lambda k: (k == LEGACY_LABEL) | (k == LEGACY_VERSION))
    case_variant = F.exists(names, lambda k: ((F.lower(k) == LEGACY_LABEL.lower()) | (F.lower(k) == LEGACY_VERSION.lower()))
                            & (k != LEGACY_LABEL) & (k != LEGACY_VERSION))
    half_pair = (ref["ref_status"] == "bad_key_ref") & ~(has_m & ~ok_doc)
    checks = [
        ("null_metadata", um.isNull()),
        ("malformed_matdesc", has_m & ~ok_doc),
        ("both_spellings", has_k & has_l),
        ("spellings_disagree", has_k & has_l & ~pair_k.eqNullSafe(pair_l)),
        ("half_pair", half_pair),
        ("shadowed_plain", plain_present & (has_k | has_l)),
        ("case_variant_names", case_variant),
    ]
    tagged = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return (objects.select("bucket", "key", tagged.alias("anomalies"), ref["ref_status"].alias("ref_status"))
            .where(F.size("anomalies") > 0))


def key_usage_audit(objects: DataFrame, keyring: DataFrame) -> DataFrame:
    """Per key pair named by objects: objects, bytes, time span, buckets and keyring presence."""
    refs = extract_key_refs(objects).where(F.col("ref_status") == "ok")
    agg = refs.groupBy("label", "version").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"),
        F.min("last_modified").alias("first_modified"), F.max("last_modified").alias("last_modified"),
        F.count_distinct("bucket").alias("buckets"))
    pairs = broadcast_projection(keyring, keyring.select("label", "version").distinct().withColumn("in_keyring", F.lit(True)))
    return agg.join(pairs, ["label", "version"], "left").select(
        "label", "version", *_bigint("objects", "bytes"), "first_modified", "last_modified",
        *_bigint("buckets"), F.coalesce("in_keyring", F.lit(False)).alias("in_keyring"))


def largest_objects(objects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest objects of each bucket (size desc, key asc in UTF-8 byte order).

    Ranked first within (bucket, salt) slices and then over the at most ``k * salts`` survivors
    of each bucket, so a hot bucket is never ranked in a single task.
    """
    order = [F.col("size").desc(), F.col("key").asc()]
    salted = objects.select("bucket", "key", "size", "content_type").withColumn(
        "_salt", F.pmod(F.xxhash64("key"), F.lit(SALT_BUCKETS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("bucket", "_salt").orderBy(*order))).where(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy(*order))).where(F.col("rank") <= k)
    return final.select("bucket", F.col("rank").cast("int"), "key", "size", "content_type")


def listing_quality(raw: DataFrame) -> DataFrame:
    """Per bucket: rows, distinct rows, objects, repeated rows, superseded versions, null maps.

    Rows equal in (bucket, key, last_modified) are copies, so distinct rows are counted on that
    identity rather than by comparing bodies and maps."""
    per_version = raw.groupBy("bucket", "key", "last_modified").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("user_metadata").isNull().cast("int")).alias("_null_md"))
    per_key = per_version.groupBy("bucket", "key").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"), F.sum("_null_md").alias("_nulls"))
    agg = per_key.groupBy("bucket").agg(
        F.sum("_rows").alias("rows"), F.sum("_versions").alias("distinct_rows"), F.count(F.lit(1)).alias("objects"),
        F.sum("_nulls").alias("null_metadata"))
    return agg.select("bucket", *_bigint("rows", "distinct_rows", "objects"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                      (F.col("distinct_rows") - F.col("objects")).cast("bigint").alias("superseded"),
                      *_bigint("null_metadata"))


def orphaned_rotation_outputs(objects: DataFrame, prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Rotated copies whose source object no longer exists in the same bucket."""
    rotated = objects.where(F.startswith(F.col("key"), F.lit(prefix))).withColumn(
        "source_key", F.expr(f"substring(key, {len(prefix) + 1})"))
    sources = objects.select(F.col("bucket").alias("_sb"), F.col("key").alias("_sk"))
    cond = (F.col("bucket") == F.col("_sb")) & (F.col("source_key") == F.col("_sk"))
    return rotated.join(sources, cond, "left_anti").select("bucket", "key", "source_key", "size", "last_modified")


def sse_key_inventory(objects: DataFrame) -> DataFrame:
    """Per bucket and server-side key id (null included): objects, bytes, objects with a key reference."""
    refs = extract_key_refs(objects)
    return refs.groupBy("bucket", "sse_key_id").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"),
        F.count_if(F.col("ref_status") == "ok").alias("with_key_ref"))


def unsafe_object_keys(objects: DataFrame) -> DataFrame:
    """Objects whose key cannot be written as a relative file path safely, with the reasons."""
    return (objects.select("bucket", "key", "size", unsafe_reasons(F.col("key")).alias("reasons"))
            .where(F.size("reasons") > 0))


def rule_coverage(objects: DataFrame, rules: DataFrame, skip_prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Each rule's selection step by step: in bucket, under prefix, excluded, skipped as earlier
    output, matched and won. An object meets only the rules whose prefix it has: for each length that occurs among
    the prefixes, its key's beginning is looked up, whatever the number of rules."""
    prefixes = rules.select(F.col("bucket").alias("_rb"), "rule_id", "prefix", "exclude")
    lengths = rules.groupBy("bucket").agg(F.collect_set(F.length("prefix")).alias("_lengths"))
    keyed = objects.select("bucket", "key").join(broadcast_projection(rules, lengths), "bucket")
    starts = keyed.select("bucket", "key", F.explode("_lengths").alias("_n")).where(F.col("_n") <= F.length("key"))
    pairs = starts.withColumn("_start", F.expr("substring(key, 1, _n)")).join(
        broadcast_projection(rules, prefixes), (F.col("bucket") == F.col("_rb")) & (F.col("_start") == F.col("prefix")))
    excluded = F.coalesce(F.startswith(F.col("key"), F.col("exclude")), F.lit(False))
    skipped = ~excluded & F.startswith(F.col("key"), F.lit(skip_prefix))
    under = pairs.groupBy("rule_id").agg(F.count(F.lit(1)).alias("under_prefix"), F.count_if(excluded).alias("excluded"),
                                         F.count_if(skipped).alias("skipped_output"))
    steps = rules.select("rule_id", "bucket").join(objects.groupBy("bucket").agg(F.count(F.lit(1)).alias("in_bucket")), "bucket").drop("bucket").join(
        under, "rule_id", "left")
    won = match_rules(objects.select("bucket", "key"), rules, skip_prefix).groupBy("rule_id").agg(F.count(F.lit(1)).alias("won"))
    out = rules.select("rule_id", "bucket").join(steps, "rule_id", "left").join(won, "rule_id", "left")
    return out.select("rule_id", "bucket", *_bigint("in_bucket", "under_prefix", "excluded", "skipped_output"),
                      (F.coalesce("under_prefix", F.lit(0)) - F.coalesce("excluded", F.lit(0))
                       - F.coalesce("skipped_output", F.lit(0))).cast("bigint").alias("matched"), *_bigint("won"))


def rule_processed_counts(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: objects it processes when every matching rule processes the object again."""
    per_rule = (matched.select(F.explode("matched_rules").alias("rule_id"), "size")
                .groupBy("rule_id").agg(F.count(F.lit(1)).alias("processed"), F.sum("size").alias("bytes")))
    return rules.select("rule_id", "bucket").join(per_rule, "rule_id", "left").select(
        "rule_id", "bucket", *_bigint("processed", "bytes"))


def rule_overlap_report(matched: DataFrame) -> DataFrame:
    """(overridden rule, winning rule) pairs with the objects and bytes each override covers."""
    losers = F.filter(F.col("matched_rules"), lambda r: r != F.col("rule_id"))
    pairs = (matched.where(F.size("matched_rules") > 1)
             .select(F.explode(losers).alias("loser"), F.col("rule_id").alias("winner_rule_id"), "size"))
    return pairs.groupBy(F.col("loser").alias("rule_id"), "winner_rule_id").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"))


def missing_target_keys(plan: DataFrame) -> DataFrame:
    """Key pairs the plan needs but the keyring lacks, with the objects and rules needing them."""
    src = plan.where(F.col("status") == "unknown_source_key").select(
        F.lit("source").alias("kind"), F.col("source_label").alias("label"), F.col("source_version").alias("version"),
        "size", "rule_id")
    tgt = plan.where(F.col("status") == "unknown_target_key").select(
        F.lit("target").alias("kind"), "label", "version", "size", "rule_id")
    return src.unionByName(tgt).groupBy("kind", "label", "version").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"),
        F.sort_array(F.collect_set("rule_id")).alias("rule_ids"))


def plan_summary(plan: DataFrame) -> DataFrame:
    """Per bucket and status of the dry run: objects, bytes and distinct winning rules."""
    return plan.groupBy("bucket", "status").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"),
        F.count_distinct("rule_id").alias("rules"))


SIZE_BANDS = [("empty", 0, 0), ("lt_1k", 1, 1023), ("lt_64k", 1024, 65535), ("lt_1m", 65536, 1048575)]


def size_band(size) -> F.Column:
    band = None
    for name, lo, hi in SIZE_BANDS:
        cond = size.between(lo, hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band.otherwise("ge_1m")


def plan_size_bands(plan: DataFrame) -> DataFrame:
    """Spread of the ready work over body-size bands per rule, to balance tasks by bytes."""
    ready = plan.where(F.col("status") == "ok").withColumn("band", size_band(F.col("size")))
    return ready.groupBy("rule_id", "band").agg(F.count(F.lit(1)).alias("objects"),
                                                 F.sum("size").cast("bigint").alias("bytes"))


def rotation_costs(plan: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, every rule included: store requests and bytes that rotating its objects will cost.

    An object takes one request for its metadata and, if ready, two reads and one write; only one of
    the reads moves the sealed body. Listing and retries are not counted."""
    sealed = F.sum(F.when(F.col("status") == "ok", F.col("size") + ENVELOPE_OVERHEAD))
    won = plan.groupBy("rule_id").agg(F.count(F.lit(1)).alias("objects"), F.count_if(F.col("status") == "ok").alias("ready"),
                                      sealed.alias("bytes_read"))
    every = rules.select("rule_id", "bucket").join(won, "rule_id", "left").select(
        "rule_id", "bucket", *_bigint("objects", "ready", "bytes_read"))
    return every.select("rule_id", "bucket", "objects", "ready", F.col("objects").alias("metadata_requests"),
                        (2 * F.col("ready")).alias("get_requests"), F.col("ready").alias("put_requests"),
                        (F.col("objects") + 3 * F.col("ready")).alias("requests"), "bytes_read",
                        F.col("bytes_read").alias("bytes_written"))


def rotation_backlog(plan: DataFrame, objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: ready objects whose current rotated copy exists (done), exists but is outdated
    or under another key (stale), or is missing; bytes still pending. The plan carries ``last_modified``."""
    ready = plan.where(F.col("status") == "ok").withColumnRenamed("last_modified", "_src_time")
    copies = extract_key_refs(objects).where(F.startswith(F.col("key"), F.lit(ROTATION_OUTPUT_PREFIX))).select(
        F.col("bucket").alias("_cb"), F.col("key").alias("_ck"), F.col("label").alias("_cl"),
        F.col("version").alias("_cv"), F.col("last_modified").alias("_ct"))
    j = ready.join(copies, (F.col("bucket") == F.col("_cb")) & (F.col("key") == F.col("_ck")), "left")
    done = (F.col("_ck").isNotNull() & F.col("_cl").eqNullSafe(F.col("label")) & F.col("_cv").eqNullSafe(F.col("version"))
            & (F.col("_ct") >= F.col("_src_time")))
    state = F.when(done, "done").when(F.col("_ck").isNotNull(), "stale").otherwise("missing")
    agg = j.withColumn("_state", state).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("planned"), F.count_if(F.col("_state") == "done").alias("done"),
        F.count_if(F.col("_state") == "stale").alias("stale"), F.count_if(F.col("_state") == "missing").alias("missing"),
        F.sum(F.when(F.col("_state") != "done", F.col("size"))).alias("pending_bytes"))
    return rules.select("rule_id").join(agg, "rule_id", "left").select(
        "rule_id", *_bigint("planned", "done", "stale", "missing", "pending_bytes"))


def retirable_key_versions(objects: DataFrame, plan: DataFrame, keyring: DataFrame) -> DataFrame:
    """Keyring versions no object depends on once the planned rotation has covered every
    dependent object with a copy under another key."""
    refs = extract_key_refs(objects).where(F.col("ref_status") == "ok").select("bucket", "key", "label", "version")
    moved = plan.where((F.col("status") == "ok") & ~(F.col("label").eqNullSafe(F.col("source_label"))
                                                     & F.col("version").eqNullSafe(F.col("source_version"))))
    moved = moved.select(F.col("bucket").alias("_mb"), F.col("source_key").alias("_mk"), F.lit(1).alias("_covered"))
    dep = refs.join(moved, (F.col("bucket") == F.col("_mb")) & (F.col("key") == F.col("_mk")), "left")
    counts = dep.groupBy("label", "version").agg(F.count(F.lit(1)).alias("objects"),
                                                 F.count("_covered").alias("covered"))
    pairs = keyring.select("label", "version").distinct()
    out = pairs.join(counts, ["label", "version"], "left").select("label", "version", *_bigint("objects", "covered"))
    return out.withColumn("retirable", F.col("objects") == F.col("covered"))


def key_version_rollout(objects: DataFrame) -> DataFrame:
    """Per key pair and month of last write (UTC): objects and bytes it protects, to see how a
    rotation moves objects off old versions and when a version stops receiving writes."""
    refs = extract_key_refs(objects).where(F.col("ref_status") == "ok")
    # The UTC wall-clock month as text, whatever the session time zone.
    month = F.date_format(F.to_utc_timestamp(F.col("last_modified"), F.current_timezone()), "yyyy-MM")
    return refs.groupBy("label", "version", month.alias("month")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"))


def sse_key_mismatch(objects: DataFrame, load_rules: DataFrame, prefix: str = "encrypted/") -> DataFrame:
    """Loaded copies (keys under ``prefix``) whose server-side key id differs from the key ARN of
    the load rule that now selects their source key, e.g. loads that ran with an older manifest."""
    loaded = objects.where(F.startswith(F.col("key"), F.lit(prefix))).select(
        "bucket", F.col("key").alias("loaded_key"), F.expr(f"substring(key, {len(prefix) + 1})").alias("key"),
        F.col("sse_key_id"), "size")
    matched = match_rules(loaded, load_rules, skip_prefix=prefix)
    differs = ~F.col("sse_key_id").eqNullSafe(F.col("rule_key_arn"))
    return matched.where(differs).select("bucket", F.col("loaded_key").alias("key"), F.col("key").alias("source_key"),
                                         "rule_id", "sse_key_id", F.col("rule_key_arn").alias("expected_sse_key_id"),
                                         "size")
