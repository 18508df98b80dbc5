"""Key rotation: plan, run, report and verify.

The whole rotation is one lazy plan - match rules, read key references, derive targets, look up
both KEKs, open, check, re-seal and stamp - over one scan of the sealed objects. Rules and keyring
are broadcast after size checks, so objects and their bodies are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crypto
from ..functions.keyrefs import BAD_KEY_REF, MATDESC, NO_KEY_REF, canonical_matdesc
from ..operators.envelope import (CHECKSUM_MISMATCH, DECRYPT_FAILED, UNKNOWN_SOURCE_KEY, ObjectsRejected,
                                  UNKNOWN_TARGET_KEY, checksum_ok, rewrap_objects)
from ..operators.keys import resolve_keys
from ..operators.marks import file_bytes, file_passes
from ..operators.metadata import extract_key_refs, source_marks, stamp_metadata
from ..operators.selection import ROTATION_OUTPUT_PREFIX, derive_targets, match_rules, rule_scopes
from ..session import broadcast_projection, inherit_size, stored
from . import sinks

PLAN_COLUMNS = ["bucket", "source_key", "rule_id", "source_label", "source_version", "label", "version",
                "key", "status", "size"]
REPORT_COLUMNS = ["bucket", "source_key", "key", "rule_id", "source_label", "source_version", "label", "version",
                  "status", "size", "sealed_size", "plaintext_md5"]


def key_pairs(keyring: DataFrame) -> DataFrame:
    """The (label, version) pairs of a keyring, without key bytes."""
    return inherit_size(keyring.select("label", "version").distinct(), keyring)


def has_pair(df: DataFrame, pairs: DataFrame, label: str, version: str, out: str) -> DataFrame:
    """Add ``out``: whether ``pairs`` has the row's pair."""
    p = broadcast_projection(pairs, pairs.select(F.col("label").alias("_pl"), F.col("version").alias("_pv"),
                                                 F.lit(True).alias(out)))
    cond = (F.col(label) == F.col("_pl")) & (F.col(version) == F.col("_pv"))
    return df.join(p, cond, "left").drop("_pl", "_pv").fillna({out: False})


def selected_objects(objects: DataFrame, rules: DataFrame, dest_prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Matched objects with their winning rule, key reference and derived target."""
    matched = match_rules(objects, rules, skip_prefix=dest_prefix)
    refs = (extract_key_refs(matched)
            .withColumnsRenamed({"label": "source_label", "version": "source_version"}))
    return derive_targets(refs, dest_prefix)


def _plan_status(found_source: str, found_target: str):
    return (F.when(F.col("ref_status") == NO_KEY_REF, NO_KEY_REF)
            .when(F.col("ref_status") == BAD_KEY_REF, BAD_KEY_REF)
            .when(~F.col(found_source), UNKNOWN_SOURCE_KEY)
            .when(~F.col(found_target), UNKNOWN_TARGET_KEY)
            .otherwise("ok"))


def plan_rotation(objects: DataFrame, rules: DataFrame, keyring: DataFrame,
                  dest_prefix: str = ROTATION_OUTPUT_PREFIX, carry: tuple[str, ...] = ()) -> DataFrame:
    """Dry run: one row per selected object with its rule, current and target key reference,
    target key and status, and the columns of the object named in ``carry``. Reads no body and touches no key bytes (only the keyring's pairs)."""
    sel = selected_objects(objects, rules, dest_prefix)
    pairs = key_pairs(keyring)
    sel = has_pair(sel, pairs, "source_label", "source_version", "_src_found")
    sel = has_pair(sel, pairs, "label", "version", "_tgt_found")
    return sel.select("bucket", F.col("key").alias("source_key"), "rule_id", "source_label", "source_version",
                      "label", "version", F.col("target_key").alias("key"),
                      _plan_status("_src_found", "_tgt_found").alias("status"), "size", "matched_rules", *carry)


def rotate_objects(sealed: DataFrame, rules: DataFrame, keyring: DataFrame,
                   dest_prefix: str = ROTATION_OUTPUT_PREFIX, only_rule: int | None = None) -> DataFrame:
    """Re-seal every selected object under its target key. Lazy; each evaluation draws new keys.

    ``sealed`` holds the latest sealed objects (metadata, ``content``, ``wrapped_key``). Returns
    one row per selected object: status, provenance and, for ok rows, the new sealed ``content``,
    ``wrapped_key`` and stamped metadata at the target key. Write it once with
    :func:`run_rotation` or a sink; never evaluate it twice. ``only_rule`` keeps the objects one
    rule wins, filtered before any key is touched.
    """
    sel = selected_objects(sealed, rules, dest_prefix)
    if only_rule is not None:
        sel = sel.where(F.col("rule_id") == F.lit(only_rule))
    sel = resolve_keys(sel, keyring, "source_label", "source_version", "_src_kek")
    sel = resolve_keys(sel, keyring, "label", "version", "_tgt_kek")
    plain = crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("_src_kek"),
                                 F.col("source_label"), F.col("source_version"))
    opened = sel.withColumns({"_src_found": F.col("_src_kek").isNotNull(),
                              "_tgt_found": F.col("_tgt_kek").isNotNull()})
    opened = opened.withColumn("_plain", plain)
    status = (F.when(_plan_status("_src_found", "_tgt_found") != "ok", _plan_status("_src_found", "_tgt_found"))
              .when(F.col("_plain").isNull(), DECRYPT_FAILED)
              .when(~checksum_ok("_plain"), CHECKSUM_MISMATCH)
              .otherwise("ok"))
    checked = crypto.with_fresh_keys(opened.withColumn("status", status))
    sealed_cols = crypto.seal_columns(F.col("_plain"), F.col("_tgt_kek"), F.col("label"), F.col("version"),
                                      F.col("status") == "ok")
    resealed = stamp_metadata(checked.withColumns(sealed_cols))
    return resealed.select(
        "bucket", F.col("target_key").alias("key"), F.col("key").alias("source_key"), "rule_id",
        "source_label", "source_version", "label", "version", "status", "size",
        F.when(F.col("status") == "ok", F.length("content")).cast("bigint").alias("sealed_size"),
        "content_type", "content_md5", "sse_key_id", "user_metadata", *source_marks(sealed), "content", "wrapped_key")


def pending_objects(spark: SparkSession, sealed: DataFrame, rules: DataFrame, dest: str, dest_prefix: str) -> DataFrame:
    """The selected objects of which ``dest`` holds no copy yet that was made of this version under the rule's target key."""
    selected = selected_objects(sealed, rules, dest_prefix)
    return sinks.pending(spark, selected, dest, same=("label", "version", "size", "content_md5")).select(sealed.columns)


def refuse_known_problems(plan: DataFrame) -> None:
    """Raise if the dry run shows an object that cannot be processed, before any body is read."""
    known = plan.where(F.col("status") != "ok").groupBy("status").count().orderBy("status").collect()
    if known:
        raise ObjectsRejected("some objects are not ok: " + ", ".join(f"{r['status']}={r['count']}" for r in known))


def run_rotation(spark: SparkSession, sealed: DataFrame, rules: DataFrame, keyring: DataFrame, dest: str,
                 dest_prefix: str = ROTATION_OUTPUT_PREFIX, on_error: str = "fail",
                 run_id: str | None = None) -> sinks.Run:
    """Rotate and commit to ``dest``. Objects with a current copy there are skipped, so a rerun after a stop completes
    the destination without writing anything twice. After rules or sources have changed, a rerun replaces the copies
    that differ; those of objects no longer selected, or not ok, stay. In fail mode, what the dry run shows refuses
    the run before any body is sealed."""
    if on_error == "fail":
        refuse_known_problems(plan_rotation(sealed, rules, keyring, dest_prefix))
    rows = rotate_objects(pending_objects(spark, sealed, rules, dest, dest_prefix), rules, keyring, dest_prefix)
    return sinks.commit_run(spark, rows, dest, on_error, run_id)


def verify_outputs(committed: DataFrame, keyring: DataFrame) -> DataFrame:
    """Open committed outputs with their target KEK: sealed_size and plaintext_md5 per object."""
    opened = resolve_keys(committed, keyring, "label", "version", "_kek")
    plain = crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("_kek"), F.col("label"), F.col("version"))
    return opened.select("bucket", "key", "source_key", "rule_id", "label", "version", "size",
                         F.length("content").cast("bigint").alias("sealed_size"),
                         F.lower(F.md5(plain)).alias("plaintext_md5"))


def final_report(plan: DataFrame, rejected: DataFrame | None, verified: DataFrame | None,
                 columns: list[str]) -> DataFrame:
    """Join a dry-run plan with the rows a run refused and with the verified committed outputs.

    Status: the refusal's if refused, the plan's if not ok, ok if committed, else not_committed;
    ``sealed_size`` and ``plaintext_md5`` only for ok rows. All inputs are narrow (no bodies)."""
    result = plan
    if rejected is not None:
        rj = rejected.select(F.col("bucket").alias("_rb"), F.col("source_key").alias("_rk"),
                             F.col("status").alias("_rj_status"))
        result = result.join(rj, (F.col("bucket") == F.col("_rb")) & (F.col("source_key") == F.col("_rk")), "left")
    else:
        result = result.withColumn("_rj_status", F.lit(None).cast("string"))
    if verified is not None:
        v = verified.select(F.col("bucket").alias("_vb"), F.col("key").alias("_vk"), F.col("label").alias("_vl"),
                            F.col("version").alias("_vv"), "sealed_size", "plaintext_md5")
        result = result.join(v, (F.col("bucket") == F.col("_vb")) & (F.col("key") == F.col("_vk"))
                             & (F.col("label") == F.col("_vl")) & (F.col("version") == F.col("_vv")), "left")
    else:
        result = result.withColumns({"sealed_size": F.lit(None).cast("bigint"),
                                     "plaintext_md5": F.lit(None).cast("string"), "_vk": F.lit(None).cast("string")})
    status = F.coalesce(F.col("_rj_status"), F.when(F.col("status") != "ok", F.col("status")),
                        F.when(F.col("_vk").isNotNull(), F.lit("ok")), F.lit("not_committed"))
    ok = status == "ok"
    out = {"status": status, "sealed_size": F.when(ok, F.col("sealed_size")),
           "plaintext_md5": F.when(ok, F.col("plaintext_md5"))}
    return result.select(*[out[c].alias(c) if c in out else F.col(c) for c in columns])


def rotation_report(spark: SparkSession, run: sinks.Run, plan: DataFrame, keyring: DataFrame) -> DataFrame:
    """One row per planned object: final status and, for committed outputs, the size and MD5 of
    the body as it opens from the destination."""
    committed = sinks.read_destination(spark, run.dest)
    verified = verify_outputs(committed, keyring) if committed is not None else None
    return final_report(plan, sinks.read_run(spark, run, sinks.REJECTED), verified,
                        REPORT_COLUMNS)


def destination_report(spark: SparkSession, dest: str, plan: DataFrame, keyring: DataFrame, max_concurrent_tasks: int) -> DataFrame:
    """Like :func:`rotation_report`, over all runs into ``dest``; at most ``max_concurrent_tasks`` tasks read copies at once,
    each about ``sinks.TASK_BYTES`` of them before the next ones start."""
    committed = sinks.read_destination(spark, dest, located=True)
    verified = None
    if committed is not None:
        passes = file_passes(file_bytes(committed), max_concurrent_tasks * sinks.TASK_BYTES) or [F.lit(True)]
        verified = reduce(DataFrame.union, [stored(verify_outputs(committed.where(part).coalesce(max_concurrent_tasks), keyring))
                                            for part in passes])
    return final_report(plan, sinks.read_rejected(spark, dest), verified, REPORT_COLUMNS)


def copy_changes(before: DataFrame | None, after: DataFrame, report: DataFrame) -> DataFrame:
    """What a rerun did to each copy that a destination now holds.

    ``before`` and ``after`` are :func:`verify_outputs` of the destination around the rerun (``before`` None for an empty
    one), ``report`` the rerun's. ``change`` is ``added`` (no copy before), ``kept`` (the rerun did not select the
    object, or it was not ok), ``replaced`` (another key or plaintext) or ``same``.
    """
    if before is None:
        before = after.where(F.lit(False))
    old = before.select("bucket", "key", F.struct("label", "version", "plaintext_md5").alias("_old"))
    ok = report.where(F.col("status") == "ok").select("bucket", "key", F.lit(True).alias("_ok"))
    joined = after.join(old, ["bucket", "key"], "left").join(ok, ["bucket", "key"], "left")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_ok").isNull(), "kept")
              .when(F.col("_old").eqNullSafe(F.struct("label", "version", "plaintext_md5")), "same").otherwise("replaced"))
    return joined.select(*after.columns, change.alias("change"))


def summarize_run(report: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, every rule included: objects won, ok, failed, bytes and ok bytes (zeros, not nulls)."""
    is_ok = F.col("status") == "ok"
    agg = report.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(is_ok).alias("ok"), F.count_if(~is_ok).alias("failed"),
        F.sum("size").alias("bytes"), F.sum(F.when(is_ok, F.col("size"))).alias("ok_bytes"))
    out = rules.select("rule_id", "bucket").join(agg, "rule_id", "left")
    return out.select("rule_id", "bucket", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                             for c in ("objects", "ok", "failed", "bytes", "ok_bytes")])


def failed_objects(report: DataFrame) -> DataFrame:
    """Objects a rotation could not process, with the reason."""
    return report.where(F.col("status") != "ok").select(
        "bucket", "source_key", "rule_id", "status", "source_label", "source_version", "label", "version", "size")


def verify_rotation(committed: DataFrame, source_md5: DataFrame, keyring: DataFrame) -> DataFrame:
    """Prove each committed output opens under its new key, not under its old one, and holds the
    source's plaintext. ``source_md5`` gives (bucket, key, plaintext_md5) of the source objects.
    Bodies are reduced to lengths and digests before the (narrow) join with the sources."""
    out = resolve_keys(committed, keyring, "label", "version", "_new_kek")
    out = resolve_keys(out, keyring, "source_label", "source_version", "_old_kek")
    new_plain = crypto.open_envelope(F.col("content"), F.col("wrapped_key"), F.col("_new_kek"),
                                     F.col("label"), F.col("version"))
    old_dek = crypto.gcm_open(F.col("wrapped_key"), F.col("_old_kek"),
                              crypto.pair_aad(F.col("source_label"), F.col("source_version")))
    matdesc = F.try_element_at(F.col("user_metadata"), F.lit(MATDESC))
    out = out.select(
        "bucket", "key", "source_key",
        ((F.length("content") == F.col("size") + crypto.ENVELOPE_OVERHEAD) &
         (F.length("wrapped_key") == crypto.WRAPPED_KEY_BYTES)).alias("sealed_ok"),
        F.md5(new_plain).alias("_new_md5"), old_dek.isNotNull().alias("opens_old"),
        F.coalesce(matdesc == canonical_matdesc(F.col("label"), F.col("version")), F.lit(False)).alias("matdesc_ok"))
    src = source_md5.select(F.col("bucket").alias("_src_bucket"), F.col("key").alias("_src_key"),
                            F.col("plaintext_md5").alias("_src_md5"))
    j = out.join(src, (F.col("bucket") == F.col("_src_bucket")) & (F.col("source_key") == F.col("_src_key")), "left")
    return j.select("bucket", "key", "source_key", "sealed_ok", F.col("_new_md5").isNotNull().alias("opens_new"),
                    "opens_old", F.coalesce(F.col("_new_md5") == F.col("_src_md5"), F.lit(False)).alias("same_plaintext"),
                    "matdesc_ok")


def rewrap_selected(sealed: DataFrame, rules: DataFrame, keyring: DataFrame,
                    dest_prefix: str = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Cheaper rotation in one pass: for each selected object whose plan status is ok, re-wrap its
    DEK under the target key and keep the sealed body byte for byte; metadata is stamped as for a
    rotation. The plaintext is never formed. It does not retire an exposed data key. ``status`` is ``ok``, or
    ``decrypt_failed`` for objects whose wrapped key does not open; these have neither key nor body."""
    sel = selected_objects(sealed, rules, dest_prefix)
    pairs = key_pairs(keyring)
    sel = has_pair(sel, pairs, "source_label", "source_version", "_src_found")
    sel = has_pair(sel, pairs, "label", "version", "_tgt_found")
    ready = sel.where(_plan_status("_src_found", "_tgt_found") == "ok")
    opens = F.col("wrapped_key").isNotNull()
    rewrapped = stamp_metadata(rewrap_objects(ready, keyring)).withColumns({
        "status": F.when(opens, "ok").otherwise(DECRYPT_FAILED), "content": F.when(opens, F.col("content"))})
    return rewrapped.select("bucket", F.col("target_key").alias("key"), F.col("key").alias("source_key"), "rule_id",
                            "source_label", "source_version", "label", "version", "status", "size", "content_type",
                            "content_md5", "sse_key_id", "user_metadata", "content", "wrapped_key")


def merge_outputs(listing: DataFrame, outputs: DataFrame) -> DataFrame:
    """Upsert rotation outputs into a listing by (bucket, key): an output replaces the object at its
    target key, new targets are added, every other listed object stays (sources included)."""
    cols = ["bucket", "key", "size", "user_metadata"]
    out = outputs.select(*cols).withColumn("origin", F.lit("rotated"))
    kept = listing.select(*cols).join(outputs.select("bucket", "key"), ["bucket", "key"], "left_anti")
    merged = kept.withColumn("origin", F.lit("existing")).unionByName(out)
    refs = extract_key_refs(merged)
    ok = F.col("ref_status") == "ok"
    return refs.select("bucket", "key", "size", F.when(ok, F.col("label")).alias("label"),
                       F.when(ok, F.col("version")).alias("version"), "origin")


def run_rotation_by_rule(spark: SparkSession, sealed: DataFrame, rules: DataFrame, keyring: DataFrame, dest: str,
                         max_concurrent_tasks: int, dest_prefix: str = ROTATION_OUTPUT_PREFIX,
                         on_error: str = "report") -> list[sinks.Run]:
    """Rotate one rule at a time, in manifest order, with at most ``max_concurrent_tasks`` tasks
    reading and writing the store at once, to stay within the store's request rate.

    Each object is still processed once, under its winning rule: the pass for rule r takes the
    objects that r wins. The rule list is a manifest's (bounded), so the loop runs on the driver.
    If ``sealed`` names the file of each object (column ``_file``, which ``latest_objects`` gives), a rule takes several
    passes, so that a task reads about ``sinks.TASK_BYTES`` however large the store is.
    """
    runs = []
    # Passes take disjoint objects, so what an earlier run committed is checked once, up front.
    pending = pending_objects(spark, sealed, rules, dest, dest_prefix).coalesce(max_concurrent_tasks)
    for rule_id, scope in rule_scopes(sealed, rules, dest_prefix, max_concurrent_tasks * sinks.TASK_BYTES):
        rows = rotate_objects(pending.where(scope), rules, keyring, dest_prefix, only_rule=rule_id)
        runs.append(sinks.commit_run(spark, rows, dest, on_error))
    return runs
