"""Loading plaintext objects: seal each selected object under its rule's own key.

Rules come from a load manifest; the last matching rule wins. Output goes under ``encrypted/``
with the rule's key ARN as server-side key id and the canonical key reference, so loaded objects
can be found by later rotations. Keys come from the keyring; deriving them from the ARN is a
separate opt-in (:func:`sealwright.sources.keyring.keyring_from_arns`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crypto
from ..operators.envelope import CHECKSUM_MISMATCH, UNKNOWN_TARGET_KEY
from ..operators.keys import resolve_keys
from ..operators.metadata import source_marks, stamp_metadata
from ..operators.selection import LOAD_OUTPUT_PREFIX, match_rules, rule_scopes
from ..session import broadcast_projection
from . import sinks
from .rotation import final_report, refuse_known_problems, verify_outputs


def selected_for_load(objects: DataFrame, rules: DataFrame, dest_prefix: str = LOAD_OUTPUT_PREFIX) -> DataFrame:
    matched = match_rules(objects, rules, skip_prefix=dest_prefix)
    return matched.withColumns({"label": F.col("rule_label"), "version": F.col("rule_version"),
                                "rule_sse_key_id": F.col("rule_key_arn"),
                                "target_key": F.concat(F.lit(dest_prefix), F.col("key"))})


def plan_load(objects: DataFrame, rules: DataFrame, keyring: DataFrame,
              dest_prefix: str = LOAD_OUTPUT_PREFIX) -> DataFrame:
    """Dry run of a load, reading no body: rule, key reference, target key, whether the target
    already exists in the listing, and whether the keyring holds the rule's key."""
    sel = selected_for_load(objects, rules, dest_prefix)
    pairs = broadcast_projection(keyring, keyring.select(F.col("label").alias("_pl"), F.col("version").alias("_pv"),
                                                         F.lit(True).alias("_found")).distinct())
    sel = sel.join(pairs, (F.col("label") == F.col("_pl")) & (F.col("version") == F.col("_pv")), "left")
    existing = objects.select(F.col("bucket").alias("_eb"), F.col("key").alias("_ek"), F.lit(True).alias("target_exists"))
    sel = sel.join(existing, (F.col("bucket") == F.col("_eb")) & (F.col("target_key") == F.col("_ek")), "left")
    status = F.when(F.col("_found").isNull(), UNKNOWN_TARGET_KEY).otherwise("ok")
    return sel.select("bucket", F.col("key").alias("source_key"), "rule_id", "label", "version",
                      F.col("target_key").alias("key"), F.col("rule_sse_key_id").alias("sse_key_id"),
                      status.alias("status"), F.coalesce("target_exists", F.lit(False)).alias("target_exists"), "size")


def load_objects(objects: DataFrame, rules: DataFrame, keyring: DataFrame,
                 dest_prefix: str = LOAD_OUTPUT_PREFIX, only_rule: int | None = None) -> DataFrame:
    """Seal selected plaintext objects (with ``content``) under their rule's key. Lazy; each
    evaluation draws new keys, so write it once. ``only_rule`` keeps the objects one rule wins."""
    sel = selected_for_load(objects, rules, dest_prefix)
    if only_rule is not None:
        sel = sel.where(F.col("rule_id") == F.lit(only_rule))
    sel = resolve_keys(sel, keyring, "label", "version", "_kek")
    status = (F.when(F.col("_kek").isNull(), UNKNOWN_TARGET_KEY)
              .when(F.col("content_md5").isNotNull() & (F.col("content_md5") != crypto.md5_base64(F.col("content"))),
                    CHECKSUM_MISMATCH)
              .otherwise("ok"))
    checked = crypto.with_fresh_keys(sel.withColumn("status", status))
    sealed = checked.withColumns(crypto.seal_columns(F.col("content"), F.col("_kek"), F.col("label"),
                                                     F.col("version"), F.col("status") == "ok"))
    stamped = stamp_metadata(sealed.withColumn("sse_key_id", F.col("rule_sse_key_id")))
    return stamped.select(
        "bucket", F.col("target_key").alias("key"), F.col("key").alias("source_key"), "rule_id",
        "label", "version", "status", "size",
        F.when(F.col("status") == "ok", F.length("content")).cast("bigint").alias("sealed_size"),
        "content_type", "content_md5", "sse_key_id", "user_metadata", *source_marks(objects), "content", "wrapped_key")


def pending_objects(spark: SparkSession, objects: DataFrame, rules: DataFrame, dest: str, dest_prefix: str) -> DataFrame:
    """The selected objects of which ``dest`` holds no copy yet that was made of this version under the rule's key."""
    selected = selected_for_load(objects, rules, dest_prefix)
    return sinks.pending(spark, selected, dest, same=("label", "version", "size", "content_md5")).select(objects.columns)


def run_load_by_rule(spark: SparkSession, objects: DataFrame, rules: DataFrame, keyring: DataFrame, dest: str,
                     max_concurrent_tasks: int, dest_prefix: str = LOAD_OUTPUT_PREFIX, on_error: str = "report") -> list[sinks.Run]:
    """Load one rule at a time, in manifest order, with at most ``max_concurrent_tasks`` tasks at the store
    at once, to stay within its request rate. Each object is loaded once, under its winning rule. As in a rotation by rule, a
    column ``_file`` lets a rule take several passes of bounded size."""
    pending = pending_objects(spark, objects, rules, dest, dest_prefix).coalesce(max_concurrent_tasks)
    return [sinks.commit_run(spark, load_objects(pending.where(scope), rules, keyring, dest_prefix, rule_id), dest, on_error)
            for rule_id, scope in rule_scopes(objects, rules, dest_prefix, max_concurrent_tasks * sinks.TASK_BYTES)]


def run_load(spark: SparkSession, objects: DataFrame, rules: DataFrame, keyring: DataFrame, dest: str,
             dest_prefix: str = LOAD_OUTPUT_PREFIX, on_error: str = "fail", run_id: str | None = None) -> sinks.Run:
    """Load and commit to ``dest``. Objects with a current copy there are skipped; copies of changed ones are replaced. In
    fail mode, what the dry run shows refuses the run before any body is sealed."""
    if on_error == "fail":
        refuse_known_problems(plan_load(objects, rules, keyring, dest_prefix))
    rows = load_objects(pending_objects(spark, objects, rules, dest, dest_prefix), rules, keyring, dest_prefix)
    return sinks.commit_run(spark, rows, dest, on_error, run_id)


def load_report(spark: SparkSession, run: sinks.Run, plan: DataFrame, keyring: DataFrame) -> DataFrame:
    """One row per planned object with its final status and, for committed outputs, the sealed
    size and the MD5 of the body as it opens from the destination."""
    committed = sinks.read_destination(spark, run.dest)
    verified = verify_outputs(committed, keyring) if committed is not None else None
    return final_report(plan, sinks.read_run(spark, run, sinks.REJECTED), verified,
                        ["bucket", "source_key", "key", "rule_id", "label", "version", "sse_key_id", "status", "size",
                         "sealed_size", "plaintext_md5"])
