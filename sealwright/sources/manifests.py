"""Rule manifests: JSON lines, one rule per line, order significant.

Lines end at LF with one CR dropped; rule_id is the 1-based physical line number; blank lines are
skipped. Each other line must be a strict JSON object with the required string fields. A manifest
with any bad line is refused as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.json import is_object, member_string, member_type, strict_json
from ..session import mark_size
from .documents import documents

ROTATION_FIELDS = ("bucket", "dpKekLabel", "dpKekVersion", "prefix")
LOAD_FIELDS = ("loadBucket", "prefix", "keyArn", "dpKekLabel", "dpKekVersion")
ROTATION_PREFIX = "manifests/rotate/"
LOAD_PREFIX = "manifests/load/"


class InvalidManifest(ValueError):
    """A manifest has at least one invalid line; nothing may run from it."""


def read_manifest_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """(path, line_no, doc) for every non-blank line; ``doc`` is the parsed JSON or null."""
    lines = manifests.select("path", F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "raw"))
    text = F.regexp_replace(F.col("raw"), "\r\\z", "")
    return (lines.withColumn("text", text)
            .where(~F.col("text").rlike(r"^(?U)\s*$"))
            .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), strict_json(F.col("text")).alias("doc")))


def _line_error(doc: Column, required: tuple[str, ...]) -> Column:
    err = F.when(doc.isNull(), "malformed").when(~is_object(doc), "not_object")
    for field in required:
        err = err.when(F.coalesce(member_type(doc, field) != "STRING", F.lit(True)), f"missing_{field}")
    exclude_type = member_type(doc, "exclude")
    return err.when(exclude_type.isNotNull() & ~exclude_type.isin("STRING", "VOID"), "bad_exclude")


def validate_manifests(manifests: DataFrame, path_prefix: str, required: tuple[str, ...]) -> DataFrame:
    lines = manifest_lines(manifests.where(F.col("path").startswith(path_prefix)))
    checked = lines.withColumn("error", _line_error(F.col("doc"), required))
    valid = F.bool_and(F.col("error").isNull()).over(Window.partitionBy("path"))
    return checked.select("path", "line_no", "error", valid.alias("valid"))


def validate_rotation_manifest(manifests: DataFrame) -> DataFrame:
    """One row per non-blank line of every rotation manifest: error (or null) and path validity."""
    return validate_manifests(manifests, ROTATION_PREFIX, ROTATION_FIELDS)


def validate_load_manifest(manifests: DataFrame) -> DataFrame:
    """One row per non-blank line of every load manifest: error (or null) and path validity."""
    return validate_manifests(manifests, LOAD_PREFIX, LOAD_FIELDS)


def _rules(manifests: DataFrame, path: str, required: tuple[str, ...], strict: bool) -> tuple[DataFrame, int | None]:
    lines = manifest_lines(manifests.where(F.col("path") == F.lit(path)))
    checked = lines.withColumn("error", _line_error(F.col("doc"), required))
    valid = F.bool_and(F.col("error").isNull()).over(Window.partitionBy("path"))
    rules = checked.withColumn("_valid", valid).where("_valid")
    if strict:
        # One action over a single manifest's lines: refuses a bad manifest and bounds the rule count.
        counts = checked.agg(F.count(F.lit(1)).alias("lines"),
                             F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(),
                                                                F.struct("line_no", "error")))).alias("bad")).first()
        if counts.bad:
            raise InvalidManifest(f"manifest {path!r} refused: "
                                  + ", ".join(f"line {b.line_no}: {b.error}" for b in counts.bad[:5]))
        if not counts.lines and manifests.where(F.col("path") == F.lit(path)).limit(1).count() == 0:
            raise InvalidManifest(f"manifest {path!r} not found")
        return rules, counts.lines
    return rules, None


def _bounded(rules: DataFrame, lines: int | None) -> DataFrame:
    if lines is not None:
        mark_size(rules, lines)
    return rules


def read_rotation_rules(manifests: DataFrame | SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Ordered rotation rules of one manifest: of a table of manifests, or of the file at ``path`` if a session
    is given. Any invalid line gives no rules (or raises when
    ``strict``). ``exclude`` is null when absent or JSON null; values are kept untrimmed."""
    doc = F.col("doc")
    rules, lines = _rules(documents(manifests, path), path, ROTATION_FIELDS, strict)
    return _bounded(rules.select(
        F.col("line_no").alias("rule_id"), member_string(doc, "bucket").alias("bucket"),
        member_string(doc, "prefix").alias("prefix"), member_string(doc, "exclude").alias("exclude"),
        member_string(doc, "dpKekLabel").alias("new_label"), member_string(doc, "dpKekVersion").alias("new_version")), lines)


def read_load_rules(manifests: DataFrame | SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Ordered load rules of one manifest; refused as a whole like rotation rules."""
    doc = F.col("doc")
    rules, lines = _rules(documents(manifests, path), path, LOAD_FIELDS, strict)
    return _bounded(rules.select(
        F.col("line_no").alias("rule_id"), member_string(doc, "loadBucket").alias("bucket"),
        member_string(doc, "prefix").alias("prefix"), member_string(doc, "exclude").alias("exclude"),
        member_string(doc, "keyArn").alias("key_arn"), member_string(doc, "dpKekLabel").alias("label"),
        member_string(doc, "dpKekVersion").alias("version")), lines)


def manifest_diff(old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Rules added, removed, retargeted or kept between two rotation manifests, by selection
    (bucket, prefix, exclude); a null exclude differs from ''."""
    def side(rules: DataFrame, tag: str) -> DataFrame:
        target = F.concat(F.col("new_label"), F.lit("/"), F.col("new_version"))
        return (rules.groupBy("bucket", "prefix", "exclude")
                .agg(F.sort_array(F.collect_list("rule_id")).alias(f"{tag}_rule_ids"),
                     F.max_by(target, F.col("rule_id")).alias(f"{tag}_target")))

    cond = [F.col("o.bucket").eqNullSafe(F.col("n.bucket")), F.col("o.prefix").eqNullSafe(F.col("n.prefix")),
            F.col("o.exclude").eqNullSafe(F.col("n.exclude"))]
    j = side(old_rules, "old").alias("o").join(side(new_rules, "new").alias("n"), cond, "full_outer")
    in_old, in_new = F.col("o.old_rule_ids").isNotNull(), F.col("n.new_rule_ids").isNotNull()
    change = (F.when(~in_old, "added").when(~in_new, "removed")
              .when(F.col("o.old_target") != F.col("n.new_target"), "retargeted").otherwise("same"))
    empty = F.array().cast("array<int>")
    return j.select(F.coalesce("o.bucket", "n.bucket").alias("bucket"), F.coalesce("o.prefix", "n.prefix").alias("prefix"),
                    F.when(in_old, F.col("o.exclude")).otherwise(F.col("n.exclude")).alias("exclude"),
                    change.alias("change"), F.coalesce("o.old_rule_ids", empty).alias("old_rule_ids"),
                    F.coalesce("n.new_rule_ids", empty).alias("new_rule_ids"), "o.old_target", "n.new_target")
