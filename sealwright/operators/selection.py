"""Selecting objects by literal key prefixes and pairing them with ordered rules.

Prefix tests are literal and case-sensitive (``startswith``, never ``LIKE`` where '_' and '%' are
wildcards). Rules are bounded by their manifest, so each bucket's rules travel as one sorted array
on a broadcast join: every object row meets only its bucket's rules and no object is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keyrefs import target_label
from ..session import broadcast_projection, mark_size
from .marks import file_bytes, file_passes

ROTATION_OUTPUT_PREFIX = "re-encrypted/"
LOAD_OUTPUT_PREFIX = "encrypted/"


def selects(key: Column, prefix: Column, exclude: Column, skip_prefix: Column | None) -> Column:
    """Key starts with ``prefix`` and neither with a non-null ``exclude`` nor with ``skip_prefix``.
    An empty exclude excludes every key."""
    cond = F.startswith(key, prefix) & ~F.coalesce(F.startswith(key, exclude), F.lit(False))
    if skip_prefix is not None:
        cond = cond & ~F.coalesce(F.startswith(key, skip_prefix), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def filter_objects(df: DataFrame, prefix: str = "", exclude: str | None = None, skip_prefix: str | None = None) -> DataFrame:
    """Objects whose key starts with ``prefix`` and not with ``exclude`` or ``skip_prefix``."""
    skip = F.lit(skip_prefix) if skip_prefix is not None else None
    return df.where(selects(F.col("key"), F.lit(prefix), F.lit(exclude).cast("string"), skip))


def rule_pushdown(rules: DataFrame, max_rules: int = 1000) -> Column | None:
    """A literal predicate (bucket and prefix) implied by a small rule set, for scan pushdown.

    Catalyst cannot push prefixes held in a table into the Parquet scan; spelling them as literals
    lets the reader skip row groups and partitions. Returns None for large rule sets.
    """
    rows = rules.select("bucket", "prefix").limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        return None
    mark_size(rules, len(rows))
    rows = sorted({(r.bucket, r.prefix) for r in rows}, key=repr)
    if not rows:
        return F.lit(False)
    cond = None
    for bucket, prefix in rows:
        term = (F.col("bucket") == F.lit(bucket)) & F.startswith(F.col("key"), F.lit(prefix))
        cond = term if cond is None else (cond | term)
    return cond


def match_rules(objects: DataFrame, rules: DataFrame, skip_prefix: str | None = ROTATION_OUTPUT_PREFIX) -> DataFrame:
    """Objects matched by at least one rule, with the winning rule (greatest rule_id) and every
    matching rule_id ascending. The winner's other fields are added as ``rule_<field>`` columns.

    Objects in buckets without rules and objects matched by no rule give no row.
    """
    fields = [c for c in rules.columns if c not in ("bucket",)]
    by_bucket = (rules.groupBy("bucket")
                 .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_rules")))
    by_bucket = broadcast_projection(rules, by_bucket)
    skip = F.lit(skip_prefix) if skip_prefix is not None else None
    matched = F.filter(F.col("_rules"), lambda r: selects(F.col("key"), r["prefix"], r["exclude"], skip))
    out = (objects.join(by_bucket, "bucket", "inner")
           .withColumn("_matched", matched)
           .where(F.size("_matched") > 0)
           .withColumn("_winner", F.try_element_at("_matched", F.lit(-1)))
           .withColumn("matched_rules", F.transform("_matched", lambda r: r["rule_id"]))
           .withColumn("rule_id", F.col("_winner.rule_id")))
    extra = {f"rule_{f}": F.col(f"_winner.{f}") for f in fields if f not in ("rule_id", "prefix", "exclude")}
    return out.withColumns(extra).drop("_rules", "_matched", "_winner")


def rule_scopes(objects: DataFrame, rules: DataFrame, skip_prefix: str, pass_bytes: int) -> list[tuple[int, Column]]:
    """The passes of the rules that win objects, in manifest order, each with the literal bucket and prefix its objects
    share, so that a pass for one rule scans no other bodies. Bounded by the manifest.

    If ``objects`` names the file of each row (``_file``), a rule whose files hold more than ``pass_bytes`` takes several passes.
    """
    located = "_file" in objects.columns
    won = match_rules(objects.select("bucket", "key", *["_file"] * located), rules, skip_prefix).groupBy("rule_id").agg(
        (F.collect_set("_file") if located else F.lit(None)).alias("files"))
    rows = rules.join(won, "rule_id").select("rule_id", "bucket", "prefix", "files").orderBy("rule_id").collect()
    sizes = file_bytes(objects) if located else {}
    scopes = [(r, (F.col("bucket") == r.bucket) & F.startswith(F.col("key"), F.lit(r.prefix))) for r in rows]
    return [(r.rule_id, scope & part) for r, scope in scopes
            for part in (file_passes({f: sizes[f] for f in r.files}, pass_bytes) if located else [F.lit(True)])]


def derive_targets(df: DataFrame, dest_prefix: str = ROTATION_OUTPUT_PREFIX,
                   source_label: str = "source_label") -> DataFrame:
    """Target label (rule label + '_' + source label suffix), version and key of matched rows."""
    return df.withColumns({
        "label": target_label(F.col("rule_new_label"), F.col(source_label)),
        "version": F.col("rule_new_version"),
        "target_key": F.concat(F.lit(dest_prefix), F.col("key")),
    })
