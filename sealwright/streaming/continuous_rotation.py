"""Continuous rotation: rotated copies follow their sources, from the store's change notifications.

State keeps the last change of each key by its sequencer, so redelivered, late and reordered events change nothing. Each
micro-batch looks at the keys it touched: it seals a copy of what exists and has no current one, and takes back the
copies of what was removed, in one commit. A batch that runs again after a failure finds its work done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.selection import ROTATION_OUTPUT_PREFIX, match_rules
from ..plans import rotation, sinks
from ..session import stored
from ..sources import events as ev
from ..sources import store

NOT_LISTED = "not_listed"


def last_changes_stream(notifications: DataFrame) -> DataFrame:
    """Per (bucket, decoded key), whether it exists after its last change so far."""
    last = F.max(F.struct(ev.sequencer_order(F.col("sequencer")).alias("o"), "event_name"))
    changes = ev.decoded(notifications).groupBy("bucket", "key").agg(last.alias("last"))
    return changes.select("bucket", "key", F.startswith(F.col("last.event_name"), F.lit(ev.CREATED)).alias("exists"))


def follow(spark: SparkSession, changes: DataFrame, raw: DataFrame, rules: DataFrame, keyring: DataFrame, dest: str,
           dest_prefix: str = ROTATION_OUTPUT_PREFIX) -> sinks.Run:
    """Bring the copies of the keys in ``changes`` (``bucket``, ``key``, ``exists``) in step with the sealed store ``raw``.

    Objects that cannot be rotated stand in the run's rejected rows with their status, ``not_listed`` if they are gone.
    """
    changes = stored(changes.select("bucket", "key", "exists"))
    existing, columns = changes.where("exists"), store.OBJECT_COLUMNS + ["wrapped_key"]
    objects = store.latest_for_keys(raw, existing, columns)
    rows = rotation.rotate_objects(rotation.pending_objects(spark, objects, rules, dest, dest_prefix), rules, keyring, dest_prefix)
    listed = store.latest_for_keys(raw, existing, ["bucket", "key"], with_content=False)
    absent = match_rules(existing.join(listed, ["bucket", "key"], "left_anti"), rules, dest_prefix)
    gone = changes.where("not exists").select("bucket", "key", F.lit(sinks.REMOVED).alias("status")).union(
        absent.select("bucket", "key", F.lit(NOT_LISTED)))
    gone = gone.select("bucket", F.concat(F.lit(dest_prefix), F.col("key")).alias("key"), F.col("key").alias("source_key"), "status")
    held = sinks.read_destination(spark, dest)
    if held is None:
        gone = gone.where(F.col("status") != sinks.REMOVED)
    else:  # only what has a copy needs one taken back
        copies = held.select("bucket", "key", F.lit(True).alias("_held"))
        gone = gone.join(copies, ["bucket", "key"], "left").where((F.col("status") != sinks.REMOVED) | F.col("_held")).drop("_held")
    return sinks.commit_run(spark, rows.unionByName(gone, allowMissingColumns=True), dest, on_error="report")


def run_continuous_rotation(spark: SparkSession, notifications: DataFrame, raw: DataFrame, rules: DataFrame, keyring: DataFrame,
                            dest: str, checkpoint: str, dest_prefix: str = ROTATION_OUTPUT_PREFIX) -> None:
    """Follow everything available now, then stop; a later call with the same ``checkpoint`` goes on from there."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        follow(spark, batch, raw, rules, keyring, dest, dest_prefix)

    query = (last_changes_stream(notifications).writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
