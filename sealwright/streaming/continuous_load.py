"""Continuous load: seal objects as their creation notifications arrive.

Each micro-batch of creation events is decoded and reduced to its keys, joined with the listing
(bodies included) and the load rules, sealed and committed with the same sink as batch loads. Objects
whose current version is already committed are skipped, so redelivered and late events and replayed
batches write nothing twice, while a new version replaces the copy of the old one. Events whose key is not
listed are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import load as load_plans
from ..plans import sinks
from ..plans.rotation import final_report, verify_outputs
from ..session import stored
from ..sources import store
from ..sources import events as ev


def created_keys_stream(notifications: DataFrame) -> DataFrame:
    """(bucket, decoded key) of each creation event."""
    created = ev.decoded(notifications).where(F.startswith(F.col("event_name"), F.lit(ev.CREATED)))
    return created.select("bucket", "key")


def run_continuous_load(spark: SparkSession, notifications: DataFrame, raw: DataFrame, rules: DataFrame,
                        keyring: DataFrame, dest: str, checkpoint: str, unlisted_report: str) -> None:
    """Run the stream over everything available now; committed objects land in ``dest``.

    ``raw`` is the store listing (with bodies) as a file-based table."""
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        keys = stored(batch.distinct())
        listed = store.latest_for_keys(raw, keys, ["bucket", "key"], with_content=False)
        unlisted = keys.join(listed, ["bucket", "key"], "left_anti").withColumn("batch_id", F.lit(batch_id))
        unlisted.write.mode("append").parquet(unlisted_report)
        load_plans.run_load(spark, store.latest_for_keys(raw, keys), rules, keyring, dest, on_error="report")

    query = (created_keys_stream(notifications).writeStream.outputMode("append").foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def continuous_load_report(spark: SparkSession, dest: str, plan: DataFrame, keyring: DataFrame) -> DataFrame:
    """Final state after the stream: one row per created, listed and selected object."""
    rejected = sinks.read_rejected(spark, dest)
    committed = sinks.read_destination(spark, dest)
    verified = verify_outputs(committed, keyring) if committed is not None else None
    report = final_report(plan, rejected, verified,
                          ["bucket", "source_key", "key", "rule_id", "label", "version", "sse_key_id", "status",
                           "size", "sealed_size", "plaintext_md5"])
    # Planned objects that no batch reached (no creation event processed) are not part of the result.
    return report.where(F.col("status") != "not_committed")
