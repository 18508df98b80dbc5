"""Streaming dedupe, hourly volume and per-key state of store notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import events as ev

BATCH_COL = "_batch_id"


def read_notifications(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notification files (Parquet) landing in ``source``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _upsert_by_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)
    return write


def run_to_completion(stream: DataFrame, output: str, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; state and progress live in ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(_upsert_by_batch(output))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The final result of an update-mode job: per key, the row of the greatest batch id."""
    rows = spark.read.parquet(output)
    others = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_row"))
    cols = {c: F.col(c) if c in keys else F.col(f"_row.{c}") for c in rows.columns if c != BATCH_COL}
    return last.select(*[v.alias(k) for k, v in cols.items()])


def dedupe_stream(notifications: DataFrame) -> DataFrame:
    """Per event (bucket, decoded key, sequencer): earliest delivery so far and delivery count."""
    first = F.min(F.struct(*ev.FIRST_DELIVERY_FIELDS))
    agg = ev.decoded(notifications).groupBy(*ev.EVENT_ID).agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*ev.EVENT_ID, *[F.col(f"_first.{c}").alias(c) for c in ev.FIRST_DELIVERY_FIELDS], "deliveries")


def unique_events_stream(notifications: DataFrame) -> DataFrame:
    """Each event once, on its first delivery seen; redeliveries are dropped by streaming state."""
    return ev.decoded(notifications).dropDuplicates(ev.EVENT_ID)


def hourly_volume_stream(notifications: DataFrame) -> DataFrame:
    """Hourly created/bytes/removed per bucket, updated whenever (late) events arrive."""
    return ev.hourly_volume(unique_events_stream(notifications))


def current_state_stream(notifications: DataFrame) -> DataFrame:
    """Per-key last change and existence, kept across micro-batches and restarts."""
    return ev.current_state(unique_events_stream(notifications))


def run_dedupe(spark: SparkSession, source: str, schema, output: str, checkpoint: str, **kw) -> DataFrame:
    run_to_completion(dedupe_stream(read_notifications(spark, source, schema, **kw)), output, checkpoint)
    return latest_per_key(spark, output, ev.EVENT_ID)


def run_hourly_volume(spark: SparkSession, source: str, schema, output: str, checkpoint: str, **kw) -> DataFrame:
    run_to_completion(hourly_volume_stream(read_notifications(spark, source, schema, **kw)), output, checkpoint)
    return latest_per_key(spark, output, ["bucket", "window_start"])


def run_current_state(spark: SparkSession, source: str, schema, output: str, checkpoint: str, **kw) -> DataFrame:
    run_to_completion(current_state_stream(read_notifications(spark, source, schema, **kw)), output, checkpoint)
    return latest_per_key(spark, output, ["bucket", "key"])
