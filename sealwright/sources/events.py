"""Store change notifications, delivered at least once and out of order.

An event is identified by (bucket, decoded key, sequencer); redeliveries repeat every column but
``delivery_id`` and ``received_at``. Of two events of one key the greater sequencer is the later,
comparing the texts left-padded with '0' to equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import decode_event_key

EVENT_ID = ["bucket", "key", "sequencer"]
FIRST_DELIVERY_FIELDS = ["received_at", "delivery_id", "event_time", "event_name", "version_id", "size", "etag"]
CREATED, REMOVED = "ObjectCreated:", "ObjectRemoved:"


def decoded(events: DataFrame) -> DataFrame:
    """Events with ``key`` decoded from URL form ('+' is a space, %XX a UTF-8 byte)."""
    return events.withColumn("key", decode_event_key(F.col("key")))


def sequencer_order(seq: Column) -> Column:
    """A sort key equal in order to comparing sequencers zero-padded to a common length.

    Padding both texts with '0' to any common length gives the same order, so strip leading zeros
    and compare (sign, signed length, text): a longer stripped text is greater when its first
    character sorts after '0' and smaller when it sorts before '0'.
    """
    stripped = F.regexp_replace(seq, "^0+", "")
    first = F.substring(stripped, 1, 1)
    sign = F.when(stripped == "", 0).when(first > "0", 1).otherwise(-1)
    return F.struct(sign.alias("s"), (sign * F.length(stripped)).alias("n"), stripped.alias("t"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event (decoded key): its earliest delivery and the number of deliveries."""
    first = F.min(F.struct(*FIRST_DELIVERY_FIELDS))
    agg = decoded(events).groupBy(*EVENT_ID).agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*EVENT_ID, *[F.col(f"_first.{c}").alias(c) for c in FIRST_DELIVERY_FIELDS], "deliveries")


def event_lateness(events: DataFrame) -> DataFrame:
    """Per bucket: deliveries, distinct events, redeliveries, events at least 1 h / 24 h late and
    the greatest lateness (first arrival minus change time) in whole seconds."""
    per_event = first_deliveries(events).withColumn(
        "_late_us", F.unix_micros("received_at") - F.unix_micros("event_time"))
    agg = per_event.groupBy("bucket").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late_us") >= 3600 * 1_000_000).alias("late_1h"),
        F.count_if(F.col("_late_us") >= 86400 * 1_000_000).alias("late_1d"),
        F.max("_late_us").alias("_max_us"))
    return agg.select("bucket", F.col("deliveries").cast("bigint"), "events",
                      (F.col("deliveries") - F.col("events")).cast("bigint").alias("redeliveries"),
                      "late_1h", "late_1d", F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_lateness_s"))


def current_state(unique_events: DataFrame) -> DataFrame:
    """Per (bucket, key) from distinct events: whether it exists, its last change and size."""
    last = F.max(F.struct(sequencer_order(F.col("sequencer")).alias("o"), "event_name", "event_time", "size"))
    agg = unique_events.groupBy("bucket", "key").agg(last.alias("_last"), F.count(F.lit(1)).alias("events"))
    exists = F.startswith(F.col("_last.event_name"), F.lit(CREATED))
    return agg.select("bucket", "key", exists.alias("exists"), F.col("_last.event_name").alias("last_event_name"),
                      F.col("_last.event_time").alias("last_event_time"),
                      F.when(exists, F.col("_last.size")).alias("size"), "events")


def listing_reconciliation(state: DataFrame, objects: DataFrame) -> DataFrame:
    """Keys where notifications and listing disagree: created but not listed, or removed but listed."""
    listed = objects.select(F.col("bucket").alias("_lb"), F.col("key").alias("_lk"),
                            F.col("last_modified").alias("listed_last_modified"))
    j = state.join(listed, (F.col("bucket") == F.col("_lb")) & (F.col("key") == F.col("_lk")), "left")
    kind = (F.when(F.col("exists") & F.col("_lk").isNull(), "not_listed")
            .when(~F.col("exists") & F.col("_lk").isNotNull(), "removed_but_listed"))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("bucket", "key", "kind", "last_event_name", "last_event_time",
                    F.when(F.col("kind") == "removed_but_listed", F.col("listed_last_modified")).alias("listed_last_modified")))


def hourly_volume(unique_events: DataFrame) -> DataFrame:
    """Per bucket and UTC hour of change: objects created, bytes created and removals."""
    created = F.startswith(F.col("event_name"), F.lit(CREATED))
    removed = F.startswith(F.col("event_name"), F.lit(REMOVED))
    agg = unique_events.groupBy("bucket", F.window("event_time", "1 hour").alias("w")).agg(
        F.count_if(created).alias("created"), F.sum(F.when(created, F.coalesce(F.col("size"), F.lit(0)))).alias("bytes"),
        F.count_if(removed).alias("removed"))
    return agg.select("bucket", F.col("w.start").alias("window_start"), F.col("created").cast("bigint"),
                      F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"), F.col("removed").cast("bigint"))
