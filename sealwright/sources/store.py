"""The object listing: raw rows, the latest version of every object, scans and body reads.

A raw listing repeats rows (copies equal in bucket, key and last_modified) and keeps older
versions of a key. Every job works on the *latest* row per (bucket, key). Deduplicating with a
window or ``dropDuplicates`` would shuffle every row, bodies included. Instead a narrow
aggregation over (bucket, key, last_modified, file, row index) picks the one surviving row of each
key that has more than one row, and the scan of the bodies drops the others by file and row number;
single-row keys - nearly all of them - pass straight through. Listings without bodies take one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.marks import first_of_each, locate, look_up
from ..session import stored

OBJECT_COLUMNS = ["bucket", "key", "version_id", "last_modified", "size", "content_type",
                  "content_md5", "sse_key_id", "user_metadata"]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing rows from a Parquet table of objects (one row per listed object version)."""
    return spark.read.parquet(path)


def latest_objects(raw: DataFrame, columns: list[str] | None = None, with_content: bool = False) -> DataFrame:
    """The latest row of every (bucket, key); copies count once. Bodies only when asked for.

    ``columns`` defaults to the listing's metadata columns; other columns of ``raw`` (such as a
    ``wrapped_key``) may be listed too, and ``_file``, the file that holds the row. Requires a file-based source (Parquet) so that each row
    has a stable ``_metadata.file_path`` and ``_metadata.row_index`` to tell copies apart.
    """
    cols = list(columns or OBJECT_COLUMNS)
    if with_content and "content" not in cols:
        cols.append("content")
    located = locate(raw)
    # Greatest last_modified first, then the first copy by file and row position.
    newest = -F.unix_micros("last_modified")
    if "content" not in cols:
        order = F.struct(newest.alias("t"), F.col("_file").alias("f"), F.col("_row").alias("r"))
        latest = located.groupBy("bucket", "key").agg(F.min_by(F.struct(*cols), order).alias("_latest"))
        return latest.select(*(c if c in ("bucket", "key") else F.col(f"_latest.{c}") for c in cols))
    return first_of_each(located, ["bucket", "key"], newest).select(*cols)


def scan_objects(objects: DataFrame, bucket: str | None, prefix: str = "") -> DataFrame:
    """Objects of ``bucket`` whose key starts with ``prefix``: a literal string prefix, not a folder."""
    cond = F.startswith(F.col("key"), F.lit(prefix))
    if bucket is not None:
        cond = (F.col("bucket") == F.lit(bucket)) & cond
    return objects.where(cond)


PUSHDOWN_KEYS = 10_000


def latest_for_keys(raw: DataFrame, keys: DataFrame, columns: list[str] | None = None,
                    with_content: bool = True) -> DataFrame:
    """Latest rows of the listed (bucket, key) pairs only. A listing of at most 10,000 keys becomes
    literal IN predicates on the scan, so Parquet skips row groups rather than reading every body."""
    asked = stored(keys.select(F.col("bucket").alias("_b"), F.col("key").alias("_k")).distinct())
    scan = raw
    wanted = asked.limit(PUSHDOWN_KEYS + 1).collect()
    if len(wanted) <= PUSHDOWN_KEYS:
        scan = raw.where(F.col("bucket").isin(sorted({r["_b"] for r in wanted})) & F.col("key").isin(sorted({r["_k"] for r in wanted}))
                         if wanted else F.lit(False))
    latest = latest_objects(scan, columns, with_content=with_content)
    found = look_up(latest, asked, {"bucket": "_b", "key": "_k"})
    return found.where(F.col("_k").isNotNull()).select(latest.columns)


def read_objects(raw: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Body of each listed object, from the latest row of that object; byte for byte."""
    if listing is None:
        return latest_objects(raw, ["bucket", "key", "size"], with_content=True)
    return latest_for_keys(raw, listing, ["bucket", "key", "size"])


def read_object_metadata(raw: DataFrame, bucket: str | None = None, prefix: str = "") -> DataFrame:
    """User metadata, declared MD5 and server-side key id of each object, without the body."""
    meta = latest_objects(raw, ["bucket", "key", "content_type", "content_md5", "sse_key_id", "user_metadata"])
    return scan_objects(meta, bucket, prefix)
