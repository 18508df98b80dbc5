"""Session-level helpers: scratch locations and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import time
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast. Rule, keyring and duplicate-key tables are
# bounded by their documents or by the listing's defects; above this the join shuffles instead.
BROADCAST_ROW_LIMIT_CONF = "sealwright.broadcast.maxRows"
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, str(DEFAULT_BROADCAST_ROW_LIMIT)))


_PROVEN: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` has at most ``limit`` rows, counted once per DataFrame object.

    The count is one extra action over a narrow table: a keyring, rules, or one that :func:`stored` has written, whose
    file footers give it.
    """
    if df in _PROVEN:
        return _PROVEN[df]
    limit = broadcast_row_limit(df.sparkSession) if limit is None else limit
    small = df.count() <= limit
    _PROVEN[df] = small
    return small


def mark_size(df: DataFrame, rows: int) -> None:
    """Record a row-count bound for ``df`` learned from an action that already ran."""
    _PROVEN[df] = rows <= broadcast_row_limit(df.sparkSession)


def inherit_size(derived: DataFrame, source: DataFrame) -> DataFrame:
    """``derived`` has no more rows than ``source`` (a projection, filter or distinct of it): reuse
    the bound already proven for ``source``, if any."""
    if source in _PROVEN:
        _PROVEN[derived] = _PROVEN[source]
    return derived


def broadcast_projection(source: DataFrame, projected: DataFrame) -> DataFrame:
    """Broadcast a projection of ``source`` when ``source`` itself is proven small."""
    return F.broadcast(projected) if is_small(source) else projected


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set. A local session without one gets a fresh temporary folder, since
    there every task shares the machine's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write a narrow intermediate table once to the shared folder and return the written table, so that neither a
    second use nor a lost executor computes it again."""
    path = f"{shared_dir(df.sparkSession)}/sealwright/tables/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """A unique id that sorts by the time it was made."""
    return f"{time.time_ns() // 1000:014x}{uuid.uuid4().hex[:6]}"
