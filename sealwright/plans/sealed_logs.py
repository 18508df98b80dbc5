"""Counting log records inside sealed objects. Bodies are opened in flight; no plaintext is written, cached or shuffled."""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.keyring import Members, reject_constant

FIELDS = ("svc", "lvl", "ts")
COUNTS = "bucket string, key string, svc string, lvl string, day string, records long"


def _number(text: str) -> int:
    """Numbers only have to be well-formed, however long they are."""
    return 0


def log_record(line: bytes) -> tuple[str, str, str] | None:
    """Service, level and day of a log line; None unless it is a strict JSON object that has each field once, as text."""
    try:
        found = json.loads(line.decode("utf-8"), object_pairs_hook=Members, parse_constant=reject_constant, parse_int=_number, parse_float=_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, Members):
        return None
    values = [[v for name, v in found if name == field] for field in FIELDS]
    if any(len(v) != 1 or not isinstance(v[0], str) for v in values):
        return None
    service, level, time = (v[0] for v in values)
    return service, level, time[:10]


def count_records(body: bytes) -> Counter:
    """Records of a body by service, level and day; a complete gzip file is unpacked as it is read."""
    def count(lines: Iterable[bytes]) -> Counter:
        return Counter(r for r in map(log_record, lines) if r is not None)

    if body[:2] == b"\x1f\x8b":
        try:
            return count(gzip.open(io.BytesIO(body)))
        except (OSError, EOFError, zlib.error):
            pass  # no complete gzip file: the bytes count as they are
    return count(io.BytesIO(body))


def sealed_log_records(opened: DataFrame) -> DataFrame:
    """Per service, level and day, the log records in the opened objects (``bucket``, ``key``, ``plaintext``) and how many objects
    hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(bucket, key, *record, n) for bucket, key, body in zip(*(c.to_pylist() for c in batch.columns))
                    for record, n in count_records(body or b"").items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "key", "svc", "lvl", "day", "records"])

    counts = opened.select("bucket", "key", "plaintext").mapInArrow(run, COUNTS)
    return counts.groupBy("svc", "lvl", "day").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("objects"))
