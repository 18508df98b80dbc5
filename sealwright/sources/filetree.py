"""Objects stored as a file tree: ``<root>/<bucket>/<key>``, one file per object.

Spark's ``binaryFile`` source skips empty files and names starting with '_' or '.', and cannot
write, so listing, reading and writing run in ``mapInArrow`` tasks over ``pyarrow.fs``. Only the
top-level bucket folders are listed on the driver; the rest is listed in rounds that spread the folders found
so far over tasks, and bodies are read after the (narrow) listing has been spread as well. Writes go to a temporary
file under ``<root>/_incomplete`` and are renamed into place, so a file is complete or absent.
Files are opened without compression whatever their name ends with.

Sealed files hold a 4-byte big-endian header length, a JSON header (metadata and wrapped key)
and the sealed body.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..functions.paths import unsafe_reasons
from ..session import stored

INCOMPLETE = "_incomplete"
LISTING_SCHEMA = "bucket string, key string, file_size long"
WRITE_RESULT_SCHEMA = "bucket string, key string, path string, written boolean, error string"
SEALED_FIELDS = ["size", "content_type", "content_md5", "sse_key_id", "user_metadata", "wrapped_key", "source_key",
                 "rule_id", "label", "version", "source_label", "source_version"]


def _filesystem(root: str):
    if root.startswith("file:/"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    filesystem, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


def list_buckets(root: str) -> list[str]:
    """Top-level folders of a tree: the buckets (bounded by the number of buckets)."""
    filesystem, base = _filesystem(root)
    infos = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory and i.base_name != INCOMPLETE)


_LISTING_ARROW = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("file_size", pa.int64()),
                            ("folder", pa.string())])


def _list_task(root: str, most: int):
    """List folders of the tree from the top down, file by file. Once a folder has given ``most`` entries, those of its
    sub-folders that are still to be listed come back as rows with ``folder`` set, for other tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        rows = []
        for batch in batches:
            for bucket, folder in zip(batch.column("bucket").to_pylist(), batch.column("folder").to_pylist()):
                top, waiting, seen = f"{base}/{bucket}", deque([folder]), 0
                while waiting and seen < most:
                    start = waiting.popleft()
                    selector = pafs.FileSelector(f"{top}/{start}" if start else top, allow_not_found=True)
                    for info in filesystem.get_file_info(selector):
                        seen += 1
                        name = info.path[len(top) + 1:]
                        if info.type == pafs.FileType.Directory:
                            waiting.append(name)
                        elif info.type == pafs.FileType.File:
                            rows.append((bucket, name, info.size, None))
                        if len(rows) >= LISTING_BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LISTING_ARROW)], schema=_LISTING_ARROW)
                            rows = []
                rows += [(bucket, None, None, name) for name in waiting]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LISTING_ARROW)], schema=_LISTING_ARROW)
    return run


def listing_tasks(folders: int) -> int:
    """A few folders may be large, so each gets a task of its own. Many share tasks, as each task costs a file and a reply to the driver."""
    return min(folders, max(LISTING_TASKS, folders // FOLDERS_PER_TASK))


def list_files(spark: SparkSession, root: str, most: int = 20_000) -> DataFrame:
    """Every file of the tree, empty and hidden ones included: (bucket, key, file_size).

    A task lists about ``most`` entries of a folder and leaves the sub-folders behind them to the next round, so a
    folder that holds most of the files is listed by many tasks. Small trees take one round.
    """
    buckets = list_buckets(root)
    if not buckets:
        return spark.createDataFrame([], LISTING_SCHEMA)
    files = []
    folders, count = spark.createDataFrame([(b, None) for b in buckets], "bucket string, folder string"), len(buckets)
    while count:
        spread = folders.repartition(listing_tasks(count))
        found = stored(spread.mapInArrow(_list_task(root, most), f"{LISTING_SCHEMA}, folder string"))
        files.append(found.where(F.col("folder").isNull()).select("bucket", "key", "file_size"))
        folders = found.where(F.col("folder").isNotNull()).select("bucket", "folder")
        count = folders.count()
    return reduce(DataFrame.union, files)


OUTPUT_BATCH_BYTES = 64 * 1024 * 1024
LISTING_BATCH_ROWS = 100_000
LISTING_TASKS, FOLDERS_PER_TASK = 200, 1_000
_RAW_ARROW = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("raw", pa.binary())])


def _read_task(root: str):
    """Read whole files; output batches are cut at about 64 MB of bodies, whatever the input size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        out = {"bucket": [], "key": [], "raw": []}
        held = 0
        for batch in batches:
            for bucket, key in zip(batch.column("bucket").to_pylist(), batch.column("key").to_pylist()):
                with filesystem.open_input_stream(f"{base}/{bucket}/{key}", compression=None) as f:
                    body = f.read()
                out["bucket"].append(bucket)
                out["key"].append(key)
                out["raw"].append(body)
                held += len(body)
                if held >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=_RAW_ARROW)
                    out, held = {"bucket": [], "key": [], "raw": []}, 0
        if out["key"]:
            yield pa.RecordBatch.from_pydict(out, schema=_RAW_ARROW)
    return run


TARGET_TASK_BYTES = 128 * 1024 * 1024


def read_files(listing: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Whole bytes of each listed file as ``raw``. The (narrow) listing is spread over enough tasks
    for about 128 MB of bodies each before any body is read; bodies are never shuffled."""
    if partitions is None:
        total = listing.agg(F.coalesce(F.sum("file_size"), F.lit(0)).alias("b")).first().b
        partitions = max(listing.sparkSession.sparkContext.defaultParallelism, -(-int(total) // TARGET_TASK_BYTES))
    spread = listing.select("bucket", "key").repartition(partitions, "bucket", "key")
    return spread.mapInArrow(_read_task(root), "bucket string, key string, raw binary")


def _write_task(root: str, keep: list[str], arrow_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        staging = f"{base}/{INCOMPLETE}"
        filesystem.create_dir(staging, recursive=True)
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in ("bucket", "key", "data", "_write")}
            paths, written, errors = [], [], []
            for bucket, key, data, wanted in zip(cols["bucket"], cols["key"], cols["data"], cols["_write"]):
                if not wanted:
                    paths.append(None)
                    written.append(False)
                    errors.append(None)
                    continue
                final = f"{base}/{bucket}/{key}"
                tmp = f"{staging}/{uuid.uuid4().hex}"
                try:
                    with filesystem.open_output_stream(tmp, compression=None) as f:
                        f.write(data or b"")
                    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
                    filesystem.move(tmp, final)
                    paths.append(f"{bucket}/{key}")
                    written.append(True)
                    errors.append(None)
                except OSError as exc:
                    paths.append(None)
                    written.append(False)
                    errors.append(str(exc))
            out = {"bucket": cols["bucket"], "key": cols["key"], "path": paths, "written": written, "error": errors}
            out.update({c: batch.column(c).to_pylist() for c in keep})
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
    return run


def write_files(df: DataFrame, root: str, data: str = "data", keep: tuple[str, ...] = (),
                only_where: Column | None = None) -> DataFrame:
    """Write column ``data`` of each row to ``<root>/<bucket>/<key>`` atomically (temporary file,
    then rename). Rows failing ``only_where`` and rows with unsafe keys get no file. Returns one row
    per input row: path written (or null), written flag, error (for unsafe keys, what is wrong with them) and the
    ``keep`` columns, so a report needs no second pass over the bodies. Lazy: run an action on the result to write."""
    rows = df.withColumn("_reasons", unsafe_reasons(F.col("key")))
    wanted = F.size("_reasons") == 0
    if only_where is not None:
        wanted = wanted & F.coalesce(only_where, F.lit(False))
    keep = (*keep, "_reasons")
    prepared = rows.select("bucket", "key", F.col(data).alias("data"), wanted.alias("_write"), *keep)
    kept = prepared.select(*keep).schema
    out_schema = StructType([StructField("bucket", StringType()), StructField("key", StringType()),
                             StructField("path", StringType()), StructField("written", BooleanType()),
                             StructField("error", StringType()), *kept.fields])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    result = prepared.mapInArrow(_write_task(root, list(keep), arrow_schema), out_schema)
    unsafe = F.when(F.size("_reasons") > 0, F.concat(F.lit("unsafe key: "), F.array_join("_reasons", ", ")))
    return result.withColumn("error", F.coalesce("error", unsafe)).drop("_reasons")


def _arrow_type(t):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(t)


def _header_task(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        for batch in batches:
            buckets, keys = batch.column("bucket").to_pylist(), batch.column("key").to_pylist()
            headers = []
            for bucket, key in zip(buckets, keys):
                with filesystem.open_input_file(f"{base}/{bucket}/{key}") as f:
                    n = int.from_bytes(f.read_at(4, 0), "big") if f.size() >= 4 else 0
                    headers.append(f.read_at(n, 4) if n else b"")
            yield pa.RecordBatch.from_pydict({"bucket": buckets, "key": keys, "raw": headers},
                                             schema=pa.schema([("bucket", pa.string()), ("key", pa.string()),
                                                               ("raw", pa.binary())]))
    return run


def read_file_metadata(listing: DataFrame, root: str) -> DataFrame:
    """Metadata of sealed files from their headers only (two small reads per file, no body)."""
    spread = listing.select("bucket", "key").repartition(listing.sparkSession.sparkContext.defaultParallelism,
                                                         "bucket", "key")
    headers = spread.mapInArrow(_header_task(root), "bucket string, key string, raw binary")
    prefixed = headers.withColumn("raw", F.concat(F.unhex(F.lpad(F.hex(F.length("raw")), 8, "0")), F.col("raw")))
    return parse_sealed_files(prefixed).drop("content")


def sealed_file_bytes(df: DataFrame) -> DataFrame:
    """Add ``data`` = 4-byte header length + JSON header + sealed body, built with Spark SQL."""
    header = F.to_json(F.struct(*[F.hex(F.col(c)).alias(c) if c == "wrapped_key" else F.col(c)
                                  for c in SEALED_FIELDS if c in df.columns]))
    header_bytes = F.encode(header, "UTF-8")
    length = F.unhex(F.lpad(F.hex(F.length(header_bytes)), 8, "0"))
    return df.withColumn("data", F.concat(length, header_bytes, F.coalesce(F.col("content"), F.lit(b""))))


def parse_sealed_files(files: DataFrame) -> DataFrame:
    """Split raw sealed files back into metadata columns, ``wrapped_key`` and ``content``."""
    n = F.conv(F.hex(F.substring(F.col("raw"), 1, 4)), 16, 10).cast("int")
    header = F.decode(F.substring(F.col("raw"), 5, n), "UTF-8")
    schema = ("size bigint, content_type string, content_md5 string, sse_key_id string, "
              "user_metadata map<string,string>, wrapped_key string, source_key string, rule_id int, "
              "label string, version string, source_label string, source_version string")
    parsed = files.withColumn("_n", n).withColumn("_h", F.from_json(header, schema))
    body = F.expr("substring(raw, 5 + _n)")
    return parsed.select("bucket", "key", *[F.col(f"_h.{c}").alias(c) for c in
                                            ("size", "content_type", "content_md5", "sse_key_id", "user_metadata",
                                             "source_key", "rule_id", "label", "version", "source_label",
                                             "source_version")],
                         F.unhex(F.col("_h.wrapped_key")).alias("wrapped_key"), body.alias("content"))
