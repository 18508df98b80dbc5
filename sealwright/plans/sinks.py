"""Committing sealed objects to a destination, as a whole or not at all.

A run computes every selected row once - sealing draws fresh keys, so it must never be computed
twice - and writes it in one job to ``<dest>/_runs/run=<run_id>``, partitioned by outcome and bucket:
``sealed`` bodies, ``removed`` copies (rows without a body) and ``rejected`` rows with their status.

What a destination holds is what its newest commit record says: a small file under ``<dest>/_commits``
that names the folders of all runs that count. A run shows up at once when its record is written; a run that stopped before
has no effect, and no data file is ever moved or changed. Where several runs wrote an object, the run that began
last counts. Each copy names the version of the source it was made of, so a rerun writes only what is new or
has changed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.envelope import ObjectsRejected
from ..operators.marks import equal, first_of_each, locate, look_up, rows_in
from ..operators.metadata import SOURCE_MARKS
from ..session import new_run_id, stored

SEALED, REMOVED, REJECTED = "sealed", "removed", "rejected"
TASK_BYTES = 512 << 20   # bodies for one task where few tasks may run at once


@dataclass(frozen=True)
class Run:
    dest: str
    run_id: str

    @property
    def folder(self) -> str:
        return f"{self.dest}/_runs/run={self.run_id}"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _same_or_nested(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def check_destination(dest: str, sources: list[str]) -> None:
    """Refuse a destination that is, contains or lies inside a table being read."""
    for src in sources:
        if src and _same_or_nested(dest, src):
            raise ValueError(f"destination {dest!r} overlaps the input {src!r}")


def _read_parts(spark: SparkSession, paths: list[str], base: str) -> DataFrame:
    """Read a partitioned table whose partition values stay text, digits or not."""
    reader = spark.read.option("basePath", base)
    found = reader.parquet(*paths).schema
    fields = [StructField(f.name, StringType()) if f.name in ("run", "outcome", "bucket") else f for f in found.fields]
    return reader.schema(StructType(fields)).parquet(*paths)


def _records(spark: SparkSession, dest: str) -> list[int]:
    """Numbers of the commit records of a destination, newest first."""
    fs, folder = _fs(spark, f"{dest}/_commits")
    if not fs.exists(folder):
        return []
    return sorted((int(s.getPath().getName().removesuffix(".json")) for s in fs.listStatus(folder)
                   if s.getPath().getName().endswith(".json")), reverse=True)


def _folders(spark: SparkSession, dest: str, records: list[int]) -> list[str]:
    """The folders that count by the newest complete record; a record cut off while it was written is none."""
    for number in records:
        fs, path = _fs(spark, f"{dest}/_commits/{number:010}.json")
        stream = fs.open(path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        try:
            return json.loads(text)["folders"]
        except ValueError:
            continue
    return []


def record_commit(spark: SparkSession, run: Run, replace: bool | list[str] = False) -> None:
    """Make what ``run`` wrote count, in one step; with ``replace``, nothing else counts any longer, or all but the folders given.

    The record's file is created only if no other job took its number; else the new state is read and the run is added to
    that. A run without sealed or removed rows changes nothing, unless it replaces everything.
    """
    new = [f"run={run.run_id}/outcome={o}" for o in (SEALED, REMOVED) if path_exists(spark, f"{run.folder}/outcome={o}")]
    while new or replace:
        records = _records(spark, run.dest)
        held = _folders(spark, run.dest, records)
        folders = [f for f in held if not replace or replace is not True and f not in replace] + new
        fs, path = _fs(spark, f"{run.dest}/_commits/{max(records, default=0) + 1:010}.json")
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as taken:
            if "FileAlreadyExists" not in str(taken.java_exception.getClass().getName()):
                raise
            continue
        stream.write(bytearray(json.dumps({"folders": folders}).encode()))
        stream.close()
        return


def read_destination(spark: SparkSession, dest: str, located: bool = False) -> DataFrame | None:
    """The sealed objects that a destination holds, or None when nothing was committed yet; with ``located``, also the file of each."""
    dest = dest.rstrip("/")
    folders = _folders(spark, dest, _records(spark, dest))
    if not folders:
        return None
    base = f"{dest}/_runs"
    rows = _read_parts(spark, [f"{base}/{f}" for f in folders], base)
    columns = [c for c in rows.columns if c not in ("run", "outcome")] + ["_file"] * located
    if len(folders) == 1:
        return (locate(rows) if located else rows).where(F.col("outcome") == SEALED).select(columns)
    # Run ids sort by the time they were made; with each digit's complement, the newest comes first.
    newest = F.translate("run_id", "0123456789abcdef", "fedcba9876543210")
    return first_of_each(locate(rows), ["bucket", "key"], newest).where(F.col("outcome") == SEALED).select(columns)


def pending(spark: SparkSession, rows: DataFrame, dest: str, key: str = "target_key", same: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose target ``dest`` does not hold yet, or holds with other values in ``same`` or of another source version.

    The narrow columns decide; bodies are read once, afterwards, for the pending rows alone.
    """
    done = read_destination(spark, dest)
    if done is None:
        return rows
    columns = {"bucket": "bucket", key: "key", **{c: c for c in same}}
    columns |= {own: mark for own, mark in SOURCE_MARKS.items() if own in rows.columns and mark in done.columns}
    wanted = stored(rows.select(*(F.col(own).alias(f"_todo_{own}") for own in columns)).distinct())
    held = stored(done.select(*(F.col(c).alias(f"_done_{own}") for own, c in columns.items())).distinct())
    match = equal({f"_todo_{own}": f"_done_{own}" for own in columns})
    todo, others = stored(wanted.join(held, match, "left_anti")), stored(wanted.join(held, match, "left_semi"))
    return rows_in(rows, todo, others, {own: f"_todo_{own}" for own in columns})


def commit_run(spark: SparkSession, rows: DataFrame, dest: str, on_error: str = "fail",
               run_id: str | None = None, replace: bool = False) -> Run:
    """Write one run's rows (status, sealed body or none) and make the sealed ones count.

    A row of status ``removed`` takes the copy at its key back; with ``replace``, the run's rows take the place of
    everything that the destination held. In ``fail`` mode nothing reaches the destination
    when any row is not ok; the run folder then holds the report of what was refused and
    :class:`ObjectsRejected` is raised.
    """
    run = Run(dest.rstrip("/"), run_id or new_run_id())
    outcome = F.when(F.col("status") == "ok", SEALED).when(F.col("status") == REMOVED, REMOVED).otherwise(REJECTED)
    staged = rows.withColumns({
        "outcome": outcome,
        "content": F.when(F.col("status") == "ok", F.col("content")),
        "wrapped_key": F.when(F.col("status") == "ok", F.col("wrapped_key") if "wrapped_key" in rows.columns else F.lit(None).cast("binary")),
        "run_id": F.lit(run.run_id),
    })
    staged.write.partitionBy("outcome", "bucket").parquet(run.folder)
    if on_error == "fail":
        rejected = read_run(spark, run, REJECTED)
        if rejected is not None and rejected.limit(1).count() > 0:
            fs, sealed = _fs(spark, f"{run.folder}/outcome={SEALED}")
            fs.delete(sealed, True)  # this run's own bodies, which no record names
            raise ObjectsRejected(f"run {run.run_id}: some objects are not ok; see {run.folder}/outcome={REJECTED}")
    record_commit(spark, run, replace)
    return run


def compact(spark: SparkSession, dest: str, file_bytes: int = 128 << 20) -> Run | None:
    """Write what a destination holds anew, in files of about ``file_bytes``, so that later reads open few of them.

    Many small runs, such as micro-batches, leave many small files. The listed sizes say how many files each bucket
    needs before any body is read. Runs that commit meanwhile stay in force. None if there is only one folder to read.
    """
    dest = dest.rstrip("/")
    folders = _folders(spark, dest, _records(spark, dest))
    if len(folders) < 2:
        return None
    rows, run = read_destination(spark, dest), Run(dest, new_run_id())
    files = stored(rows.groupBy("bucket").agg(F.ceil(F.sum(F.coalesce("size", F.lit(0)) + 1) / file_bytes).alias("_files")))
    total = files.agg(F.sum("_files")).first()[0] or 1
    dealt = look_up(rows, files.withColumnRenamed("bucket", "_b"), {"bucket": "_b"}).withColumn("_file", F.pmod(F.xxhash64("key"), "_files"))
    spread = dealt.repartitionByRange(int(total), "bucket", "_file").select(*rows.columns, F.lit(SEALED).alias("outcome"))
    spread.write.partitionBy("outcome", "bucket").parquet(run.folder)  # each row keeps the id of its run, and so its age
    record_commit(spark, run, replace=folders)
    return run


def read_run(spark: SparkSession, run: Run, outcome: str) -> DataFrame | None:
    path = f"{run.folder}/outcome={outcome}"
    if not path_exists(spark, path):
        return None
    try:
        return _read_parts(spark, [path], run.folder)
    except AnalysisException:  # the folder holds no data files
        return None


def read_rejected(spark: SparkSession, dest: str) -> DataFrame | None:
    """What the runs into ``dest`` refused: ``bucket``, ``source_key``, ``status``, one row per object."""
    base = f"{dest.rstrip('/')}/_runs"
    fs, folder = _fs(spark, base)
    runs = [str(s.getPath().getName()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
    paths = [f"{base}/{run}/outcome={REJECTED}" for run in runs if path_exists(spark, f"{base}/{run}/outcome={REJECTED}")]
    if not paths:
        return None
    return _read_parts(spark, paths, base).groupBy("bucket", "source_key").agg(F.max_by("status", "run_id").alias("status"))
