"""Choosing wide rows (object bodies, texts) by key without moving them.

What decides is a narrow table. While it is small enough to be broadcast, one scan of the wide rows does. Beyond that
rows are split by whether their key may be in the table. The table's keys set bits in a bitmap of fixed size, which every task gets. A row whose bit is not set is
surely not in the table, so wide rows (object bodies, texts) need to be shuffled only where the exact join
matters. More keys than bits make the split less sharp, never wrong.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import is_small, stored

BITS = 1 << 30   # 128 MB at most; a few keys take 4 kB each


def split_by_keys(rows: DataFrame, keys: DataFrame, on: dict[str, str], bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be in ``keys``, and those whose key surely is not.

    ``on`` maps columns of ``rows`` to those of ``keys``, which must have the same types; nulls equal nulls.
    """
    def code(columns) -> Column:
        return F.pmod(F.xxhash64(*(F.col(c) for c in columns)), F.lit(bits)) + 1

    bitmaps = (keys.select(code(on.values()).alias("_code")).groupBy(F.bitmap_bucket_number("_code").alias("_slot"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_code")).alias("_bits")))
    place = F.bitmap_bit_position(code(on))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(code(on)) == F.col("_slot"), "left")
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def equal(columns: dict[str, str]) -> Column:
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in columns.items()))


def locate(rows: DataFrame) -> DataFrame:
    """Rows of a file-based table with the place of each: ``_file`` and ``_row`` tell even equal rows apart."""
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def file_passes(files: dict[str, int], most: int) -> list[Column]:
    """Conditions on ``_file`` that deal ``files`` (path: bytes) out to passes of up to ``most`` bytes, so that a few tasks
    can read a table of any size in turn. A pass opens no other files. A larger file has a pass of its own."""
    passes, held = [[]], 0
    for path, size in sorted(files.items()):
        if passes[-1] and held + size > most:
            passes.append([])
            held = 0
        passes[-1].append(path)
        held += size
    return [F.col("_file").isin(p) for p in passes if p]


def file_bytes(located: DataFrame) -> dict[str, int]:
    """Bytes of the bodies in each file, by their listed ``size``: as many entries as Spark lists files."""
    return {r["_file"]: r["b"] for r in located.groupBy("_file").agg(F.sum(F.coalesce("size", F.lit(0))).alias("b")).collect()}


def look_up(rows: DataFrame, table: DataFrame, on: dict[str, str]) -> DataFrame:
    """``rows`` with the columns of a narrow, written ``table`` without repeated keys; null where it lacks a row's key."""
    if is_small(table):
        return rows.join(F.broadcast(table), equal(on), "left")
    perhaps, surely_not = split_by_keys(rows, table, on)
    return surely_not.unionByName(perhaps.join(table, equal(on), "left"), allowMissingColumns=True)


def first_of_each(located: DataFrame, keys: list[str], by: Column) -> DataFrame:
    """For each key the row that comes first by ``by``, then by file and row. Single rows pass as they are."""
    renamed = [F.col(c).alias(f"_key_{c}") for c in keys]
    order = F.struct(by.alias("by"), F.col("_file").alias("f"), F.col("_row").alias("r"))
    several = stored(located.groupBy(*renamed).agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_pick"))
                     .where("_rows > 1").select(*(f"_key_{c}" for c in keys), "_pick.f", "_pick.r"))
    keep = F.col("f").isNull() | ((F.col("_file") == F.col("f")) & (F.col("_row") == F.col("r")))
    return look_up(located, several, {c: f"_key_{c}" for c in keys}).where(keep).select(located.columns)


def rows_in(rows: DataFrame, keys: DataFrame, others: DataFrame, on: dict[str, str]) -> DataFrame:
    """The rows whose key is in ``keys``. ``others`` holds all other keys that rows have, and maybe more.

    Both are narrow tables, already written, without repeated keys. If either is small, one scan of ``rows`` does; else
    two bitmaps decide for nearly every row, and only rows that both leave open are joined.
    """
    if is_small(keys):
        return rows.join(F.broadcast(keys), equal(on), "left_semi")
    if is_small(others):
        return rows.join(F.broadcast(others), equal(on), "left_anti")
    perhaps_other, surely = split_by_keys(rows, others, on)
    perhaps_both, _ = split_by_keys(perhaps_other, keys, on)
    return surely.union(perhaps_both.join(keys, equal(on), "left_semi"))
