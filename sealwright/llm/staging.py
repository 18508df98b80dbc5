"""Reading corpus tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> Column:
    """A column of any name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def box(docs: DataFrame, text: str, **named: str) -> DataFrame:
    """``text``, the ``named`` columns under those names, and in ``rest`` all columns but the text: whatever the
    columns of ``docs`` are called, helper columns cannot clash with them."""
    rest = F.struct(*(quoted(c).alias(c) for c in docs.columns if c != text))
    return docs.select(*(quoted(c).alias(name) for name, c in named.items()), quoted(text).alias("text"), rest.alias("rest"))


def unboxed(columns: list[str], text: str) -> list[Column]:
    """The columns that went into the box, with what ``text`` has become."""
    return [F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c) for c in columns]
