"""Small text documents, from a table of them or from a plain file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import filetree


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A table of the text files below the sub-folders of ``folder``, empty and hidden ones included: ``path``, relative to
    ``folder``, and ``body``. It serves wherever a table of manifests or keyring documents does."""
    files = filetree.read_files(filetree.list_files(spark, folder), folder)
    return files.select(F.concat_ws("/", "bucket", "key").alias("path"), F.decode("raw", "UTF-8").alias("body"))


def documents(source: DataFrame | SparkSession, path: str) -> DataFrame:
    """A table with ``path`` and ``body``: ``source`` itself, or, given a session, the one text file at
    ``path``, which may lie in any store that Spark reads. An empty file has an empty body."""
    if isinstance(source, DataFrame):
        return source
    text = source.read.text(path, wholetext=True)
    return text.agg(F.coalesce(F.first("value"), F.lit("")).alias("body")).select(F.lit(path).alias("path"), "body")
