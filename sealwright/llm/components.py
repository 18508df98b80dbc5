"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.staging import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two long columns ``a`` and ``b``; repeats, self links and either direction are fine,
    rows with a null end are ignored. Returns ``node``, ``root`` for every node that has a link to
    another one; a root is its own root. Every round hangs the neighbours of each node under the
    smallest one, first the larger neighbours, then the smaller ones; the links end as one star for
    each component, after a number of rounds that grows with the logarithm of its size.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = store(small.where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links: equal for two rounds only if nothing moved."""
    digest = F.xxhash64("a", "b")
    row = links.agg(F.count("*"), F.bit_xor(digest), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    return tuple(row)
