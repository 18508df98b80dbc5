"""Exact largest inner products over whole-number vectors, for a set of queries against all vectors.

Queries and candidates are dealt to shares, and every pair of shares is searched by a task of its own. In
it the candidates come by descending length, rotated onto the singular vectors of the corpus, so that the
first few coordinates carry most of a product. What the remaining ones can still add is at most the product
of the residual lengths (Cauchy-Schwarz); candidates that cannot reach a query's current k-th score are
left out, and the search ends at lengths that no longer can. Scores are computed in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.staging import store

QUERIES, CANDIDATES = 4_096, 65_536   # vectors of each side that one task holds
BLOCK, HEAD = 2_048, 16               # candidates scored together; coordinates of the first partial sum


def search(ids: np.ndarray, queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query id, vector id, score) of every query, ties to the smaller vector id.

    ``queries`` and ``vectors`` are int64 matrices; a vector with the query's own id does not count. A vector id
    that occurs several times takes one place, with its best score.
    """
    width = max(1, min(HEAD, rotation.shape[1]))
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    names, vectors = names[order], vectors[order]
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    length_q, length_v = np.linalg.norm(turned_q, axis=1), np.linalg.norm(turned_v, axis=1)
    rest_q, rest_v = np.linalg.norm(turned_q[:, width:], axis=1), np.linalg.norm(turned_v[:, width:], axis=1)
    none, repeated = -(1 << 62), len(np.unique(names)) < len(names)
    best, who = np.full((len(ids), k), none), np.full((len(ids), k), np.iinfo(np.int64).max)
    for at in range(0, len(names), BLOCK):
        block = slice(at, at + BLOCK)
        floor = best[:, -1].astype(float)
        slack = 1e-9 * length_q * length_v[at] + 1e-6   # rounding of the rotated sums
        live = np.flatnonzero(length_q * length_v[at] + slack >= floor)
        if not len(live):
            break
        bound = turned_q[live, :width] @ turned_v[block, :width].T + np.outer(rest_q[live], rest_v[block])
        row, column = np.nonzero((bound + slack[live, None] >= floor[live, None]) & (ids[live, None] != names[None, block]))
        if not len(row):
            continue
        row, column = live[row], column + at
        scores = np.concatenate([np.einsum("ij,ij->i", queries[row[i:i + 100_000]], vectors[column[i:i + 100_000]])
                                 for i in range(0, len(row), 100_000)])
        touched = np.unique(row)
        row = np.concatenate((row, np.repeat(touched, k)))
        scores, found = np.concatenate((scores, best[touched].ravel())), np.concatenate((names[column], who[touched].ravel()))
        if repeated:
            order = np.lexsort((-scores, found, row))
            row, scores, found = row[order], scores[order], found[order]
            lead = np.r_[True, (row[1:] != row[:-1]) | (found[1:] != found[:-1])] | (scores == none)
            row, scores, found = row[lead], scores[lead], found[lead]
        order = np.lexsort((found, -scores, row))
        first = np.searchsorted(row[order], touched)
        top = order[first[:, None] + np.arange(k)]
        best[touched], who[touched] = scores[top], found[top]
    kept = best > none
    return np.repeat(ids, kept.sum(1)), who[kept], best[kept]


def rotation_of(vectors: DataFrame, size: int) -> np.ndarray:
    """Singular vectors of all rows, greatest singular value first; only ``size`` x ``size`` sums are gathered."""

    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    gram = np.zeros(size * size)
    for cell in cells:
        gram[cell["cell"]] = cell["value"]
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` for the ``k`` largest inner products of each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); shorter vectors count as padded with
    zeros, and rows with a null id, vector or component take no part. A vector never matches a query of its own
    id. Rows that repeat an id and vector count once; one id with several vectors counts by its best score.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = store(vectors.where(usable)), store(queries.where(usable))
    count, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(size or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, size).alias("vector")
    vectors, queries = vectors.select("vec_id", padded), queries.select("vec_id", padded)
    rotation = rotation_of(vectors, size)
    left, right = -(-queries.count() // QUERIES) or 1, -(-count // CANDIDATES) or 1
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumns({"q": share(left)}).withColumn("v", spread(right))
    given = vectors.withColumns({"v": share(right)}).withColumn("q", spread(left))

    def run(asked: pa.Table, given: pa.Table) -> pa.Table:
        sides = []
        for table in (asked, given):
            table = table.combine_chunks()
            rows = np.column_stack((table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size))) \
                if len(table) else np.zeros((0, size + 1), np.int64)
            rows = np.unique(rows, axis=0)
            sides += [rows[:, 0], np.ascontiguousarray(rows[:, 1:])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search(*sides, rotation, k))))

    found = asked.groupBy("q", "v").cogroup(given.groupBy("q", "v")).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
