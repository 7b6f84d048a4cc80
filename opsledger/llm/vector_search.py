"""Exact top-k search by inner product, with candidates pruned by segment statistics.

The mean and deviation of each segment of two vectors bound their inner product from
above, and so their distance from below.  Few long segments are compared first, then
more and shorter ones; exact products are computed for what is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
#: Vectors of the searched table, and queries, that one task compares at a time.
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 2_048

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantized(vector: Column, scale: float = 1024.0) -> Column:
    """Components as ``floor(scale * x)``; null for vectors with null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale))))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled mean and deviation of each segment; products of two rows bound their inner product."""
    bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(bounds)
    sums = np.add.reduceat(vectors, bounds[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, bounds[:-1], axis=1)
    deviations = np.sqrt(np.maximum(squares - sums * sums / sizes, 0))
    return np.hstack([sums / np.sqrt(sizes), deviations])


def best_matches(query: np.ndarray, query_id: int, statistics: list[np.ndarray], levels: list[np.ndarray],
                 ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k best of a block, ties to smaller ids."""
    left = np.flatnonzero(ids != query_id)
    for own, level in zip(statistics, levels):
        if len(left) <= k:
            break
        bound = level[left] @ own
        likely = left[np.argpartition(-bound, k - 1)[:k]]
        least = (vectors[likely] @ query).min()  # k candidates reach at least this score
        left = left[bound + 1e-9 * np.abs(bound) + 1 >= least]
    scores = vectors[left] @ query
    order = np.lexsort((ids[left], -scores))[:k]
    return ids[left][order], scores[order]


def _matrix(table: pa.Table) -> np.ndarray:
    return np.stack([v.values.to_numpy() for v in table["vector"]]).astype(np.int64)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _FOUND.empty_table()
    vectors, wanted = _matrix(candidates), _matrix(queries)
    ids = candidates["vec_id"].to_numpy()
    levels = [segment_statistics(vectors.astype(float), s) for s in SEGMENTS]
    asked = [segment_statistics(wanted.astype(float), s) for s in SEGMENTS]
    found = []
    for i, query_id in enumerate(queries["vec_id"].to_pylist()):
        best, scores = best_matches(wanted[i], query_id, [a[i] for a in asked], levels, ids, vectors, k)
        found.append(pa.table([np.full(len(best), query_id), best, scores], schema=_FOUND))
    return pa.concat_tables(found)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, never itself.

    Both sides have ``vec_id`` and an integer ``vector``.  Null and empty vectors take no
    part, and only vectors of equal length are compared.  Repeated rows count once.  Every
    block of queries meets every block of candidates, in a task of its own."""
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector").where(F.size("vector") > 0).distinct()

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    asked, searched = usable(queries), usable(candidates)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    keys = ["length", "query_block", "candidate_block"]
    asked = asked.select("*", F.size("vector").alias("length"), block(query_blocks).alias("query_block"),
                         every(candidate_blocks).alias("candidate_block"))
    searched = searched.select("*", F.size("vector").alias("length"), every(query_blocks).alias("query_block"),
                               block(candidate_blocks).alias("candidate_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best matches, among all embeddings, of every embedding whose id is divisible by 100."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .select("vec_id", quantized(F.col("embedding")).alias("vector")))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k)
