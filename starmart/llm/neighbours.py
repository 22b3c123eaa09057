"""Nearest neighbours by a block matrix join with int8 tiles and error bounds.

Query blocks meet candidate blocks of bounded size. Each tile multiplies int8
vectors, bounds the error that rounding can cause, recomputes in double
precision only the pairs that may still be among the nearest, and hands on at
most ``k`` rows per query. Heaps merge the tiles' rows. The result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_SCHEMA = "query_id long, vec_id long, score double"


def _scaled(vectors) -> np.ndarray:
    """Rows as doubles, each divided by a power of two so that squares stay in range."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])


def _int8(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integer rows (held as float32, where their products are exact), scales, rounding errors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def _tile(k: int):
    def nearest(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            x, q = _scaled(candidates["vec"]), _scaled(queries["vec"])
            nx, nq = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            ids = candidates["id"].to_numpy()
            wx, sx, ex = _int8(x / nx[:, None])
            wq, sq, eq = _int8(q / nq[:, None])
            for i, query in enumerate(queries["id"]):
                near = (wx @ wq[i]).astype(np.float64) * sx * sq[i]
                error = ex + eq[i] + 3 * ex * eq[i] + 1e-9
                own = ids == query
                low = np.where(own, -np.inf, near - error)
                least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                left = np.flatnonzero(~own & (near + error >= least))
                score = (x[left] * q[i]).sum(axis=1) / (nx[left] * nq[i])
                best = np.lexsort((ids[left], -score))[:k]
                found += [(query, ids[left[j]], score[j]) for j in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return nearest


def _merge(k: int):
    def merged(batches):
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, vec, score in batch.itertuples(index=False):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
        rows = [
            (query, rank, -vec, score)
            for query, heap in heaps.items()
            for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)
        ]
        yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    return merged


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    candidate_rows: int = 16384,
    query_rows: int = 1024,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id.
    A row never finds its own id. Rows whose id or vector is null, whose vector is
    empty or zero, or holds null or non-finite components take no part. Vectors
    of different lengths are never compared. Empty inputs give no rows; other
    columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec")).where(
            F.col("id").isNotNull() & finite & F.exists("vec", lambda v: v != 0)
        )

    x, q = usable(vectors), usable(queries)
    across, down = max(1, -(-x.count() // candidate_rows)), max(1, -(-q.count() // query_rows))

    def block(n: int):
        return F.pmod(F.xxhash64("id", "vec"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    x = x.select("*", F.size("vec").alias("dim"), block(across).alias("a"), every(down).alias("b"))
    q = q.select("*", F.size("vec").alias("dim"), block(down).alias("b"), every(across).alias("a"))
    tiles = x.groupBy("dim", "a", "b").cogroup(q.groupBy("dim", "a", "b")).applyInPandas(_tile(k), TILE_SCHEMA)
    return tiles.repartition("query_id").mapInPandas(
        _merge(k), "query_id long, rank int, vec_id long, score double"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest embeddings of every embedding whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
