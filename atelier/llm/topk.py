"""Exact top-k search by inner product over sorted lists, without random access.

Vectors are split into blocks, and each block keeps one list per dimension and
direction, sorted by the component. All lists of a block are read from the top
in steps. What has been read bounds every vector's score: an unread component
lies between the last one read and the end of its list. A query stops reading
when the vectors that can still reach its k best lower bounds are few, and only
their final scores are resolved. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

K = 5
SCALE = 256
QUERY_STEP = 50
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Shares of a list read after each step, and the share of a block few enough to resolve.
DEPTHS = (0.5, 0.8, 1.0)
FEW = 0.08


def _best(queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The first ``k`` of each query by score, ties by id."""
    order = np.lexsort((ids[rows], -scores, queries))
    queries, rows, scores = queries[order], rows[order], scores[order]
    rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
    return tuple(x[rank < k] for x in (queries, rows, scores))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int = K) -> tuple:
    """(query, row, score) of the ``k`` best rows of ``vectors`` for each query, itself left out."""
    n = len(vectors)
    exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if exact < 2**24 else np.float64 if exact < 2**53 else object
    if kind is object:
        vectors, queries = vectors.astype(object), queries.astype(object)
    # one list for each dimension, and one for its reverse: a negative weight reads from the other end
    both = np.concatenate((vectors, -vectors), axis=1).astype(kind)
    weights = np.concatenate((np.maximum(queries, 0), np.maximum(-queries, 0)), axis=1).astype(kind)
    lists = np.argsort(-both, axis=0, kind="stable")
    ends = np.take_along_axis(both, lists[-1:], axis=0)
    low, high = np.repeat(ends, n, axis=0), np.empty_like(both)
    active, read, out = np.arange(len(queries)), 0, []
    for depth in DEPTHS:
        to = n if depth == 1 else int(np.ceil(depth * n))
        seen = lists[read:to]
        np.put_along_axis(low, seen, np.take_along_axis(both, seen, axis=0), axis=0)
        last = np.take_along_axis(both, lists[to - 1 : to], axis=0)
        np.maximum(low, last, out=high)  # what was read is at least the last component read
        read = to
        upper = weights[active] @ high.T
        lower = upper if to == n else weights[active] @ low.T
        own = query_ids[active][:, None] == ids[None, :]
        lower = np.where(own, lower.min() - 1, lower)
        floor = np.partition(lower, -k, axis=1)[:, -k] if n > k else lower.min(axis=1)
        able = (upper >= floor[:, None]) & ~own
        done = able.sum(axis=1) <= max(k, FEW * n) if to < n else np.ones(len(active), bool)
        q, rows = np.nonzero(able & done[:, None])
        scores = np.concatenate(
            [np.zeros(0, np.int64), *((queries[active[q[i : i + 65536]]] * vectors[rows[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536))]
        )
        out.append(_best(active[q], rows, scores, ids, k))
        active = active[~done]
        if not len(active):
            break
    return tuple(np.concatenate(x) for x in zip(*out))


def _vectors(frame: pd.DataFrame, width: int) -> np.ndarray:
    """The vectors of a block as rows of ``width``, shorter ones filled up with zeros."""
    lengths = frame["vector"].str.len().to_numpy()
    out = np.zeros((len(frame), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.concatenate(frame["vector"].to_numpy())
    return out


def _search(k: int):
    def search(key: tuple, rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(rows) and len(wanted):
            ids = rows["vec_id"].to_numpy()
            width = max(int(frame["vector"].str.len().max()) for frame in (rows, wanted))
            query, row, score = search_block(_vectors(rows, width), ids, _vectors(wanted, width), wanted["vec_id"].to_numpy(), k)
            query, row = wanted["vec_id"].to_numpy()[query], ids[row]
        return pd.DataFrame({"query_id": query, "vec_id": row, "score": score})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and embedding; other columns are ignored. Components that a
    shorter vector lacks count as zero.
    Components count as floor(scale * x), so scores are exact integers. Equal
    scores rank by vec_id, and a query is no answer to itself. Vectors that are
    null or empty or hold null or non-finite components take no part. Queries
    meet all vectors block by block, so a task holds one block of each.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda c: c.cast("double"))
        good = (F.size(x) > 0) & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
        whole = F.transform(x, lambda c: F.floor(c * scale))
        return df.where(F.coalesce(good, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))

    vectors, queries = usable(vectors), usable(queries)
    rows, wanted = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.select("vec_id", "vector", block(rows).alias("i"), every(wanted).alias("j"))
    right = queries.select("vec_id", "vector", every(rows).alias("i"), block(wanted).alias("j"))
    found = (
        left.groupBy("i", "j")
        .cogroup(right.groupBy("i", "j"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    best = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors under ``root`` of every vector whose id is divisible by ``QUERY_STEP``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
