"""Exact top-k search by inner product, pruned with segment statistics.

Vectors are scaled to whole numbers. A vector is summed up by the mean and
deviation of its segments. For a pair, each segment's inner product is at most
length * (mean * mean + deviation * deviation), so the sum over segments bounds
the pair's score from above (in other words, it bounds the distance from
below). Coarse segments discard most pairs that can't reach the best ones found
so far, finer segments more, and only the pairs left are scored exactly.

Vectors travel in blocks, each block of queries meets each block of candidates
once, and only a block's best candidates of each query leave the task.

Defined cases: null vectors and those holding null or non-finite components
take no part; vectors of different lengths are never compared; ties go to the
smaller id; a row with the query's own id is no candidate; repeated rows are
candidates of their own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
SEGMENTS = (4, 16)
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """(ids, vectors, size): up to ``rows`` usable vectors of one length together, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.array(v if v is not None and None not in v else [np.nan], np.float64)
                if i is None or not len(x) or not np.isfinite(x).all():
                    continue
                held = waiting.setdefault(len(x), [])
                held.append((i, np.floor(SCALE * x)))
                if len(held) == rows:
                    yield block(waiting.pop(len(x)))
        for held in waiting.values():
            yield block(held)

    def block(held: list) -> pa.RecordBatch:
        ids, values = np.array([i for i, _ in held], np.int64), np.stack([x for _, x in held])
        return pa.record_batch([pa.array([ids.tobytes()]), pa.array([values.tobytes()]), pa.array([values.shape[1]], pa.int32())],
                               ["ids", "vectors", "size"])

    return vectors.mapInArrow(pack, "ids binary, vectors binary, size int")


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner
    product of two summaries bounds that of the rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    return np.concatenate([np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1) for f in (np.mean, np.std)], axis=1)


def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, without rounding."""
    if len(a) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        whole = lambda x: np.array([[int(v) for v in row] for row in x], object)
        return (whole(a) * whole(b)).sum(1).astype(np.int64)
    return np.einsum("ij,ij->i", a, b).astype(np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, candidate, score) of each query's k best candidates in the block, at least."""
    bound = summary(queries, SEGMENTS[0]) @ summary(vectors, SEGMENTS[0]).T
    bound[query_ids[:, None] == ids] = -np.inf
    slack = 1e-9 * (np.abs(bound[np.isfinite(bound)]).max(initial=0) + 1)
    # The k candidates of the highest bounds set the score to beat.
    n = min(k, len(ids))
    first = np.argpartition(-bound, n - 1, axis=1)[:, :n]
    rows = np.repeat(np.arange(len(queries)), n)
    seeds = exact(queries[rows], vectors[first.ravel()]).reshape(-1, n).astype(float)
    seeds[np.isneginf(np.take_along_axis(bound, first, 1))] = -np.inf
    least = seeds.min(axis=1) if n == k else np.full(len(queries), -np.inf)
    q, c = np.nonzero((bound >= least[:, None] - slack) & np.isfinite(bound))
    for segments in SEGMENTS[1:]:
        a, b = summary(queries, segments), summary(vectors, segments)
        keep = np.concatenate([np.einsum("ij,ij->i", a[q[i:i + (1 << 18)]], b[c[i:i + (1 << 18)]]) for i in range(0, len(q), 1 << 18)] or [np.zeros(0)]) >= least[q] - slack
        q, c = q[keep], c[keep]
    score = np.concatenate([exact(queries[q[i:i + (1 << 18)]], vectors[c[i:i + (1 << 18)]]) for i in range(0, len(q), 1 << 18)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[c[rank < k]], score[rank < k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the k best of ``candidates`` for
    each of ``queries`` (both vec_id, embedding)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, q, query_size, ids, v, size in zip(*(c.to_pylist() for c in batch.columns)):
                if query_size == size:
                    found = best_of_block(np.frombuffer(query_ids, np.int64), np.frombuffer(q).reshape(-1, size),
                                          np.frombuffer(ids, np.int64), np.frombuffer(v).reshape(-1, size), k)
                    yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    own = [c.select(F.col("vec_id").cast("long"), "embedding") for c in (queries, candidates)]
    left = blocks(own[0], QUERY_BLOCK).toDF("query_ids", "queries", "query_size")
    # Blocks, not rows, meet here: every query is to be held against every row.
    found = blocks(own[1], CANDIDATE_BLOCK).crossJoin(left).select(*left.columns, "ids", "vectors", "size").mapInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
