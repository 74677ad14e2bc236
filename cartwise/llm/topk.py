"""Exact search for the vectors with the greatest inner products, over an impact-ordered index.

Vectors become whole numbers. A posting list holds, for one component and one
value, the vectors that have it there; for a query every such list has one
impact, the product of both values. Lists are worked through by falling impact,
a score at a time. What a vector can still gain is bounded by the impacts left,
so at some point few vectors can reach the best scores found so far. Only this
proof ends the work early, and the vectors it leaves are scored exactly.

The index is built in shards and the queries come in blocks, so a task holds one
of each, however many vectors there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwise.llm.tables import written

SCALE = 256
SHARD_ROWS = 1 << 15
BLOCK_QUERIES = 1 << 11
LEVELS = (8, 64, 512)   # posting lists are taken down to these parts of the greatest impact
FEW = 0.01              # part of the rows that is scored without looking at further lists


class ImpactIndex:
    """Posting lists of the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        # Per component all rows by rising value: rows of one value are a posting list, and lists of neighbouring values lie side by side.
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values.T, self.order, axis=1).astype(np.float64)
        self.least, self.greatest = int(values.min()), int(values.max())
        # The components one after the other, so that one search finds a place in each.
        self.apart = (np.arange(values.shape[1]) * (self.greatest - self.least + 2)).astype(np.float64)
        self.all = (self.sorted - self.least + self.apart[:, None]).ravel()

    def _ends(self, query: np.ndarray, level: float) -> np.ndarray:
        """Where in each component the impacts of at least ``level`` begin, or end for a negative query value."""
        with np.errstate(divide="ignore"):
            value = np.where(query > 0, np.ceil(level / query), np.floor(level / query) + 1)
        value = np.clip(value, self.least, self.greatest + 1) - self.least + self.apart
        return np.searchsorted(self.all, value) - np.arange(len(query)) * len(self.ids)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the ``k`` best rows but the query's own, ties to the smaller id."""
        n, used = len(self.ids), np.flatnonzero(query)
        q = query.astype(np.float64)
        top = max(0.0, float((np.where(q > 0, self.sorted[:, -1], self.sorted[:, 0]) * q).max()))
        last = top / LEVELS[-1]
        done, above, floor, members = np.where(q > 0, n, 0), np.zeros(n), -np.inf, np.arange(n)
        for level in (top / x for x in LEVELS if top):
            ends = self._ends(q, level)
            lists = [(d, slice(a, b)) for d, a, b in zip(used.tolist(), np.minimum(ends, done)[used].tolist(), np.maximum(ends, done)[used].tolist()) if a < b]
            done = ends
            if lists:
                rows = np.concatenate([self.order[d, part] for d, part in lists])
                above += np.bincount(rows, np.concatenate([self.sorted[d, part] * q[d] - last for d, part in lists]), n)
            front = np.argpartition(above, max(0, n - k - 1))[-k - 1:]
            front = front[self.ids[front] != query_id]
            if len(front) >= k:
                floor = max(floor, int(np.sort(self.values[front] @ query)[-k]))
            # A component in which a row was not met yet adds less than the level, and the others at most what is in ``above`` and the level.
            members = np.flatnonzero(above + len(used) * level >= floor - 1 - abs(floor) * 1e-9) if floor > -np.inf else members
            if len(members) <= FEW * n:
                break
        members = members[self.ids[members] != query_id]
        scores = self.values[members] @ query
        first = np.lexsort((self.ids[members], -scores))[:k]
        return members[first], scores[first]


def whole_numbers(vectors: DataFrame, *others: Column, scale: int = SCALE) -> DataFrame:
    """``vec_id, dim, x`` and any ``others`` with ``x = floor(scale * component)`` for the usable rows of ``vectors(vec_id, embedding)``.

    Rows without id or vector, with a null or non-finite component, or with
    components so large that a score might not fit 64 bits are left out.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v.cast("double")) < 2.0 ** 31 / scale / F.sqrt(F.size("embedding"))), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("dim"), x.cast("array<long>").alias("x"), *others)


def greatest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE, shard_rows: int = SHARD_ROWS,
                      block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each row of ``vectors(vec_id, embedding)`` that ``is_query`` selects, the ``k`` other rows with the greatest inner product.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, exactly, with
    ties to the smaller ``vec_id``; fewer rows if there are not ``k`` others.
    Components are rounded down to whole multiples of 1 / ``scale``, and scores are
    those of the whole numbers. Rows that :func:`whole_numbers` leaves out take no
    part, nor do vectors of different lengths meet. Rows that repeat an id are
    candidates each, but not of queries with their id. Other columns are ignored.
    """
    rows = written(whole_numbers(vectors, F.coalesce(is_query, F.lit(False)).alias("asks"), scale=scale), "impact-vectors")
    parts = rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"),
                                    F.ceil(F.count_if("asks") / block_queries).cast("int").alias("blocks")).filter("blocks > 0")
    dealt = rows.join(F.broadcast(parts), "dim")  # a row per vector length
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    indexed = dealt.select("dim", own("shards").alias("shard"), every("blocks").alias("block"), F.lit(False).alias("asks"), "vec_id", "x")
    queries = dealt.filter("asks").select("dim", every("shards").alias("shard"), own("blocks").alias("block"), "asks", "vec_id", "x")

    def search(group: pa.Table) -> pa.Table:
        asks, ids = group.column("asks").to_numpy(), group.column("vec_id").to_numpy()
        x = group.column("x").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out = [(np.empty(0, np.int64),) * 3]
        if not asks.all():
            index = ImpactIndex(ids[~asks], x[~asks])
            for query_id, query in zip(ids[asks].tolist(), x[asks]):
                found, scores = index.best(query_id, query, k)
                out.append((np.full(len(found), query_id), index.ids[found], scores))
        query_id, vec_id, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = indexed.unionByName(queries).groupBy("dim", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

