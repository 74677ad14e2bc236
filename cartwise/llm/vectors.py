"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two vectors close in angle fall close together in most random projections. In
each group of vectors, every projection is sorted; a window around each vector
in that order marks its collisions, and pairs that collide in enough
projections are verified by their cosine. The required count is calibrated on
simulated pairs at the threshold, so that nearly all true pairs pass.

Groups keep this from comparing everything with everything: a vector's group
is named by the directions nearest to it, in several independent tables. The
number of tables is calibrated in the same way. Equal vectors are collapsed
first, and a large group is split into blocks that are paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwise.llm.tables import components, written

COSINE = 0.95
N_PROJECTIONS = 32
MISSED = 0.0005         # share of true pairs that each of the two steps may miss
GROUP_ROWS = 1000       # rows a group should have on average
BLOCK_ROWS = 2000       # rows of a block of a larger group
_SEED = 20_021


@dataclass
class Plan:
    """How many tables and directions name the groups; the window and the count that pairs must reach."""
    tables: int
    directions: int
    half_window: float
    min_collisions: int


def _directions(dim: int, table: int, n: int) -> np.ndarray:
    """Random rotations whose axes name a vector's group: ``n`` of them side by side."""
    rng = np.random.default_rng([_SEED, dim, table])
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(n)])


def _projections(dim: int) -> np.ndarray:
    return np.random.default_rng([_SEED, dim]).standard_normal((dim, N_PROJECTIONS))


def _nearest(unit: np.ndarray, dim: int, table: int, n: int) -> np.ndarray:
    """For each vector, the number of the axis direction nearest to it in each of ``n`` rotations, as one code."""
    along = (unit @ _directions(dim, table, n)).reshape(len(unit), n, dim)
    axis = np.abs(along).argmax(axis=2)
    signed = 2 * axis + (np.take_along_axis(along, axis[:, :, None], 2)[:, :, 0] > 0)
    code = np.full(len(unit), dim, np.int64)
    for k in range(n):
        code = code * (2 * dim) + signed[:, k]
    return code


def calibrate(dim: int, n_vectors: int, cosine: float = COSINE, samples: int = 20_000) -> Plan:
    """Choose tables, window and count from simulated pairs whose cosine is exactly ``cosine``."""
    rng = np.random.default_rng([_SEED, 1])
    x = rng.standard_normal((samples, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z = rng.standard_normal((samples, dim))
    z -= (z * x).sum(axis=1, keepdims=True) * x
    y = cosine * x + math.sqrt(1 - cosine ** 2) * z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-12)
    directions = max(1, math.ceil(math.log(max(n_vectors, 2) / GROUP_ROWS) / math.log(2 * dim))) if dim > 1 else 1
    share = (_nearest(x, dim, 0, directions) == _nearest(y, dim, 0, directions)).mean()
    tables = 1 if share == 1 else math.ceil(math.log(MISSED) / math.log(1 - share))
    half_window = 1.5 * math.sqrt(2 - 2 * cosine)
    hits = (np.abs((x - y) @ _projections(dim)) <= half_window).sum(axis=1)
    return Plan(tables, directions, half_window, int(np.quantile(hits, MISSED, method="lower")))


def colliding_pairs(a: np.ndarray, b: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``a`` and ``b`` (unit vectors) that collide in enough projections."""
    pa_, pb = a @ _projections(a.shape[1]), b @ _projections(a.shape[1])
    counts = np.zeros((len(a), len(b)), np.uint8)
    for k in range(N_PROJECTIONS):
        order = np.argsort(pb[:, k], kind="stable")
        rank = np.empty(len(b), np.uint16)
        rank[order] = np.arange(len(b), dtype=np.uint16)
        low = np.searchsorted(pb[order, k], pa_[:, k] - plan.half_window).astype(np.uint16)
        high = np.searchsorted(pb[order, k], pa_[:, k] + plan.half_window, "right").astype(np.uint16)
        # Below the window the unsigned difference wraps round and is large.
        counts += (rank[None, :] - low[:, None]) < (high - low)[:, None]
    return np.nonzero(counts >= plan.min_collisions)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding)`` whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links) and
    ``kept`` (whether that is the row itself). Every link is verified in double
    precision; a true link is missed with a probability of about 0.001 at the
    threshold and less above it. Null, zero and non-finite vectors, and those
    with a null component, link with nothing, nor do vectors of different
    lengths with each other. Other columns are ignored.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = F.coalesce((squares > 0) & (squares < float("inf")), F.lit(False))
    rows = written(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    distinct = written(rows.filter("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sizes = {r["dim"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("dim")).count().collect()}
    plans = {dim: calibrate(dim, n, cosine) for dim, n in sizes.items()}

    def name_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(length):
                own = batch.filter(pa.array(length == dim))
                unit = _unit(own.column(2), int(dim))
                codes = np.stack([_nearest(unit, int(dim), t, plans[dim].directions) for t in range(plans[dim].tables)], axis=1)
                ends = pa.array(np.arange(len(unit) + 1) * codes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*own.columns, pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))],
                                                 ["id", "copies", "embedding", "codes"])

    named = written(distinct.select("id", "copies", "embedding").mapInArrow(
        name_groups, "id long, copies long, embedding array<float>, codes array<long>"), "vector-groups")
    members = named.select("*", F.posexplode("codes").alias("t", "code"))
    blocks = (members.groupBy("t", "code").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n"), F.count(F.lit(1)).alias("size"))
              .filter("size > 1").drop("size"))
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    paired = (members.join(blocks, ["t", "code"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select("t", "code", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own",
                      "id", "copies", "embedding", "codes"))

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = lambda name: group.column(name).combine_chunks()
        x, y, side = group.column("x")[0].as_py(), group.column("y")[0].as_py(), group.column("own").to_numpy()
        dim, t = len(group.column("embedding")[0]), group.column("t")[0].as_py()
        unit = _unit(column("embedding"), dim)
        left, right = np.flatnonzero(side == x), np.flatnonzero(side == y)
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        codes = column("codes").flatten().to_numpy().reshape(len(ids), -1)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        found = []
        for at in range(0, len(left), 500):
            i, j = colliding_pairs(unit[left[at:at + 500]], unit[right], plans[dim])
            i, j = left[at:at + 500][i], right[j]
            fresh = i < j if x == y else np.ones(len(i), bool)
            # A pair counts in the first table in which both are in one group.
            fresh &= ~(codes[i, :t] == codes[j, :t]).any(axis=1)
            i, j = i[fresh], j[fresh]
            near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
            i, j = i[near], j[near]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            found.append((i, j))
        i, j = (np.concatenate(k) for k in zip(*found)) if found else (root[:0], root[:0])
        while (root[i] != root[j]).any():
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], least)
            np.minimum.at(root, root[j], least)
            root = root[root]
        linked = links > 0
        return pa.table({"id": ids[linked], "n": links[linked], "near": ids[root[linked]]})

    # Per block a vector has one row, however many links it has.
    links = written(paired.groupBy("t", "code", "x", "y").applyInArrow(link, "id long, n long, near long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    joined = (distinct.join(counts, "id", "left").join(components(links, "id", "near"), "id", "left")
              .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(joined, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _unit(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    x = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
