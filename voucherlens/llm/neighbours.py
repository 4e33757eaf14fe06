"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash projects a vector on a random line cut into equal pieces; a bucket is what
several hashes say together, and near vectors often share one. Each table has its
own hashes. A query looks into its own bucket of every table and then into those
next to it, in the order of how likely they hold a near vector: the closer its
projection lies to the border of a piece, the likelier the piece beyond. What the
tables give is merged and ranked by the exact cosine.

How many buckets to visit depends on the data: a few where near vectors are much
nearer than others, most of them where they hardly are. It is set by a sample of
queries that is compared with all vectors.

Vectors are hashed at unit length, where a small distance is a large cosine. Equal
vectors are one entry with their smallest ids, so crowds of copies don't crowd a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.session import stored

TABLES, HASHES, WIDTH, SEED = 4, 6, 1.5, 11
#: Queries that are sent to the tasks at once; more take more passes over the vectors.
QUERIES_AT_ONCE = 4_096
SAMPLE, RECALL = 64, 0.97
#: Cosines that agree in so many digits are equal: the rest is rounding.
DIGITS, SAME = 12, 1e-11


def perturbations(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """The first ``probes`` sets of borders to cross, most promising first, as places in
    the order of the borders' distances (0 the nearest, of 2 * hashes). The expected
    square of the j-th smallest distance gives each its cost; a set never crosses
    both borders of a hash, which are j and 2 * hashes - 1 - j."""
    n = 2 * hashes
    cost = [(j + 1) * (j + 2) / (4 * (hashes + 1) * (hashes + 2)) if j < hashes else
            1 - (n - j) / (hashes + 1) + (n - j) * (n - j + 1) / (4 * (hashes + 1) * (hashes + 2))
            for j in range(n)]
    heap, out = [(cost[0], (0,))], [()]
    while heap and len(out) < probes:
        total, crossed = heappop(heap)
        if all(n - 1 - j not in crossed for j in crossed):
            out.append(crossed)
        last = crossed[-1]
        if last + 1 < n:
            heappush(heap, (total - cost[last] + cost[last + 1], (*crossed[:-1], last + 1)))
            heappush(heap, (total + cost[last + 1], (*crossed, last + 1)))
    return out


class _Tables:
    """The buckets of vectors in every table."""

    def __init__(self, length: int, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.lines = random.standard_normal((TABLES, length, HASHES)) / WIDTH
        self.shift = random.random((TABLES, HASHES))
        self.factor = random.integers(1, 2 ** 63, HASHES, dtype=np.uint64) | np.uint64(1)

    def own(self, rows: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's bucket, and how far into its pieces it lies."""
        place = rows @ self.lines[table] + self.shift[table]
        piece = np.floor(place)
        return (piece.astype(np.int64).astype(np.uint64) * self.factor).sum(axis=1), place - piece

    def visited(self, rows: np.ndarray, table: int, crossings: list[tuple[int, ...]]) -> np.ndarray:
        """The buckets that each query visits, in order."""
        key, within = self.own(rows, table)
        order = np.argsort(np.hstack([within, 1 - within]), axis=1)
        # Crossing a border moves one piece down or up, which takes or adds its factor.
        move = np.concatenate([np.uint64(0) - self.factor, self.factor])
        return np.stack([key + move[order[:, list(c)]].sum(axis=1, dtype=np.uint64) if c else key
                         for c in crossings], axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(entries: DataFrame, ids: np.ndarray, wanted: np.ndarray, k: int, probes: int | None) -> DataFrame:
    """(query_id, ids, score, visit): the nearest entries found by each task in the first
    ``probes`` buckets, or among all of them if None; ``visit`` is the bucket's number."""
    tables, unit = _Tables(wanted.shape[1]), _unit(wanted)
    crossings = perturbations(HASHES, probes or 3 ** HASHES)
    visits = [tables.visited(unit, t, crossings) for t in range(TABLES)]
    never = len(crossings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            same = np.diff(b.column(0).offsets.to_numpy()) == wanted.shape[1]
            b = b.filter(pa.array(same))
            if not b.num_rows:
                continue
            rows = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1)
            near = _unit(rows)
            visit = np.full((len(ids), len(rows)), never, np.int16)
            for t in range(TABLES):
                keys, bucket = np.unique(tables.own(near, t)[0], return_inverse=True)
                first = np.full((len(ids), len(keys)), never, np.int16)
                for number in reversed(range(never)):
                    at = np.minimum(np.searchsorted(keys, visits[t][:, number]), len(keys) - 1)
                    hit = np.flatnonzero(keys[at] == visits[t][:, number])
                    first[hit, at[hit]] = number
                visit = np.minimum(visit, first[:, bucket])
            cosine = unit @ near.T
            if probes is not None:
                cosine[visit == never] = -np.inf
            # All that could be among the k + 1 nearest: the product rounds by place, and any
            # number may be equally near. One of them may be the query itself.
            last = min(k + 1, len(rows))
            mark = -np.partition(-cosine, last - 1, axis=1)[:, last - 1:last]
            q, e = np.nonzero((cosine >= mark - SAME) & np.isfinite(cosine))
            score = (wanted[q] * rows[e]).sum(axis=1) / np.sqrt(
                (wanted[q] ** 2).sum(axis=1) * (rows[e] ** 2).sum(axis=1))
            smallest = b.column(1).flatten().to_numpy()[b.column(1).offsets.to_numpy()[:-1] - b.column(1).offsets[0].as_py()]
            order = np.lexsort((smallest[e], -score.round(DIGITS), q))
            q, e, score = q[order], e[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            q, e, score = (x[place <= k] for x in (q, e, score))
            yield pa.record_batch([pa.array(ids[q]), b.column(1).take(pa.array(e)), pa.array(score),
                                   pa.array(visit[q, e].astype(np.int64))], ["query_id", "ids", "score", "visit"])

    found = entries.select("vector", "ids").mapInArrow(
        run, "query_id long, ids array<long>, score double, visit long")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return (found.select("query_id", "score", "visit", F.explode("ids").alias("vec_id"))
            .where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors of largest cosine
    among those found, without the query's own id; ties go to the smaller id.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part, nor
    do rows without an id; a query finds only vectors of its own length. Repeated
    rows count once. Empty tables give an empty result."""
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0)).distinct())

    # Only the k + 1 smallest ids of equal vectors can be among the k nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    entries = stored(usable(vectors).withColumn("copy", F.row_number().over(copies))
                     .where(F.col("copy") <= k + 1).groupBy("vector")
                     .agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    asked = stored(usable(queries).withColumn("length", F.size("vector")), "queries")
    out = []
    for length, n in sorted(tuple(r) for r in asked.groupBy("length").count().collect()):
        own = asked.where(F.col("length") == length)
        sample = own.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
        visits = sorted(r.visit for r in _nearest(entries, *_matrix(sample, length), k, None).collect())
        probes = visits[min(int(len(visits) * RECALL), len(visits) - 1)] + 1 if visits else 1
        parts = -(-n // QUERIES_AT_ONCE)
        for part in range(parts):
            block = own.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "vector").toArrow()
            if block.num_rows:
                out.append(_nearest(entries, *_matrix(block, length), k,
                                    probes if probes <= 3 ** HASHES else None))
    if not out:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, out).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy()
    return rows.column("id").to_numpy(), vectors.reshape(-1, length)
