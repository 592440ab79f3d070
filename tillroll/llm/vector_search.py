"""Exact search for the largest inner products with ball trees.

Vectors are dealt over shards of bounded size, each with its own ball tree.  For a
block of queries, a ball with centre c and radius r can't hold an inner product
above q·c + |q| r, so balls are visited from the highest bound down, and one whose bound lies
under a query's current k-th score is skipped for it.  A block first searches one
shard; the k-th scores found there go with it to all others.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 256
_NOTHING = np.iinfo(np.int64).min


class BallTree:
    """Whole-number vectors in nested balls; rows of a ball lie next to each other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.balls: list[tuple[np.ndarray, float, int, int, int]] = []  # centre, radius, rows from, to, right child
        self.order = order.copy()
        self._split(vectors, 0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, vectors: np.ndarray, begin: int, end: int) -> None:
        own = vectors[self.order[begin:end]].astype(np.float64)
        centre = own.mean(axis=0)
        distance = np.linalg.norm(own - centre, axis=1)
        place = len(self.balls)
        self.balls.append((centre, float(distance.max()), begin, end, 0))
        if end - begin <= LEAF_ROWS or not distance.max():
            return
        far = own[distance.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        side = own @ (other - far)
        order, half = np.argsort(side, kind="stable"), (end - begin) // 2
        self.order[begin:end] = self.order[begin:end][order]
        self._split(vectors, begin, begin + half)
        right = len(self.balls)
        self._split(vectors, begin + half, end)
        self.balls[place] = (*self.balls[place][:4], right)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k best scores of at least its floor and their ids, ties to
        smaller ids; its own row doesn't count."""
        exact, length = queries.astype(np.float64), np.linalg.norm(queries.astype(np.float64), axis=1)
        scores = np.full((len(ids), k), _NOTHING)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        floor = floor.copy()

        def bounds(ball: int, rows: np.ndarray) -> np.ndarray:
            centre, radius, *_ = self.balls[ball]
            # One more than rounding could take away.
            return exact[rows] @ centre + length[rows] * radius * (1 + 1e-9) + 1

        everyone = np.arange(len(ids))
        top = bounds(0, everyone)
        heap = [(-top.max(), 0, everyone, top)]
        while heap:
            _, ball, rows, bound = heapq.heappop(heap)
            open_ = bound >= floor[rows]
            rows = rows[open_]
            if not len(rows):
                continue
            _, _, begin, end, right = self.balls[ball]
            if right:
                for child in (ball + 1, right):
                    bound = bounds(child, rows)
                    heapq.heappush(heap, (-bound.max(), child, rows, bound))
                continue
            # Whole numbers this small are exact in doubles, whose product is fast.
            now = np.rint(exact[rows] @ self.vectors[begin:end].T.astype(np.float64)).astype(np.int64)
            now[self.ids[begin:end] == ids[rows][:, None]] = _NOTHING
            both = np.concatenate([scores[rows], now], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(self.ids[begin:end], now.shape)], axis=1)
            best = np.lexsort((names, -both.astype(np.float64)), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            floor[rows] = np.maximum(floor[rows], scores[rows, -1])
        return scores, found


def _usable(vector: str) -> Column:
    """Whether a vector has components, none of them null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def _gathered(vectors: DataFrame, rows: int, name: str, pack) -> DataFrame:
    """Groups of about ``rows`` vectors of one length, each as one binary value."""
    counts = vectors.groupBy("dim").agg(F.ceil(F.count("dim") / rows).cast("int").alias("groups"))

    def one(group: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = group.vec_id.to_numpy(), np.stack(group.vector.to_numpy())
        if not group.vec_id.is_unique:  # equal rows are in one group
            _, once = np.unique(np.column_stack([ids, matrix]), axis=0, return_index=True)
            ids, matrix = ids[once], matrix[once]
        packed = pack(ids, matrix)
        return pd.DataFrame({"dim": [group.dim[0]], name: [group.group[0]], "groups": [group.groups[0]],
                             f"{name}_data": [pickle.dumps(packed)]})

    return (vectors.join(F.broadcast(counts), "dim")
            .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int"))
            .groupBy("dim", "group").applyInPandas(one, f"dim int, {name} int, groups int, {name}_data binary"))


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each row's query block in its shard; results stay together by block."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                ids, queries, floor = pickle.loads(row["block_data"])
                scores, found = pickle.loads(row["shard_data"]).search(ids, queries, floor, k)
                # The floor is another shard's k-th score; equal ones may still win by their id.
                some = (scores != _NOTHING) & (scores >= floor[:, None])
                query = np.broadcast_to(ids[:, None], scores.shape)
                better = np.maximum(floor, scores[:, -1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["dim"]], pa.int32()), pa.array([row["block"]], pa.int32()), pa.array([row["shard"]], pa.int32()),
                     pa.array([pickle.dumps((ids, queries, better))]),
                     *(pa.array([x[some].tolist()], pa.list_(pa.int64())) for x in (query, found, scores))],
                    ["dim", "block", "shard", "block_data", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(batches, "dim int, block int, shard int, block_data binary, "
                                     "query_id array<long>, vec_id array<long>, score array<long>")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k vectors with the largest inner products, exactly.

    Both tables have vec_id and vector (an array of whole numbers).  Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller vec_id.  A query isn't its own
    answer, only vectors of its length are compared, and rows with a null id or vector are left out.
    Repeated rows count once; a query id with several vectors is answered by the best matches of all of them.
    """
    ready = lambda t: (t.where("vec_id is not null and vector is not null")
                       .select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("dim")))
    shards = _gathered(ready(vectors), SHARD_ROWS, "shard", BallTree).withColumnRenamed("groups", "shards").checkpoint()
    blocks = _gathered(ready(queries), BLOCK_ROWS, "block", lambda ids, v: (ids, v, np.full(len(ids), _NOTHING))).drop("groups")
    numbers = F.broadcast(shards.select("dim", "shards").distinct())
    home = F.pmod(F.col("block"), F.col("shards"))
    first = _search(blocks.join(numbers, "dim").withColumn("shard", home).drop("shards").join(shards, ["dim", "shard"]), k).checkpoint()
    others = (first.select("dim", "block", "block_data", F.col("shard").alias("home")).join(numbers, "dim")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where("shard != home").drop("shards"))
    rest = _search(others.join(shards, ["dim", "shard"]), k)
    found = (first.unionByName(rest).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("r")).select("r.*"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth of them, on
    components in whole 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = corpus_table(spark, root, "embeddings").where(_usable("embedding")).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
