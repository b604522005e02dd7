"""Exact top-k search by inner product over KD-trees, one per shard."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored
from billsieve.llm.vector_blocks import BLOCK_ROWS, SHARD_ROWS, best, packed, parts_of, search, usable

LEAF_ROWS = 64
#: Steps of one unit that a component is divided into.
STEPS = 256


class KdTree:
    """Integer vectors split at medians of their widest dimension, each node with the tight box of its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.children: list[tuple[int, int]] = []
        self.leaves: list[np.ndarray] = []
        low, high = [], []
        todo = [(np.arange(len(ids)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            own = vectors[rows]
            node = len(low)
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.children.append((0, 0))
            self.leaves.append(rows)
            if parent >= 0:
                pair = list(self.children[parent])
                pair[side] = node
                self.children[parent] = tuple(pair)
            widest = int((high[-1] - low[-1]).argmax())
            if len(rows) > LEAF_ROWS and high[-1][widest] > low[-1][widest]:
                order = rows[np.argsort(own[:, widest], kind="stable")]
                middle = len(order) // 2
                todo += [(np.sort(order[:middle]), node, 0), (np.sort(order[middle:]), node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids = [ids[rows] for rows in self.leaves]
        self.vectors = [vectors[rows] if pair == (0, 0) else None for rows, pair in zip(self.leaves, self.children, strict=True)]

    def search(self, query: np.ndarray, own_id: int, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Best-first: nodes by the largest inner product their box allows, until it falls below the k-th score found."""
        most = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        queue = [(-int(most[0]), 0)]
        while queue:
            reach, node = heappop(queue)
            if -reach < bound:
                break
            if self.vectors[node] is None:
                for child in self.children[node]:
                    heappush(queue, (-int(most[child]), child))
                continue
            other = self.ids[node] != own_id
            found = np.concatenate([found, self.ids[node][other]])
            scores = np.concatenate([scores, (self.vectors[node] @ query)[other]])
            if len(found) > k:
                keep = np.lexsort((found, -scores))[:k]
                found, scores = found[keep], scores[keep]
            if len(found) == k:
                bound = max(bound, int(scores.min()))
        return found, scores


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest integer inner products of each query.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as
    floor(256 x).  One so large that a score might exceed 64 bits raises an error.  A query never finds its own id; ties
    go to the smaller ``vec_id``; with fewer than ``k`` others, all are
    returned.  Vectors that are null, empty or hold null or non-finite
    components take no part, and only vectors of one length are compared.
    Repeated rows are found as often as they occur.

    Each query first searches one shard.  Its k-th score there is passed on to
    all other shards, which skip every box that cannot reach it.
    """
    too_large = F.raise_error(F.lit("components too large for exact 64-bit scores")).cast("double")
    whole = lambda x: F.when(F.abs(x * STEPS) < F.sqrt(F.lit(2.0**62) / F.size("vector")), F.floor(x * STEPS).cast("double")).otherwise(too_large)
    rows = lambda df: usable(df).withColumn("vector", F.transform("vector", whole)).withColumn("bound", F.lit(float("-inf")))
    vectors, queries = stored(rows(vectors), "vectors"), stored(rows(queries), "queries")
    n_shards, n_blocks = parts_of(vectors.count(), SHARD_ROWS), parts_of(queries.count(), BLOCK_ROWS)
    shards = stored(packed(vectors, n_shards, np.int64), "shards")

    spark = vectors.sparkSession
    blocks = spark.range(n_blocks).select(F.col("id").alias("part"))
    home = F.pmod(F.col("part"), F.lit(n_shards))
    first = stored(
        search(shards, packed(queries, n_blocks, np.int64), blocks.withColumn("shard", home), KdTree, k, np.int64, "long"), "first-shard"
    )
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("kth")).where(F.col("n") == k)
    bounded = queries.join(reached, queries["vec_id"] == reached["query_id"], "left").select(
        "vec_id", "vector", F.coalesce("kth", "bound").alias("bound")
    )
    others = blocks.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard")).where(
        F.col("shard") != home
    )
    rest = search(shards, packed(bounded, n_blocks, np.int64), others, KdTree, k, np.int64, "long")
    return best(first.union(rest), k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
