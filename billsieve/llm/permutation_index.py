"""Approximate nearest neighbours by inner product over permutation indexes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored
from billsieve.llm.vector_blocks import BLOCK_ROWS, SHARD_ROWS, best, packed, parts_of, search, usable

#: Pivots of a shard, and how many of the nearest represent a vector.
PIVOTS = 128
NEAREST = 64
#: Vectors of a shard that are reranked by exact inner product.
RERANKED = 768


class PermutationIndex:
    """Vectors as ordered lists of their nearest pivots, posted in one inverted file per pivot.

    A pivot's file holds the place at which each vector lists it.  As a vector
    lists half of the pivots, a file covers all rows in order, those that don't
    list the pivot at the place behind the last; whole files then add up at once.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        _, firsts = np.unique(vectors, axis=0, return_index=True)
        chosen = np.sort(firsts)[np.linspace(0, len(firsts) - 1, min(PIVOTS, len(firsts))).astype(int)]
        self.pivots = vectors[chosen] / np.linalg.norm(vectors[chosen], axis=1, keepdims=True)
        self.length = min(NEAREST, len(chosen))
        self.places = np.arange(self.length, dtype=np.int16)
        files = np.full((len(ids), len(chosen)), self.length, np.int16)
        np.put_along_axis(files, self.nearest(vectors), self.places[None], axis=1)
        self.files = np.ascontiguousarray(files.T)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.length]

    def search(self, query: np.ndarray, own_id: int, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` largest inner products among the vectors whose pivot order is closest to the query's.

        The footrule distance of two lists, with absent pivots placed at the
        end, rises with the sum of the later place of each pivot that the query lists.
        """
        files = self.files[self.nearest(query[None])[0]]
        distance = np.maximum(files, self.places[:, None], out=files).sum(axis=0, dtype=np.int16)
        count = max(RERANKED, k + 1)
        near = np.argpartition(distance, count)[:count] if count < len(distance) else np.arange(len(distance))
        near = near[self.ids[near] != own_id]
        scores = self.vectors[near] @ query
        keep = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][keep], scores[keep]


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` largest inner products of each query.

    Both tables have ``vec_id`` and ``embedding``.  Every vector is indexed, in
    shards that each have their own pivots.  Scores are exact, in double
    precision.  A query never finds its own id; ties go to the smaller
    ``vec_id``; with fewer than ``k`` others, all are returned.  Vectors that
    are null, empty, zero or hold null or non-finite components take no part,
    and only vectors of one length are compared.
    """
    rows = lambda df: usable(df).where(F.exists("vector", lambda x: x != 0)).withColumn("bound", F.lit(float("-inf")))
    vectors, queries = stored(rows(vectors), "vectors"), stored(rows(queries), "queries")
    n_shards, n_blocks = parts_of(vectors.count(), SHARD_ROWS), parts_of(queries.count(), BLOCK_ROWS)
    meetings = vectors.sparkSession.range(n_blocks).select(
        F.col("id").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard")
    )
    shards, blocks = packed(vectors, n_shards, np.float64), packed(queries, n_blocks, np.float64)
    return best(search(shards, blocks, meetings, PermutationIndex, k, np.float64, "double"), k)


def embedding_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return near_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
