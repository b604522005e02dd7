"""Top-k search of a query set against all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average; both follow no other size.
SHARD_ROWS = 4_096
BLOCK_ROWS = 1_024

PACKED = "size int, part long, ids binary, vectors binary, bounds binary"


class Index(Protocol):
    """A search structure over one shard."""

    def search(self, query: np.ndarray, own_id: int, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best but ``own_id``; those below ``bound`` may be left out."""


def usable(vectors: DataFrame, *others: str) -> DataFrame:
    """``(vec_id, vector)`` as doubles and the columns ``others``, of the rows whose ``embedding`` has components and all are finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *others)
        .where("vec_id is not null and size(vector) > 0")
        .where(F.coalesce(finite, F.lit(False)))
    )


def _pack(table: pa.Table, kind: type) -> pa.Table:
    """One row with a group's ids (ascending), vectors and bounds as arrays."""
    table = table.sort_by("vec_id")
    size, part = table.column("size")[0].as_py(), table.column("part")[0].as_py()
    vectors = table.column("vector").combine_chunks()
    vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind)
    ids, bounds = table.column("vec_id").to_numpy(), table.column("bound").to_numpy()
    row = {"size": [size], "part": [part], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()], "bounds": [bounds.tobytes()]}
    return pa.table(row, pa.schema([("size", pa.int32()), ("part", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("bounds", pa.binary())]))


def packed(vectors: DataFrame, parts: int, kind: type) -> DataFrame:
    """``vectors (vec_id, vector, bound)`` dealt by hash to ``parts`` rows of arrays for each vector length."""
    dealt = vectors.select(
        F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), "vec_id", "vector", "bound"
    )

    def pack(table: pa.Table) -> pa.Table:
        return _pack(table, kind)

    return dealt.groupBy("size", "part").applyInArrow(pack, PACKED)


def search(
    shards: DataFrame, blocks: DataFrame, meetings: DataFrame, build: Callable[[np.ndarray, np.ndarray], Index], k: int, kind: type, score: str
) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` best of each shard for each query of the blocks that it meets.

    ``meetings (part, shard)`` says which block meets which shard; vectors of
    different lengths never meet.  A task builds a shard's index once for the
    blocks that follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = None, None
        for b in batches:
            for size, shard, ids, vectors, own_ids, queries, bounds in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if known != (size, shard):
                    index = build(np.frombuffer(ids, np.int64), np.frombuffer(vectors, kind).reshape(-1, size))
                    known = size, shard
                rows = []
                for own, q, bound in zip(
                    np.frombuffer(own_ids, np.int64), np.frombuffer(queries, kind).reshape(-1, size), np.frombuffer(bounds, float), strict=True
                ):
                    found, scores = index.search(q, int(own), k, bound)
                    rows.append((np.full(len(found), own), found, scores))
                columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(kind))], ["query_id", "vec_id", "score"]
                )

    s = shards.select("size", F.col("part").alias("shard"), "ids", "vectors")
    q = blocks.select("size", "part", F.col("ids").alias("own_ids"), F.col("vectors").alias("queries"), "bounds")
    pairs = q.join(meetings, "part").join(s, ["size", "shard"])
    return pairs.select("size", "shard", "ids", "vectors", "own_ids", "queries", "bounds").mapInArrow(
        run, f"query_id long, vec_id long, score {score}"
    )


def best(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def parts_of(count: int, rows: int) -> int:
    """Parts of about ``rows`` rows each."""
    return max(1, ceil(count / rows))
