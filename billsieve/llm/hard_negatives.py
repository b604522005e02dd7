"""Hard negatives for contrastive training, mined from candidate blocks in the order of a Hilbert curve.

Candidates are sorted along a Hilbert curve through their most varied
dimensions and cut into blocks, so a block holds vectors near each other.
Every block carries a zone map: the smallest and largest value of each
dimension.  Interval arithmetic over a zone map bounds the inner products that
any of its vectors can have with a query, so a query reads only blocks whose
bounds meet its score windows.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billsieve.llm.common import stored
from billsieve.llm.vector_blocks import usable

#: Vectors in a block, queries in a group, and zone maps that are compared with a group at once.
BLOCK_BITS = 11
GROUP_ROWS = 512
PACK_BLOCKS = 1_024
#: Dimensions that the curve runs through, and its cells along each.
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
#: Steps of one unit that a component is divided into.
STEPS = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (whole numbers below ``2**bits``) on a Hilbert curve; columns times bits stay below 64."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            inside = (x[i] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each query with any vector inside each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly; an error where 64 bits don't hold them."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if most >= 1 << 63:
        raise ValueError("components too large for exact 64-bit scores")
    if most < 1 << 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def candidate_blocks(rows: DataFrame) -> DataFrame:
    """``(size, block, ids, labels, asked, vectors, low, high)``: ``rows`` in blocks along a Hilbert curve, as a Parquet table.

    ``rows`` has ``vec_id``, ``label``, ``asked`` and ``vector``.  ``vectors`` is the block's matrix of doubles, row by row, in ascending order
    of ``vec_id``; ``low`` and ``high`` are its zone map.
    """
    entries = rows.select(F.posexplode("vector").alias("at", "x"))
    spread = entries.groupBy("at").agg(F.var_pop("x").alias("v"), F.min("x").alias("low"), F.max("x").alias("high"))
    axes = spread.where("high > low").orderBy(F.desc("v"), "at").limit(CURVE_DIMENSIONS).collect()
    cells = [(F.coalesce(F.get("vector", F.lit(r["at"])), F.lit(r["low"])) - r["low"]) / (r["high"] - r["low"]) * ((1 << CURVE_BITS) - 1) for r in axes]

    @F.pandas_udf("long")
    def place(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(np.stack(cells), CURVE_BITS))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        size = table.column("size")[0].as_py()
        vectors = _matrix(table.column("vector").combine_chunks(), size)
        row = [size, table.column("block")[0].as_py(), *(table.column(c).to_pylist() for c in ("vec_id", "label", "asked"))]
        row += [vectors.tobytes(), vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist()]
        return pa.table([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    names = ["size", "block", "ids", "labels", "asked", "vectors", "low", "high"]
    lists = [pa.list_(t) for t in (pa.int64(), pa.int64(), pa.bool_(), pa.float64(), pa.float64())]
    types = [pa.int32(), pa.int64(), *lists[:3], pa.binary(), *lists[3:]]
    schema = "size int, block long, ids array<long>, labels array<long>, asked array<boolean>, vectors binary, low array<double>, high array<double>"
    order = ["key", "vec_id"]
    key = place(F.array(*cells).cast("array<long>")) if cells else F.lit(0)
    placed = stored(rows.withColumn("key", key), "curve").repartitionByRange(*order).sortWithinPartitions(*order)
    # Row numbers rise within a partition, and partitions start at multiples of a block.
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    numbered = placed.select(F.size("vector").alias("size"), block.alias("block"), "vec_id", "label", "asked", "vector")
    return stored(numbered.groupBy("size", "block").applyInArrow(pack, schema), "blocks")


def own_block_floors(blocks: DataFrame, k: int) -> DataFrame:
    """``(query_id, floor)``: the ``k``-th highest score of each asked vector with others of its label in its own block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                labels, asked = (np.array(b.column(c)[i].as_py()) for c in ("labels", "asked"))
                vectors = np.frombuffer(b.column("vectors")[i].as_py()).reshape(len(labels), -1)
                rows = []
                for q in np.flatnonzero(asked):
                    fit = np.flatnonzero(labels == labels[q])
                    if len(fit) > k:
                        scores = products(vectors[q : q + 1], vectors[fit[fit != q]])[0]
                        rows.append((b.column("ids")[i][q].as_py(), float(np.partition(scores, -k)[-k])))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.float64())], ["query_id", "floor"])

    return blocks.select("ids", "labels", "asked", "vectors").mapInArrow(run, "query_id long, floor double")


def window_search(blocks: DataFrame, wanted: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(query_id, key, vec_id, score)``: candidates for the ``k`` highest scores inside each score window, at most ``k`` per block.

    ``wanted`` is ``(query_id, label, vector, windows)`` with one row per query;
    ``windows`` lists ``(key, low, high)``, both ends included.  Only vectors of
    the same label, or only those of other labels, count, and never the query itself.
    """
    n_groups, n_packs = max(1, ceil(wanted.count() / GROUP_ROWS)), max(1, ceil(blocks.count() / PACK_BLOCKS))
    number = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts))
    fields = F.struct("query_id", "label", "vector", "windows")
    groups = stored(
        wanted.groupBy(F.size("vector").alias("size"), number("query_id", n_groups).alias("group")).agg(F.collect_list(fields).alias("queries")), "groups"
    )
    packs = blocks.groupBy("size", number("block", n_packs).alias("pack")).agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                size, zones, queries = b.column("size")[i].as_py(), b.column("zones")[i].values, b.column("queries")[i].values
                least, most = bounds(_matrix(queries.field("vector"), size), _matrix(zones.field("low"), size), _matrix(zones.field("high"), size))
                windows = queries.field("windows")
                low, high = (windows.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("low", "high"))
                owner = np.repeat(np.arange(len(queries)), pc.list_value_length(windows).to_numpy())
                met = ((least[owner] <= high[:, None]) & (most[owner] >= low[:, None])).any(axis=0)
                found = zones.field("block").to_numpy()[met]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), v), t) for v, t in ((size, pa.int32()), (b.column("group")[i].as_py(), pa.int64()))] + [pa.array(found)],
                    ["size", "group", "block"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                size, queries = b.column("size")[i].as_py(), b.column("queries")[i].values
                ids, labels = (b.column(c)[i].values.to_numpy() for c in ("ids", "labels"))
                vectors = np.frombuffer(b.column("vectors")[i].as_py()).reshape(-1, size)
                own = _matrix(queries.field("vector"), size)
                least, most = bounds(own, vectors.min(axis=0)[None], vectors.max(axis=0)[None])
                rows = []
                for q, (query_id, label, windows) in enumerate(zip(*(queries.field(f).to_pylist() for f in ("query_id", "label", "windows")), strict=True)):
                    windows = [w for w in windows if least[q, 0] <= w["high"] and most[q, 0] >= w["low"]]
                    fit = np.flatnonzero(((labels == label) == same_label) & (ids != query_id)) if windows else []
                    if len(fit):
                        scores = products(own[q : q + 1], vectors[fit])[0]
                        order = np.argsort(-scores, kind="stable")
                        falling = -scores[order]
                        for w in windows:
                            first = np.searchsorted(falling, -w["high"], "left")
                            last = min(first + k, np.searchsorted(falling, -w["low"], "right"))
                            rows += [(query_id, w["key"], int(ids[fit[j]]), int(scores[j])) for j in order[first:last]]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "key", "vec_id", "score"])

    grid = groups.withColumn("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_packs - 1).cast("long"))))
    chosen = grid.join(packs, ["size", "pack"]).select("size", "group", "queries", "zones").mapInArrow(choose, "size int, group long, block long")
    met = stored(chosen, "chosen-blocks").join(groups, ["size", "group"]).join(blocks, ["size", "block"])
    return met.select("size", "queries", "ids", "labels", "vectors").mapInArrow(read, "query_id long, key long, vec_id long, score long")


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: near vectors of other labels.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has the
    ``vec_id`` of those to mine for.  A component x counts as floor(256 x), a
    score is the whole-number inner product with the anchor.  An anchor's
    positives are its ``positives`` nearest others of its label.  The negatives
    of a positive are the nearest of other labels whose score lies between
    ``least`` and ``most`` per cent of the positive's.  Ties go to the smaller id.

    Rows take no part whose id or label is null, or whose vector is null, empty
    or holds null or non-finite components; vectors of different lengths never
    meet.  Rows repeated under one id count as one: that with the smallest label,
    then vector.  Other columns are ignored, and empty tables give no rows.
    Components too large for exact 64-bit scores raise an error.

    Each block first gives every anchor in it a score that its last positive
    reaches, so other blocks are read only where their bounds reach it.
    """
    whole = F.transform("vector", lambda x: F.floor(x * STEPS).cast("double"))
    rows = usable(vectors, "label").where("label is not null").select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
    single = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    asked = anchors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(True).alias("asked")).distinct()
    rows = stored(single.join(asked, "vec_id", "left").withColumn("asked", F.coalesce("asked", F.lit(False))), "vectors")
    blocks = candidate_blocks(rows)
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), "label", "vector")

    window = lambda key, low, high: F.struct(key.cast("long").alias("key"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    floor = F.coalesce("floor", F.lit(float("-inf")))
    above = queries.join(own_block_floors(blocks, positives), "query_id", "left").withColumn(
        "windows", F.array(window(F.lit(0), floor, F.lit(float("inf"))))
    )
    near = _best(window_search(blocks, above, positives, True), positives, "query_id")
    near = stored(near.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    low, high = F.ceil(score * least / 100), F.floor(score * most / 100)
    spans = F.collect_list(window(F.col("positive_id"), low, high))
    windows = near.where(low <= high).groupBy("query_id").agg(spans.alias("windows"))
    found = _best(window_search(blocks, queries.join(windows, "query_id"), negatives, False), negatives, "query_id", "key")
    return found.join(near.withColumnRenamed("positive_id", "key"), ["query_id", "key"]).select(
        F.col("query_id").alias("anchor_id"),
        F.col("key").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
