"""Near-duplicate documents by SimHash fingerprints, looked up with each of their bits flipped."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored, text_groups
from billsieve.llm.components import components

BITS = 64
#: Shingles whose bits are counted at once, which bounds the memory of a long text.
COUNT_ROWS = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: bit i is set when over half of the shingles' hashes have it set.

    A-Z become lower case; words are runs without ASCII white space; every
    shingle counts as often as it occurs.  A text with fewer words is one
    shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    spans = starmap(slice, zip(starts[:n].tolist(), last.tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(joined[s], 42) for s in spans), np.uint64, n)
    for i in range(0, n, COUNT_ROWS):
        bits = np.unpackbits(hashes[i : i + COUNT_ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, version, fp)`` of every row: the text's own hash (rows may share an id) and its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("version"), pa.array(fps.view(np.int64))], ["doc_id", "version", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, "doc_id long, version long, fp long"
    )


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ball(radius: int) -> list[int]:
    """What to flip in a fingerprint: nothing, or with a radius also any one bit."""
    return [0, *(_signed(1 << i) for i in range(BITS))][: None if radius else 1]


def near_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``(fp)`` at ``max_bits`` (0 to 2) or fewer differing bits.

    Each fingerprint is entered under itself and under every value one bit
    away.  Two fingerprints that differ in two bits meet where each has one of
    the two flipped.  At most 65 fingerprints share an address, however many
    near copies the corpus holds; with a segment of the fingerprint as address,
    a large group of near copies would compare all its pairs.  The entries of
    an address are linked to one of them after the whole distance is checked.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    balls = F.array(*[F.lit(x).cast("long") for x in ball(max_bits)])
    entries = fps.select("fp", F.explode(balls).alias("flip")).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("address"), F.struct((F.col("flip") != 0).alias("moved"), "fp").alias("entry")
    )
    met = entries.select(F.min("entry").over(Window.partitionBy("address"))["fp"].alias("a"), F.col("entry.fp").alias("b"))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, version, fp, first)``: every row with the first document of its near-duplicate group.

    ``first`` is ``(missing, doc_id, version)``: the smallest ``doc_id``, then
    text hash, those without an id last.
    """
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    document = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "version")
    reps = stored(fps.groupBy("fp").agg(F.min(document).alias("rep")), "distinct-fingerprints")
    roots = components(near_links(reps.select("fp"), max_bits))
    members = stored(reps.join(roots, reps["fp"] == roots["node"], "left").select("fp", "rep", F.coalesce("root", "fp").alias("group")), "groups")
    firsts = members.groupBy("group").agg(F.min("rep").alias("first"))
    return fps.join(members.select("fp", "group").join(firsts, "group").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: every row of ``docs (doc_id, text)`` with its near-duplicate group.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included.  Copies share a fingerprint and are handled
    once.  Null and empty texts have fingerprint zero and link like any other;
    repeated rows stay repeated; ``component_id`` is null only where no document
    of the group has an id.  Other columns are ignored.
    """
    return grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns: the document with the smallest ``doc_id``.

    Different texts that share an id are documents of their own, and so are
    texts without an id; repeated rows of one document count as one.
    """
    firsts = stored(grouped(docs, shingle_words, max_bits).select("first.doc_id", "first.version").distinct(), "kept-documents")
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.col("doc_id").isNull()]
    named = lambda df, version: df.withColumns({"id": key[0], "missing": key[1], "version": version}).select("id", "missing", "version")
    rows = docs.select(F.struct("*").alias("row"), key[0].alias("id"), key[1].alias("missing"), F.xxhash64("text").alias("version"))
    same = Window.partitionBy("id", "missing", "version").orderBy(F.lit(1))
    found = rows.join(named(firsts, F.col("version")), ["id", "missing", "version"], "left_semi")
    return found.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
