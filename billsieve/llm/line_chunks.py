"""Removal of passages that repeat across documents, found as shortest runs of lines worth comparing."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored, text_groups

#: A single line of fewer words is left alone where its neighbours do not repeat with it.
LONG_LINE_WORDS = 20
#: Runs of fewer words (signatures, headings, menus) are left alone.
LEAST_WORDS = 12
#: Copies of one run whose texts one task compares with the first place.
PART_COPIES = 1_000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces; two characters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_count(line: str) -> int:
    """The words of a line, in scripts with and without spaces."""
    return len(line.split()) + (0 if line.isascii() else len(UNSPACED.findall(line)) // 2)


def windows(counts: list[int]) -> list[tuple[int, int]]:
    """The shortest runs ``(first line, end line)`` worth comparing, from the lines' word counts.

    A run is worth comparing if it has ``LEAST_WORDS`` in several lines or
    ``LONG_LINE_WORDS`` in one.  Listed are the shortest such run from each
    line on and the shortest one up to each line; blank lines start and end
    none.  Any longer run is covered by the listed ones inside it, so a passage
    repeats as a whole exactly where all its windows do, whatever surrounds it.
    """
    full = [i for i, n in enumerate(counts) if n]
    found = set()
    first = words = 0
    for last, line in enumerate(full):
        words += counts[line]
        while words >= (LEAST_WORDS if first < last else LONG_LINE_WORDS):
            found.add((full[first], line + 1))
            words -= counts[full[first]]
            first += 1
        if first:
            found.add((full[first - 1], line + 1))
    return sorted(found)


def passages(text: str) -> Iterator[tuple[int, int, str]]:
    """The windows of a text, as ``(first line, end line, their text)``."""
    lines = text.split("\n")
    for first, end in windows([word_count(line) for line in lines]):
        yield first, end, "\n".join(lines[first:end])


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's own hash (rows may share an id) and the text."""
    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text"
    )


def _signed_key(body: str) -> int:
    value = xxhash.xxh3_64_intdigest(body.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


CHUNK_SCHEMA = "doc_id long, version long, first_line int, end_line int, key long"


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "first_line", "end_line", "key"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    for part in text_groups(batches):
        rows = [
            (doc, version, first, end, _signed_key(body))
            for doc, version, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
            for first, end, body in passages(text)
        ]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, first_line, end_line)`` of every window that an earlier place in ``docs`` holds byte for byte.

    The first place, by ``doc_id`` and line, is not listed, nor is a place that
    overlaps it.  Windows are matched on narrow rows of hashes.  Only windows
    whose hash occurs again are cut out as text, and each is compared with the
    text at the first place; windows that merely share a hash stay.  The copies
    of a window that very many documents share are compared in parts, each with
    a copy of the first place's text.
    """
    found = stored(_keyed(docs).mapInArrow(_chunk_keys, CHUNK_SCHEMA), "line-chunks")
    place = F.struct("doc_id", "version", "first_line")
    parts = F.ceil(F.count(F.lit(1)) / PART_COPIES).cast("int")
    again = found.groupBy("key").agg(F.min(place).alias("origin"), F.max(place).alias("last"), parts.alias("parts"))
    again = again.where("origin < last").drop("last")
    is_origin = place == F.col("origin")
    overlaps = (
        (F.col("doc_id") == F.col("origin.doc_id"))
        & (F.col("version") == F.col("origin.version"))
        & (F.col("first_line") - F.col("origin.first_line") < F.col("end_line") - F.col("first_line"))
    )
    marked = found.join(again, "key").where(is_origin | ~overlaps).select(*found.columns, "parts", is_origin.alias("is_origin"))
    by_doc = marked.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("first_line", "end_line", "key", "parts", "is_origin")).alias("chunks")
    )
    lines = F.split("text", "\n", -1)
    bodies = (
        _keyed(docs)
        .join(by_doc, ["doc_id", "version"])
        .select("doc_id", "version", lines.alias("lines"), "chunks")
        .select(
            "doc_id",
            "version",
            F.inline(
                F.transform(
                    "chunks",
                    lambda c: F.struct(
                        c["first_line"].alias("first_line"),
                        c["end_line"].alias("end_line"),
                        c["key"].alias("key"),
                        c["parts"].alias("parts"),
                        c["is_origin"].alias("is_origin"),
                        F.array_join(F.slice("lines", c["first_line"] + 1, c["end_line"] - c["first_line"]), "\n").alias("body"),
                    ),
                )
            ),
        )
    )
    bodies = stored(bodies, "repeated-chunks")
    origins = bodies.where("is_origin").dropDuplicates(["key"])
    origins = origins.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("body").alias("origin_body"))
    return (
        bodies.where("not is_origin")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "version", "first_line"), "parts").cast("int"))
        .join(origins, ["key", "part"])
        .where(F.col("body") == F.col("origin_body"))
        .select("doc_id", "version", "first_line", "end_line")
    )


def _rest(text: str | None, gone: list[tuple[int, int]] | None) -> str | None:
    """``text`` without the lines of the ``gone`` runs; blank lines go with the line before them."""
    if text is None or gone is None:
        return None
    lines = text.split("\n")
    listed = bytearray(len(lines))
    for first, end in gone:
        listed[first:end] = b"\1" * (end - first)
    left, going = [], 0
    for line, is_listed in zip(lines, listed, strict=True):
        if line.strip():
            going = is_listed
        if not going:
            left.append(line)
    return "\n".join(left) if any(map(str.strip, left)) else ""


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage removed except at its first place; all rows and columns stay.

    ``text`` loses the lines of removed passages and ``n_chars``, if there, is
    counted anew.  A document made only of repeated passages keeps its row with
    an empty text.  Null and empty texts, rows with a null ``doc_id`` and texts
    without repeats are returned as they are; repeated rows (same id and text)
    count as one place and stay alike.
    """
    gone = (
        repeated_passages(docs)
        .distinct()
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("first_line", "end_line")).alias("gone"))
    )
    d, g = docs.alias("d"), gone.alias("g")
    joined = d.join(
        g, (F.col("d.doc_id") == F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.version")), "left"
    )
    rest = F.udf(_rest, "string", useArrow=True)(F.when(F.col("g.gone").isNotNull(), F.col("d.text")), "g.gone")
    cut = joined.select(F.struct("d.*").alias("own"), rest.alias("rest"))
    new = {"text": F.coalesce("rest", "own.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("rest").isNull(), F.col("own.n_chars")).otherwise(F.length("rest"))
    return cut.select(*[new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat across them."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents"))
