"""Token ids in binary files: blocks of ids turned into bit or byte planes, each plane compressed on its own.

A file holds, in this order:

* ``BPLN``, then the planes of every block.  A block is up to ``BLOCK_IDS`` ids
  of ``ID_BYTES`` bytes.  Its planes hold the first byte (or bit) of all its
  ids, then the second, and so on, each compressed with zstandard.
* the block index: for each block its number of ids and the size of each plane
* the documents: their ids, which of these are null, and their lengths in tokens
* the sizes of the index and of the document table, the number of planes, ``BPLN``

All numbers are little-endian.  Ids below 2**16 leave the upper planes empty,
and ids of like size share their upper bytes, which plain compression of whole
ids cannot use.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored, text_groups
from billsieve.llm.packing import END_ID, ID_BYTES, WordTokenizer
from billsieve.session import fresh_dir

MARK = b"BPLN"
TAIL = struct.Struct("<2QI4s")
BLOCK_IDS = 1 << 18
LEVEL = 3
#: Characters of text tokenized at a time.
TOKENIZED_CHARS = 4_000_000


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes (or bit planes) of 32-bit ids, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in table.T]
    return [plane.tobytes() for plane in table.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` took apart."""
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if len(planes) > ID_BYTES:
        table = np.packbits(np.stack([np.unpackbits(r, count=n) for r in rows], axis=1), axis=1, bitorder="little")
    else:
        table = np.stack(rows, axis=1)
    return np.ascontiguousarray(table).view("<u4").ravel()


class TokenWriter:
    """Writes one file; ids of documents follow each other and cross the edges of blocks."""

    def __init__(self, out, bits: bool = False):
        self.out, self.bits = out, bits
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.held: list[bytes] = []
        self.held_bytes = 0
        self.blocks: list[list[int]] = []
        self.docs: list[tuple[int | None, int]] = []
        out.write(MARK)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // ID_BYTES))
        self.held.append(ids)
        self.held_bytes += len(ids)
        if self.held_bytes >= BLOCK_IDS * ID_BYTES:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        at = 0
        while len(ids) - at >= least:
            block = ids[at : at + BLOCK_IDS]
            planes = [self.packer.compress(p) for p in to_planes(block, self.bits)]
            self.blocks.append([len(block), *map(len, planes)])
            self.out.write(b"".join(planes))
            at += len(block)
        self.held, self.held_bytes = [ids[at:].tobytes()], (len(ids) - at) * ID_BYTES

    def close(self) -> None:
        """Writes the last block, the index and the documents; the file object stays open."""
        self._flush(1)
        index = self.packer.compress(np.array(self.blocks, "<u4").tobytes())
        names = np.array([d or 0 for d, _ in self.docs], "<i8").tobytes()
        missing = bytes(d is None for d, _ in self.docs)
        docs = self.packer.compress(names + np.array([n for _, n in self.docs], "<i8").tobytes() + missing)
        self.out.write(index + docs + TAIL.pack(len(index), len(docs), 8 * ID_BYTES if self.bits else ID_BYTES, MARK))


def read_blocks(source) -> tuple[list[tuple[int | None, int]], Iterator[bytes]]:
    """``(documents, blocks)`` of a seekable file: each document's id and length, and the ids of each block in turn."""
    size = source.size()
    index_size, docs_size, n_planes, mark = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
    if mark != MARK:
        raise ValueError("not a token file")
    unpack = zstandard.ZstdDecompressor().decompress
    docs_at = size - TAIL.size - docs_size
    table = unpack(source.read_at(docs_size, docs_at))
    n = len(table) // 17
    names, lengths = np.frombuffer(table[: 16 * n], "<i8").reshape(2, n).tolist()
    docs = [(None if gone else name, length) for name, length, gone in zip(names, lengths, table[16 * n :], strict=True)]
    index = np.frombuffer(unpack(source.read_at(index_size, docs_at - index_size)), "<u4").reshape(-1, 1 + n_planes)

    def blocks() -> Iterator[bytes]:
        at = len(MARK)
        for count, *sizes in index.tolist():
            data, ends = source.read_at(sum(sizes), at), np.cumsum([0, *sizes])
            yield from_planes([unpack(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], count).tobytes()
            at += sum(sizes)

    return docs, blocks()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, bits: bool = False) -> DataFrame:
    """Writes the ids of ``docs (doc_id, text)``, an end id after each, in ascending ``doc_id`` order; returns the files.

    The result is ``(path, start)``: ``start`` is the number of ids in all files
    before.  Documents without an id come first; rows of one id are ordered by
    their text's hash.  Null and empty texts have just the end id; other
    columns are ignored.  Each task writes one range of ids to a file under a
    name of its own, and only files of tasks that finished are listed, so a
    repeated task does no harm.  No documents give no files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (g for b in batches for g in text_groups([b], TOKENIZED_CHARS) if g.num_rows)
        group = next(groups, None)
        if group is None:
            return
        tokenizer, end = WordTokenizer.of(tokenizer_path), END_ID.to_bytes(ID_BYTES, "little")
        path = f"{folder}/tokens-{uuid.uuid4().hex}.bin"
        system, place = pafs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place) as out:
            writer = TokenWriter(out, bits)
            while group is not None:
                for doc_id, ids in zip(group.column("doc_id").to_pylist(), tokenizer.encode(group.column("text")), strict=True):
                    writer.add(doc_id, ids + end)
                group = next(groups, None)
            writer.close()
        row = [[TaskContext.get().partitionId()], [path], [sum(n for _, n in writer.docs)]]
        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int64()), pa.array(row[1]), pa.array(row[2], pa.int64())], ["part", "path", "n"])

    keys = ["doc_id", "_order"]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_order"))
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    files = stored(ordered.mapInArrow(run, "part long, path string, n long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document in ``files (path, start)``.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian 32-bit integers.  Without ``with_ids`` they stay in the task,
    which then never holds more than a block, however long a document is.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)

    def documents(path: str, start: int) -> Iterator[tuple]:
        system, place = pafs.FileSystem.from_uri(path)
        with system.open_input_file(place) as source:
            docs, blocks = read_blocks(source)
            block, at = b"", 0
            for doc_id, n in docs:
                left, code, parts = n * ID_BYTES, 0, []
                while left:
                    if at == len(block):
                        block, at = next(blocks), 0
                    part = memoryview(block)[at : at + left]
                    code = crc32(part, code)
                    if with_ids:
                        parts.append(part)
                    at, left = at + len(part), left - len(part)
                yield (doc_id, start, n, code, b"".join(parts))[: len(schema)]
                start += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (f for b in batches for f in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            rows, held = [], 0
            for row in documents(path, start):
                rows.append(row)
                held += row[2] * ID_BYTES if with_ids else 100
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    # A given number of partitions keeps a task for each file; few small rows would otherwise be read by one.
    dealt = files.select("path", "start").repartition(max(1, files.count()))
    return dealt.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def tokenized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files with the tokenizer in ``TOKENIZER_DIR`` and read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), path, fresh_dir(spark, "tokens"))
    return read_token_files(files, with_ids=False)
