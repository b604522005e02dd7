"""Best-fit packing of tokenized documents into training sequences, planned on the histogram of lengths."""

from __future__ import annotations

import os
import string
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored, text_groups

ID_BYTES = 4
END_ID = 1
#: How the tokenizer's vocabulary marks the last token of a word.
WORD_END = "</w>"
#: Letters whose lower case and form do not depend on their neighbours.
PLAIN_LETTERS = "^[A-Za-zªµºÀ-ÖØ-öø-ÿ]+$"
#: Marks that the tokenizer takes apart from letters before them.
MARKS = string.punctuation
#: Characters of text tokenized at a time; a word is looked up once in each such group.
TOKENIZED_CHARS = 4_000_000
#: Words whose ids a worker process remembers; it starts afresh beyond that.
MEMO_WORDS = 700_000


class WordTokenizer:
    """Ids of a tokenizer that drops white space, ignores case and never joins words, nor letters and marks.

    Words repeat, so each is tokenized once per process.  A word's ids do not
    depend on its neighbours, which makes a text's ids those of its words in a row.
    """

    _made: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        #: The same merges without normalizing and pattern matching, for lower-case words of plain letters.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        names = self.tokenizer.get_vocab()
        self.last = np.zeros(max(names.values()) + 1, bool)
        self.last[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        self.memo: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """This process's tokenizer for a file."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of plain letters, tokenized as one text that their last tokens divide again."""
        found = self.letters.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = ID_BYTES * (np.flatnonzero(self.last[ids]) + 1)
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _learn(self, words: list[str]) -> None:
        """Remembers new words; one of letters with marks behind it takes the ids of both parts."""
        memo = self.memo
        stems = pc.utf8_rtrim(pa.array(words, pa.string()), characters=MARKS)
        plain = pc.match_substring_regex(stems, PLAIN_LETTERS).to_numpy(zero_copy_only=False).tolist()
        stems = stems.to_numpy(zero_copy_only=False).tolist()
        new = list({stem for stem, ok in zip(stems, plain, strict=True) if ok and stem not in memo})
        memo.update(zip(new, self._letter_ids(new), strict=True))
        parts = [(w, stem, w[len(stem) :]) for w, stem, ok in zip(words, stems, plain, strict=True) if ok and len(w) > len(stem)]
        others = {w for w, ok in zip(words, plain, strict=True) if not ok}.union(tail for *_, tail in parts)
        others = [w for w in others if w not in memo]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            memo[word] = array("I", found.ids).tobytes()
        memo.update([(w, memo[stem] + memo[tail]) for w, stem, tail in parts])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for null and empty ones."""
        if len(self.memo) > MEMO_WORDS:
            self.memo = {"": b""}
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in words if w not in self.memo])
        own = [self.memo[w] for w in words]
        data = np.frombuffer(b"".join(own), "<u4")
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // ID_BYTES
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))
        first = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = data[np.repeat(first, counts) + np.arange(ends[-1])].tobytes()
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        return [ids[a:b] for a, b in pairwise((ID_BYTES * ends[bounds]).tolist())]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: every document's ids and an end id, cut only where longer than ``capacity``.

    ``ids`` holds little-endian 32-bit integers and ``ids_crc32`` their CRC-32;
    without ``with_ids``, the ids themselves stay in the task.  Null and empty
    texts give one piece with just the end id.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_path)
        end = END_ID.to_bytes(ID_BYTES, "little")
        for part in text_groups(batches, TOKENIZED_CHARS):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text")), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    own = ids[at : at + capacity * ID_BYTES]
                    rows.append((doc, piece, at // ID_BYTES, len(own) // ID_BYTES, crc32(own), own)[: len(schema)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit placing of ``histogram`` (length to count) by counts alone, longest first.

    Returns runs ``(length, first_rank, end_rank, first_sequence, per_sequence,
    offset)``: the items of that length and rank stand ``per_sequence`` to a
    sequence, from ``offset`` on, in consecutive sequences.  Sequences with the
    same free space are handled together, so the work follows the number of
    distinct lengths, not of items.
    """
    runs = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> (first sequence, how many)
    spaces: list[int] = []
    made = 0

    def keep(space: int, first: int, n: int) -> None:
        if n and space:
            if not free[space]:
                insort(spaces, space)
            free[space].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                space, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            else:
                space = spaces[at]
                first, n = free[space].pop()
                if not free[space]:
                    del spaces[at]
            per = space // length
            full = min(n, left // per)
            rest = left - full * per if full < n else 0
            for bins, each in ((full, per), (int(rest > 0), rest)):
                if bins:
                    runs.append((length, rank, rank + bins * each, first, each, capacity - space))
                    keep(space - each * length, first, bins)
                    rank, left, first, n = rank + bins * each, left - bins * each, first + bins, n - bins
            keep(space, first, n)
    return runs


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: best-fit packing into sequences of ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``.  Only the counts per
    length (at most ``capacity`` of them) reach the driver, which plans the
    slots; the rows then take them by joining on their rank within their
    length.  Ranks come from small buckets of each length and the counts of the
    buckets before, so a length that many documents share is spread out.  Rows
    whose length is null, below one or above ``capacity`` get no slot (nulls).
    Other columns stay; earlier ones named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count().where(F.col("length").between(1, capacity)).collect()
    runs = plan_slots({r["length"]: r["count"] for r in counts}, capacity)
    plan = spark.createDataFrame(
        runs, "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, at long"
    )
    buckets = isqrt(sum(r["count"] for r in counts)) + 1
    # The pieces' own columns travel in a struct, so no name of theirs can clash.
    own_columns = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    dealt = pieces.select(own_columns.alias("row"), "doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).alias("bucket"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("own", own).join(offsets, ["length", "bucket"], "left").withColumn("rank", F.col("own") + F.col("before"))
    r, p = ranked.alias("r"), F.broadcast(plan).alias("p")
    slot = F.col("r.rank") - F.col("p.first_rank")
    joined = r.join(
        p,
        (F.col("r.length") == F.col("p.length"))
        & (F.col("r.rank") >= F.col("p.first_rank"))
        & (F.col("r.rank") < F.col("p.end_rank")),
        "left",
    )
    return joined.select(
        "r.row.*",
        (F.col("p.first_sequence") + F.floor(slot / F.col("p.per_sequence"))).alias("sequence_id"),
        (F.col("p.at") + slot % F.col("p.per_sequence") * F.col("r.length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its place and the CRC-32 of its ids (``ids_crc32``)."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, with_ids=False), "pieces"), capacity)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens of the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, tables_dir, "documents"), path)
