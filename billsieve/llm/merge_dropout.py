"""SentencePiece encoding with seeded merge dropout, and its lossless decoding."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, text_groups

SPACE = "▁"
#: A unit is a word with the space before it, a further space, or a line feed; no piece crosses units.
UNITS = re.compile(r" ?[^ \n]+| |\n")
#: Units whose standard segmentation a process remembers.
MEMO_UNITS = 400_000
#: Characters of text that are encoded at a time.
GROUP_CHARS = 1_000_000
NO_MERGE = np.int64(1) << 62


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rows:
    """Rows of differing length, kept in one array."""

    def __init__(self, kind: type):
        self.values, self.first, self.count = np.empty(0, kind), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, values: np.ndarray, count: np.ndarray) -> None:
        self.first = np.append(self.first, len(self.values) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.values = np.append(self.values, values)


class MergeEncoder:
    """Merges of a SentencePiece BPE model, applied best score first to many words at once."""

    _made: dict[tuple, MergeEncoder] = {}

    def __init__(self, path: str, seed: int, dropout: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in normal}
        #: Each code point's piece, -1 where it has none.
        self.characters = np.full(sys.maxunicode + 1, -1, np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        self.characters[[ord(" "), ord(SPACE)]] = self.ids.get(SPACE, -1), -1
        self.surface = [b""] * size
        for b, i in self.bytes.items():
            self.surface[i] = bytes([b])
        for i in normal:
            self.surface[i] = names[i].replace(SPACE, " ").encode()
        merges = {
            (self.ids[name[:cut]] << 32) | self.ids[name[cut:]]: i
            for name, i in self.ids.items()
            for cut in range(1, len(name))
            if name[:cut] in self.ids and name[cut:] in self.ids
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        order = np.argsort([-model.get_score(i) for i in range(size)], kind="stable")
        self.by_rank = order
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        self.seed, self.skipped = np.uint64(seed), np.uint64(int(dropout * (2**64 - 1)))
        self.forget()

    @classmethod
    def of(cls, *key) -> MergeEncoder:
        """This process's encoder for a model file, seed and dropout."""
        if key not in cls._made:
            cls._made[key] = cls(*key)
        return cls._made[key]

    def forget(self) -> None:
        self.memo: dict[str, int] = {}
        #: Of the remembered units' standard forms: the ids in a row, and the hashed places of all merges considered.
        self.standard, self.places = Rows(np.int32), Rows(np.uint64)

    def symbols(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The units' characters as pieces in a row, and how many each unit has.

        A character that the model lacks, or that it writes for a space, stands as its UTF-8 bytes.
        """
        text = "".join(units)
        ids = self.characters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        counts = np.ones(len(ids), np.int64)
        unknown = np.flatnonzero(ids < 0).tolist()
        spelled = [[self.bytes[b] for b in text[i].encode("utf-8", "surrogatepass")] for i in unknown]
        counts[unknown] = list(map(len, spelled))
        ids = np.repeat(ids, counts)
        if unknown:
            ids[ids < 0] = np.concatenate(spelled)
        first = np.cumsum([0, *map(len, units[:-1])])
        return ids, np.add.reduceat(counts, first)

    def segment(self, units: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """The units' ids in a row and each unit's count; then the same for the hashed places of the merges considered.

        Every round merges, in each unit, the candidate with the best score,
        leftmost first: the order in which an agenda hands them out.  With
        ``keys``, one for each unit, a candidate is skipped for good when the
        keyed hash of its place falls below the dropout; without, none is, and
        only then are places returned.
        """
        ids, lengths = self.symbols(units)
        owner = np.repeat(np.arange(len(units)), lengths)
        start = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        end = start + 1
        considered: list[tuple[np.ndarray, np.ndarray]] = []
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def ranks(k: np.ndarray) -> np.ndarray:
            """The rank of merging each symbol of ``k`` with the next one."""
            found = np.full(len(k), NO_MERGE >> 32)
            inside = np.flatnonzero(owner[k] == owner[np.minimum(k + 1, len(owner) - 1)])
            inside = inside[k[inside] + 1 < len(owner)]
            at = k[inside]
            pair = (ids[at] << 32) | ids[at + 1]
            row = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            good = self.pairs[row] == pair
            inside, at, row = inside[good], at[good], row[good]
            place = mix(((start[at] << 42) | (start[at + 1] << 21) | end[at + 1]).astype(np.uint64))
            if keys is None:
                considered.append((owner[at], place))
            else:
                taken = mix(keys[owner[at]] ^ place) >= self.skipped
                inside, row = inside[taken], row[taken]
            found[inside] = self.rank[self.merged[row]]
            return found

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(ids)), first)
            merges = best < NO_MERGE
            live = np.repeat(merges, np.diff(np.append(first, len(ids))))
            done.append((owner[~live], ids[~live]))
            left = best[merges] & 0xFFFFFFFF
            ids[left] = self.by_rank[best[merges] >> 32]
            end[left] = end[left + 1]
            live[left + 1] = False
            left = (np.cumsum(live) - 1)[left]
            ids, owner, start, end, rank = ids[live], owner[live], start[live], end[live], rank[live]
            rank[left] = ranks(left)
            before = left[left > 0] - 1
            before = before[owner[before] == owner[before + 1]]
            rank[before] = ranks(before)
        return *_in_order(done, len(units), np.int32), *_in_order(considered, len(units), np.uint64)

    def encode(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text; its key and a unit's position decide which merges that unit skips.

        Where a unit's key skips none of the merges that its standard form
        considers, it has the standard form, which is remembered.
        """
        if len(self.memo) > MEMO_UNITS:
            self.forget()
        found = [UNITS.findall(t or "") for t in texts]
        counts = np.array([len(own) for own in found], np.int64)
        units = list(chain.from_iterable(found))
        if not units:
            return [np.empty(0, np.int32) for _ in texts]
        new = [u for u in dict.fromkeys(units) if u not in self.memo]
        if new:
            ids, n_ids, places, n_places = self.segment(new)
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new)), strict=True))
            self.standard.add(ids, n_ids)
            self.places.add(places, n_places)
        row = np.fromiter(map(self.memo.__getitem__, units), np.int64, len(units))
        position = np.arange(len(units)) - np.repeat(np.cumsum(counts) - counts, counts)
        own_keys = mix(np.repeat(np.array(keys, np.uint64) ^ self.seed, counts) ^ mix(position.astype(np.uint64) + np.uint64(1)))
        n_places = self.places.count[row]
        at = _spans(self.places.first[row], n_places)
        skips = mix(np.repeat(own_keys, n_places) ^ self.places.values[at]) < self.skipped
        varied = np.unique(np.repeat(np.arange(len(units)), n_places)[skips])
        values, first, length = self.standard.values, self.standard.first[row], self.standard.count[row]
        if len(varied):
            ids, n_ids, *_ = self.segment([units[i] for i in varied.tolist()], own_keys[varied])
            first[varied] = len(values) + np.cumsum(n_ids) - n_ids
            length[varied] = n_ids
            values = np.concatenate([values, ids])
        ends = np.append(0, np.cumsum(length))[np.cumsum(counts)]
        return np.split(values[_spans(first, length)], ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


def _spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indexes ``first, first + 1, ...`` of each span, one span after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _in_order(parts: list[tuple[np.ndarray, np.ndarray]], n: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values given with their owners, in the owners' order, and how many each of the ``n`` owners has."""
    if not parts:
        return np.empty(0, kind), np.zeros(n, np.int64)
    owner, values = (np.concatenate(p) for p in zip(*parts, strict=True))
    return values[np.argsort(owner, kind="stable")].astype(kind), np.bincount(owner, minlength=n)


def encoded(docs: DataFrame, model_path: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """``(doc_id, n_tokens, ids, lossless)``: whole texts as piece ids, and whether decoding gives the text back.

    The same seed gives the same ids on any cluster; another seed, ``doc_id``
    or position in the text gives a word another draw of skipped merges.  With a dropout of
    zero every text has its one standard segmentation.  Null and empty texts have no ids.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder.of(model_path, seed, dropout)
        for part in text_groups(batches, GROUP_CHARS):
            texts = part.column("text").to_pylist()
            keys = [xxhash.xxh3_64_intdigest(str(i).encode(), seed) for i in part.column("doc_id").to_pylist()]
            rows = encoder.encode(texts, keys)
            same = [encoder.decode(ids) == (text or "") for ids, text in zip(rows, texts, strict=True)]
            ends = np.cumsum([0, *map(len, rows)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(ends)), lists, pa.array(same)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>, lossless boolean"
    )


def encoded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of the model in ``TOKENIZER_DIR``, one merge in ten skipped."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(read_table(spark, tables_dir, "documents"), path)
