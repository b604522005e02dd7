"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, text_groups

UNKNOWN = "und"
#: Bounds of the fitting sample: documents, and characters of the longest one used.
SAMPLE_DOCS = 2_000
SAMPLE_CHARS = 20_000
#: Words that a training sequence takes from one document before it goes on with another.
SPAN_WORDS = 16
#: Words known by name in each language's lexicon.
LEXICON_WORDS = 2_000
#: Slots of the hashed affix and n-gram features.
SLOTS = 1 << 16
MEMO_WORDS = 500_000
#: A word is known by more than so much of its features, a text by at least so much of its words.
KNOWN_SHARE = 0.5
#: Words that the sweep over a batch handles side by side.
BLOCK = 256

#: Letters that one word has at most; longer runs, as in scripts without spaces, are several words.
WORD_LETTERS = 64


def letters(token: str) -> str:
    """The letters of a token, in lower case."""
    token = token.lower()
    return token if token.isalpha() else "".join(filter(str.isalpha, token))


def pieces(tokens: list[str]) -> list[str]:
    """White-space separated tokens, those over ``WORD_LETTERS`` cut into several."""
    return [t[i : i + WORD_LETTERS] for t in tokens for i in range(0, len(t), WORD_LETTERS)]


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of words and the word that each belongs to: trigrams, and beginnings and endings of one to three letters.

    ``<`` and ``>`` mark a word's edges, so its outer trigrams are its two-letter beginning and ending.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    inner = np.flatnonzero(np.arange(len(codes)) + 3 <= ends[owner])
    long = sizes >= 4
    found = [(inner, 3, owner[inner]), (starts, 2, np.arange(len(words))), (ends - 2, 2, np.arange(len(words)))]
    found += [(starts[long], 4, np.flatnonzero(long)), (ends[long] - 4, 4, np.flatnonzero(long))]
    slots = []
    for at, n, _ in found:
        key = np.full(len(at), n, np.uint64)
        for i in range(n):
            key = (key ^ codes[at + i]) * np.uint64(0x100000001B3)
        slots.append(((key ^ (key >> np.uint64(29))) % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(slots), np.concatenate([word for *_, word in found])


def summed(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows, each the sum of the ``rows`` whose place in ``at`` is its own."""
    return np.stack([np.bincount(at, rows[:, j], n) for j in range(rows.shape[1])], axis=1)


@dataclass(frozen=True)
class Field:
    """A fitted field: languages, feature weights, lexicon weights, start and transition scores."""

    langs: list[str]
    slots: np.ndarray
    lexicon: dict[str, np.ndarray]
    start: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of lower-case words for each language, and which words are known: most of their letters' features were learned."""
        slots, owner = word_slots(words)
        weights = self.slots[slots]
        scores = summed(owner, weights, len(words))
        known = np.bincount(owner, weights.any(axis=1), len(words)) > KNOWN_SHARE * np.bincount(owner, minlength=len(words))
        for i, word in enumerate(words):
            if word in self.lexicon:
                scores[i] += self.lexicon[word]
                known[i] = True
        return scores, known


def chances(scores: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward: the chance of each label at each word of many chains laid end to end.

    ``first`` marks the words that begin a chain.  The expected number of each
    pair of neighbouring labels is added to ``pairs``, if given.  The row is cut into blocks
    that are swept side by side: one sweep multiplies each block's transfer
    matrix, a short pass joins the blocks, and two more sweeps fill in the
    forward and backward values.
    """
    n, k = scores.shape
    width = -(-n // BLOCK)
    emit = np.ones((width * BLOCK, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    begin = np.zeros(width * BLOCK, bool)
    begin[:n], begin[n:] = first, True
    emit, begin = emit.reshape(width, BLOCK, k), begin.reshape(width, BLOCK)
    go, enter = np.exp(moves), np.exp(start)
    unit = lambda x: x / x.sum(axis=-1, keepdims=True)

    whole = np.broadcast_to(np.eye(k), (width, k, k)).copy()
    for t in range(BLOCK):
        step = whole @ go
        new = begin[:, t]
        step[new] = whole[new].sum(axis=2, keepdims=True) * enter
        whole = step * emit[:, t, None, :]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    before, after = np.empty((width, k)), np.ones((width, k))
    state = np.full(k, 1 / k)
    for b in range(width):
        before[b] = state
        state = unit(state @ whole[b])
    for b in range(width - 1, 0, -1):
        after[b - 1] = unit(whole[b] @ after[b])

    forward = np.empty((width, BLOCK, k))
    state = before
    for t in range(BLOCK):
        forward[:, t] = state = unit(np.where(begin[:, t, None], enter, state @ go) * emit[:, t])
    state = after
    for t in range(BLOCK - 1, -1, -1):
        forward[:, t] *= state
        ahead = emit[:, t] * state
        if pairs is not None:
            joint = (forward[:, t - 1] if t else before)[:, :, None] * go * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[~begin[:, t]].sum(axis=0)
        state = unit(np.where(begin[:, t, None], 1.0, ahead @ go.T))
    return unit(forward).reshape(-1, k)[:n]


def training_chains(rows: list[tuple[str, str]]) -> tuple[list[list[str]], list[list[str]]]:
    """Words and their languages, in sequences that switch language.

    A document's words have its language.  Spans of documents of different
    languages take turns in a sequence, which shows the field what a switch
    looks like and how rare it is.
    """
    spans = defaultdict(list)
    for text, lang in rows:
        words = [w for t in pieces(text.split()) if (w := letters(t))]
        spans[lang] += [words[i : i + SPAN_WORDS] for i in range(0, min(len(words), 20 * SPAN_WORDS), SPAN_WORDS)]
    langs = sorted(spans)
    most = max(map(len, spans.values()), default=0)
    words, labels = [], []
    for i in range(min(most, 2 * SAMPLE_DOCS // max(1, len(langs)))):
        for at, lang in enumerate(langs):
            other = langs[(at + 1 + i % max(1, len(langs) - 1)) % len(langs)]
            turns = [lang, lang, other] if i % 2 else [lang] * 3
            chain = [(w, x) for j, x in enumerate(turns) if spans[x] for w in spans[x][(3 * i + j) % len(spans[x])]]
            if chain:
                words.append([w for w, _ in chain])
                labels.append([x for _, x in chain])
    return words, labels


def fit(rows: list[tuple[str, str]], steps: int = 40) -> Field:
    """A field from ``(text, lang)`` rows, by gradient ascent on the likelihood of the labels given the words."""
    chains, labels = training_chains(sorted(set(rows)))
    langs = sorted({lang for _, lang in rows})
    k = len(langs)
    if not chains:
        return Field(langs, np.zeros((SLOTS, k)), {}, np.zeros(k), np.zeros((k, k)))
    counts = defaultdict(Counter)
    for chain, own in zip(chains, labels, strict=True):
        for w, x in zip(chain, own, strict=True):
            counts[x][w] += 1
    named = sorted({w for x in langs for w, n in counts[x].most_common(LEXICON_WORDS) if n > 2})
    vocabulary = {w: i for i, w in enumerate(sorted({w for chain in chains for w in chain}))}
    slot, slot_word = word_slots(list(vocabulary))
    entry = np.array([vocabulary[w] for w in named], np.int64)

    words = np.array([vocabulary[w] for chain in chains for w in chain])
    truth = np.array([langs.index(x) for own in labels for x in own])
    first = np.zeros(len(words), bool)
    first[np.cumsum([0, *map(len, chains[:-1])])] = True
    inner = np.flatnonzero(~first)
    gold = np.eye(k)[truth]
    real_moves = np.zeros((k, k))
    np.add.at(real_moves, (truth[inner - 1], truth[inner]), 1)

    shapes = [(SLOTS, k), (len(vocabulary), k), (k,), (k, k)]
    values, first_m, second_m = ([np.zeros(s) for s in shapes] for _ in range(3))
    named_rows = np.zeros((len(vocabulary), 1))
    named_rows[entry] = 1
    for step in range(1, steps + 1):
        by_slot, by_name, start, moves = values
        word_score = summed(slot_word, by_slot[slot], len(vocabulary)) + by_name
        scores = word_score[words]
        pair = np.zeros((k, k))
        now = chances(scores, first, start, moves, pair)
        error = summed(words, gold - now, len(vocabulary))
        slopes = [
            summed(slot, error[slot_word], SLOTS) / len(words) - 1e-6 * by_slot,
            error * named_rows / len(words) - 1e-6 * by_name,
            (gold[first] - now[first]).sum(axis=0) / len(words),
            (real_moves - pair) / len(words),
        ]
        for i, slope in enumerate(slopes):
            first_m[i] = 0.9 * first_m[i] + 0.1 * slope
            second_m[i] = 0.99 * second_m[i] + 0.01 * slope**2
            values[i] = values[i] + 0.1 * (first_m[i] / (1 - 0.9**step)) / (np.sqrt(second_m[i] / (1 - 0.99**step)) + 1e-9)
    by_slot, by_name, start, moves = values
    return Field(langs, by_slot.astype(np.float32), {w: by_name[i].astype(np.float32) for w, i in zip(named, entry, strict=True)}, start, moves)


class Labeller:
    """Applies a field to texts; remembers the scores of words seen by this task."""

    def __init__(self, field: Field):
        self.field = field
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.field.langs)), np.float32)
        self.lettered = np.zeros(0, bool)
        self.familiar = np.zeros(0, bool)

    def _learn(self, tokens: set[str]) -> None:
        new = list(tokens)
        words = list(map(letters, new))
        lettered = np.array(list(map(bool, words)), bool)
        scores, familiar = np.zeros((len(new), len(self.field.langs)), np.float32), np.zeros(len(new), bool)
        if lettered.any():
            scores[lettered], familiar[lettered] = self.field.word_scores([w for w in words if w])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, scores])
        self.lettered = np.concatenate([self.lettered, lettered])
        self.familiar = np.concatenate([self.familiar, familiar])

    def languages(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """The language with the largest share of each text's words, that share, and the share of known words; ``und``, 0 and 0 without letters."""
        if len(self.known) > MEMO_WORDS:
            self.forget()
        split = [(t or "").split() for t in texts]
        new = set().union(*split).difference(self.known)
        if long := {t for t in new if len(t) > WORD_LETTERS}:
            split = [tokens if long.isdisjoint(tokens) else pieces(tokens) for tokens in split]
            new = set().union(*split).difference(self.known)
        self._learn(new)
        out = [(UNKNOWN, 0.0, 0.0)] * len(texts)
        ids = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        ids = [x[self.lettered[x]] for x in ids]
        full = [i for i, x in enumerate(ids) if len(x)]
        if not full or not self.field.langs:
            return out
        starts = np.cumsum([0, *(len(ids[i]) for i in full[:-1])])
        row = np.concatenate([ids[i] for i in full])
        first = np.zeros(len(row), bool)
        first[starts] = True
        now = chances(self.scores[row].astype(float), first, self.field.start, self.field.moves)
        share = np.add.reduceat(now, starts, axis=0) / np.array([len(ids[i]) for i in full])[:, None]
        for i, own in zip(full, share, strict=True):
            best = int(own.argmax())
            out[i] = self.field.langs[best], float(min(1.0, own[best])), float(self.familiar[ids[i]].mean())
        return out

    def known_texts(self, texts: list[str | None]) -> list[bool]:
        """Whether each text has letters and at least ``KNOWN_SHARE`` of its words fit some learned language."""
        return [lang != UNKNOWN and known >= KNOWN_SHARE for lang, _, known in self.languages(texts)]


def document_languages(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text.

    ``lang_pred`` is one of the field's languages, or ``und`` (score 0) where
    the text is null or has no letter; ``score`` is the expected share of the
    text's words in that language.  Repeated rows are labelled alike, each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(field)
        for part in text_groups(batches):
            langs, scores, _ = zip(*labeller.languages(part.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for evaluation: one in three, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fitted(docs: DataFrame) -> Field:
    """A field learned from about ``SAMPLE_DOCS`` documents that are not held out, an equal number for each language, at least one.

    Documents are chosen by hash of their id, those up to ``SAMPLE_CHARS``
    characters first; of longer ones the sample holds the beginning.  Only the
    sample reaches the driver.  A first draw leaves each language a few times
    the documents it needs, so a language of very many makes no large task.
    """
    rows = docs.where(~held_out() & F.col("lang").isNotNull() & (F.char_length("text") > 0))
    sizes = rows.groupBy("lang").count()
    each = max(1, SAMPLE_DOCS // max(1, sizes.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) * F.col("count") < (1 << 20) * (4 * each + 20)
    order = Window.partitionBy("lang").orderBy(F.char_length("text") > SAMPLE_CHARS, F.xxhash64("doc_id"))
    narrow = rows.join(F.broadcast(sizes), "lang").where(drawn).select("doc_id", "lang", F.row_number().over(order).alias("place"))
    chosen = narrow.where(F.col("place") <= each).select("doc_id", "lang")
    table = rows.select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    return fit(list(zip(*(c.to_pylist() for c in table.select("text", "lang").toArrow().columns), strict=True)))


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, with the documents kept for evaluation marked."""
    docs = read_table(spark, tables_dir, "documents")
    found = document_languages(docs, fitted(docs))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
