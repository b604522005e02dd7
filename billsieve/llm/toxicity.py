"""Toxic text scores by weak supervision: many word voters, a generative label model, a linear classifier."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, text_groups

#: Bounds of the fitting sample: labelled documents, and characters of the longest one used.
SAMPLE_DOCS = 6_000
SAMPLE_CHARS = 20_000
#: Voters: at most so many, each seen in so many sample texts, right so often there.
VOTERS = 500
VOTER_TEXTS = 8
VOTER_PRECISION = 0.8
#: How often the marks in the labels table are taken to be right.
ANNOTATORS_RIGHT = 0.98
#: Imagined votes, nine in ten right, that each voter starts with.
PRIOR_VOTES = 10
#: Least correlation between two voters that counts as one.
CORRELATED = 0.3
#: Lengths of word beginnings used as features; whole families of words share one.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Features of the linear classifier: at most so many, each seen in so many sample texts, whose
#: share of toxic texts is so many standard deviations from the usual.
FEATURES = 2_000
FEATURE_TEXTS = 5
FEATURE_LIFT = 4.0
#: Words that a task, and the fit on the driver, remember at a time.
MEMO_WORDS = 500_000
FIT_MEMO_WORDS = 50_000

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(token: str) -> frozenset[str]:
    """Of each run of letters in a white-space separated token: the word and its beginnings."""
    return frozenset(f for w in LETTERS.findall(token.lower()) for f in (w, *(f"{w[:n]}*" for n in BEGINNINGS if len(w) >= n)))


@dataclass(frozen=True)
class Features:
    """Which text has which feature, in how many distinct tokens: one array entry each, by text, then feature."""

    names: list[str]
    n_texts: int
    text: np.ndarray
    feature: np.ndarray
    tokens: np.ndarray

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Per feature the number of texts that have it, or the sum of these texts' ``weights``."""
        return np.bincount(self.feature, None if weights is None else weights[self.text], len(self.names))


def text_features(texts: Iterable[str]) -> Features:
    """The features of many texts, held as numbers."""
    numbers, known, found = {}, {}, []
    for text in texts:
        own = []
        if len(known) > FIT_MEMO_WORDS:
            known = {}
        for token in set(text.split()):
            if token not in known:
                known[token] = array("i", [numbers.setdefault(f, len(numbers)) for f in sorted(word_features(token))])
            own.append(np.frombuffer(known[token], np.int32))
        found.append(np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.int32), np.zeros(0, np.int64)))
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f, _ in found])
    features, tokens = (np.concatenate([np.zeros(0, np.int32), *(x[i].astype(np.int32) for x in found)]) for i in (0, 1))
    return Features(list(numbers), len(found), owner, features, tokens)


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over word features."""

    weights: dict[str, float]
    bias: float

    def token_weight(self, token: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(token))


def choose_voters(texts: Features, toxic: np.ndarray) -> list[int]:
    """Word and word-beginning voters: features that mark mostly toxic texts in the labelled sample.

    Of features that occur in exactly the same texts, one votes.
    """
    seen, hits = texts.counts(), texts.counts(toxic)
    places = texts.counts(np.random.default_rng(0).random(texts.n_texts))
    good = np.flatnonzero((seen >= VOTER_TEXTS) & (hits >= VOTER_PRECISION * (seen + 1)))
    best = sorted(good.tolist(), key=lambda f: (-hits[f], texts.names[f]))
    return list({places[f]: f for f in reversed(best)}.values())[::-1][:VOTERS]


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance of the positive class per row of a 0/1 ``votes`` matrix.

    The annotators' 0/1 marks are one more voter, right with chance ``ANNOTATORS_RIGHT``.

    A generative model fitted by expectation maximization.  A voter that fires
    is right with its own accuracy, one that does not fire abstains; accuracies
    start from ``PRIOR_VOTES`` imagined votes that are mostly right, which keeps
    the classes from trading places.  Voters that fire together beyond what
    the class explains are correlated; each voter's evidence is divided by the
    sum of its clear correlations, so that a word and its own beginning count once.
    """
    prior = float(np.clip(annotated.mean(), 1e-3, 0.999))
    base = np.log(prior / (1 - prior))
    marks = (2 * annotated - 1) * np.log(ANNOTATORS_RIGHT / (1 - ANNOTATORS_RIGHT))
    count = votes.sum(axis=0)
    chance = np.where(votes.any(axis=1), 0.9, prior)
    for _ in range(rounds):
        right = chance @ votes
        accuracy = (right + 0.9 * PRIOR_VOTES) / (count + PRIOR_VOTES)
        rates = right / (chance.sum() + 1), (count - right) / ((1 - chance).sum() + 1)
        rest = votes - chance[:, None] * rates[0] - (1 - chance)[:, None] * rates[1]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
        shared = np.maximum(1, np.where(correlation > CORRELATED, correlation, 0).sum(axis=1))
        logit = base + marks + votes @ ((np.log(accuracy / (1 - accuracy)) - base) / shared)
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


def fit_linear(texts: Features, target: np.ndarray, steps: int = 200) -> Classifier:
    """Logistic regression on soft labels by gradient descent with adaptive steps."""
    seen, mass = texts.counts(), texts.counts(np.where(target > 0.5, target, 0.0))
    base = target.mean()
    spread = np.sqrt(base * (1 - base)) + 1e-9
    lift = np.abs(mass - base * seen) / np.sqrt(np.maximum(seen, 1)) / spread
    strong = np.flatnonzero((seen >= FEATURE_TEXTS) & (lift >= FEATURE_LIFT)).tolist()
    chosen = sorted(strong, key=lambda f: (-lift[f], texts.names[f]))[:FEATURES]
    if not chosen:
        return Classifier({}, float(np.log((base + 1e-3) / (1 - base + 1e-3))))
    column = np.full(len(texts.names), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[texts.feature] >= 0
    rows, columns, values = texts.text[used], column[texts.feature[used]], texts.tokens[used]
    weights, first, second = (np.zeros(len(chosen) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        logit = np.bincount(rows, values * weights[columns], texts.n_texts) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) / texts.n_texts
        slope = np.append(np.bincount(columns, values * error[rows], len(chosen)), error.sum())
        slope[:-1] += 1e-4 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Classifier({texts.names[f]: float(w) for f, w in zip(chosen, weights[:-1], strict=True)}, float(weights[-1]))


def fit(rows: Iterable[tuple[str, int]]) -> Classifier:
    """A classifier from labelled texts ``(text, toxic)``; copies count once, so no copied text outvotes the rest.

    Labels choose the voters and vote themselves; the classifier learns from
    the label model's posteriors.  Without any rows, every score is 0.5.
    """
    labelled = dict(rows)
    if not labelled:
        return Classifier({}, 0.0)
    texts, toxic = text_features(labelled), np.array(list(labelled.values()), float)
    voters = choose_voters(texts, toxic)
    votes = np.zeros((texts.n_texts, len(voters)))
    for i, voter in enumerate(voters):
        votes[texts.text[texts.feature == voter], i] = 1
    return fit_linear(texts, label_model(votes, toxic))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """Up to ``SAMPLE_DOCS`` labelled texts, chosen by hash of ``doc_id``; only they reach the driver."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(SAMPLE_DOCS)
    )
    texts = docs.where(F.char_length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    table = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = sorted(zip(*(c.to_pylist() for c in table.columns), strict=True))
    return [(text, toxic) for _, text, toxic in rows]


class Scorer:
    """Applies a classifier to texts; remembers the weights of tokens seen by this task."""

    def __init__(self, model: Classifier):
        self.model = model
        self.memo: dict[str, float] = {}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic; null and empty texts score as texts without words."""
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        logits = []
        for text in texts:
            tokens = set((text or "").split())
            for token in tokens.difference(self.memo):
                self.memo[token] = self.model.token_weight(token)
            logits.append(self.model.bias + sum(sorted(map(self.memo.__getitem__, tokens))))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def toxicity_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row, from its whole text; repeated rows score alike, each on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for part in text_groups(batches):
            score = scorer.scores(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int"
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for evaluation: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fitted(spark: SparkSession, tables_dir: str) -> Classifier:
    """The classifier learned from the labels of documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return fit(labelled_sample(read_table(spark, tables_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, with the documents kept for evaluation marked."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity_scores(docs, fitted(spark, tables_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
