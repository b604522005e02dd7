"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
works on.  ``run`` applies them to the ``documents`` table and writes every
stage's result to the session's shared folder, so a lost executor costs no
earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billsieve.llm import language, line_chunks, packing, simhash, toxicity
from billsieve.llm.common import kept, read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in the languages that the corpus' ``lang`` values teach, in one or in a mix of them."""
    field = language.fitted(docs)
    return kept(docs, lambda: language.Labeller(field).known_texts)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fitted(spark, tables_dir)

    def judge():
        scorer = toxicity.Scorer(model)
        return lambda texts: scorer.scores(texts) < 0.5

    return kept(docs, judge)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; passages that repeat across them stay only at their first place."""
    return line_chunks.without_repeated_passages(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows of it count as one."""
    return simhash.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
