"""The stages of the corpus pipeline on odd rows, and inputs that used to meet a limit of an operator."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billsieve.llm import kd_search, language, line_chunks, packing, simhash, toxicity, web_archive

# Made-up texts in two made-up languages.
NORTH = [f"vinter sne {w} fjord og is {w}en mork natt lang" for w in ("bjork", "gran", "hav", "berg", "skog", "elv")]
SOUTH = [f"verano sol {w} playa y mar {w}cito claro dia largo" for w in ("palma", "pino", "rio", "monte", "selva", "lago")]


@pytest.fixture(scope="module")
def field():
    return language.fit([(t, "no") for t in NORTH] + [(t, "es") for t in SOUTH])


def test_expected_label_pairs_equal_summing_over_all_labellings():
    draw = np.random.default_rng(3)
    scores, start, moves = draw.normal(size=(7, 3)), draw.normal(size=3), draw.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    want = np.zeros((3, 3))
    for a, b in ((0, 4), (4, 7)):
        pairs, total = np.zeros((3, 3)), 0.0
        for own in product(range(3), repeat=b - a):
            weight = np.exp(start[own[0]] + scores[range(a, b), own].sum() + sum(moves[x, y] for x, y in zip(own, own[1:])))
            total += weight
            for x, y in zip(own, own[1:]):
                pairs[x, y] += weight
        want += pairs / total
    got = np.zeros((3, 3))
    language.chances(scores, first, start, moves, got)
    assert np.allclose(got, want)


def test_texts_without_letters_and_long_runs(field):
    labeller = language.Labeller(field)
    numerals, none, long_run, mixed = labeller.languages(["½ ² ① ٣", None, "vinter" * 5 + "veranosolplaya" * 90, f"{NORTH[0]} {SOUTH[0]}"])
    assert numerals == none == (language.UNKNOWN, 0.0, 0.0)
    assert long_run[0] == "es" and mixed[2] == 1.0
    assert labeller.known_texts([NORTH[1], f"{NORTH[0]} {SOUTH[0]}", "語言模型訓練資料", "", None]) == [True, True, False, False, False]


def test_every_language_is_sampled(spark, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda rows: rows)
    rows = [(i, f"w{i % 150} " * 3, f"l{i % 150}") for i in range(900)] + [(1000 + i, "lang " * 6000, "long") for i in range(9)]
    found = language.fitted(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len({lang for _, lang in found}) == 151 and max(len(text) for text, _ in found) == language.SAMPLE_CHARS


def test_label_model_runs_without_voters():
    model = toxicity.fit([("a b", 1), ("c d", 0)])
    assert 0 < toxicity.Scorer(model).scores(["a"])[0] < 1
    marks = toxicity.label_model(np.zeros((4, 0)), np.array([1.0, 0, 0, 0]))
    assert marks[0] > 0.5 > marks[1]


def test_voters_overrule_a_wrong_mark():
    """Twenty toxic texts each get three of six independent votes; one of them is deliberately marked clean, and one clean text toxic."""
    votes = np.zeros((300, 6))
    for i in range(20):
        votes[i, [i % 6, (i + 1 + i // 6) % 6, (i + 3) % 6]] = 1
    marks = np.arange(300) < 20.0
    marks[3], marks[200] = False, True
    found = toxicity.label_model(votes, marks.astype(float))
    assert found[3] > 0.5 and found[:20].min() > 0.5 and np.delete(found[20:], 180).max() < 0.1


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Made-up rows: null ids and texts, repeated rows, different texts under one id, columns named like those of the operators.
    rows = [(1, NORTH[0]), (1, NORTH[0]), (1, SOUTH[1]), (None, SOUTH[2]), (None, SOUTH[2]), (7, SOUTH[2]), (8, None), (9, ""), (10, "++ ½ --"), (11, NORTH[3])]
    return spark.createDataFrame([(i, t, 5, "x", "y", "z") for i, t in rows], "doc_id long, text string, n_chars int, rest string, row string, version string")


def rows_of(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_language_and_toxicity_stages_keep_whole_rows(spark, odd_docs, field, monkeypatch):
    monkeypatch.setattr(language, "fitted", lambda docs: field)
    left = corpus_pipeline.keep_known_languages(spark, odd_docs, "")
    assert left.schema == odd_docs.schema
    assert rows_of(left) == rows_of(odd_docs.where("text is not null and text like '%a%' and doc_id is distinct from 9 or doc_id = 11 or (doc_id = 1)"))
    monkeypatch.setattr(toxicity, "fitted", lambda spark, tables: toxicity.Classifier({"vinter": 9.0}, -3.0))
    left = corpus_pipeline.drop_toxic(spark, odd_docs, "")
    assert left.schema == odd_docs.schema and rows_of(left) == rows_of(odd_docs.where("text is null or text not like '%vinter%'"))
    assert corpus_pipeline.drop_toxic(spark, odd_docs.limit(0), "").count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, odd_docs):
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, odd_docs, "")
    assert left.columns == odd_docs.columns
    # Texts without words share a fingerprint; the smallest id of each group stays, whatever its text is shared with.
    assert rows_of(left) == sorted([(1, NORTH[0]), (1, SOUTH[1]), (7, SOUTH[2]), (8, None), (10, "++ ½ --"), (11, NORTH[3])], key=repr)
    nameless = odd_docs.where("doc_id is null")
    assert rows_of(simhash.without_near_duplicates(nameless)) == [(None, SOUTH[2])]
    assert simhash.without_near_duplicates(odd_docs.limit(0)).count() == 0


def test_line_dedup_and_packing_take_clashing_columns(spark, odd_docs):
    passage = "\n".join(f"a shared line of seven words {i}" for i in range(9))
    docs = spark.createDataFrame([(i, f"own {i}\n{passage}", 5, "x", "y", "z") for i in range(3)], odd_docs.schema)
    cut = line_chunks.without_repeated_passages(docs)
    assert cut.columns == docs.columns and {r.text for r in cut.where("doc_id > 0").collect()} == {"own 1", "own 2"}
    pieces = spark.createDataFrame([(i, 0, 10, 1, 2, 3, 4) for i in range(5)], "doc_id long, piece int, length long, bucket int, before int, own int, rank int")
    packed = packing.pack(pieces, 20)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert packed.select("sequence_id").distinct().count() == 3 and packed.where("bucket = 1 and before = 2 and own = 3 and rank = 4").count() == 5


def test_large_components_score_exactly_or_raise(spark):
    rows = [(0, [1.0, 0.0]), (50, [70_000.0, 0.0]), (51, [80_000.0, 0.0]), (51, [80_000.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = kd_search.exact_neighbours(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(51, 80_000 << 16), (51, 80_000 << 16), (50, 70_000 << 16)]
    with pytest.raises(Exception, match="too large"):
        kd_search.exact_neighbours(vectors.withColumn("embedding", F.array(F.lit(1e9), F.lit(0.0))), vectors, 3).collect()


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    table = spark.range(40).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("p"), "id").alias("html")).repartition(6)
    archives = web_archive.write_archives(web_archive.with_first_page(table), str(tmp_path))
    read = web_archive.read_archives(archives.union(archives).distinct().checkpoint())
    assert read.count() == 40
    assert read.select(F.spark_partition_id()).distinct().count() == min(archives.count(), 40)
