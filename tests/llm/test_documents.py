"""Near-duplicates, passage dedup, packing, piece encoding, toxicity and language on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from billsieve.llm import language, line_chunks, merge_dropout, packing, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, score double, fp string"
#: Rows that any document operator must take: null and empty texts, a null id, repeats, odd characters.
ODD = [
    (None, "without an id", "en", 1.0, "x"),
    (900, None, None, None, None),
    (901, "", "en", None, None),
    (902, " \n\t ", "en", None, None),
    (903, "▁ İ <|endoftext|> \x1c ä,. x'll y 12.5", "en", None, None),
    (904, "123 456 !!", "en", None, None),
    (905, "word " * 30_000, "en", None, None),
    (906, "same row", "en", None, None),
    (906, "same row", "en", None, None),
]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for group in range(12):
        base = words(rng, 60).split()
        for copy in range(8):
            text = base[:]
            for _ in range(copy // 2):
                text[rng.randrange(60)] = "edited"
            rows.append((group * 8 + copy, " ".join(text), "en", 0.0, ""))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    fps = {doc: simhash.fingerprint(text, 3) for doc, text, *_ in rows}
    root = {doc: doc for doc in fps}
    for _ in range(len(fps)):  # labels spread over all pairs until nothing changes
        new = {a: min(root[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 2) for a in fps}
        if new == root:
            break
        root = new
    assert {doc: r["component_id"] for doc, r in got.items()} == root
    assert {doc: r["fingerprint"] for doc, r in got.items()} == {doc: f"{fp:016x}" for doc, fp in fps.items()}
    assert len(set(root.values())) < len(root)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_reach_every_distance_within_and_across_segments(spark, max_bits):
    rng = random.Random(max_bits)
    fps = [0, -1]
    for _ in range(10):
        fps.append(rng.getrandbits(64) - (1 << 63))
        fps += [fps[-1] ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(3)]
    fps = sorted(set(fps))
    table = spark.createDataFrame([(fp,) for fp in fps], "fp long")
    links = {frozenset((fps.index(r["a"]), fps.index(r["b"]))) for r in simhash.near_links(table, max_bits).collect()}
    reach = lambda pairs: {i: _root(i, pairs) for i in range(len(fps))}
    mask = (1 << 64) - 1
    wanted = {frozenset((i, j)) for i in range(len(fps)) for j in range(i) if ((fps[i] ^ fps[j]) & mask).bit_count() <= max_bits}
    assert links <= wanted
    assert reach(links) == reach(wanted)


def _root(node: int, pairs: set) -> int:
    seen, todo = {node}, [node]
    while todo:
        at = todo.pop()
        for p in pairs:
            if at in p:
                todo += p - seen
                seen |= p
    return min(seen)


def test_near_duplicates_take_odd_rows(odd, empty):
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(odd).collect()}
    assert {(900, "0" * 16, 900), (901, "0" * 16, 900), (902, "0" * 16, 900)} <= got
    assert simhash.near_duplicates(odd).count() == len(ODD)
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_go_and_unique_lines_stay(spark):
    rng = random.Random(2)
    long = words(rng, 60)
    block = "\n".join(words(rng, 10) for _ in range(12))
    own = [[words(rng, rng.randint(8, 30)) for _ in range(6)] for _ in range(6)]
    rows = []
    for i, lines in enumerate(own):
        middle = {1: [long], 2: [long], 3: [block], 4: [block]}.get(i, [])
        rows.append((i, "\n".join(lines[:3] + middle + lines[3:]), "en", 0.0, ""))
    got = {r["doc_id"]: r["text"] for r in line_chunks.without_repeated_passages(frame(spark, rows)).collect()}
    assert [got[i] for i in (0, 1, 3, 5)] == [rows[i][1] for i in (0, 1, 3, 5)]
    assert got[2] == "\n".join(own[2])
    assert got[4] == "\n".join(own[4])


@pytest.mark.parametrize(("n_lines", "n_words"), [(6, 10), (4, 15), (20, 10), (30, 2), (1, 20)])
def test_a_repeated_run_goes_whole_whatever_surrounds_it(spark, n_lines, n_words):
    rng = random.Random(n_lines)
    rows, wanted = [], {}
    for pair in range(0, 40, 2):
        run = [words(rng, n_words) for _ in range(n_lines)]
        for doc in (pair, pair + 1):
            before, after = ([words(rng, rng.randint(1, 12 if pair % 4 else 40)) for _ in range(5)] for _ in range(2))
            rows.append((doc, "\n".join(before + run + after), "en", 0.0, ""))
            wanted[doc] = "\n".join(before + (run if doc == pair else []) + after)
    got = {r["doc_id"]: r["text"] for r in line_chunks.without_repeated_passages(frame(spark, rows)).collect()}
    assert got == wanted


def test_short_runs_and_first_places_stay_and_blank_lines_go_with_their_run(spark):
    rng = random.Random(8)
    heading, line, long = words(rng, 11), words(rng, 19), words(rng, 30)
    texts = [
        f"{heading}\nalpha\n{line}\n\nbeta\n{long}\n\n{long[::-1]}",
        f"gamma\n{heading}\n\ndelta\n{line}\nepsilon\n\n{long}\n\n{long[::-1]}\n\nzeta",
        f"{long}\n\n{long[::-1]}\n",
        "\n".join([words(rng, 5)] * 9),
    ]
    got = line_chunks.without_repeated_passages(frame(spark, [(i, t, "en", 0.0, "") for i, t in enumerate(texts)]))
    kept = "\n".join(texts[3].split("\n")[:3])
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [
        texts[0], f"gamma\n{heading}\n\ndelta\n{line}\nepsilon\n\nzeta", "", kept
    ]


def test_copies_in_parts_and_in_scripts_without_spaces(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "PART_COPIES", 2)
    shared = "".join(chr(0x4E00 + i) for i in range(132))
    texts = [f"first {i}\n{shared}\nlast {i}" for i in range(9)]
    cut = line_chunks.without_repeated_passages(frame(spark, [(i, t, "zh", 0.0, "") for i, t in enumerate(texts)]))
    assert [r["text"] for r in cut.orderBy("doc_id").collect()] == [texts[0], *[f"first {i}\nlast {i}" for i in range(1, 9)]]


def test_a_shared_hash_alone_removes_nothing(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, words(rng, 40), "en", 0.0, "") for i in range(3)]
    monkeypatch.setattr(line_chunks, "_signed_key", lambda body: 7)
    got = {r["doc_id"]: r["text"] for r in line_chunks.without_repeated_passages(frame(spark, rows)).collect()}
    assert got == {doc: text for doc, text, *_ in rows}


def test_passage_dedup_keeps_rows_and_columns(odd, empty):
    got = line_chunks.without_repeated_passages(odd)
    assert got.columns == odd.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, odd.collect()))
    assert line_chunks.without_repeated_passages(empty).count() == 0


def test_packing_plan_fills_sequences():
    rng = random.Random(4)
    for _ in range(30):
        histogram = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(rng.randint(1, 12))}
        used: dict[int, list] = {}
        placed: dict[int, list] = {}
        for length, first, end, sequence, each, offset in packing.plan_slots(histogram, 50):
            for rank in range(first, end):
                place = offset + (rank - first) % each * length
                used.setdefault(sequence + (rank - first) // each, []).append((place, place + length))
                placed.setdefault(length, []).append(rank)
        assert {n: sorted(r) for n, r in placed.items()} == {n: list(range(c)) for n, c in histogram.items()}
        for spans in used.values():
            spans.sort()
            assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])]
            assert spans[-1][1] <= 50
        items = sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True)
        free: list[int] = []
        for n in items:  # best-fit over single items
            fits = [f for f in free if f >= n]
            free.append(50 - n) if not fits else free.__setitem__(free.index(min(fits)), min(fits) - n)
        assert len(used) <= len(free)


def test_packed_ids_equal_the_tokenizers(odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = packing.packed_documents(odd, path, 4096).collect()
    wanted = []
    for doc, text, *_ in ODD:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(doc, i // 4096, i, len(ids[i : i + 4096]), zlib.crc32(ids[i : i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(wanted, key=key)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in got)
    for (s, o, n), after in zip(places, places[1:], strict=False):
        assert after[:2] in ((s, o + n), (after[0], 0))
    assert packing.packed_documents(empty, path).count() == 0


def test_pieces_without_a_slot_stay(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10), (4, 0, 10)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 10).collect()
    assert [(r["doc_id"], r["offset"]) for r in sorted(got, key=lambda r: r["doc_id"])] == [(1, None), (2, None), (3, None), (4, 0), (4, 0)]


def test_merge_dropout_is_lossless_seeded_and_exact_without_dropout(spark, odd, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = merge_dropout.encoded(odd, path).collect()
    assert all(r["lossless"] for r in got) and len(got) == len(ODD)
    assert merge_dropout.encoded(empty, path).count() == 0
    docs = frame(spark, [(i, "international conversations about understanding everything", "en", 0.0, "") for i in range(20)])
    ids = lambda **kw: [r["ids"] for r in merge_dropout.encoded(docs, path, **kw).orderBy("doc_id").collect()]
    assert ids(seed=1) == ids(seed=1) != ids(seed=2)
    assert len(set(map(tuple, ids(seed=1)))) > 1
    plain = SentencePieceProcessor(model_file=path).encode("x international conversations about understanding everything")
    standard = merge_dropout.MergeEncoder(path, 0, 0.0).encode([" international conversations about understanding everything"], [0])[0]
    assert np.frombuffer(standard, "<i4").tolist() == plain[1:]


def test_every_occurrence_of_a_word_skips_merges_of_its_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = merge_dropout.MergeEncoder(path, 5, 0.1)
    ids = encoder.encode(["\n" + " a" * 5000], [1])[0]  # " a" is built by one merge
    assert 0.08 < (len(ids) - 5001) / 5000 < 0.12
    forms = {tuple(encoder.encode([" international"], [key])[0].tolist()) for key in range(300)}
    assert len(forms) > 10
    line = encoder.encode(["\n".join([" international"] * 300)], [1])[0]
    feed = encoder.encode(["\n"], [1])[0].tolist()
    cuts = [-1, *(i for i, x in enumerate(line.tolist()) if x == feed[0]), len(line)] if len(feed) == 1 else []
    assert len({tuple(line[a + 1 : b].tolist()) for a, b in zip(cuts, cuts[1:], strict=False)}) > 10


def test_toxicity_learns_words_and_word_families(spark, odd, empty):
    rng = random.Random(5)
    # Made-up insults: one word, and a family of words that share a beginning.  A toxic text has either.
    insult = lambda: rng.choice(["zonko", f"zarf{rng.choice('abcdef')}{rng.choice('xyz')}"])
    text = lambda bad: words(rng, 40) + (f" {insult()}" if bad else "")
    model = toxicity.fit([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)])
    docs = frame(spark, [(i, text(i % 2 == 0), "en", 0.0, "") for i in range(60)])
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert np.mean([r["predicted"] == (i % 2 == 0) for i, r in got.items()]) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in toxicity.toxicity_scores(odd, model).collect())
    assert toxicity.toxicity_scores(odd, toxicity.fit([])).count() == len(ODD)
    assert toxicity.toxicity_scores(empty, model).count() == 0


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = [r["predicted"] == r["toxic"] for r in rows]
    assert np.mean(right) >= 0.97


def test_forward_backward_equals_summing_over_all_labellings():
    rng = np.random.default_rng(6)
    scores, start, moves = rng.normal(size=(7, 2)), rng.normal(size=2), rng.normal(size=(2, 2))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    got = language.chances(scores, first, start, moves)
    want = np.zeros((7, 2))
    for code in range(2**7):
        y = [code >> i & 1 for i in range(7)]
        weight = np.exp(sum(scores[i, y[i]] + (start[y[i]] if first[i] else moves[y[i - 1], y[i]]) for i in range(7)))
        want[range(7), y] += weight
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_languages_switch_within_a_text(spark, odd, empty):
    rng = random.Random(7)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    field = language.fit([(speak("abcde", 60), "aa") for _ in range(30)] + [(speak("vwxyz", 60), "zz") for _ in range(30)])
    rows = [(1, speak("abcde", 30), "", 0.0, ""), (2, speak("vwxyz", 30), "", 0.0, ""), (3, speak("abcde", 30) + " " + speak("vwxyz", 10), "", 0.0, "")]
    got = {r["doc_id"]: r for r in language.document_languages(frame(spark, rows), field).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["aa", "zz", "aa"]
    assert abs(got[3]["score"] - 0.75) < 0.05
    found = {r["doc_id"]: r["lang_pred"] for r in language.document_languages(odd, field).collect()}
    assert [found[i] for i in (900, 901, 902, 904)] == ["und"] * 4
    assert language.document_languages(empty, field).count() == 0


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language.corpus_languages(spark, small_dir).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.97
