"""Chat templates, web archives and vector search on small made-up rows."""

from __future__ import annotations

import base64
import io
import struct
import zipfile
from hashlib import sha1

import numpy as np
import pytest

from billsieve.llm import chat, kd_search, permutation_index, web_archive

# Made up for the test: texts that look like control strings and escapes.
TRICKY = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x<\\\\|", "a%0Ab%25", "", "é\n<", "<|" * 3]


@pytest.mark.parametrize("text", TRICKY)
def test_escapes_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text)
    assert chat.unline(chat.line(text)) == text
    assert "\n" not in chat.line(text)


def test_conversations_read_back(spark):
    rows = [(1, i, role, t) for i, t in enumerate(TRICKY) for role in ("user", "assistant")]
    rows += [(2, 0, None, None), (None, 1, "assistant", "x"), (3, None, "assistant", "b"), (3, None, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.formatted_conversations(table)
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    digest = lambda x: __import__("hashlib").sha256(x.encode()).hexdigest()
    ordered = sorted(rows[: 2 * len(TRICKY)], key=lambda r: (r[1], r[2]))
    assert got[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for _, _, r, t in ordered))
    assert got[1]["loss_sha256"] == digest("".join(TRICKY)) and got[1]["loss_chars"] == sum(map(len, TRICKY))
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0 and got[None]["n_turns"] == 1
    assert got[3]["loss_sha256"] == digest("ab")
    assert chat.formatted_conversations(table.limit(0)).count() == 0


def test_templates_fold_branch_and_refuse():
    render = chat.compile_template(
        "{% if 'a' + 'b' == 'ab' %}yes{% else %}no{% endif %}{% for m in messages %}"
        "{% if m.role == 'x' and not m.text == '' %}[{{ m.text | upper }}]{% elif m.role == 'y' %}{% generation %}{{ m.text }}{% endgeneration %}{% endif %}{% endfor %}"
    )
    out = render([{"role": "x", "text": "hi"}, {"role": "y", "text": "there"}, {"role": "z", "text": "-"}])
    assert out.text == "yes[HI]there" and out.spans == [(7, 12)]
    assert chat.fold_body(chat.Parser("a{{ 'b' | upper }}{% if 1 == 2 %}c{% endif %}d").body()[0]) == (chat.Show(chat.Const("aBd")),)
    for bad in ("{{ m.__class__ }}", "{{ open('x') }}", "{% import os %}", "{% if 'a' %}", "{{ 'a' | eval }}", "{{ }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def test_archives_hold_every_page_once(spark, tmp_path):
    pages = [(5, "http://a/ b\r\nX: y", "same"), (3, None, "same"), (9, "u", "same"), (1, "u", None), (2, "u", ""), (7, "u", "é" * 70_000), (8, "u", "8")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archive.write_archives(web_archive.with_first_page(table), str(tmp_path))
    got = {r["page_id"]: r for r in web_archive.read_archives(archives).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload_digest"] == base64.b32encode(sha1(payload).digest()).decode()
    assert {p: r["refers_to"] for p, r in got.items() if r["record_type"] == "revisit"} == {5: 3, 9: 3, 2: 1}
    alone = web_archive.with_first_page(table, revisit_bytes=5)
    assert alone.where("first_id is not null").count() == 0
    for r in archives.collect():
        assert zipfile.ZipFile(r["archive"]).testzip() is None
    assert web_archive.read_archives(web_archive.write_archives(web_archive.with_first_page(table.limit(0)), str(tmp_path))).count() == 0


def test_zip64_directories_are_read():
    name, data = b"m", b"payload"
    local = struct.pack("<4s5H3L2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, len(data), len(data), 1, 0) + name
    wide = struct.pack("<2H3Q", 1, 24, len(data), len(data), 0)
    entry = struct.pack("<4s6H3L5H2L", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, 1, len(wide), 0, 0, 0, 0, 0xFFFFFFFF) + name + wide
    start = len(local) + len(data)
    end64 = struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), start)
    locator = struct.pack("<4sLQL", b"PK\x06\x07", 0, start + len(entry), 1)
    end = struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    whole = local + data + entry + end64 + locator + end
    found = web_archive.members(lambda at, size: whole[at : at + size], len(whole))["m"]
    assert whole[found.start : found.start + found.size] == data
    assert zipfile.ZipFile(io.BytesIO(whole)).namelist() == ["m"]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(700, 12)) / 3
    points[100:350] = points[99]  # one vector many times
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [float("inf")] * 12), (1005, [1.0, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "'x' as part")
    return points, table


@pytest.mark.parametrize("shard_rows", [100, 5000])
def test_exact_search_equals_comparing_all(vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(kd_search, "BLOCK_ROWS", 8)
    points, table = vectors
    whole = np.floor(256 * points).astype(int)
    got: dict = {}
    for r in kd_search.exact_neighbours(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 700, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:5]
        assert found == [(i, scores[i]) for i in order]


def test_permutation_index_finds_nine_in_ten(vectors):
    points, table = vectors
    got: dict = {}
    for r in permutation_index.near_neighbours(table, table.where("vec_id % 10 = 0"), 20).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert abs(r["score"] - points[r["vec_id"]] @ points[r["query_id"]]) < 1e-9
    hits = 0
    for q, found in got.items():
        scores = np.round(points @ points[q], 9)
        hits += len(found & set([i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:20]))
    assert hits >= 0.9 * 20 * len(got)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in kd_search.exact_neighbours(few, few.where("vec_id = 1"), 5).collect()] == [(1, 1, 3, 256 * 128), (1, 2, 2, 0)]
    assert [r["vec_id"] for r in permutation_index.near_neighbours(few, few.where("vec_id = 1"), 5).collect()] == [3]
    assert kd_search.exact_neighbours(few.limit(0), few.limit(0), 5).count() == 0
    assert permutation_index.near_neighbours(few.limit(0), few, 5).count() == 0
