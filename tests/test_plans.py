"""Physical plans: JVM-only evaluation, pruned scans and parsing after the spread of small scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from billsieve.functions import text
from billsieve.operators import extract, network, pages
from billsieve.operators.refiled import similar_texts
from billsieve.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["assemble_bills", "found_bills_summary", "crawl_audit", "run_searches", "changed_bills"])
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.redelivered_captures(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<capture_id:bigint>"]
    plan = plan_of(jobs.invalid_search_values(spark, small_dir))
    assert "html" not in plan


def test_pages_are_parsed_after_the_spread(spark, small_dir):
    plan = jobs.found_bills_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan_side = plan[plan.rfind("Exchange hashpartitioning(capture_id"):]
    assert "regexp" not in scan_side and "split(" not in scan_side


def test_similar_texts_are_compared_where_they_meet(spark):
    rows = [("a", ["x y z", "y z w"], 1), ("b", ["x y z", "y z w"], 2)]
    found = similar_texts(spark.createDataFrame(rows, "text_id string, phrases array<string>, since int"))
    plan = plan_of(found)
    assert "Join" in plan and "Join" not in plan[: plan.index("Aggregate")]
    assert [tuple(r) for r in found.collect()] == [("b", "a", 1.0)]


@pytest.mark.parametrize("name", ["keyword_hit_rates", "search_result_diff"])
def test_pages_are_parsed_once(spark, tiny_dir, monkeypatch, name):
    calls = []
    parse = pages.parse_pages
    monkeypatch.setattr(pages, "parse_pages", lambda *a: calls.append(a) or parse(*a))
    getattr(jobs, name)(spark, tiny_dir)
    assert len(calls) == 1


def test_core_rounds_leave_links_in_place(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "signer long, other long").repartition("signer").persist()
    assert links.count() == 4
    standing = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "signer long, core long")
    lower = network.lowered(links, standing, few=True)
    assert "ENSURE_REQUIREMENTS" not in plan_of(lower)
    assert {tuple(r) for r in lower.collect()} == {(1, 1), (2, 1), (3, 1)}
    links.unpersist()


def test_a_card_is_searched_once_for_its_link(spark, tiny_dir):
    cards = pages.page_cards(jobs.pages_of(spark, tiny_dir)).select(extract.link())
    assert plan_of(cards).count("(card_html#") == 1


def test_white_space_runs_become_one_space(spark):
    texts = ["a b", " a  b ", "\ta\u00a0b\n", "a \u2003\r\n b\u3000", "a\u0085 b", " ", "\n", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text.clean_text("t"), text.clean_or_null("t")).collect()
    assert [tuple(r) for r in rows] == [("a b", "a b")] * 5 + [("", None)] * 3
