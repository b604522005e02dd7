"""Card extraction against an independent DOM reading of the same pages."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from billsieve.operators import extract as X
from billsieve.operators.pages import capture_summaries, page_cards, parse_pages, stored_pages, stored_summaries
from billsieve.plans import jobs
from billsieve.sources.tables import read_result_pages, table_path

from dom_reading import card_fields, page_facts

FIELDS = ["bill_type", "title", "summary", "link", "metadata", "signers", "referrals", "proceedings", "text", "id_text", "exp"]


def expected_cards(tables_dir: str):
    rows = duckdb.sql(
        f"select distinct capture_id, html from '{table_path(tables_dir, 'result_pages')}'"
    ).fetchall()
    pages, cards = {}, {}
    for capture_id, html in rows:
        facts = page_facts(html)
        pages[capture_id] = (facts["is_error"], facts["n_pages"], len(facts["cards"]))
        for pos, node in enumerate(facts["cards"]):
            cards[(capture_id, pos)] = card_fields(node)
    return pages, cards


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark):
    from conftest import data_dir

    tables_dir = data_dir(request.param)
    pages = read_result_pages(spark, tables_dir)
    return tables_dir, pages, expected_cards(tables_dir)


def test_page_flags_and_card_counts(both):
    tables_dir, pages, (want_pages, _) = both
    got = parse_pages(pages).select("capture_id", "is_error", "n_pages_shown", F.size("chunks").alias("n")).distinct().collect()
    got = {r.capture_id: (r.is_error, r.n_pages_shown, r.n) for r in got}
    assert got == want_pages


def test_every_card_field(both):
    tables_dir, pages, (_, want) = both
    cards = page_cards(pages)
    got_rows = cards.select(
        "capture_id",
        "card_pos",
        X.bill_type().alias("bill_type"),
        X.title().alias("title"),
        X.summary().alias("summary"),
        X.link().alias("link"),
        X.metadata().alias("metadata"),
        X.signers().alias("signers"),
        X.referrals().alias("referrals"),
        X.proceedings().alias("proceedings"),
        X.clean_text(X.CARD).alias("text"),
        X.docket_text().alias("id_text"),
        X.docket_id(X.docket_text()).alias("exp"),
    ).dropDuplicates(["capture_id", "card_pos"]).collect()
    got = {(r.capture_id, r.card_pos): r.asDict() for r in got_rows}
    assert set(got) == set(want)
    mismatches = []
    for key, fields in want.items():
        row = got[key]
        for f in FIELDS:
            g = row[f]
            if f in ("signers", "referrals", "proceedings"):
                g = [dict(m) for m in g]
            if f == "metadata":
                g = dict(g)
            if g != fields[f]:
                mismatches.append((key, f, g, fields[f]))
    assert not mismatches, mismatches[:5]


def test_every_table_cell(spark, both):
    tables_dir, _, (_, cards) = both
    want = sorted((*key, *cell) for key, fields in cards.items() for cell in fields["cells"])
    columns = ["capture_id", "card_pos", "section", "row_no", "col_no", "header", "value"]
    got = jobs.extract_table_cells(spark, tables_dir).select(*columns).collect()
    assert want and sorted(map(tuple, got), key=lambda r: r[:5]) == want


def test_stored_pages_tell_what_a_parse_tells(both):
    _, pages, (_, want) = both
    stored = stored_pages(pages)
    summaries = capture_summaries(pages)
    key = lambda r: r.capture_id
    assert sorted(stored_summaries(stored).select(*summaries.columns).collect(), key=key) == sorted(summaries.collect(), key=key)
    cards = stored.where("card_pos is not null").select("capture_id", "card_pos").distinct().collect()
    assert {tuple(c) for c in cards} == set(want)
