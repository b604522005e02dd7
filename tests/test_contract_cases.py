"""Cases that once went wrong: odd markup, entities, stored documents, logs and exports.  All input is made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from billsieve.functions.text import clean_text
from billsieve.operators import analytics, extract, filters
from billsieve.operators.audit import write_error_log
from billsieve.operators.pages import flag_error_pages, split_cards
from billsieve.sources import store

CARD = """<article class="x detalle-proyecto"><h4>LEY</h4>
<div class="dp-metadata"><div>nota</div><span><b>Iniciado en:</b> Senado</span><span><b>Expediente:</b> 12-S-2020</span></div>
<div class="dp-texto">uno <div>dos</div> tres</div><article>dentro</article></article> fuera"""
PAGE = ["capture_id long, crawl_id long, search_id long, kw_pos int, keyword string, page_no int, fetched_at timestamp, html string"]


def page(spark, html):
    return spark.createDataFrame([(1, 1, 1, 0, "k", 1, None, html)], PAGE[0])


def test_cards_of_any_element_end_at_their_own_closing_tag(spark):
    cards = split_cards(page(spark, f"<main>{CARD}</main>"))
    row = cards.select(extract.title().alias("title"), extract.docket_id(extract.docket_text()).alias("id"), F.col("card_html").endswith("</article></article>").alias("whole")).collect()
    assert [tuple(r) for r in row] == [("uno dos tres", "12-S-2020", True)]


@pytest.mark.parametrize(("html", "is_error"), [
    ("<div id='principal-interno'><div>a</div><h4>Error del servidor 500</h4></div>", True),
    ("<div id='principal-interno'><div>a</div></div><h4>Error del servidor 500</h4>", False),
])
def test_error_text_counts_inside_its_container_only(spark, html, is_error):
    assert flag_error_pages(page(spark, html)).first()["is_error"] == is_error


def test_entities_never_stop_a_job(spark):
    text = "&#9999999; &#99999999999999999999; &#xD800; &#0; &#150; &#x80; &lpar;&oacute;&rpar; &nope; &#0000065; &amp;lt; &#xfffffffffff;"
    got = spark.createDataFrame([(text,)], "t string").select(clean_text("t")).first()[0]
    assert got == "� � � � – € (ó) &nope; A &lt; �"


def stored(spark, *contents):
    rows = [(f"f{i}.json", None, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, written_at timestamp, content string")


def test_one_object_per_stored_document(spark):
    files = stored(spark, '{"exp":"2-D-2020"} trailing', '{"exp":"2-D-2020"}, {"exp":"3-D-2020"}', '{"exp":"1","exp":"2-D-2020"}', " ", "[]", '{"exp":""}')
    got = [r["reason"] for r in store.validate_store(files).orderBy("file_name").collect()]
    assert got == ["not_json", "not_json", None, "empty", "not_json", "no_exp"]


def test_a_recovered_crawl_gets_an_empty_log(spark, scratch):
    path = os.path.join(scratch, "log")
    log = spark.createDataFrame([(1, 1, "k: 2"), (2, 1, "k: 3")], "crawl_id long, line_no int, line string")
    crawls = log.select("crawl_id")
    write_error_log(log, path, crawls)
    write_error_log(log.where("crawl_id = 2"), path, crawls)
    lines = spark.read.text(path).where("value != ''").collect()
    assert [(r["crawl_id"], r["value"]) for r in lines] == [(2, "k: 3")]


def test_yearly_counts_are_of_records(spark):
    records = spark.createDataFrame([(2020, "1-D-2020"), (2020, "1-D-2020"), (2020, "2-D-2020")], "docket_year int, exp string")
    assert tuple(analytics.group_by_year(records).first()) == (2020, 3, ["1-D-2020", "2-D-2020"])


def test_small_bill_counts_are_exact(spark):
    keyed = spark.range(19 * 500).selectExpr("concat('k', id % 500) as keyword", "concat(id, '-D-2020') as exp")
    assert {r["n_bills_approx"] for r in analytics.approx_bills_per_keyword(keyed, keyed).collect()} == {19.0}


def test_an_open_signer_keeps_every_bill(spark):
    bills = spark.createDataFrame([("1", []), ("2", [{"Firmante": "A"}])], "exp string, signers array<map<string,string>>")
    assert filters.filter_signer(bills, None).count() == 2
