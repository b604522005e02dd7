"""Hand-written pages for markup variation and edge cases.

All pages, bills, names and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from billsieve.operators import bills as B
from billsieve.operators import extract as X
from billsieve.operators.pages import page_cards, parse_pages
from billsieve.plans.harvest import harvest
from billsieve.sources import store as SO
from billsieve.sources.tables import RESULT_PAGES_SCHEMA, with_page_no

HEAD = '<html><head><script>var x = 1; /* <div class="detalle-proyecto">no</div> */</script></head><body>'
DECOY = '<!-- <div class="detalle-proyecto"><h4>DECOY</h4></div> -->'
FOOT = '<div class="pie"><a class="btn btn-info" href="/ayuda">Ayuda</a></div></body></html>'


def card(exp_text: str, body: str = "", title: str = "Un título") -> str:
    return (
        '<div class="detalle-proyecto"><h4>PROYECTO DE LEY</h4>'
        '<div class="dp-metadata"><span><strong>Iniciado en:</strong> Diputados</span>'
        f"<span><strong>Expediente:</strong> {exp_text}</span></div>"
        f'<div class="dp-texto">{title}</div>{body}</div>'
    )


def page(*cards: str, paginator: str | None = None) -> str:
    pag = f'<div class="detalle-paginador">{paginator}</div>' if paginator else ""
    return HEAD + DECOY + '<div id="principal-interno">' + pag + "".join(cards) + "</div>" + FOOT


def pages_df(spark, htmls, keyword="salud", urls=None):
    rows = []
    for i, h in enumerate(htmls):
        url = (urls or [None] * len(htmls))[i] or f"https://buscador.example.net/r.html?pagina={i + 1}"
        rows.append((i + 1, 7, 3, 0, keyword, url, dt.datetime(2020, 1, 1, 0, 0, i), h))
    return with_page_no(spark.createDataFrame(rows, RESULT_PAGES_SCHEMA))


def fields(spark, htmls):
    cards = page_cards(pages_df(spark, htmls))
    return cards.select(
        "capture_id", "card_pos",
        X.bill_type().alias("bill_type"), X.title().alias("title"), X.summary().alias("summary"),
        X.link().alias("link"), X.metadata().alias("metadata"), X.signers().alias("signers"),
        X.referrals().alias("referrals"), X.proceedings().alias("proceedings"),
        X.docket_id(X.docket_text()).alias("exp"),
    ).orderBy("capture_id", "card_pos").collect()


def test_no_cards_and_foreign_html(spark):
    htmls = ["<html><body><p>hola</p></body></html>", page(paginator="No se encontraron proyectos."), ""]
    assert page_cards(pages_df(spark, htmls)).count() == 0
    keyed = B.keyed_cards(pages_df(spark, htmls))
    bills = B.assemble_bills(keyed)
    assert bills.count() == 0
    assert "proceedings" in bills.columns


def test_dockets_and_rejects(spark):
    htmls = [page(card("12-D-2020"), card("12/99"), card("sin número"), card("4-PE-1998x"))]
    rows = fields(spark, htmls)
    assert [r.exp for r in rows] == ["12-D-2020", "12/99", None, None]
    parts = X.split_docket(F.col("exp"))
    df = spark.createDataFrame([("12-D-2020",), ("12/99",), ("7/05",)], "exp string")
    got = df.select("exp", *[c.alias(n) for n, c in parts.items()]).collect()
    assert [(r.docket_number, r.docket_origin, r.docket_year) for r in got] == [(12, "D", 2020), (12, None, 1999), (7, None, 2005)]


def test_a_repeated_harvest_keeps_bills_and_rejects_once(spark, scratch):
    store, rejects = os.path.join(scratch, "store"), os.path.join(scratch, "rejects")
    pages = pages_df(spark, [page(card("12-D-2020"), card("sin número")), page(card("12-D-2020"))], keyword="")
    SO.write_bill_store(B.bills_from_pages(pages_df(spark, [page(card("1-D-2020"))])), store)
    assert [harvest(pages, store, rejects).count() for _ in range(2)] == [1, 0]
    assert [tuple(r) for r in spark.read.parquet(rejects).select("capture_id", "card_pos", "reason").collect()] == [(1, 1, "no_docket_id")]


def test_entities_inline_tags_and_whitespace(spark):
    title = "\n   Educaci&oacute;n <b>y</b>\tsalud &amp;lt;ref&amp;gt; &#205;ndice &#x00DA;nico &nbsp;fin  "
    rows = fields(spark, [page(card("1-D-2020", title=title))])
    assert rows[0].title == "Educación y salud &lt;ref&gt; Índice Único fin"


def test_card_with_only_an_id(spark):
    html = page('<div class="detalle-proyecto"><div class="dp-metadata"><span><b>X</b> y</span><span>5-S-2001</span></div></div>')
    r = fields(spark, [html])[0]
    assert r.exp == "5-S-2001"
    assert r.bill_type is None and r.title is None and r.link is None and r.summary is None
    assert r.signers == [] and r.referrals == [] and r.proceedings == []
    assert r.metadata == {"X": "y"}


def test_repeated_label_and_empty_span(spark):
    body = ""
    html = page(
        '<div class="detalle-proyecto"><div class="dp-metadata">'
        "<span><strong>Fecha:</strong> 01/01/2001</span><span><strong>Expediente:</strong> 1-D-2001</span>"
        "<span><strong>Vacío:</strong>  </span><span><strong>Fecha:</strong> 02/02/2002</span>"
        f"</div>{body}</div>"
    )
    r = fields(spark, [html])[0]
    assert r.metadata == {"Fecha": "02/02/2002", "Expediente": "1-D-2001"}


def test_other_markup_reads_the_same(spark):
    table = (
        "<TABLE class='table table-condensed dp-firmantes'><TR><TH>Firmante</TH><TH>Distrito</TH></TR>"
        "<TR><TD>PÉREZ, Ana</TD><TD>NORTE</TD></TR></TABLE>"
    )
    odd = (
        "<DIV class='detalle-proyecto'><H4>PROYECTO DE LEY</H4><DIV class='dp-metadata'>"
        "<SPAN><STRONG>Expediente:</STRONG> 9-S-2010</SPAN><SPAN><STRONG>Expediente:</STRONG> 9-S-2010</SPAN></DIV>"
        f"<DIV class='x dp-texto'>Título</DIV><DIV id='sumario12'> Resumen </DIV>{table}"
        "<a target=\"_blank\" href='https://docs.example.net/9.pdf' class='btn-info btn'>Texto</a></DIV>"
    )
    plain = (
        '<div class="detalle-proyecto"><h4>PROYECTO DE LEY</h4><div class="dp-metadata">'
        '<span><strong>Expediente:</strong> 9-S-2010</span><span><strong>Expediente:</strong> 9-S-2010</span></div>'
        '<div class="dp-texto x">Título</div><div id="sumario12">Resumen</div>'
        '<table class="dp-firmantes"><tr><th>Firmante</th><th>Distrito</th></tr><tr><td>PÉREZ, Ana</td><td>NORTE</td></tr></table>'
        '<a class="btn btn-info" href="https://docs.example.net/9.pdf">Texto</a></div>'
    )
    a, b = fields(spark, [page(odd), page(plain)])
    keys = ["bill_type", "title", "summary", "link", "metadata", "signers", "exp"]
    assert [a[k] for k in keys] == [b[k] for k in keys]
    assert a.signers == [{"Firmante": "PÉREZ, Ana", "Distrito": "NORTE"}]


def test_nested_divs_and_footer_link(spark):
    nested = '<div class="dp-texto">Título <div class="inner"><div>muy</div> anidado</div></div>'
    last = card("3-D-2003", body=nested)
    first = card("2-D-2002", body='<a class="btn btn-info" href="https://docs.example.net/2.pdf">T</a>')
    rows = fields(spark, [page(first, last)])
    assert [r.exp for r in rows] == ["2-D-2002", "3-D-2003"]
    assert rows[0].link == "https://docs.example.net/2.pdf"
    assert rows[1].link is None
    html = page_cards(pages_df(spark, [page(first, last)])).orderBy("card_pos").collect()[1].card_html
    assert html.endswith("</div>") and "pie" not in html and "ayuda" not in html


def test_error_pages(spark):
    error = HEAD + '<div id="principal-interno"><div><div><h4> Error del servidor 500 </h4></div></div></div>' + FOOT
    titled = page(card("1-D-2020", title="Error del servidor 500"))
    typed = page(card("2-D-2020").replace("PROYECTO DE LEY", "Error del servidor 500"))
    flags = parse_pages(pages_df(spark, [error, titled, typed])).orderBy("capture_id").collect()
    assert [f.is_error for f in flags] == [True, False, False]
    assert [len(f.chunks) for f in flags] == [0, 1, 1]


def test_paginator_and_page_numbers(spark):
    htmls = [page(card("1-D-2020"), paginator="P&aacute;gina 1 de 3"), page(card("2-D-2020"), paginator="Página 2 de 3"), page(card("3-D-2020"))]
    urls = [
        "https://buscador.example.net/r.html",
        "https://buscador.example.net/r.html?orden=fecha&pagina=2",
        "https://buscador.example.net/r.html?pagina=3&orden=fecha",
    ]
    got = parse_pages(pages_df(spark, htmls, urls=urls)).orderBy("capture_id").collect()
    assert [(g.page_no, g.n_pages_shown) for g in got] == [(1, 3), (2, 3), (3, None)]


def test_first_seen_card_wins_and_tags(spark):
    # The same made-up bill under two keywords, the later card with another title.
    p1 = pages_df(spark, [page(card("8-D-2008", title="Primero"))], keyword="b")
    p2 = pages_df(spark, [page(card("8-D-2008", title="Segundo"))], keyword="a").withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    ).withColumn("capture_id", F.col("capture_id") + 10)
    bills = B.assemble_bills(B.keyed_cards(p1.unionByName(p2))).collect()
    assert len(bills) == 1 and bills[0].title == "Primero" and bills[0].keywords == ["b", "a"]


def test_a_quoted_end_of_tag_ends_no_tag(spark):
    """Made-up attributes that hold ">", a lone quote, or the card class outside of ``class``."""
    body = '<a title="1 > 0" class="btn btn-info" href="/x?a>b">ver</a><div data-a=\'class="detalle-proyecto"\'>y</div>'
    html = page(card("1-D-2020", body).replace("<div class=", '<div data-q="a>b" class=', 1), card("2-D-2020", "<p lang=es'>z</p>"))
    cards = page_cards(pages_df(spark, [html]))
    got = fields(spark, [html])
    assert [(r.exp, r.link) for r in got] == [("1-D-2020", "/x?a>b"), ("2-D-2020", None)]
    texts = [r.text for r in X.extract_clean_text(cards).orderBy("card_pos").collect()]
    assert texts[0].endswith("Un título ver y") and texts[1].endswith("Un título z")


def test_every_entity_name_is_decoded(spark):
    from html import unescape
    from html.entities import html5

    from billsieve.functions.text import decode_entities

    names = [(f"&{n}" if n.endswith(";") else f"&{n};",) for n in html5 if n.endswith(";")] + [("&nosuch;",), ("&amp;lt;",)]
    got = spark.createDataFrame(names, "t string").select("t", decode_entities("t").alias("d")).collect()
    assert len(got) > 2_100 and all(r.d == unescape(r.t) for r in got if r.t != "&nosuch;")


def test_only_one_json_object_is_readable(spark):
    from billsieve.sources.store import validate_store

    # Made-up damage after, before and inside a document.
    good = '{"exp":"2-D-2020","exp":"2-D-2020"}'
    texts = [good, f" {good}\n", good + "] basura", good + "}", good + ",1", good + "} basura {", good + good, "[" + good + "]", good[:-1], '"x"', "null", " "]
    files = spark.createDataFrame([(f"{i:02d}", dt.datetime(2020, 1, 1), t) for i, t in enumerate(texts)], "file_name string, written_at timestamp, content string")
    got = [r.reason for r in validate_store(files).orderBy("file_name").collect()]
    assert got == [None, None, *["not_json"] * 9, "empty"]
