"""Saved searches, the frontier, the keyword report and the jobs that write, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billsieve.plans import jobs
from billsieve.sources import archive as AR

from conftest import data_dir
from plain_jobs import World, fold, norm, rows_of, table

FIELDS = {
    "strTipo": "bill_type", "strNumExp": "docket_number", "strNumExpOrig": "docket_origin", "strNumExpAnio": "docket_year",
    "strCamIni": "chamber", "strFirmante": "signer", "strComision": "committee", "strFechaInicio": "start_date",
    "strFechaFin": "end_date", "strOrdenDelDiaNro": "agenda_number", "strOrdenDelDiaAnio": "agenda_year",
    "strLey": "law_number", "strDictamenDiputados": "report_deputies", "strDictamenSenado": "report_senate",
    "strAprobadoDiputados": "approved_deputies", "strAprobadoSenado": "approved_senate",
    "strMostrarTramites": "show_proceedings", "strMostrarDictamenes": "show_reports",
    "strMostrarFirmantes": "show_signers", "strMostrarComisiones": "show_committees",
}
NUMBERS = {"strNumExp", "strNumExpAnio", "strOrdenDelDiaNro", "strOrdenDelDiaAnio", "strLey"}
DATES = {"strFechaInicio", "strFechaFin"}
FLAGS = {k for k in FIELDS if k.startswith(("strDictamen", "strAprobado", "strMostrar"))}


def specs_by_hand(tables_dir: str) -> dict[int, dict]:
    chosen: dict[int, dict[str, tuple]] = defaultdict(dict)
    ids = set()
    for r in table(tables_dir, "search_params"):
        ids.add(r["search_id"])
        v = r["value"]
        if v is None or v.strip() == "":
            continue
        cur = chosen[r["search_id"]].get(r["name"])
        if cur is None or r["row_no"] > cur[0]:
            chosen[r["search_id"]][r["name"]] = (r["row_no"], v)
    specs = {}
    for sid in ids:
        vals = {k: v for k, (_, v) in chosen[sid].items()}
        spec = {}
        for name, out in FIELDS.items():
            v = vals.get(name)
            v = v.strip() if v is not None else None
            if v is None:
                spec[out] = None
            elif name in NUMBERS:
                spec[out] = int(v) if re.fullmatch(r"[0-9]+", v) else None
            elif name in DATES:
                d = None
                for fmt, pat in (("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")):
                    if re.fullmatch(pat, v):
                        try:
                            d = dt.datetime.strptime(v, fmt).date()
                        except ValueError:
                            d = None
                spec[out] = d
            elif name in FLAGS:
                f = fold(v)
                spec[out] = True if f in ("si", "true", "x") else False if f in ("no", "false") else None
            else:
                spec[out] = v
        if spec["docket_origin"] is not None:
            spec["docket_origin"] = spec["docket_origin"].upper()
        kws = []
        for k in (vals.get("strPalabras") or "").split(","):
            k = k.strip()
            if k and k not in kws:
                kws.append(k)
        spec["keywords"] = kws
        specs[sid] = spec
    return specs


def filing_date(b):
    v = (b["metadata"].get("Fecha") or "").strip()
    if not re.fullmatch(r"\d{2}/\d{2}/\d{4}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%d/%m/%Y").date()
    except ValueError:
        return None


def matches(spec, b) -> bool:
    def ft(s):
        return fold(s).strip() if s is not None else None

    md = b["metadata"]
    checks = []
    if spec["bill_type"] is not None:
        checks.append(ft(b["bill_type"]) == ft(spec["bill_type"]))
    if spec["chamber"] is not None:
        checks.append(ft(md.get("Iniciado en")) == ft(spec["chamber"]))
    if spec["signer"] is not None:
        checks.append(any(s.get("Firmante") is not None and fold(spec["signer"]) in fold(s["Firmante"]) for s in b["signers"]))
    if spec["committee"] is not None:
        checks.append(any(ft(r.get("Comisión")) == ft(spec["committee"]) for r in b["referrals"]))
    d = filing_date(b)
    if spec["start_date"] is not None:
        checks.append(d is not None and d >= spec["start_date"])
    if spec["end_date"] is not None:
        checks.append(d is not None and d <= spec["end_date"])
    for f in ("docket_number", "docket_origin", "docket_year"):
        if spec[f] is not None:
            checks.append(b[f] == spec[f])
    agenda = (md.get("Orden del Día") or "").strip()
    parts = [p.strip() for p in agenda.split("/")]
    ok = len(parts) == 2 and all(p.isdigit() for p in parts)
    if spec["agenda_number"] is not None:
        checks.append(ok and int(parts[0]) == spec["agenda_number"])
    if spec["agenda_year"] is not None:
        checks.append(ok and int(parts[1]) == spec["agenda_year"])
    if spec["law_number"] is not None:
        law = (md.get("Ley") or "").strip()
        checks.append(law.isdigit() and int(law) == spec["law_number"])
    for flag, label in (("report_deputies", "Dictamen Diputados"), ("report_senate", "Dictamen Senado"),
                        ("approved_deputies", "Aprobado Diputados"), ("approved_senate", "Aprobado Senado")):
        if spec[flag]:
            checks.append((md.get(label) or "").strip() == "Sí")
    return all(checks)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    return World(data_dir(request.param))


def test_load_search_specs(spark, world):
    specs = specs_by_hand(world.dir)
    cols = ["search_id", "keywords"] + list(FIELDS.values())
    got = rows_of(jobs.load_search_specs(spark, world.dir), cols)
    want = {norm([sid, s["keywords"]] + [s[c] for c in FIELDS.values()]) for sid, s in specs.items()}
    assert got == want


def test_run_searches_and_counts(spark, world):
    specs = specs_by_hand(world.dir)
    bills = world.all_bills
    want = set()
    for sid, spec in specs.items():
        for e, b in bills.items():
            if not matches(spec, b):
                continue
            if not spec["keywords"]:
                want.add((sid, 0, "", e))
            for pos, k in enumerate(spec["keywords"]):
                if fold(k) in fold(b["title"] or "") or fold(k) in fold(b["summary"] or ""):
                    want.add((sid, pos, k, e))
    assert rows_of(jobs.run_searches(spark, world.dir)) == want
    per = defaultdict(set)
    for sid, _, _, e in want:
        per[sid].add(e)
    got = rows_of(jobs.search_match_counts(spark, world.dir))
    assert got == {(sid, len(per[sid]), len(spec["keywords"])) for sid, spec in specs.items()}
    site = {(c["search_id"], c["keyword"], c["exp"]) for c in world.keyed}
    local = {(sid, k, e) for sid, _, k, e in want}
    diff = {(*t, "site_only") for t in site - local} | {(*t, "local_only") for t in local - site}
    assert rows_of(jobs.search_result_diff(spark, world.dir)) == diff


def test_page_frontier(spark, world):
    specs = specs_by_hand(world.dir)
    want = set()
    for run in table(world.dir, "crawls"):
        spec = specs.get(run["search_id"])
        if spec is None:
            continue
        kws = spec["keywords"] or [""]
        for pos, k in enumerate(kws):
            key = (run["crawl_id"], k)
            if key in world.searches:
                n = world.n_pages(key)
                good = {p for p, (_, g) in world.searches[key]["pages"].items() if g}
            else:
                n, good = None, set()
            pages = [1] if n is None else range(1, n + 1)
            for p in pages:
                if p not in good:
                    url = "https://buscador.example.net/proyectos/resultados-buscador.html?pagina=" + str(p)
                    want.add((run["crawl_id"], k, p, run["search_id"], pos, url))
    assert rows_of(jobs.page_frontier(spark, world.dir)) == want


def report_by_hand(world: World) -> list[tuple]:
    bills = world.bills([c for c in world.keyed if c["keyword"] != ""])
    rec = world.record_by_exp()
    labels = ["Iniciado en", "Expediente", "Fecha", "Orden del Día", "Ley", "Dictamen Diputados", "Dictamen Senado",
              "Aprobado Diputados", "Aprobado Senado"]
    rows = []
    for e, b in bills.items():
        src = dict(b)
        if e in rec:
            r = rec[e]
            for f in ("bill_type", "title", "link", "summary", "metadata", "signers", "referrals", "proceedings"):
                src[f] = r[f]
            src["keywords"] = r["keywords"] + [k for k in b["keywords"] if k not in r["keywords"]]
        n = max(1, len(src["keywords"]), len(src["signers"]), len(src["referrals"]), len(src["proceedings"]))
        for i in range(n):
            def at(lst, key=None):
                if i >= len(lst):
                    return None
                return lst[i] if key is None else lst[i].get(key)
            row = [e, i, at(src["keywords"]), *[src[s] if i == 0 else None for s in ("bill_type", "title", "link", "summary")],
                   *[src["metadata"].get(lb) if i == 0 else None for lb in labels],
                   at(src["signers"], "Firmante"), at(src["signers"], "Distrito"), at(src["signers"], "Bloque"),
                   at(src["referrals"], "Comisión"), at(src["proceedings"], "Fecha"), at(src["proceedings"], "Resultado")]
            rows.append(((b["first_fetched_at"], b["first_capture_id"], b["first_card_pos"], i), tuple(row)))
    rows.sort()
    return [(r[0], r[1], n + 1, *r[2:]) for n, (_, r) in enumerate(rows)]


def test_keyword_report_and_export(spark, world):
    want = report_by_hand(world)
    got = jobs.keyword_report(spark, world.dir)
    assert rows_of(got) == set(want)
    exported = jobs.export_report(spark, world.dir).collect()
    assert [tuple(r) for r in exported] == [w[:2] + w[3:] for w in want]


def test_write_bill_store_round_trip(spark, world):
    got = rows_of(jobs.write_bill_store(spark, world.dir))
    want = {norm([e, b["bill_type"], b["title"], b["link"], b["summary"], b["metadata"], b["keywords"], b["signers"],
                  b["referrals"], b["proceedings"]]) for e, b in world.all_bills.items()}
    assert got == want


def test_archives(spark, world):
    got = rows_of(jobs.archive_by_year(spark, world.dir))
    assert got == {(e, b["docket_year"]) for e, b in world.all_bills.items()}
    from dom_reading import docket_year

    by_year = defaultdict(list)
    for r in world.records:
        m = re.search(r"(\d+)$", r["exp"])
        by_year[docket_year(r["exp"]) if m else None].append(r["exp"])
    got = rows_of(jobs.yearly_archive(spark, world.dir))
    assert got == {(y, len(es), tuple(sorted(es))) for y, es in by_year.items()}


def test_archive_replaces_only_years_written(spark, scratch):
    # Made-up bills for the test: two years, then a rewrite of one year.
    rows = [("1-D-2019", "a", 2019), ("2-D-2019", "b", 2019), ("3-D-2020", "c", 2020)]
    df = spark.createDataFrame(rows, "exp string, title string, docket_year int")
    for c in ["bill_type", "link", "summary"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = (
        df.withColumn("metadata", F.create_map().cast("map<string,string>"))
        .withColumn("keywords", F.array().cast("array<string>"))
        .withColumn("signers", F.array().cast("array<map<string,string>>"))
        .withColumn("referrals", F.array().cast("array<map<string,string>>"))
        .withColumn("proceedings", F.array().cast("array<map<string,string>>"))
    )
    path = os.path.join(scratch, "archive")
    AR.write_archive(df, path)
    AR.write_archive(df.filter("docket_year = 2020").withColumn("title", F.lit("new")), path)
    back = {(r.exp, r.title) for r in AR.read_archive(spark, path).collect()}
    assert back == {("1-D-2019", "a"), ("2-D-2019", "b"), ("3-D-2020", "new")}
    one_year = AR.read_archive(spark, path, years=[2019])
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(docket_year" in plan and "docket_year#" in plan
    assert {r.exp for r in one_year.collect()} == {"1-D-2019", "2-D-2019"}
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".json.gz")]
    assert len(files) == 2


def test_report_all_labels(spark, world):
    df = jobs.report_all_labels(spark, world.dir)
    labels = {k for b in world.all_bills.values() for k in b["metadata"]}
    from plain_jobs import label_column

    for lb in labels:
        assert label_column(lb) in df.columns
    n = sum(max(1, len(b["keywords"]), len(b["signers"]), len(b["referrals"]), len(b["proceedings"])) for b in world.all_bills.values())
    assert df.count() == n
