"""Every job over whole tables, against the plain-Python versions in ``plain_jobs``."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from billsieve.plans import jobs

from conftest import data_dir
from plain_jobs import World, fold, norm, rows_of

MAP_FIELDS = ["metadata", "signers", "referrals", "proceedings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    return World(data_dir(request.param))


def test_flag_error_pages(spark, world):
    got = rows_of(jobs.flag_error_pages(spark, world.dir))
    assert got == {(cid, world.facts[cid]["is_error"]) for cid in world.captures}


def test_scan_result_pages(spark, world):
    got = rows_of(jobs.scan_result_pages(spark, world.dir), ["capture_id", "page_no", "kw_pos"])
    assert got == {(cid, r["page_no"], r["kw_pos"]) for cid, r in world.captures.items()}


def test_split_and_key_cards(spark, world):
    split = rows_of(jobs.split_cards(spark, world.dir), ["capture_id", "card_pos", "keyword", "page_no"])
    assert split == {(c["capture_id"], c["card_pos"], c["keyword"], c["page_no"]) for c in world.cards}
    keyed = rows_of(jobs.key_cards(spark, world.dir))
    assert keyed == {(c["capture_id"], c["card_pos"], c["exp"]) for c in world.keyed}
    rejected = rows_of(jobs.unkeyed_cards(spark, world.dir))
    assert rejected == {(c["capture_id"], c["card_pos"], c["id_text"], "no_docket_id") for c in world.cards if c["exp"] is None}


def test_dedup_and_keywords(spark, world):
    bills = world.all_bills
    got = rows_of(jobs.dedup_cards(spark, world.dir))
    assert got == {(e, b["first_capture_id"], b["first_card_pos"], b["first_fetched_at"], b["n_cards"]) for e, b in bills.items()}
    got = rows_of(jobs.collect_keywords(spark, world.dir))
    assert got == {(e, tuple(b["keywords"])) for e, b in bills.items()}
    got = rows_of(jobs.multi_keyword_bills(spark, world.dir))
    assert got == {(e, tuple(b["keywords"]), len(b["keywords"])) for e, b in bills.items() if len(b["keywords"]) >= 2}


def test_assemble_bills(spark, world):
    got = rows_of(jobs.assemble_bills(spark, world.dir))
    want = set()
    for e, b in world.all_bills.items():
        want.add(norm([e, b["docket_number"], b["docket_origin"], b["docket_year"], b["bill_type"], b["title"], b["link"],
                       b["summary"], b["metadata"], b["keywords"], b["signers"], b["referrals"], b["proceedings"],
                       b["first_capture_id"], b["first_card_pos"]]))
    assert got == want


def test_found_bills_summary(spark, world):
    bills = world.bills([c for c in world.keyed if c["keyword"] != ""])
    got = rows_of(jobs.found_bills_summary(spark, world.dir))
    assert got == {(e, b["bill_type"], b["title"], tuple(b["keywords"]), len(b["signers"])) for e, b in bills.items()}


def test_split_dockets_and_years(spark, world):
    bills = world.all_bills
    got = rows_of(jobs.split_dockets(spark, world.dir))
    assert got == {(e, b["docket_number"], b["docket_origin"], b["docket_year"]) for e, b in bills.items()}
    by_year = defaultdict(list)
    for e, b in bills.items():
        by_year[b["docket_year"]].append(e)
    got = rows_of(jobs.group_by_year(spark, world.dir))
    assert got == {(y, len(es), tuple(sorted(es))) for y, es in by_year.items()}


def test_counts_over_bills(spark, world):
    bills = world.all_bills
    signers, committees, groups = defaultdict(set), defaultdict(set), defaultdict(int)
    for e, b in bills.items():
        for s in b["signers"]:
            if s.get("Firmante"):
                signers[s["Firmante"]].add(e)
        for r in b["referrals"]:
            if r.get("Comisión"):
                committees[r["Comisión"]].add(e)
        groups[(b["docket_year"], b["metadata"].get("Iniciado en"), b["bill_type"])] += 1
    assert rows_of(jobs.bills_per_signer(spark, world.dir)) == {(k, len(v)) for k, v in signers.items()}
    assert rows_of(jobs.bills_per_committee(spark, world.dir)) == {(k, len(v)) for k, v in committees.items()}
    assert rows_of(jobs.bill_counts_by_year(spark, world.dir)) == {(*k, n) for k, n in groups.items()}


def test_changed_bills(spark, world):
    want = set()
    for e, b in world.all_bills.items():
        versions = []
        for c in b["all_cards"]:
            v = norm(c["proceedings"])
            if v not in versions:
                versions.append(v)
        if len(versions) > 1:
            want.add((e, len(versions), len(b["all_cards"][0]["proceedings"]), len(b["all_cards"][-1]["proceedings"])))
    assert rows_of(jobs.changed_bills(spark, world.dir)) == want


def test_new_bills_per_crawl(spark, world):
    from plain_jobs import table

    runs = {r["crawl_id"]: r for r in table(world.dir, "crawls")}
    first = {}
    for c in world.keyed:
        run = runs.get(c["crawl_id"])
        if run is None:
            continue
        key = (run["search_id"], c["exp"])
        order = (run["started_at"], run["crawl_id"])
        if key not in first or order < first[key]:
            first[key] = order
    want = {(o[1], exp, sid) for (sid, exp), o in first.items()}
    assert rows_of(jobs.new_bills_per_crawl(spark, world.dir)) == want


def test_approx_bills_per_keyword(spark, world):
    exact = defaultdict(set)
    for c in world.keyed:
        if c["keyword"] != "":
            exact[c["keyword"]].add(c["exp"])
    keywords = {r["keyword"] for r in world.captures.values() if r["keyword"] != ""}
    got = {r.keyword: r.n_bills_approx for r in jobs.approx_bills_per_keyword(spark, world.dir).collect()}
    assert set(got) == keywords
    for k in keywords:
        n = len(exact.get(k, ()))
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_audit(spark, world):
    keys = world.searches
    got = rows_of(jobs.page_counts(spark, world.dir))
    assert got == {(c, k, s["search_id"], world.n_pages((c, k))) for (c, k), s in keys.items()}
    got = rows_of(jobs.failed_pages(spark, world.dir))
    assert got == {(c, k, s["search_id"], tuple(world.failed((c, k)))) for (c, k), s in keys.items()}
    cards = defaultdict(int)
    bills = defaultdict(set)
    for c in world.cards:
        cards[(c["crawl_id"], c["keyword"])] += 1
        if c["exp"]:
            bills[(c["crawl_id"], c["keyword"])].add(c["exp"])
    got = rows_of(jobs.count_cards(spark, world.dir))
    assert got == {(c, k, s["search_id"], cards[(c, k)]) for (c, k), s in keys.items()}
    want = set()
    for (c, k), s in keys.items():
        n = world.n_pages((c, k))
        seen = set(s["pages"])
        missing = tuple(p for p in range(1, (n or 0) + 1) if p not in seen)
        errors = sum(1 for cid in s["captures"] if world.facts[cid]["is_error"])
        want.add((c, k, s["search_id"], s["kw_pos"], n, len(s["captures"]), errors, tuple(world.failed((c, k))), missing,
                  cards[(c, k)], len(bills[(c, k)])))
    assert rows_of(jobs.crawl_audit(spark, world.dir)) == want
    assert rows_of(jobs.write_error_log(spark, world.dir)) == world.error_log()


def test_crawl_summary(spark, world):
    from plain_jobs import table

    want = set()
    for run in table(world.dir, "crawls"):
        caps = [cid for cid, r in world.captures.items() if r["crawl_id"] == run["crawl_id"]]
        times = [world.captures[c]["fetched_at"] for c in caps]
        exps = {c["exp"] for c in world.keyed if c["crawl_id"] == run["crawl_id"]}
        want.add((run["crawl_id"], run["search_id"], run["kind"], run["finished_at"] is None, len(caps),
                  sum(1 for c in caps if world.facts[c]["is_error"]), min(times) if times else None,
                  max(times) if times else None, len(exps)))
    assert rows_of(jobs.crawl_summary(spark, world.dir)) == want


def test_redelivered_captures(spark, world):
    counts = defaultdict(int)
    for r in world.raw_pages:
        counts[r["capture_id"]] += 1
    assert rows_of(jobs.redelivered_captures(spark, world.dir)) == {(k, v) for k, v in counts.items() if v > 1}


def test_store_scan_and_validation(spark, world):
    got = rows_of(jobs.validate_store(spark, world.dir))
    want = set()
    for r in world.store:
        ok = r["reason"] is None
        exp = r["doc"]["exp"] if ok else None
        want.add((r["file_name"], ok, r["reason"], exp, (r["file_name"] == exp.replace("/", "_") + ".json") if ok else None))
    assert got == want
    got = rows_of(jobs.scan_bill_store(spark, world.dir), ["file_name", "exp", "title", "link", "metadata", "keywords", "signers", "proceedings"])
    want = {norm([r["file_name"], r["exp"], r["title"], r["link"], r["metadata"], r["keywords"], r["signers"], r["proceedings"]]) for r in world.records}
    assert got == want


def test_store_jobs(spark, world):
    bills = world.all_bills
    stored = {r["exp"] for r in world.records}
    got = rows_of(jobs.new_cards_only(spark, world.dir))
    assert got == {(c["capture_id"], c["card_pos"], c["exp"]) for c in world.keyed if c["exp"] not in stored}

    rec = world.record_by_exp()
    want = set()
    for e, b in bills.items():
        if e in rec:
            r = rec[e]
            want.add(norm([e, "store", r["bill_type"], r["title"], r["link"], r["summary"], r["keywords"], b["first_capture_id"], b["first_card_pos"]]))
        else:
            want.add(norm([e, "pages", b["bill_type"], b["title"], b["link"], b["summary"], b["keywords"], b["first_capture_id"], b["first_card_pos"]]))
    assert rows_of(jobs.reuse_stored_bills(spark, world.dir)) == want

    want = set()
    for r in world.records:
        found = bills[r["exp"]]["keywords"] if r["exp"] in bills else []
        extra = [k for k in found if k not in r["keywords"]]
        want.add(norm([r["file_name"], r["exp"], r["keywords"] + extra, len(extra), r["title"]]))
    assert rows_of(jobs.upsert_keywords(spark, world.dir)) == want

    got = jobs.union_bills(spark, world.dir).collect()
    assert len(got) == len(world.records) + len(bills)

    want = set()
    for e in set(bills) | set(rec):
        if e in rec:
            r = rec[e]
            found = bills[e]["keywords"] if e in bills else []
            kws = r["keywords"] + [k for k in found if k not in r["keywords"]]
            want.add(norm([e, "store", r["bill_type"], r["title"], r["link"], r["summary"], kws, len(r["signers"]), len(r["proceedings"])]))
        else:
            b = bills[e]
            want.add(norm([e, "pages", b["bill_type"], b["title"], b["link"], b["summary"], b["keywords"], len(b["signers"]), len(b["proceedings"])]))
    assert rows_of(jobs.refresh_store(spark, world.dir)) == want


def test_harvest_all(spark, world):
    blank = world.bills([c for c in world.keyed if c["keyword"] == ""])
    stored = {r["exp"] for r in world.records}
    want = {e for e in blank if e not in stored}
    got = jobs.harvest_all(spark, world.dir).collect()
    assert {r.exp for r in got} == want
    for r in got:
        b = blank[r.exp]
        assert r.keywords == [] and r.title == b["title"] and norm(r.proceedings) == norm(b["proceedings"])


def test_filters(spark, world):
    bills = world.all_bills

    def meta(b, label):
        return b["metadata"].get(label)

    def ft(s):
        return fold(s).strip() if s is not None else None

    assert rows_of(jobs.filter_type(spark, world.dir)) == {(e, b["bill_type"]) for e, b in bills.items() if ft(b["bill_type"]) == "proyecto de ley"}
    assert rows_of(jobs.filter_docket(spark, world.dir)) == {(e, b["docket_number"]) for e, b in bills.items() if b["docket_origin"] == "D" and b["docket_year"] == 2019}
    assert rows_of(jobs.filter_chamber(spark, world.dir)) == {(e,) for e, b in bills.items() if ft(meta(b, "Iniciado en")) == "senado"}
    want = set()
    for e, b in bills.items():
        n = sum(1 for s in b["signers"] if s.get("Firmante") is not None and "sal" in fold(s["Firmante"]))
        if n:
            want.add((e, n))
    assert rows_of(jobs.filter_signer(spark, world.dir)) == want
    assert rows_of(jobs.filter_committee(spark, world.dir)) == {
        (e,) for e, b in bills.items() if any(ft(r.get("Comisión")) == "salud y bienestar" for r in b["referrals"])
    }
    want = set()
    for e, b in bills.items():
        v = (meta(b, "Fecha") or "").strip()
        try:
            d = dt.datetime.strptime(v, "%d/%m/%Y").date() if len(v) == 10 else None
        except ValueError:
            d = None
        if d and dt.date(2019, 1, 1) <= d <= dt.date(2019, 12, 31):
            want.add((e, d))
    assert rows_of(jobs.filter_dates(spark, world.dir)) == want
    want = set()
    for e, b in bills.items():
        text = [fold(b["title"] or ""), fold(b["summary"] or "")]
        tags = tuple(k for k in ["salud", "Educacion", "ano"] if any(fold(k) in t for t in text))
        if tags:
            want.add((e, tags))
    assert rows_of(jobs.filter_keywords(spark, world.dir)) == want
    want = set()
    for e, b in bills.items():
        v = (meta(b, "Orden del Día") or "").strip()
        parts = [p.strip() for p in v.split("/")]
        if len(parts) == 2 and all(p.isdigit() for p in parts) and int(parts[1]) == 2020:
            want.add((e, int(parts[0])))
    assert rows_of(jobs.filter_agenda(spark, world.dir)) == want
    assert rows_of(jobs.filter_law(spark, world.dir)) == {
        (e,) for e, b in bills.items() if (meta(b, "Ley") or "").strip().isdigit() and int(meta(b, "Ley").strip()) == 26123
    }
    assert rows_of(jobs.filter_status(spark, world.dir)) == {(e,) for e, b in bills.items() if (meta(b, "Dictamen Diputados") or "").strip() == "Sí"}
    got = rows_of(jobs.select_sections(spark, world.dir))
    want = set()
    for e, b in bills.items():
        md = {k: v for k, v in b["metadata"].items() if k not in ("Dictamen Diputados", "Dictamen Senado")}
        want.add(norm([e, md, b["signers"], b["proceedings"]]))
    assert got == want


def test_reports(spark, world):
    bills = world.all_bills
    labels = ["Iniciado en", "Expediente", "Fecha", "Orden del Día", "Ley", "Dictamen Diputados", "Dictamen Senado",
              "Aprobado Diputados", "Aprobado Senado"]
    want = set()
    order = []
    for e, b in bills.items():
        n = max(1, len(b["keywords"]), len(b["signers"]), len(b["referrals"]), len(b["proceedings"]))
        for i in range(n):
            def at(lst, key=None):
                if i >= len(lst):
                    return None
                return lst[i] if key is None else lst[i].get(key)
            scalars = [b[s] if i == 0 else None for s in ["bill_type", "title", "link", "summary"]]
            metas = [b["metadata"].get(lb) if i == 0 else None for lb in labels]
            row = [e, i, at(b["keywords"]), *scalars, *metas, at(b["signers"], "Firmante"), at(b["signers"], "Distrito"),
                   at(b["signers"], "Bloque"), at(b["referrals"], "Comisión"), at(b["proceedings"], "Fecha"),
                   at(b["proceedings"], "Resultado")]
            want.add(tuple(row + [b["first_capture_id"], b["first_card_pos"]]))
            order.append(((b["first_fetched_at"], b["first_capture_id"], b["first_card_pos"], i), e, i))
    assert rows_of(jobs.flatten_report(spark, world.dir)) == want
    order.sort()
    want_seq = {(e, i, n + 1) for n, (_, e, i) in enumerate(order)}
    assert rows_of(jobs.order_report(spark, world.dir), ["exp", "row_no", "seq"]) == want_seq


def test_stale_store_records(spark, world):
    bills = world.all_bills
    want = set()
    for r in world.records:
        b = bills.get(r["exp"])
        if b is None:
            continue
        last = b["all_cards"][-1]
        if len(last["proceedings"]) > len(r["proceedings"]):
            want.add((r["file_name"], r["exp"], len(r["proceedings"]), len(last["proceedings"]), last["capture_id"]))
    assert rows_of(jobs.stale_store_records(spark, world.dir)) == want


def test_proceeding_outcomes(spark, world):
    import re as _re

    counts, bills_of = defaultdict(int), defaultdict(set)
    for e, b in world.all_bills.items():
        for p in b["all_cards"][-1]["proceedings"]:
            d = (p.get("Fecha") or "").strip()
            year = None
            if _re.fullmatch(r"\d{2}/\d{2}/\d{4}", d):
                try:
                    year = dt.datetime.strptime(d, "%d/%m/%Y").year
                except ValueError:
                    year = None
            key = (year, p.get("Resultado"))
            counts[key] += 1
            bills_of[key].add(e)
    want = {(*k, n, len(bills_of[k])) for k, n in counts.items()}
    assert rows_of(jobs.proceeding_outcomes(spark, world.dir)) == want
