"""History, networks, refiled bills, rankings, reports and watches over whole tables, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log
from statistics import median

import pytest

from billsieve.operators import history, network, refiled
from billsieve.plans import jobs
from billsieve.streaming import ingest, watch
from billsieve.streaming import jobs as stream_jobs

from conftest import data_dir
from plain_jobs import World, fold, norm, rows_of

STATE = ["bill_type", "title", "link", "summary", "metadata", "signers", "referrals", "proceedings"]
WORD = re.compile(r"[^\W_]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    return World(data_dir(request.param))


@pytest.fixture(scope="module")
def specs(spark, world):
    return [r.asDict() for r in jobs.load_search_specs(spark, world.dir).collect()]


@pytest.fixture(scope="module")
def matches(spark, world):
    return rows_of(jobs.run_searches(spark, world.dir))


def date_of(text: str | None) -> dt.date | None:
    try:
        return dt.datetime.strptime(text or "", "%d/%m/%Y").date() if re.fullmatch(r"\d\d/\d\d/\d{4}", text or "") else None
    except ValueError:
        return None


def card_order(c: dict) -> tuple:
    return c["fetched_at"], c["capture_id"], c["card_pos"]


def plain_versions(cards: list[dict]) -> set:
    by_exp = defaultdict(list)
    for c in sorted(cards, key=card_order):
        by_exp[c["exp"]].append(c)
    out = set()
    for exp, own in by_exp.items():
        starts = [c for i, c in enumerate(own) if i == 0 or norm([c[f] for f in STATE]) != norm([own[i - 1][f] for f in STATE])]
        ends = [c["fetched_at"] for c in starts[1:]] + [None]
        for i, (c, end) in enumerate(zip(starts, ends, strict=True), 1):
            out.add((exp, i, c["fetched_at"], end, *[norm(c[f]) for f in STATE]))
    return out


def test_bill_history(spark, world):
    assert rows_of(jobs.bill_history(spark, world.dir)) == plain_versions(world.keyed)


def test_a_return_to_an_earlier_state_is_a_version(spark):
    # Made-up cards: two states take turns within an hour and across hours; copies and order of rows don't matter.
    at = lambda m: dt.datetime(2020, 1, 1, 10) + dt.timedelta(minutes=m)
    turns = [(0, "a"), (1, "a"), (2, "b"), (3, "a"), (70, "a"), (200, None), (201, None), (300, "a")]
    maps = lambda t: [{"x": t or "", "y": "1"}]
    rows = [("1-D-2020", at(m), i, 0, "t", t, None, None, {"k": "v"}, maps(t), [], []) for i, (m, t) in enumerate(turns)]
    schema = "exp string, fetched_at timestamp, capture_id long, card_pos int, bill_type string, title string, link string, summary string, " \
        "metadata map<string,string>, signers array<map<string,string>>, referrals array<map<string,string>>, proceedings array<map<string,string>>"
    got = history.bill_history(spark.createDataFrame([*rows[::-1], *rows[:3]], schema)).orderBy("version").collect()
    assert [(r.title, r.valid_from) for r in got] == [("a", at(0)), ("b", at(2)), ("a", at(3)), (None, at(200)), ("a", at(300))]
    assert [r.valid_to for r in got] == [at(2), at(3), at(200), at(300), None]


def test_stage_durations(spark, world):
    latest = {}
    for c in sorted(world.keyed, key=card_order):
        latest[c["exp"]] = c["proceedings"]
    days, bills = defaultdict(list), defaultdict(set)
    for exp, rows in latest.items():
        usable = [(date_of(p.get("Fecha")), p.get("Resultado")) for p in rows]
        usable = sorted((u for u in usable if u[0] and u[1]), key=lambda u: u[0])
        for (d, a), (e, b) in zip(usable, usable[1:]):
            days[a, b].append((e - d).days)
            bills[a, b].add(exp)
    assert rows_of(jobs.stage_durations(spark, world.dir)) == {(*k, len(bills[k]), float(median(v))) for k, v in days.items()}


def test_steps_of_one_day_and_unreadable_dates(spark):
    # Made-up proceedings: one day twice in table order, a date that does not exist, a missing result.
    steps = [("02/01/2020", "c"), ("01/01/2020", "a"), ("01/01/2020", "b"), ("31/02/2020", "x"), ("1/1/2020", "x"), ("05/01/2020", ""), ("05/01/2020", None)]
    rows = [("1", [{"Fecha": d, "Resultado": r} for d, r in steps]), ("2", []), ("3", None)]
    got = history.stage_durations(spark.createDataFrame(rows, "exp string, proceedings array<map<string,string>>"))
    assert rows_of(got) == {("a", "b", 1, 0.0), ("b", "c", 1, 1.0)}


def signers_of(bill: dict) -> list[str]:
    return sorted({s.get("Firmante") for s in bill["signers"]} - {None, ""})


def plain_cores(names: set[str], pairs: set[tuple[str, str]]) -> set:
    near = {n: set() for n in names}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    degrees, core, left, k = {n: len(x) for n, x in near.items()}, {}, dict(near), 0
    while left:
        out = [n for n, x in left.items() if len(x & left.keys()) <= k]
        for n in out:
            core[n] = k
            del left[n]
        k += not out
    return {(n, degrees[n], core[n]) for n in names}


def test_cosigner_network_and_cores(spark, world):
    counts = Counter(p for b in world.all_bills.values() for p in combinations(signers_of(b), 2))
    assert rows_of(jobs.cosigner_network(spark, world.dir)) == {(*p, n) for p, n in counts.items()}
    names = {n for b in world.all_bills.values() for n in signers_of(b)}
    assert rows_of(jobs.signer_cores(spark, world.dir)) == plain_cores(names, set(counts))


def test_a_bill_with_very_many_signers(spark):
    # Made-up names: more of them than one block holds, with repeats, blanks and a missing name.
    names = [f"s{i:04d}" for i in range(network.BLOCK * 2 + 7)]
    rows = [("1", [{"Firmante": n} for n in [*names[::-1], "s0000", "", None]] + [{"x": "y"}]), ("2", [{"Firmante": "s0001"}, {"Firmante": "s0000"}]), ("3", None)]
    bills = spark.createDataFrame(rows, "exp string, signers array<map<string,string>>")
    edges = network.cosigner_network(bills)
    want = Counter(combinations(names, 2))
    want["s0000", "s0001"] += 1
    assert rows_of(edges) == {(*p, n) for p, n in want.items()}


def test_cores_of_a_chain_and_a_clique(spark):
    # Made-up graph: a clique of five with a chain hanging from it, and someone alone.
    pairs = {*combinations("abcde", 2), ("e", "f"), ("f", "g"), ("g", "h")}
    edges = spark.createDataFrame([(*p, 1) for p in pairs], "signer_a string, signer_b string, n_bills long")
    signers = spark.createDataFrame([(n,) for n in "abcdefghz"], "signer string")
    assert rows_of(network.signer_cores(signers, edges)) == plain_cores(set("abcdefghz"), pairs)


def title_phrases(title: str | None) -> frozenset:
    words = WORD.findall(fold(title) or "")
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_refiled(bills: dict[str, tuple]) -> dict[str, tuple]:
    """Every pair of dated titles compared."""
    usable = {e: (d, p) for e, (d, t) in bills.items() if d and (p := title_phrases(t))}
    out = {}
    for exp, (day, own) in usable.items():
        near = [(len(own & p) / len(own | p), d.toordinal(), e) for e, (d, p) in usable.items() if d < day]
        near = [n for n in near if n[0] >= 0.8]
        if near:
            best = min(near, key=lambda n: (-n[0], -n[1], n[2]))
            out[exp] = best[2], best[0]
    return out


def families_of(previous: dict[str, str], filed: dict, laws: set) -> set:
    members = defaultdict(dict)
    for exp in previous:
        top, steps = exp, 0
        while top in previous:
            top, steps = previous[top], steps + 1
        members[top] |= {exp: steps, top: 0}
    return {
        (top, len(own), max(own.values()), min(filed[e] for e in own), max(filed[e] for e in own), len(own.keys() & laws))
        for top, own in members.items()
    }


def test_refiled_bills_and_families(spark, world):
    bills = {e: (date_of(b["metadata"].get("Fecha")), b["title"]) for e, b in world.all_bills.items()}
    want = plain_refiled(bills)
    assert rows_of(jobs.refiled_bills(spark, world.dir)) == {(e, p, s) for e, (p, s) in want.items()}
    laws = {e for e, b in world.all_bills.items() if "Ley" in b["metadata"]}
    families = families_of({e: p for e, (p, _) in want.items()}, {e: d for e, (d, _) in bills.items()}, laws)
    assert rows_of(jobs.bill_families(spark, world.dir)) == families


def test_edited_titles_are_found_with_common_phrases_split(spark, monkeypatch):
    # Made-up titles: one long text edited in many places, short ones, and copies on one day or without a date.
    monkeypatch.setattr(refiled, "PART_TEXTS", 3)
    base = [f"w{i}" for i in range(40)]
    titles = {f"{i}-D-2020": (dt.date(2020, 1, 1 + i % 20), " ".join([*base[:i], "X", *base[i + 1 :]])) for i in range(40)}
    titles |= {"a": (dt.date(2019, 1, 1), "Ley"), "b": (dt.date(2019, 1, 2), "LEY."), "c": (dt.date(2019, 1, 2), "ley"), "d": (None, "ley"), "e": (dt.date(2021, 1, 1), "--"), "f": (dt.date(2021, 1, 1), None)}
    rows = [(e, t, {"Fecha": d.strftime("%d/%m/%Y") if d else "s/f"}) for e, (d, t) in titles.items()]
    got = refiled.refiled_bills(spark.createDataFrame(rows, "exp string, title string, metadata map<string,string>"))
    assert rows_of(got) == {(e, p, s) for e, (p, s) in plain_refiled(titles).items()}


def test_families_follow_long_lines(spark):
    # Made-up chain of eleven refilings and a fork.
    previous = {f"{i}": f"{i - 1}" for i in range(1, 12)} | {"x": "3", "z": "y"}
    day = {e: dt.date(2000 + i, 1, 1) for i, e in enumerate(sorted({*previous, *previous.values()}))}
    bills = [(e, {"Fecha": d.strftime("%d/%m/%Y")} | ({"Ley": "1"} if e in "5y" else {})) for e, d in day.items()]
    links = spark.createDataFrame(list(previous.items()), "exp string, previous_exp string")
    got = refiled.bill_families(links, spark.createDataFrame(bills, "exp string, metadata map<string,string>"))
    assert rows_of(got) == families_of(previous, day, {"5", "y"})


def words_of(bill: dict, pattern=WORD) -> list[str]:
    return [w for f in ("title", "summary") for w in pattern.findall(fold(bill[f]) or "")]


def test_ranked_search(spark, world, specs, matches):
    texts = {e: Counter(words_of(b)) for e, b in world.all_bills.items()}
    length = {e: c.total() for e, c in texts.items()}
    mean, with_word = sum(length.values()) / len(length), Counter(w for c in texts.values() for w in c)
    found = defaultdict(set)
    for search, _, keyword, exp in matches:
        if keyword:
            found[search].add(exp)
    want = {}
    for spec in specs:
        terms = {w for k in spec["keywords"] for w in WORD.findall(fold(k))}
        scores = {}
        for e in found[spec["search_id"]]:
            n = lambda t: log(1 + (len(texts) - with_word[t] + 0.5) / (with_word[t] + 0.5))
            scores[e] = round(sum(n(t) * 2.2 * texts[e][t] / (texts[e][t] + 0.3 + 0.9 * length[e] / mean) for t in terms), 6)
        for rank, e in enumerate(sorted(scores, key=lambda e: (-scores[e], e))[:10], 1):
            want[spec["search_id"], rank, e] = scores[e]
    got = {(r.search_id, r["rank"], r.exp): r.score for r in jobs.ranked_search(spark, world.dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 2e-6 for k in want)


def has(bill: dict, keyword: str) -> bool:
    return keyword in (fold(bill["title"]) or "") or keyword in (fold(bill["summary"]) or "")


def test_keyword_trends(spark, world, specs):
    keywords = {fold(k) for s in specs for k in s["keywords"]}
    month = {e: d.replace(day=1) for e, b in world.all_bills.items() if (d := date_of(b["metadata"].get("Fecha")))}
    filed, want = Counter(month.values()), set()
    number = lambda m: m.year * 12 + m.month
    for k in keywords:
        hits = Counter(m for e, m in month.items() if has(world.all_bills[e], k))
        for m in filed:
            year = [x for x in filed if 0 <= number(m) - number(x) < 12]
            want.add((k, m, hits[m], hits[m] / filed[m], sum(hits[x] for x in year) / sum(filed[x] for x in year)))
    assert rows_of(jobs.keyword_trends(spark, world.dir)) == want


def test_related_keywords(spark, world, specs):
    keywords = {fold(k) for s in specs for k in s["keywords"]}
    letters = re.compile(r"[^\W\d_]+")
    held = {e: set(words_of(b, letters)) for e, b in world.all_bills.items()}
    n, with_word = len(held), Counter(w for ws in held.values() for w in ws)
    got = defaultdict(dict)
    for r in jobs.related_keywords(spark, world.dir).collect():
        got[r.keyword][r["rank"]] = r.word, r.n_added, r.score
    for k in keywords:
        own = {e for e, b in world.all_bills.items() if has(b, k)}
        both, rows = Counter(w for e in own for w in held[e]), []
        for w, b in both.items():
            if k not in w and b * n > len(own) * with_word[w] and with_word[w] > b:
                cells = [(b, len(own), with_word[w]), (len(own) - b, len(own), n - with_word[w]), (with_word[w] - b, n - len(own), with_word[w])]
                cells.append((n - len(own) - with_word[w] + b, n - len(own), n - with_word[w]))
                rows.append((-round(2 * sum(o * log(o * n / (x * y)) for o, x, y in cells if o), 6), w, with_word[w] - b))
        rows = sorted(rows)[:10]
        assert [w for _, w, _ in rows] == [got[k][i][0] for i in sorted(got[k])]
        assert all(abs(s + got[k][i][2]) < 2e-6 and added == got[k][i][1] for i, (s, _, added) in enumerate(rows, 1))


def plain_reports(world, specs: list[dict], matches: set) -> set:
    tags = defaultdict(list)
    for search, pos, keyword, exp in sorted(matches):
        tags[search, exp] += [keyword] if keyword else []
    by_id, out = {s["search_id"]: s for s in specs}, set()
    labels = ["Iniciado en", "Expediente", "Fecha", "Orden del Día", "Ley", "Dictamen Diputados", "Dictamen Senado", "Aprobado Diputados", "Aprobado Senado"]
    for (search, exp), keywords in tags.items():
        spec, b = by_id[search], world.all_bills[exp]
        show = lambda toggle: spec[toggle] is not False
        signers = b["signers"] if show("show_signers") else []
        referrals = b["referrals"] if show("show_committees") else []
        proceedings = b["proceedings"] if show("show_proceedings") else []
        meta = {k: v for k, v in b["metadata"].items() if show("show_reports") or not k.startswith("Dictamen")}
        at = lambda rows, i, key: rows[i].get(key) if i < len(rows) else None
        for i in range(max(1, len(keywords), len(signers), len(referrals), len(proceedings))):
            first = [b[f] if i == 0 else None for f in ("bill_type", "title", "link", "summary")] + [meta.get(x) if i == 0 else None for x in labels]
            lists = [at(signers, i, "Firmante"), at(signers, i, "Distrito"), at(signers, i, "Bloque"), at(referrals, i, "Comisión")]
            lists += [at(proceedings, i, "Fecha"), at(proceedings, i, "Resultado")]
            out.add((search, exp, i, keywords[i] if i < len(keywords) else None, *first, *lists))
    return out


def plain_alerts(cards: list[dict]) -> set:
    since, shown = {}, {}
    for c in cards:
        since[c["exp"]] = min(since.get(c["exp"], c["fetched_at"]), c["fetched_at"])
        for p in c["proceedings"]:
            key = c["exp"], p.get("Fecha"), p.get("Resultado")
            shown[key] = min(shown.get(key, c["fetched_at"]), c["fetched_at"])
    return {(*k, t) for k, t in shown.items() if t > since[k[0]]}


def plain_outages(errors: list[dict]) -> set:
    runs = []
    for e in sorted(errors, key=lambda e: e["fetched_at"]):
        if not runs or e["fetched_at"] - runs[-1][-1]["fetched_at"] > dt.timedelta(minutes=10):
            runs.append([])
        runs[-1].append(e)
    return {(r[0]["fetched_at"], r[-1]["fetched_at"], len(r), len({e["crawl_id"] for e in r})) for r in runs}


def test_proceeding_alerts_and_outages(spark, world):
    assert rows_of(stream_jobs.proceeding_alerts(spark, world.dir)) == plain_alerts(world.keyed)
    errors = [r for cid, r in world.captures.items() if world.facts[cid]["is_error"]]
    assert rows_of(stream_jobs.outages(spark, world.dir)) == plain_outages(errors)


def test_watches_survive_restarts_late_and_repeated_rows(spark, scratch, small_dir):
    """Late pages first, then a stop, then the rest and a redelivery: the results equal those of the whole table."""
    world = World(small_dir)
    pages = spark.read.parquet(f"{small_dir}/result_pages.parquet")
    source = os.path.join(scratch, "pages")
    cut = pages.approxQuantile("capture_id", [0.4], 0.0)[0]
    paths = {n: os.path.join(scratch, n) for n in ("shown", "shown_log", "outages", "outages_log")}
    for part in (pages.where(f"capture_id > {cut}"), pages.where(f"capture_id <= {cut}"), pages.sample(0.3, 1)):
        part.coalesce(1).write.mode("append").parquet(source)
        for start, out in ((watch.start_proceeding_watch, "shown"), (watch.start_outage_watch, "outages")):
            start(ingest.read_page_stream(spark, source), paths[out], paths[f"{out}_log"]).awaitTermination()
    assert rows_of(watch.read_alerts(spark, paths["shown"])) == plain_alerts(world.keyed)
    errors = [r for cid, r in world.captures.items() if world.facts[cid]["is_error"]]
    assert rows_of(spark.read.parquet(paths["outages"])) == plain_outages(errors)


def test_outages_end_after_more_than_ten_minutes(spark):
    # Made-up error pages: gaps of exactly ten minutes join, longer ones part, across slots of the clock.
    at = lambda m, s=0: dt.datetime(2020, 1, 1, 9, 55) + dt.timedelta(minutes=m, seconds=s)
    times = [at(0), at(10), at(20), at(30, 1), at(31), at(60)]
    slots = [(t, t, 1, [i % 2]) for i, t in enumerate(times)]
    got = watch.outages(spark.createDataFrame(slots, "first_at timestamp, last_at timestamp, n_errors long, crawls array<long>"))
    assert rows_of(got) == {(at(0), at(20), 3, 2), (at(30, 1), at(31), 2, 2), (at(60), at(60), 1, 1)}


