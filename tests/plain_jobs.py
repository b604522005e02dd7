"""Plain-Python versions of the jobs, for tests only.

They read the tables with DuckDB into Python values, parse pages with the
DOM reading of ``dom_reading`` and compute each result with loops and
dictionaries: slow, obvious and independent of the Spark plans.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from functools import cached_property
from urllib.parse import parse_qs, urlparse

import duckdb

from dom_reading import card_fields, docket_year, page_facts


def table(tables_dir: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"select * from '{tables_dir}/{name}.parquet'")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def page_no(url: str) -> int | None:
    q = parse_qs(urlparse(url).query, keep_blank_values=True)
    if "pagina" not in q:
        return 1
    try:
        return int(q["pagina"][0].strip())
    except ValueError:
        return None


def fold(s: str | None) -> str | None:
    if s is None:
        return None
    return s.lower().translate(str.maketrans("áéíóúü", "aeiouu"))


def norm(v):
    """A comparable form of a collected value: maps as sorted pairs, lists as tuples."""
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def rows_of(df, cols=None) -> set:
    cols = cols or df.columns
    return {tuple(norm(r[c]) for c in cols) for r in df.collect()}


class World:
    """Everything derived from one folder of tables, computed by hand."""

    def __init__(self, tables_dir: str):
        self.dir = tables_dir
        self.raw_pages = table(tables_dir, "result_pages")
        self.captures = {}
        for r in self.raw_pages:
            self.captures[r["capture_id"]] = dict(r, page_no=page_no(r["url"]))
        self.facts = {cid: page_facts(r["html"]) for cid, r in self.captures.items()}

    @cached_property
    def cards(self) -> list[dict]:
        """Every distinct card of every good capture, with page keys and fields."""
        out = []
        for cid, r in self.captures.items():
            for pos, node in enumerate(self.facts[cid]["cards"]):
                f = card_fields(node)
                out.append(dict(f, capture_id=cid, card_pos=pos, keyword=r["keyword"], crawl_id=r["crawl_id"],
                                search_id=r["search_id"], kw_pos=r["kw_pos"], fetched_at=r["fetched_at"],
                                page_no=r["page_no"]))
        return out

    @cached_property
    def keyed(self) -> list[dict]:
        return [c for c in self.cards if c["exp"] is not None]

    def bills(self, cards: list[dict]) -> dict[str, dict]:
        by_exp = defaultdict(list)
        for c in cards:
            by_exp[c["exp"]].append(c)
        out = {}
        for exp, cs in by_exp.items():
            cs.sort(key=lambda c: (c["fetched_at"], c["capture_id"], c["card_pos"]))
            first = cs[0]
            kws = []
            for c in cs:
                if c["keyword"] != "" and c["keyword"] not in kws:
                    kws.append(c["keyword"])
            m = re.match(r"^(\d+)", exp)
            origin = re.match(r"^\d+-([A-Za-z]+)-", exp)
            out[exp] = dict(
                first,
                keywords=kws,
                n_cards=len({(c["capture_id"], c["card_pos"]) for c in cs}),
                docket_number=int(m.group(1)),
                docket_origin=origin.group(1) if origin else None,
                docket_year=docket_year(exp),
                first_capture_id=first["capture_id"],
                first_card_pos=first["card_pos"],
                first_fetched_at=first["fetched_at"],
                all_cards=cs,
            )
        return out

    @cached_property
    def all_bills(self) -> dict[str, dict]:
        return self.bills(self.keyed)

    @cached_property
    def store(self) -> list[dict]:
        """Store files with the validation of the store scan."""
        out = []
        for r in table(self.dir, "store_files"):
            content = r["content"]
            reason, doc = None, None
            if content.strip() == "":
                reason = "empty"
            else:
                try:
                    doc = json.loads(content)
                except ValueError:
                    doc = None
                if not isinstance(doc, dict):
                    reason = "not_json"
                elif not (isinstance(doc.get("exp"), str) and doc["exp"] != ""):
                    reason = "no_exp"
            out.append(dict(r, reason=reason, doc=doc if reason is None else None))
        return out

    @cached_property
    def records(self) -> list[dict]:
        recs = []
        for r in self.store:
            if r["reason"] is not None:
                continue
            d = r["doc"]

            def smap(m):
                return {k: (None if v is None else (v if isinstance(v, str) else json.dumps(v))) for k, v in (m or {}).items()}

            recs.append(
                dict(
                    file_name=r["file_name"],
                    written_at=r["written_at"],
                    exp=d["exp"],
                    bill_type=d.get("bill_type"),
                    title=d.get("title"),
                    link=d.get("link"),
                    summary=d.get("summary"),
                    metadata=smap(d.get("metadata")),
                    keywords=list(d.get("keywords") or []),
                    signers=[smap(x) for x in d.get("signers") or []],
                    referrals=[smap(x) for x in d.get("referrals") or []],
                    proceedings=[smap(x) for x in d.get("proceedings") or []],
                )
            )
        return recs

    def record_by_exp(self) -> dict[str, dict]:
        best = {}
        for r in self.records:
            cur = best.get(r["exp"])
            if cur is None or (r["written_at"], r["file_name"]) > (cur["written_at"], cur["file_name"]):
                best[r["exp"]] = r
        return best

    # --- audit -------------------------------------------------------------------

    @cached_property
    def searches(self) -> dict[tuple, dict]:
        """Per (crawl_id, keyword): captures, statuses and cards."""
        out = {}
        for cid, r in self.captures.items():
            key = (r["crawl_id"], r["keyword"])
            s = out.setdefault(key, dict(search_id=r["search_id"], kw_pos=None, captures=[], pages=defaultdict(lambda: [False, False])))
            if r["kw_pos"] is not None:
                s["kw_pos"] = r["kw_pos"]
            s["captures"].append(cid)
            st = s["pages"][r["page_no"]]
            if self.facts[cid]["is_error"]:
                st[0] = True
            else:
                st[1] = True
        return out

    def n_pages(self, key) -> int | None:
        s = self.searches[key]
        good = [c for c in s["captures"] if not self.facts[c]["is_error"]]
        shown = [self.facts[c]["n_pages"] for c in good if self.facts[c]["n_pages"] is not None]
        if shown:
            return max(shown)
        return 1 if good else None

    def failed(self, key) -> list[int]:
        return sorted(p for p, (err, good) in self.searches[key]["pages"].items() if err and not good)

    def error_log(self) -> set:
        lines = defaultdict(list)
        for (crawl, kw), s in self.searches.items():
            for p in self.failed((crawl, kw)):
                lines[crawl].append((s["kw_pos"], kw, p))
        out = set()
        for crawl, items in lines.items():
            items.sort(key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1], t[2]))
            for i, (_, kw, p) in enumerate(items, 1):
                out.add((crawl, kw, p, f"{kw}: {p}", i))
        return out


def label_column(label: str) -> str:
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", label.lower()) if not unicodedata.combining(ch))
    return "meta_" + re.sub(r"[^0-9a-z]+", "_", plain).strip("_")
