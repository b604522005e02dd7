"""A slow, independent reading of result pages, for tests only.

It builds a small DOM with the standard library's ``html.parser`` and reads
every field from it, so it shares no pattern with the Spark jobs.  Results
are plain Python values, one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "area", "base", "col", "embed", "source", "wbr"}


class Node:
    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list["Node | str"] = []

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def elements(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.elements()

    def text_parts(self, out: list[str]) -> None:
        for c in self.children:
            if isinstance(c, Node):
                out.append(" ")
                c.text_parts(out)
                out.append(" ")
            else:
                out.append(c)

    def clean_text(self) -> str:
        parts: list[str] = []
        self.text_parts(parts)
        return re.sub(r"\s+", " ", "".join(parts)).strip()

    def inside(self, pred) -> bool:
        p = self.parent
        while p is not None:
            if pred(p):
                return True
            p = p.parent
        return False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in ("script", "style"):
            self.skip += 1
            return
        node = Node(tag, {k.lower(): (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag.lower(), {k.lower(): (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def _none_if_empty(s: str | None) -> str | None:
    return s if s else None


def is_card(n: Node) -> bool:
    return "detalle-proyecto" in n.classes()


def page_facts(html: str) -> dict:
    """Error flag, paginator count and cards (as nodes) of one page."""
    root = parse(html)
    cards = [n for n in root.elements() if is_card(n) and not n.inside(is_card)]
    error = any(
        n.tag == "h4"
        and n.clean_text() == "Error del servidor 500"
        and n.inside(lambda p: p.attrs.get("id") == "principal-interno")
        and not n.inside(is_card)
        for n in root.elements()
    )
    n_pages = None
    for n in root.elements():
        if "detalle-paginador" in n.classes():
            m = re.search(r"P.gina\s+\d+\s+de\s+(\d+)", n.clean_text())
            n_pages = int(m.group(1)) if m else None
            break
    return {"is_error": error, "n_pages": n_pages, "cards": [] if error else cards}


def _first(card: Node, pred) -> Node | None:
    for n in card.elements():
        if pred(n):
            return n
    return None


def _table(card: Node, css: str) -> list[dict[str, str]]:
    t = _first(card, lambda n: n.tag == "table" and css in n.classes())
    if t is None:
        return []
    headers: list[str] | None = None
    rows = []
    for tr in (n for n in t.elements() if n.tag == "tr"):
        cells = [c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")]
        if headers is None and cells and all(c.tag == "th" for c in cells):
            headers = [c.clean_text() for c in cells]
            continue
        if any(c.tag == "td" for c in cells):
            hs = headers or []
            row: dict[str, str] = {}
            for i, c in enumerate(cells[: len(hs)]):
                row[hs[i]] = c.clean_text()
            rows.append(row)
    return rows


def table_cells(card: Node, css: str) -> list[tuple[int, int, str | None, str]]:
    """``(row_no, col_no, header, value)`` of every data cell of the card's first table with the class."""
    table = _first(card, lambda n: n.tag == "table" and css in n.classes())
    headers, cells, row_no = [], [], 0
    for row in (n for n in table.elements() if n.tag == "tr") if table else []:
        own = [c for c in row.children if isinstance(c, Node) and c.tag in ("td", "th")]
        if any(c.tag == "td" for c in own):
            for col_no, cell in enumerate(own):
                cells.append((row_no, col_no, headers[col_no] if col_no < len(headers) else None, cell.clean_text()))
            row_no += 1
        elif own and not headers:
            headers = [c.clean_text() for c in own]
    return cells


def card_fields(card: Node) -> dict:
    """Every field of one card, read from the DOM."""
    h4 = _first(card, lambda n: n.tag == "h4")
    title = _first(card, lambda n: "dp-texto" in n.classes())
    summ = _first(card, lambda n: re.fullmatch(r"sumario\d+", n.attrs.get("id", "")) is not None)
    btn = _first(card, lambda n: {"btn", "btn-info"} <= n.classes())
    meta_block = _first(card, lambda n: "dp-metadata" in n.classes())
    spans = [n for n in meta_block.elements() if n.tag == "span"] if meta_block else []
    metadata: dict[str, str] = {}
    for s in spans:
        kids = [c for c in s.children if isinstance(c, Node)]
        if not kids:
            continue
        label = re.sub(r":$", "", kids[0].clean_text()).strip()
        rest = Node("span", {}, None)
        rest.children = [c for c in s.children if c is not kids[0]]
        value = rest.clean_text()
        if label and value:
            metadata.pop(label, None)
            metadata[label] = value
    id_text = spans[1].clean_text() if len(spans) > 1 else None
    exp = None
    if id_text is not None:
        m = re.search(r"(\d+-(?:D|S|PE)-\d{4})$", id_text) or re.search(r"(\d+/\d{2})$", id_text)
        exp = m.group(1) if m else None
    return {
        "bill_type": _none_if_empty(h4.clean_text()) if h4 else None,
        "title": _none_if_empty(title.clean_text()) if title else None,
        "summary": _none_if_empty(summ.clean_text()) if summ else None,
        "link": (btn.attrs.get("href") if btn is not None and "href" in btn.attrs else None),
        "metadata": metadata,
        "id_text": id_text,
        "exp": exp,
        "signers": _table(card, "dp-firmantes"),
        "referrals": _table(card, "dp-giros-diputados"),
        "proceedings": _table(card, "dp-tramites"),
        "text": card.clean_text(),
        "cells": [
            (section, *cell)
            for section, css in [("Firmantes", "dp-firmantes"), ("Giros", "dp-giros-diputados"), ("Tramites", "dp-tramites")]
            for cell in table_cells(card, css)
        ],
    }


def docket_year(exp: str) -> int:
    digits = re.search(r"(\d+)$", exp).group(1)
    y = int(digits)
    if len(digits) == 2:
        return 1900 + y if y >= 50 else 2000 + y
    return y
