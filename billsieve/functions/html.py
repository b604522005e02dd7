"""Regex-based HTML expressions over Spark columns.

The result pages are regular enough to read with patterns, as long as the
patterns tolerate tag case, single or double quotes, extra class tokens in any
order and attribute order.  Elements are matched by *class token*, never by
the whole class string, and cut at their matching closing tag.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from billsieve.functions.text import QUOTED, TAG_REST, clean_or_null, clean_text, decode_entities

# Comments, scripts and styles carry no markup; decoy cards hide in them.
# The shared "<" stands first, so the search passes over all other characters quickly.
NON_MARKUP = r"(?is)<(?:!--.*?(?:-->|$)|script\b.*?(?:</script\s*>|$)|style\b.*?(?:</style\s*>|$))"


def up_to_attribute(name: str) -> str:
    """From a tag's name up to the value of its first attribute ``name``; quoted values are skipped as a whole."""
    return r"(?:[^>\"'\s]++|\s(?!" + name + r"\s*=)|" + QUOTED + r"|[\"'])*+\s" + name + r"\s*=\s*"


def class_token(token: str) -> str:
    """Look-ahead, used right after a tag name, for a ``class`` holding ``token`` as a whole token."""
    t = r"(?<![\w-])" + re.escape(token) + r"(?![\w-])"
    value = r"(?:\"[^\"]*?" + t + r"[^\"]*\"|'[^']*?" + t + r"[^']*'|" + t + r"(?=[\s>/]))"
    return "(?=" + up_to_attribute("class") + value + ")"


def id_matching(pattern: str) -> str:
    """Look-ahead, used right after a tag name, for an ``id`` whose whole value matches ``pattern``."""
    return "(?=" + up_to_attribute("id") + r"(?:\"" + pattern + r"\"|'" + pattern + r"'|" + pattern + r"(?=[\s>/])))"


def start_tag_with(*lookaheads: str, tag: str = r"[A-Za-z][A-Za-z0-9]*") -> str:
    """Pattern of a start tag named ``tag`` that satisfies every look-ahead."""
    return r"<(" + tag + r")\b" + "".join(lookaheads) + TAG_REST + ">"


def first_element_inner(col: Column, *lookaheads: str, tag: str = r"[A-Za-z][A-Za-z0-9]*") -> Column:
    """Inner HTML of the first matching element, up to its matching closing tag; ``NULL`` when absent.

    Most elements hold none of their own name, so the first closing tag of the
    name is theirs; only where one is nested are opening and closing tags counted.
    """
    start = start_tag_with(*lookaheads, tag=tag)
    pattern = start + r"(.*?)</\1\s*>"

    def build(element: Column) -> Column:
        nested = element.rlike(r"(?is)^<([A-Za-z][A-Za-z0-9]*)\b" + TAG_REST + r">.*<\1[\s>/]")
        rest = F.regexp_substr(col, F.lit(r"(?is)" + start + r".*$"))
        inner = F.when(nested, balanced_inner(rest)).otherwise(F.regexp_extract(element, r"(?is)^" + pattern, 2))
        return F.when(element != "", inner)

    return let(F.regexp_extract(col, r"(?is)" + pattern, 0), build)


def balanced_inner(rest: Column) -> Column:
    """Inner HTML of the element that ``rest`` starts with; all of ``rest`` if it is never closed."""

    def build(text: Column) -> Column:
        outer = let(tag_boundaries(text), lambda pieces: element_html(text, pieces, matching_close(pieces)))
        return F.regexp_replace(outer, "(?s)^<" + TAG_REST + r">|</[A-Za-z][A-Za-z0-9]*\s*>$", "")

    return let(rest, build)


def first_element_text(col: Column, *lookaheads: str, tag: str = r"[A-Za-z][A-Za-z0-9]*") -> Column:
    """Clean text of the first matching element, ``NULL`` when absent or empty."""
    return clean_or_null(first_element_inner(col, *lookaheads, tag=tag))


def first_start_tag(col: Column, *lookaheads: str) -> Column:
    """The first matching start tag itself, ``NULL`` when absent."""
    return let(F.regexp_extract(col, r"(?is)" + start_tag_with(*lookaheads), 0), lambda tag: F.when(tag != "", tag))


def attribute(tag_col: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag (entities decoded), ``NULL`` when absent."""
    n = re.escape(name)
    pattern = r"(?is)^<[A-Za-z][A-Za-z0-9]*" + up_to_attribute(n) + r"(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"

    def build(tag: Column) -> Column:
        value = F.concat(*[F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)])
        return F.when(F.regexp_extract(tag, pattern, 0) != "", decode_entities(value))

    return let(tag_col, build)


def strip_non_markup(col: Column) -> Column:
    """Remove comments, scripts and styles, whose text is not markup."""
    return F.regexp_replace(col, NON_MARKUP, "")


def split_before(col: Column, token: str) -> Column:
    """Split text just before every start tag, of any name, with class ``token``.

    Element 0 is the text before the first such element; each later chunk
    starts with one element and runs up to the next.
    """
    return F.split(col, r"(?i)(?=" + start_tag_with(class_token(token)) + r")", -1)


def tag_boundaries(chunk: Column) -> Column:
    """Split a chunk before every opening or closing tag of the name that it starts with."""
    name = F.regexp_extract(chunk, r"^<([A-Za-z][A-Za-z0-9]*)", 1)
    return F.split(chunk, F.concat(F.lit(r"(?i)(?=</?"), name, F.lit(r"[\s>/])")), -1)


def matching_close(pieces: Column) -> Column:
    """Index of the piece that closes the element opened by piece 0, or -1.

    ``pieces`` come from ``tag_boundaries``: each starts with an opening or
    closing tag of one name.  The depth count is one pass of ``aggregate``.
    """

    def step(acc: Column, piece: Column) -> Column:
        delta = (
            F.when(piece.startswith("</"), F.lit(-1))
            .when(piece.rlike("^<" + TAG_REST + "(?<=/)>"), F.lit(0))
            .when(piece.startswith("<"), F.lit(1))
            .otherwise(F.lit(0))
        )
        depth = acc["depth"] + delta
        return F.struct(
            depth.alias("depth"),
            (acc["idx"] + 1).alias("idx"),
            F.when((acc["end"] < 0) & (depth <= 0) & (acc["idx"] > 0), acc["idx"]).otherwise(acc["end"]).alias("end"),
        )

    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("idx"), F.lit(-1).alias("end"))
    return F.aggregate(pieces, init, step)["end"]


def element_html(chunk: Column, pieces: Column, end: Column) -> Column:
    """Outer HTML of the element at the start of ``chunk``, up to its matching closing tag."""

    def build(e: Column) -> Column:
        closing = F.regexp_extract(F.get(pieces, e), r"^</[A-Za-z0-9]+\s*>", 0)
        inside = F.array_join(F.slice(pieces, 1, F.greatest(e, F.lit(1))), "")
        return F.when(e < 0, chunk).otherwise(F.concat(inside, closing))

    return let(end, build)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside higher-order functions Spark does not share common
    subexpressions; binding a value this way keeps an expensive expression
    (a parsed table, a list of entries) from being evaluated per element.
    """
    return F.get(F.transform(F.array(value), body), 0)


def table_rows(table_inner: Column) -> Column:
    """Rows of a table as arrays of raw cell HTML, header row included.

    Each element is ``struct(is_header, cells)``: a row made of ``th`` cells is
    a header row, any row with a ``td`` is a data row.
    """
    rows = F.regexp_extract_all(table_inner, F.lit(r"(?is)<tr\b" + TAG_REST + r">(.*?)(?:</tr\s*>|(?=<tr\b)|$)"), 1)
    return F.transform(
        F.coalesce(rows, F.array().cast("array<string>")),
        lambda r: F.struct(
            (~r.rlike(r"(?is)<td\b")).alias("is_header"),
            F.regexp_extract_all(r, F.lit(r"(?is)<t[dh]\b" + TAG_REST + r">(.*?)(?:</t[dh]\s*>|(?=<t[dh]\b)|$)"), 1).alias("cells"),
        ),
    )


def table_grid(table_inner: Column) -> Column:
    """A table as ``struct(headers array<string>, rows array<array<string>>)`` of clean text.

    Headers are the clean text of the first header row; rows are the data
    rows in order, each cell's clean text (``''`` when empty).  An absent
    table gives empty arrays.
    """

    def build(rows: Column) -> Column:
        header = F.filter(rows, lambda r: r["is_header"])
        headers = F.when(F.size(header) > 0, F.transform(F.get(header, 0)["cells"], lambda c: clean_text(c))).otherwise(
            F.array().cast("array<string>")
        )
        data = F.filter(rows, lambda r: ~r["is_header"])
        cells = F.transform(data, lambda r: F.transform(r["cells"], lambda c: clean_text(c)))
        return F.struct(
            F.coalesce(headers, F.array().cast("array<string>")).alias("headers"),
            F.coalesce(cells, F.array().cast("array<array<string>>")).alias("rows"),
        )

    return let(table_rows(table_inner), build)


def grid_to_maps(grid: Column) -> Column:
    """Data rows of a grid as maps from header to cell; cells past the headers are dropped."""

    def build(g: Column) -> Column:
        headers = g["headers"]

        def row_map(row: Column) -> Column:
            n = F.least(F.size(row), F.size(headers))
            entries = F.transform(
                F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                lambda i: F.struct(F.get(headers, i).alias("key"), F.get(row, i).alias("value")),
            )
            entries = F.filter(entries, lambda e, i: (i < n) & e["key"].isNotNull())
            return map_last_wins(entries)

        return F.transform(g["rows"], row_map)

    return let(grid, build)


def map_last_wins(entries: Column) -> Column:
    """``map_from_entries`` where a repeated key keeps its last value."""

    def build(es: Column) -> Column:
        def from_keys(keys: Column) -> Column:
            values = F.transform(keys, lambda k: F.element_at(F.filter(es, lambda e: e["key"] == k), -1)["value"])
            return F.when(F.size(keys) == F.size(es), F.map_from_entries(es)).otherwise(F.map_from_arrays(keys, values))

        return let(F.array_distinct(F.transform(es, lambda e: e["key"])), from_keys)

    return let(entries, build)
