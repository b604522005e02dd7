"""Page-level jobs: error pages, paginators and splitting pages into cards.

All of these are narrow: each captured page is parsed on its own, in the task
that scanned it.  Exact repeated deliveries of a capture are removed on the
small rows these jobs produce, not on whole pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.config import MARKUP, Markup
from billsieve.functions.html import (
    balanced_inner,
    class_token,
    element_html,
    first_element_inner,
    id_matching,
    let,
    matching_close,
    split_before,
    strip_non_markup,
    tag_boundaries,
)
from billsieve.functions.memo import memo_column
from billsieve.functions.text import TAG_REST, clean_text
from billsieve.session import fresh_dir, spread

PAGE_KEYS = ["capture_id", "crawl_id", "search_id", "kw_pos", "keyword", "page_no", "fetched_at"]


def parse_pages(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """Add ``is_error``, ``n_pages_shown`` and ``chunks`` to each captured page.

    * Comments, scripts and styles are removed first; decoy cards hide there.
    * ``chunks`` splits the page before each card: each chunk starts with one
      card and runs to the next; the text before the first card is dropped.
      An error page has no chunks.
    * An error page has an ``h4`` whose clean text is exactly the error text,
      inside the main container and before any card, so a card titled with
      the error text never makes its page an error page.
    * ``n_pages_shown`` is N of the paginator's ``Página k de N`` (the accent may
      be an entity), ``NULL`` without a paginator.

    No row is filtered here: a filter on ``is_error`` would be pushed below
    ``spread`` and parse every page twice, on the scan's few partitions.
    """
    pages = spread(pages, "capture_id")
    return _parse_columns(pages, markup)


def _parse_columns(pages: DataFrame, markup: Markup) -> DataFrame:
    return (
        pages.withColumn("_markup", _page_expr(markup, "markup"))
        .withColumn("_split", _page_expr(markup, "split"))
        .withColumn("is_error", _page_expr(markup, "is_error"))
        .withColumn("n_pages_shown", _page_expr(markup, "n_pages"))
        .withColumn("chunks", _page_expr(markup, "chunks"))
        .drop("_markup", "_split")
    )


@memo_column
def _page_expr(markup: Markup, which: str) -> Column:
    """One page-level expression, over the page's ``html`` and the helper columns ``_markup``, ``_split``."""
    if which == "markup":
        return strip_non_markup(F.col("html"))
    if which == "split":
        return split_before(F.col("_markup"), markup.card_class)
    if which == "is_error":
        main = r"(?is)<[A-Za-z][A-Za-z0-9]*\b" + id_matching(markup.error_container_id) + TAG_REST + ">.*$"
        in_main = balanced_inner(F.regexp_substr(F.get(F.col("_split"), 0), F.lit(main)))
        h4_texts = F.regexp_extract_all(in_main, F.lit(r"(?is)<h4\b" + TAG_REST + r">(.*?)</h4\s*>"), 1)
        return F.coalesce(F.exists(h4_texts, lambda t: clean_text(t) == markup.error_text), F.lit(False))
    if which == "n_pages":
        paginator = clean_text(first_element_inner(F.col("_markup"), class_token(markup.paginator_class)))
        n_pages = F.regexp_extract(paginator, r"(?i)p\S{1,8}gina\s+\d+\s+de\s+(\d+)", 1)
        return F.nullif(n_pages, F.lit("")).try_cast("int")
    if which == "chunks":
        cards = F.slice(F.col("_split"), 2, F.greatest(F.size("_split") - 1, F.lit(1)))
        no_cards = F.array().cast("array<string>")
        return F.when(F.col("is_error") | (F.size("_split") <= 1), no_cards).otherwise(cards)
    raise ValueError(which)


@memo_column
def card_list(chunks, markup: Markup = MARKUP):
    """``array<struct<card_pos, card_html>>``: each chunk's card cut at its matching closing tag."""

    def cut(chunk, pos):
        return let(
            tag_boundaries(chunk),
            lambda pieces: F.struct(
                pos.alias("card_pos"),
                element_html(chunk, pieces, matching_close(pieces)).alias("card_html"),
            ),
        )

    return F.transform(chunks, cut)


def page_cards(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """One row per card of every good page, repeats of a capture included.

    Columns: the page keys, ``card_pos`` (from 0 in document order) and
    ``card_html``, the card cut at its matching closing tag.  Error pages give
    no rows.

    The cards are generated from an expression, not from a column: Catalyst
    infers a non-empty filter for a generator over a plain column and pushes
    it (with the whole page parse inlined) below ``spread``.
    """
    parsed = parse_pages(pages, markup)
    return parsed.select(*PAGE_KEYS, F.inline(card_list(F.col("chunks"), markup)))


def flag_error_pages(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """``(capture_id, is_error)`` for every distinct capture; page 1 is checked too."""
    flags = parse_pages(pages, markup).select("capture_id", "is_error")
    return flags.dropDuplicates(["capture_id"])


def split_cards(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """One row per card of each good capture, with its position on the page.

    Repeated deliveries of one capture give its cards once.
    """
    cards = page_cards(pages, markup)
    return cards.dropDuplicates(["capture_id", "card_pos"]).select(
        "capture_id", "card_pos", "crawl_id", "search_id", "kw_pos", "keyword", "page_no", "fetched_at", "card_html"
    )


def capture_summaries(pages: DataFrame, markup: Markup = MARKUP, with_exps: bool = False) -> DataFrame:
    """One small row per distinct capture: keys, error flag, paginator and card count.

    With ``with_exps``, also ``exps``: the docket ids of the capture's cards,
    so audits that count bills need no second parse of the pages.
    """
    parsed = parse_pages(pages, markup)
    cols = [
        *PAGE_KEYS,
        "is_error",
        "n_pages_shown",
        F.when(F.col("is_error"), F.lit(0)).otherwise(F.size("chunks")).alias("n_cards"),
    ]
    if with_exps:
        from billsieve.operators.extract import docket_id, docket_text

        ids = F.transform(card_list(F.col("chunks"), markup), lambda c: docket_id(docket_text(c["card_html"], markup)))
        cols.append(F.filter(ids, lambda e: e.isNotNull()).alias("exps"))
    return parsed.select(*cols).dropDuplicates(["capture_id"])


def stored_pages(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """Pages parsed once for jobs that need both their captures and their cards.

    One row per card, or one without a card for a page that has none: the page
    keys, ``is_error``, ``n_pages_shown``, ``n_cards``, ``card_pos`` and
    ``card_html``.  The rows are a table in a new working folder, so each later
    step reads only its columns and none parses a page again.
    """
    n_cards = F.when(F.col("is_error"), F.lit(0)).otherwise(F.size("chunks")).alias("n_cards")
    cards = F.inline_outer(card_list(F.col("chunks"), markup))
    rows = parse_pages(pages, markup).select(*PAGE_KEYS, "is_error", "n_pages_shown", n_cards, cards)
    path = fresh_dir(pages.sparkSession, "parsed_pages")
    rows.write.parquet(path)
    return pages.sparkSession.read.schema(rows.schema).parquet(path)


def stored_summaries(parsed: DataFrame) -> DataFrame:
    """``capture_summaries`` of pages parsed by ``stored_pages``."""
    one_each = parsed.where("card_pos is null or card_pos = 0")
    return one_each.select(*PAGE_KEYS, "is_error", "n_pages_shown", "n_cards").dropDuplicates(["capture_id"])
