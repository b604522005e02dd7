"""Card extraction: every field of a bill, read from one card's HTML.

Each function returns a ``Column`` expression over a card's HTML, so a job can
select exactly the fields it needs and Catalyst drops the rest.  The
``extract_*`` functions wrap them as DataFrame transforms over a cards table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.config import MARKUP, SECTIONS, Markup
from billsieve.functions.html import (
    attribute,
    class_token,
    first_element_inner,
    first_element_text,
    first_start_tag,
    grid_to_maps,
    id_matching,
    let,
    map_last_wins,
    table_grid,
)
from billsieve.functions.memo import memo_column
from billsieve.functions.text import TAG_REST, clean_or_null, clean_text

CARD = "card_html"
CARD_KEYS = ["capture_id", "card_pos"]


def _c(card: Column | str) -> Column:
    return F.col(card) if isinstance(card, str) else card


@memo_column
def bill_type(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Clean text of the card's first ``h4``."""
    return first_element_text(_c(card), tag="h4")


@memo_column
def title(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Clean text of the first element with the title class token."""
    return first_element_text(_c(card), class_token(markup.title_class))


@memo_column
def summary(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Clean text of the first element whose id is ``sumario`` plus digits."""
    return first_element_text(_c(card), id_matching(markup.summary_id))


@memo_column
def link(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """``href`` of the card's first element holding both button class tokens."""
    tag = first_start_tag(_c(card), *[class_token(t) for t in markup.link_classes])
    return attribute(tag, "href")


@memo_column
def metadata_spans(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Raw inner HTML of each ``span`` of the card's first metadata block."""
    block = first_element_inner(_c(card), class_token(markup.metadata_class))
    spans = F.regexp_extract_all(block, F.lit(r"(?is)<span\b" + TAG_REST + r">(.*?)</span\s*>"), 1)
    return F.coalesce(spans, F.array().cast("array<string>"))


@memo_column
def metadata_entries(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """``array<struct<key, value>>`` of the metadata block, in order, malformed spans skipped.

    The label is the clean text of a span's first child element with one
    trailing colon removed; the value is the clean text of the rest.
    """
    pattern = r"(?is)^(.*?)<([A-Za-z][A-Za-z0-9]*)\b" + TAG_REST + r">(.*?)</\2\s*>(.*)$"

    def entry(span: Column) -> Column:
        has_child = span.rlike(pattern)
        label = F.regexp_replace(clean_text(F.regexp_extract(span, pattern, 3)), r"\s*:$", "")
        label = F.regexp_replace(label, r"^\s+|\s+$", "")
        rest = F.concat(F.regexp_extract(span, pattern, 1), F.lit(" "), F.regexp_extract(span, pattern, 4))
        value = clean_text(rest)
        return F.struct(
            F.when(has_child, label).alias("key"),
            F.when(has_child, value).alias("value"),
        )

    entries = F.transform(metadata_spans(_c(card), markup), entry)
    return F.filter(entries, lambda e: (F.coalesce(e["key"], F.lit("")) != "") & (F.coalesce(e["value"], F.lit("")) != ""))


@memo_column
def metadata(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Metadata block as a map from label to value; a repeated label keeps its last value."""
    return map_last_wins(metadata_entries(_c(card), markup))


@memo_column
def docket_text(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Clean text of the span that holds the docket id, ``NULL`` without it."""
    return clean_text(F.get(metadata_spans(_c(card), markup), markup.docket_span))


@memo_column
def docket_id(text: Column) -> Column:
    """Trailing ``number-ORIGIN-yyyy`` of the text, else its trailing ``number/yy``; else ``NULL``."""
    dashed = F.regexp_extract(text, r"(\d+-(?:D|S|PE)-\d{4})$", 1)
    slashed = F.regexp_extract(text, r"(\d+/\d{2})$", 1)
    return F.coalesce(F.nullif(dashed, F.lit("")), F.nullif(slashed, F.lit("")))


@memo_column
def table_inner(card: Column, css_class: str) -> Column:
    """Inner HTML of the card's first table with the class token, ``NULL`` when absent."""
    return first_element_inner(_c(card), class_token(css_class), tag="table")


@memo_column
def child_table(card: Column, css_class: str) -> Column:
    """A child table as an ordered list of maps from header to cell; empty when absent."""
    return grid_to_maps(table_grid(table_inner(_c(card), css_class)))


@memo_column
def signers(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    return child_table(_c(card), markup.signers_class)


@memo_column
def referrals(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    """Only the lower chamber's referral table is read."""
    return child_table(_c(card), markup.referrals_class)


@memo_column
def proceedings(card: Column | str = CARD, markup: Markup = MARKUP) -> Column:
    return child_table(_c(card), markup.proceedings_class)


@memo_column
def table_cells(card: Column, css_class: str, section: str) -> Column:
    """Long-form cells ``array<struct<section, row_no, col_no, header, value>>`` of a table."""

    def build(grid: Column) -> Column:
        headers = grid["headers"]

        def row_cells(row: Column, r: Column) -> Column:
            return F.transform(
                row,
                lambda v, c: F.struct(
                    F.lit(section).alias("section"),
                    r.alias("row_no"),
                    c.alias("col_no"),
                    F.get(headers, c).alias("header"),
                    F.coalesce(v, F.lit("")).alias("value"),
                ),
            )

        return F.flatten(F.transform(grid["rows"], row_cells))

    return let(table_grid(table_inner(_c(card), css_class)), build)


def split_docket(exp: Column) -> dict[str, Column]:
    """Number, origin and four-digit year of a docket id.

    Origin is ``NULL`` for a slash id; a two-digit year 50 to 99 is 19yy and
    00 to 49 is 20yy.
    """
    number = F.nullif(F.regexp_extract(exp, r"^(\d+)", 1), F.lit("")).try_cast("bigint")
    origin = F.nullif(F.regexp_extract(exp, r"^\d+-([A-Za-z]+)-", 1), F.lit(""))
    digits = F.regexp_extract(exp, r"(\d+)$", 1)
    short = F.nullif(digits, F.lit("")).try_cast("int")
    year = (
        F.when(F.length(digits) == 2, F.when(short >= 50, short + 1900).otherwise(short + 2000))
        .when(F.length(digits) > 0, short)
    )
    return {"docket_number": number, "docket_origin": origin, "docket_year": year}


# --- DataFrame transforms over a cards table -------------------------------------------


def key_cards(cards: DataFrame, markup: Markup = MARKUP) -> tuple[DataFrame, DataFrame]:
    """Give each card its docket id; return ``(keyed, rejects)``.

    ``keyed`` keeps every input column plus ``exp``; ``rejects`` keeps every
    input column plus ``id_text`` and ``reason = 'no_docket_id'``.
    """
    return split_keyed(cards.withColumn("id_text", docket_text(CARD, markup)))


def split_keyed(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key_cards`` for rows that already carry ``id_text``."""
    with_text = texts.withColumn("exp", docket_id(F.col("id_text")))
    keyed = with_text.filter(F.col("exp").isNotNull()).drop("id_text")
    rejects = with_text.filter(F.col("exp").isNull()).drop("exp").withColumn("reason", F.lit("no_docket_id"))
    return keyed, rejects


def extract_header(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, bill_type(CARD, markup).alias("bill_type"), title(CARD, markup).alias("title"))


def extract_metadata(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, metadata(CARD, markup).alias("metadata"))


def extract_signers(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, signers(CARD, markup).alias("signers"))


def extract_referrals(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, referrals(CARD, markup).alias("referrals"))


def extract_proceedings(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, proceedings(CARD, markup).alias("proceedings"))


def extract_links(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, link(CARD, markup).alias("link"))


def extract_summaries(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    return cards.select(*CARD_KEYS, summary(CARD, markup).alias("summary"))


def extract_clean_text(cards: DataFrame) -> DataFrame:
    """The whole visible text of each card."""
    return cards.select(*CARD_KEYS, clean_text(CARD).alias("text"))


def extract_table_cells(cards: DataFrame, sections=SECTIONS) -> DataFrame:
    """Long-form cells of every child table, labelled by section and header."""
    all_cells = F.flatten(F.array(*[table_cells(CARD, css, section) for _, section, css in sections]))
    exploded = cards.select(*CARD_KEYS, F.explode(all_cells).alias("c"))
    return exploded.select(
        *CARD_KEYS,
        F.col("c.section").alias("section"),
        F.col("c.row_no").alias("row_no"),
        F.col("c.col_no").alias("col_no"),
        F.col("c.header").alias("header"),
        F.col("c.value").alias("value"),
    )


def split_dockets(keyed: DataFrame) -> DataFrame:
    """One row per distinct docket id with its number, origin and year."""
    parts = split_docket(F.col("exp"))
    return keyed.select("exp").distinct().select("exp", *[c.alias(n) for n, c in parts.items()])


def bill_fields(card: Column | str = CARD, markup: Markup = MARKUP) -> list[Column]:
    """Every extracted field of a bill, as named columns."""
    return [
        bill_type(_c(card), markup).alias("bill_type"),
        title(_c(card), markup).alias("title"),
        link(_c(card), markup).alias("link"),
        summary(_c(card), markup).alias("summary"),
        metadata(_c(card), markup).alias("metadata"),
        signers(_c(card), markup).alias("signers"),
        referrals(_c(card), markup).alias("referrals"),
        proceedings(_c(card), markup).alias("proceedings"),
    ]


__all__ = [
    "bill_fields",
    "bill_type",
    "clean_or_null",
    "docket_id",
    "extract_clean_text",
    "extract_header",
    "extract_links",
    "extract_metadata",
    "extract_proceedings",
    "extract_referrals",
    "extract_signers",
    "extract_summaries",
    "extract_table_cells",
    "key_cards",
    "link",
    "metadata",
    "proceedings",
    "referrals",
    "signers",
    "split_docket",
    "split_dockets",
    "summary",
    "title",
]
