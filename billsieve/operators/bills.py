"""From cards to bills: keying, first-seen dedup, keyword tags and assembly.

First-seen order is ascending ``(fetched_at, capture_id, card_pos)``.  A bill's
fields all come from its first-seen card, so a later card with other content
changes nothing.  Dedup happens *before* the expensive field extraction: only
one card per docket id is parsed.

Shuffles: cards are aggregated on ``(exp, keyword)`` first, which collapses the
many copies of a bill seen under one keyword map-side (partial aggregation),
then on ``exp``.  A bill that shows up on a third of all pages therefore never
sends more than one row per keyword and partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.config import MARKUP, Markup
from billsieve.operators import extract as X
from billsieve.operators.pages import page_cards

ORDER_FIELDS = ["fetched_at", "capture_id", "card_pos"]

BILL_COLUMNS = [
    "exp",
    "docket_number",
    "docket_origin",
    "docket_year",
    "bill_type",
    "title",
    "link",
    "summary",
    "metadata",
    "keywords",
    "signers",
    "referrals",
    "proceedings",
    "first_capture_id",
    "first_card_pos",
]


def order_key() -> Column:
    """First-seen position of a card."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def keyed_cards(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """Cards of good pages that carry a docket id, with ``exp``; repeats of a capture kept."""
    keyed, _ = X.key_cards(page_cards(pages, markup), markup)
    return keyed


def unkeyed_cards(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """Cards without a docket id, with the text found where the id should be."""
    _, rejects = X.key_cards(page_cards(pages, markup), markup)
    return rejects.dropDuplicates(["capture_id", "card_pos"])


def dedup_cards(keyed: DataFrame) -> DataFrame:
    """One row per docket id: its first-seen card and the number of distinct cards.

    Columns: ``exp, first_capture_id, first_card_pos, first_fetched_at, n_cards``.
    Repeated deliveries of a capture count once.
    """
    per_card = keyed.select("exp", "capture_id", "card_pos", "fetched_at").dropDuplicates(["exp", "capture_id", "card_pos"])
    agg = per_card.groupBy("exp").agg(F.min(order_key()).alias("first"), F.count(F.lit(1)).alias("n_cards"))
    return agg.select(
        "exp",
        F.col("first.capture_id").alias("first_capture_id"),
        F.col("first.card_pos").alias("first_card_pos"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        "n_cards",
    )


def _keyword_firsts(keyed: DataFrame, with_html: bool) -> DataFrame:
    """Per ``(exp, keyword)``: the first-seen card (and its HTML when asked)."""
    payload = [*ORDER_FIELDS] + (["card_html"] if with_html else [])
    return keyed.groupBy("exp", "keyword").agg(F.min(F.struct(*[F.col(c) for c in payload])).alias("first"))


def _tags(firsts: Column, keyword: Column) -> Column:
    """Aggregate: distinct non-empty keywords ordered by the first card that carries each."""
    tagged = F.when(keyword != "", F.struct(firsts.alias("o"), keyword.alias("k")))
    return F.transform(F.array_sort(F.collect_list(tagged)), lambda t: t["k"])


def collect_keywords(keyed: DataFrame) -> DataFrame:
    """``(exp, keywords)``: distinct non-empty keywords that found each bill, first seen first.

    Keywords are case-sensitive; blank searches (keyword ``''``) add no tag, so
    a bill found only by them gets an empty array.
    """
    firsts = _keyword_firsts(keyed, with_html=False)
    order = F.struct(*[F.col("first")[c] for c in ORDER_FIELDS])
    return firsts.groupBy("exp").agg(_tags(order, F.col("keyword")).alias("keywords"))


def first_cards(keyed: DataFrame) -> DataFrame:
    """One row per docket id with its first-seen card's HTML and position, and its keywords.

    Columns: ``exp, card_html, first_capture_id, first_card_pos, first_fetched_at, keywords``.
    """
    firsts = _keyword_firsts(keyed, with_html=True)
    order = F.struct(*[F.col("first")[c] for c in ORDER_FIELDS])
    agg = firsts.groupBy("exp").agg(
        F.min(F.col("first")).alias("card"),
        _tags(order, F.col("keyword")).alias("keywords"),
    )
    return agg.select(
        "exp",
        F.col("card.card_html").alias("card_html"),
        F.col("card.capture_id").alias("first_capture_id"),
        F.col("card.card_pos").alias("first_card_pos"),
        F.col("card.fetched_at").alias("first_fetched_at"),
        "keywords",
    )


def assemble_bills(keyed: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """The bill table: one record per docket id, every field from its first-seen card.

    Adds ``first_fetched_at`` after the documented columns, for report order.
    Missing scalars are ``NULL``; missing child tables are empty arrays.
    """
    return read_bills(first_cards(keyed), markup)


def read_bills(cards: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """Bills from one card each, as ``first_cards`` returns them."""
    docket = X.split_docket(F.col("exp"))
    parsed = cards.select(
        "exp",
        *[c.alias(n) for n, c in docket.items()],
        *X.bill_fields(F.col("card_html"), markup),
        "keywords",
        "first_capture_id",
        "first_card_pos",
        "first_fetched_at",
    )
    return parsed.select(*BILL_COLUMNS, "first_fetched_at")


def bills_from_pages(pages: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """``assemble_bills`` over every keyed card of the given pages."""
    return assemble_bills(keyed_cards(pages, markup), markup)


def latest(keyed: DataFrame, value: Column) -> DataFrame:
    """``(exp, <value>, last_capture_id)`` of each docket id's last card in first-seen order.

    ``value`` is read from every card in the task that parsed it, so no card's HTML is shuffled.
    """
    read = keyed.select("exp", *ORDER_FIELDS, value)
    name = read.columns[-1]
    last = read.groupBy("exp").agg(F.max_by(F.struct(name, "capture_id"), order_key()).alias("last"))
    return last.select("exp", F.col("last")[name].alias(name), F.col("last.capture_id").alias("last_capture_id"))
