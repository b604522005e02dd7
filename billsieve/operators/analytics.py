"""Counts and comparisons over bills, cards and crawl runs.

Every aggregation here is keyed (signer, committee, year, docket id, search)
and pre-aggregates map-side, so a hot key (one signer on a third of all
bills, one keyword on a tenth of all pages) only ever sends partial counts
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.config import LABELS, MARKUP, Labels, Markup
from billsieve.operators.bills import ORDER_FIELDS, order_key
from billsieve.operators.extract import child_table


def multi_keyword_bills(tags: DataFrame) -> DataFrame:
    """Bills that at least two keywords found: ``(exp, keywords, n_keywords)``."""
    return tags.select("exp", "keywords", F.size("keywords").cast("int").alias("n_keywords")).filter(
        F.col("n_keywords") >= 2
    )


def _count_names(bills: DataFrame, list_col: str, header: str, out: str) -> DataFrame:
    # Exploding an expression, not a bare column: no non-empty filter is inferred and pushed down.
    names = bills.select("exp", F.explode(F.coalesce(F.col(list_col), F.array())).alias("_row")).select(
        "exp", F.try_element_at(F.col("_row"), F.lit(header)).alias(out)
    )
    names = names.filter(F.col(out).isNotNull() & (F.col(out) != "")).distinct()
    return names.groupBy(out).agg(F.count(F.lit(1)).alias("n_bills"))


def bills_per_signer(bills: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(signer, n_bills)``: distinct bills listing each signer name (exact)."""
    return _count_names(bills, "signers", labels.signer_name, "signer")


def bills_per_committee(bills: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(committee, n_bills)``: distinct bills referred to each lower-chamber committee."""
    return _count_names(bills, "referrals", labels.committee, "committee")


def bill_counts_by_year(bills: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(docket_year, chamber, bill_type, n_bills)``; ``NULL`` is a group of its own."""
    chamber = F.try_element_at(F.col("metadata"), F.lit(labels.chamber)).alias("chamber")
    return bills.groupBy("docket_year", chamber, "bill_type").agg(F.count(F.lit(1)).alias("n_bills"))


def group_by_year(bills: DataFrame) -> DataFrame:
    """``(docket_year, n_bills, exps)``: the manifest of a yearly archive.

    ``n_bills`` counts records; ``exps`` lists each docket id once, by code point.
    """
    return bills.groupBy("docket_year").agg(
        F.count(F.lit(1)).alias("n_bills"), F.array_sort(F.collect_set("exp")).alias("exps")
    )


def new_bills_per_crawl(keyed: DataFrame, crawls: DataFrame) -> DataFrame:
    """``(crawl_id, exp, search_id)``: bills a run found that no earlier run of its search found.

    Runs of a search are ordered by start time, ties by crawl id.  The first
    run finding a bill is the only run that lists it.
    """
    found = keyed.select("crawl_id", "exp").distinct()
    runs = crawls.select("crawl_id", "search_id", "started_at")
    firsts = found.join(runs, "crawl_id").groupBy("search_id", "exp").agg(
        F.min(F.struct("started_at", "crawl_id")).alias("_first")
    )
    return firsts.select(F.col("_first.crawl_id").alias("crawl_id"), "exp", "search_id")


def comparable_rows(rows: Column) -> Column:
    """A list of maps as a comparable value: each map as its entries sorted by key."""
    return F.transform(rows, lambda m: F.array_sort(F.map_entries(m)))


def changed_bills(cards: DataFrame) -> DataFrame:
    """Bills whose cards hold more than one distinct proceedings list.

    ``cards`` has ``exp``, the first-seen order fields and ``proceedings``.
    Returns ``(exp, n_versions, first_n_proceedings, last_n_proceedings)``.
    """
    versions = cards.select(
        "exp",
        order_key().alias("o"),
        comparable_rows(F.col("proceedings")).alias("_v"),
        F.size("proceedings").cast("int").alias("_n"),
    )
    per_version = versions.groupBy("exp", "_v").agg(
        F.min("o").alias("_first"), F.max("o").alias("_last"), F.first("_n").alias("_n")
    )
    per_bill = per_version.groupBy("exp").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min_by("_n", "_first").alias("first_n_proceedings"),
        F.max_by("_n", "_last").alias("last_n_proceedings"),
    )
    return per_bill.filter(F.col("n_versions") > 1)


def approx_bills_per_keyword(pages: DataFrame, keyed: DataFrame, lg_entries: int = 14) -> DataFrame:
    """``(keyword, n_bills_approx)``: theta-sketch estimate of the distinct bills per keyword.

    A sketch keeps up to ``2**lg_entries`` hashes: counts below that are exact,
    larger ones have a standard error under 1%.  Keywords with no keyed good
    card give 0.
    """
    keywords = pages.select("keyword").filter(F.col("keyword") != "").distinct()
    est = keyed.filter(F.col("keyword") != "").groupBy("keyword").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("exp", lg_entries)).alias("_n")
    )
    return keywords.join(est, "keyword", "left").select(
        "keyword", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("n_bills_approx")
    )


__all__ = [
    "ORDER_FIELDS",
    "approx_bills_per_keyword",
    "bill_counts_by_year",
    "bills_per_committee",
    "bills_per_signer",
    "changed_bills",
    "group_by_year",
    "multi_keyword_bills",
    "new_bills_per_crawl",
    "proceeding_outcomes",
]


def proceeding_outcomes(latest: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(year, result, n_proceedings, n_bills)`` over the proceedings of each bill's latest card.

    ``latest`` is ``(exp, proceedings)``.  The year is that of the proceeding's
    date read as ``dd/MM/yyyy`` (``NULL`` when unreadable); the result is the
    proceeding's result text, ``NULL`` a group of its own.
    """
    rows = latest.select("exp", F.explode(F.coalesce(F.col("proceedings"), F.array())).alias("p"))
    date = F.regexp_replace(F.try_element_at(F.col("p"), F.lit(labels.proceeding_date)), r"^\s+|\s+$", "")
    year = F.when(date.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.year(F.try_to_date(date, "dd/MM/yyyy")))
    result = F.try_element_at(F.col("p"), F.lit(labels.proceeding_result))
    return rows.groupBy(year.cast("int").alias("year"), result.alias("result")).agg(
        F.count(F.lit(1)).alias("n_proceedings"), F.countDistinct("exp").alias("n_bills")
    )


def senate_referrals(cards: DataFrame, markup: Markup = MARKUP, labels: Labels = LABELS) -> DataFrame:
    """``(exp, row_no, committee)``: the named rows of each card's upper-chamber referral table."""
    table = child_table(F.col("card_html"), markup.senate_referrals_class)
    rows = cards.select("exp", F.posexplode(table).alias("row_no", "row"))
    committee = F.try_element_at("row", F.lit(labels.committee))
    return rows.select("exp", "row_no", committee.alias("committee")).filter(F.col("committee") != "")
