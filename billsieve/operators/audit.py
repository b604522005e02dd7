"""Crawl audit: page counts, failed and missing pages, card counts and run summaries.

Every job here first reduces each capture to one small row
(``capture_summaries``), so the audit never shuffles page HTML.  Groups are
(crawl, keyword) searches, whose size is bounded by the result pages of one
search.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from billsieve.config import RESULTS_URL

SEARCH_KEYS = ["crawl_id", "keyword"]
#: Crawls whose files one task writes: small files take their time to open, however few rows they hold.
CRAWLS_PER_TASK = 100


def page_counts(captures: DataFrame) -> DataFrame:
    """``(crawl_id, keyword, search_id, n_pages)`` from the paginators of good captures.

    N of any good capture's paginator; 1 when good captures exist but none
    shows a paginator; ``NULL`` when every capture is an error page.
    """
    good = ~F.col("is_error")
    agg = captures.groupBy(*SEARCH_KEYS).agg(
        F.min("search_id").alias("search_id"),
        F.max(F.when(good, F.col("n_pages_shown"))).alias("shown"),
        F.max(good.cast("int")).alias("any_good"),
    )
    n_pages = F.when(F.col("shown").isNotNull(), F.col("shown")).when(F.col("any_good") == 1, F.lit(1))
    return agg.select(*SEARCH_KEYS, "search_id", n_pages.cast("int").alias("n_pages"))


def page_status(captures: DataFrame) -> DataFrame:
    """Per ``(crawl_id, keyword, page_no)``: whether it had an error capture and a good one."""
    return captures.groupBy(*SEARCH_KEYS, "page_no").agg(
        F.max(F.col("is_error").cast("int")).cast("boolean").alias("has_error"),
        F.max((~F.col("is_error")).cast("int")).cast("boolean").alias("has_good"),
    )


def failed_pages(captures: DataFrame) -> DataFrame:
    """``(crawl_id, keyword, search_id, failed)``: pages with an error and no good capture, ascending."""
    status = page_status(captures)
    failed = status.groupBy(*SEARCH_KEYS).agg(
        F.array_sort(F.collect_list(F.when(F.col("has_error") & ~F.col("has_good"), F.col("page_no")))).alias("failed")
    )
    ids = captures.groupBy(*SEARCH_KEYS).agg(F.min("search_id").alias("search_id"))
    return ids.join(failed, SEARCH_KEYS).select(*SEARCH_KEYS, "search_id", "failed")


def count_cards(captures: DataFrame) -> DataFrame:
    """``(crawl_id, keyword, search_id, n_cards)``: cards on good captures, before dedup."""
    return captures.groupBy(*SEARCH_KEYS).agg(
        F.min("search_id").alias("search_id"),
        F.sum("n_cards").cast("bigint").alias("n_cards"),
    )


def search_positions(captures: DataFrame) -> DataFrame:
    """Per ``(crawl_id, keyword)``: search id and the non-null ``kw_pos`` of its captures."""
    return captures.groupBy(*SEARCH_KEYS).agg(
        F.min("search_id").alias("search_id"),
        F.max("kw_pos").alias("kw_pos"),
    )


def error_log(captures: DataFrame) -> DataFrame:
    """The failed-page log: one line per page with an error capture and no good one.

    Columns ``crawl_id, keyword, page_no, line, line_no``; lines of a crawl are
    numbered from 1 by keyword position (unknown last, ties by keyword), then page.
    """
    status = page_status(captures).filter(F.col("has_error") & ~F.col("has_good"))
    positions = search_positions(captures).select(*SEARCH_KEYS, "kw_pos")
    lines = status.join(positions, SEARCH_KEYS)
    w = Window.partitionBy("crawl_id").orderBy(F.col("kw_pos").asc_nulls_last(), "keyword", "page_no")
    return lines.select(
        "crawl_id",
        "keyword",
        "page_no",
        F.concat(F.col("keyword"), F.lit(": "), F.col("page_no").cast("string")).alias("line"),
        F.row_number().over(w).cast("int").alias("line_no"),
    )


def dealt_by_crawl(rows: DataFrame, n_crawls: int) -> DataFrame:
    """Rows dealt out by ``crawl_id`` for writing one file per crawl, a bounded number of crawls to a task.

    The number of tasks follows the crawls; by the size of the rows, one task would get them all.
    """
    return rows.repartition(ceil(n_crawls / CRAWLS_PER_TASK) or 1, "crawl_id")


def write_error_log(log: DataFrame, path: str, crawls: DataFrame) -> None:
    """Write one text log for each ``crawl_id`` of ``crawls``, replacing only those crawls' logs.

    Each crawl's lines land in one task and one file, in line order.  A crawl
    without lines gets an empty log (one blank line), which replaces an old
    one: dynamic overwrite cannot remove a partition.
    """
    lines = log.select("crawl_id", "line_no", "line")
    every = crawls.select("crawl_id").distinct()
    cleared = every.join(lines.select("crawl_id"), "crawl_id", "left_anti")
    (
        dealt_by_crawl(lines.unionByName(cleared, allowMissingColumns=True), every.count())
        .sortWithinPartitions("crawl_id", "line_no")
        .select("crawl_id", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("crawl_id")
        .text(path)
    )


def found_exps(captures: DataFrame, *keys: str) -> DataFrame:
    """Distinct docket ids per group of captures, from ``capture_summaries(with_exps=True)``."""
    return captures.select(*keys, F.explode(F.coalesce(F.col("exps"), F.array().cast("array<string>"))).alias("exp"))


def crawl_audit(captures: DataFrame, keyed: DataFrame) -> DataFrame:
    """Audit of each ``(crawl_id, keyword)``: pages expected, captured, failed and missing, cards, bills.

    ``keyed`` has at least ``crawl_id, keyword, exp``: the keyed cards, or
    ``found_exps`` of the captures.
    """
    counts = page_counts(captures).drop("search_id")
    status = page_status(captures)
    pages = status.groupBy(*SEARCH_KEYS).agg(
        F.array_sort(F.collect_list(F.when(F.col("has_error") & ~F.col("has_good"), F.col("page_no")))).alias("failed"),
        F.collect_set("page_no").alias("seen"),
    )
    stats = captures.groupBy(*SEARCH_KEYS).agg(
        F.min("search_id").alias("search_id"),
        F.max("kw_pos").alias("kw_pos"),
        F.count(F.lit(1)).alias("n_captures"),
        F.sum(F.col("is_error").cast("bigint")).alias("n_errors"),
        F.sum("n_cards").cast("bigint").alias("n_cards"),
    )
    bills = keyed.groupBy(*SEARCH_KEYS).agg(F.countDistinct("exp").alias("n_bills"))
    joined = stats.join(counts, SEARCH_KEYS).join(pages, SEARCH_KEYS).join(bills, SEARCH_KEYS, "left")
    all_pages = F.when(F.col("n_pages") >= 1, F.sequence(F.lit(1), F.col("n_pages"))).otherwise(F.array().cast("array<int>"))
    return joined.select(
        *SEARCH_KEYS,
        "search_id",
        "kw_pos",
        "n_pages",
        "n_captures",
        "n_errors",
        "failed",
        F.array_except(all_pages, F.col("seen")).alias("missing"),
        "n_cards",
        F.coalesce(F.col("n_bills"), F.lit(0)).cast("bigint").alias("n_bills"),
    )


def crawl_summary(crawls: DataFrame, captures: DataFrame, keyed: DataFrame) -> DataFrame:
    """One row per crawl run: stopped or not, captures, errors, time span and distinct bills."""
    stats = captures.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.sum(F.col("is_error").cast("bigint")).alias("n_errors"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    bills = keyed.groupBy("crawl_id").agg(F.countDistinct("exp").alias("n_bills"))
    joined = crawls.join(stats, "crawl_id", "left").join(bills, "crawl_id", "left")
    return joined.select(
        "crawl_id",
        "search_id",
        "kind",
        F.col("finished_at").isNull().alias("stopped"),
        F.coalesce(F.col("n_captures"), F.lit(0)).cast("bigint").alias("n_captures"),
        F.coalesce(F.col("n_errors"), F.lit(0)).cast("bigint").alias("n_errors"),
        "first_fetched_at",
        "last_fetched_at",
        F.coalesce(F.col("n_bills"), F.lit(0)).cast("bigint").alias("n_bills"),
    )


def page_frontier(crawls: DataFrame, keywords: DataFrame, captures: DataFrame, base_url: str = RESULTS_URL) -> DataFrame:
    """Pages still to fetch per crawl and keyword: failed, skipped or never reached.

    ``keywords`` is ``explode_keywords`` of the saved searches.  A search with
    no capture at all in a crawl lists page 1.
    """
    plan = crawls.select("crawl_id", "search_id").join(keywords, "search_id")
    counts = page_counts(captures).select(*SEARCH_KEYS, "n_pages")
    good = (
        page_status(captures).filter("has_good").select(*SEARCH_KEYS, "page_no").withColumn("good", F.lit(True))
    )
    todo = plan.join(counts, SEARCH_KEYS, "left")
    wanted = F.when(F.col("n_pages").isNull(), F.array(F.lit(1))).when(
        F.col("n_pages") >= 1, F.sequence(F.lit(1), F.col("n_pages"))
    ).otherwise(F.array().cast("array<int>"))
    pages = todo.select("crawl_id", "keyword", "search_id", "kw_pos", F.explode(wanted).alias("page_no"))
    missing = pages.join(good, [*SEARCH_KEYS, "page_no"], "left_anti")
    return missing.select(
        "crawl_id",
        "keyword",
        "page_no",
        "search_id",
        "kw_pos",
        F.concat(F.lit(base_url), F.col("page_no").cast("string")).alias("url"),
    )


def redelivered_captures(pages: DataFrame) -> DataFrame:
    """``(capture_id, n_copies)`` for captures delivered in more than one row."""
    return pages.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") > 1)


# DuckDB SQL over ``result_pages`` stating what ``redelivered_captures`` returns.
REDELIVERED_CAPTURES_SQL = """
SELECT capture_id, count(*) AS n_copies
FROM result_pages
GROUP BY capture_id
HAVING count(*) > 1
"""
