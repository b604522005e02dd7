"""The public operators of billsieve, by name, as DataFrame functions.

Every operator takes and returns DataFrames (or writes one), so they compose
with ``DataFrame.transform``.  The jobs in ``billsieve.plans.jobs`` wire them
to a folder of input tables.

Sources and sinks: ``scan_result_pages``, ``load_search_specs``,
``scan_bill_store``, ``write_bill_store``, ``archive_by_year``,
``write_error_log``, ``export_report``.
Search expansion and crawl audit: ``explode_keywords``, ``page_counts``,
``page_frontier``, ``flag_error_pages``.
Extraction: ``split_cards``, ``key_cards``, ``extract_header``,
``extract_metadata``, ``extract_table_cells``, ``extract_signers``,
``extract_referrals``, ``extract_proceedings``, ``extract_links``,
``extract_summaries``, ``clean_text``, ``split_dockets``.
Filters: ``filter_type`` ... ``filter_status``, ``select_sections``,
``run_searches``.
Store joins: ``new_cards_only``, ``reuse_stored_bills``, ``upsert_keywords``,
``assemble_bills``.
Aggregations: ``dedup_cards``, ``collect_keywords``, ``failed_pages``,
``count_cards``, ``group_by_year``.
Reshaping: ``union_bills``, ``flatten_report``, ``order_report``.
Streaming: ``ingest_stream``.  Pipelines: ``keyword_report``, ``harvest_all``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsieve.operators import audit as _audit
from billsieve.operators import bills as _bills
from billsieve.operators import extract as _extract
from billsieve.operators import pages as _pages
from billsieve.operators import report as _report
from billsieve.operators import search as _search
from billsieve.operators import store_ops as _store_ops
from billsieve.operators.filters import (
    filter_agenda,
    filter_chamber,
    filter_committee,
    filter_dates,
    filter_docket,
    filter_keywords,
    filter_law,
    filter_signer,
    filter_status,
    filter_type,
    select_sections,
)
from billsieve.functions import text as _text
from billsieve.sources import archive as _archive
from billsieve.sources import searches as _searches
from billsieve.sources import store as _store
from billsieve.sources.tables import RESULT_PAGES_SCHEMA, with_page_no
from billsieve.streaming import ingest as _ingest

# --- sources and sinks ------------------------------------------------------------------


def scan_result_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured pages at ``path`` (any file format with the page columns), one row per capture."""
    pages = spark.read.format(fmt).schema(RESULT_PAGES_SCHEMA).load(path)
    return with_page_no(pages).dropDuplicates(["capture_id"])


load_search_specs = _searches.load_search_specs


def scan_bill_store(spark: SparkSession, path: str) -> DataFrame:
    return _store.scan_bill_store(spark, path)


def write_bill_store(bills: DataFrame, path: str, mode: str = "errorifexists") -> None:
    _store.write_bill_store(bills, path, mode)


def archive_by_year(bills: DataFrame, path: str) -> None:
    """One gzip JSON bundle per docket year under ``path``, replacing only the years written."""
    if "docket_year" not in bills.columns:
        bills = bills.withColumn("docket_year", _extract.split_docket(F.col("exp"))["docket_year"])
    _archive.write_archive(bills, path)


def write_error_log(failures: DataFrame, path: str, crawls: DataFrame) -> None:
    """``failures`` is ``error_log`` output; one text log per crawl, replacing that crawl's log."""
    _audit.write_error_log(failures, path, crawls)


def export_report(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Export report rows: one CSV file with a header (in ``seq`` order), or a Parquet table."""
    if fmt == "csv":
        from billsieve.plans.keyword_report import export_csv

        export_csv(report, path)
    else:
        report.write.mode("errorifexists").format(fmt).save(path)


# --- search expansion and crawl audit ---------------------------------------------------------


explode_keywords = _searches.explode_keywords


def page_counts(pages: DataFrame) -> DataFrame:
    return _audit.page_counts(_pages.capture_summaries(pages))


def page_frontier(crawls: DataFrame, keyword_searches: DataFrame, pages: DataFrame) -> DataFrame:
    return _audit.page_frontier(crawls, keyword_searches, _pages.capture_summaries(pages))


flag_error_pages = _pages.flag_error_pages

# --- extraction -------------------------------------------------------------------------------

split_cards = _pages.split_cards


def key_cards(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(keyed, rejects)`` of a cards table."""
    return _extract.key_cards(cards)


extract_header = _extract.extract_header
extract_metadata = _extract.extract_metadata
extract_signers = _extract.extract_signers
extract_referrals = _extract.extract_referrals
extract_proceedings = _extract.extract_proceedings
extract_links = _extract.extract_links
extract_summaries = _extract.extract_summaries
split_dockets = _extract.split_dockets


def extract_table_cells(cards: DataFrame, css_class: str, section: str) -> DataFrame:
    """Long-form cells of the first table with ``css_class`` in each card, labelled ``section``."""
    return _extract.extract_table_cells(cards, sections=((None, section, css_class),))


def clean_text(df: DataFrame, cols: list[str], html: bool = False) -> DataFrame:
    """Clean the given columns: delete newlines and tabs, or with ``html`` read them as HTML text."""
    out = df
    for c in cols:
        out = out.withColumn(c, _text.clean_text(c) if html else _text.strip_controls(c))
    return out


# --- filters ----------------------------------------------------------------------------------


def run_searches(bills: DataFrame, specs: DataFrame) -> DataFrame:
    return _search.run_searches(bills, specs, _searches.explode_keywords(specs))


# --- joins and aggregations -------------------------------------------------------------------

new_cards_only = _store_ops.new_cards_only
reuse_stored_bills = _store_ops.reuse_stored_bills
upsert_keywords = _store_ops.upsert_keywords


def assemble_bills(keyed: DataFrame) -> DataFrame:
    return _bills.assemble_bills(keyed)


dedup_cards = _bills.dedup_cards
collect_keywords = _bills.collect_keywords


def failed_pages(pages: DataFrame) -> DataFrame:
    return _audit.failed_pages(_pages.capture_summaries(pages))


def count_cards(pages: DataFrame) -> DataFrame:
    return _audit.count_cards(_pages.capture_summaries(pages))


def group_by_year(bills: DataFrame) -> DataFrame:
    from billsieve.operators.analytics import group_by_year as _group_by_year

    return _group_by_year(bills)


# --- reshaping --------------------------------------------------------------------------------

union_bills = _store_ops.union_bills
flatten_report = _report.flatten_report
order_report = _report.order_report

# --- streaming and pipelines ------------------------------------------------------------------


def ingest_stream(page_stream: DataFrame, store_path: str, checkpoint: str, rejects_path: str | None = None) -> StreamingQuery:
    """Keep the store at ``store_path`` filled with blank-search bills as pages arrive."""
    return _ingest.start_ingest(page_stream, store_path, rejects_path or checkpoint.rstrip("/") + "_rejects", checkpoint)


def keyword_report(pages: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Report rows of the bills keyword searches found; ``store`` is a store table (or none)."""
    from billsieve.plans.keyword_report import build_keyword_report
    from billsieve.sources.tables import STORE_FILES_SCHEMA

    if store is None:
        store = pages.sparkSession.createDataFrame([], STORE_FILES_SCHEMA)
    return build_keyword_report(pages, store)


def harvest_all(pages: DataFrame, store: DataFrame) -> DataFrame:
    """New blank-search bills that ``store`` (a store table) lacks; the caller appends them."""
    from billsieve.plans.harvest import blank_search_cards, new_bills

    records, _ = _store.read_records(store)
    return new_bills(blank_search_cards(pages), records)


__all__ = [
    "archive_by_year", "assemble_bills", "clean_text", "collect_keywords", "count_cards", "dedup_cards",
    "explode_keywords", "export_report", "extract_header", "extract_links", "extract_metadata",
    "extract_proceedings", "extract_referrals", "extract_signers", "extract_summaries", "extract_table_cells",
    "failed_pages", "filter_agenda", "filter_chamber", "filter_committee", "filter_dates", "filter_docket",
    "filter_keywords", "filter_law", "filter_signer", "filter_status", "filter_type", "flag_error_pages",
    "flatten_report", "group_by_year", "harvest_all", "ingest_stream", "key_cards", "keyword_report",
    "load_search_specs", "new_cards_only", "order_report", "page_counts", "page_frontier", "reuse_stored_bills",
    "run_searches", "scan_bill_store", "scan_result_pages", "select_sections", "split_cards", "split_dockets",
    "union_bills", "upsert_keywords", "write_bill_store", "write_error_log",
]
