"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``result_pages``, ``search_params``, ``crawls`` and ``store_files``,
and returns a DataFrame.  Jobs that also write (stores, archives, logs,
exports) write under a new folder of the session's working folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.operators import analytics as A
from billsieve.operators import audit as AU
from billsieve.operators import bills as B
from billsieve.operators import extract as X
from billsieve.operators import filters as P
from billsieve.operators import history as H
from billsieve.operators import network as N
from billsieve.operators import ranking as RK
from billsieve.operators import refiled as RF
from billsieve.operators import report as R
from billsieve.operators import search as S
from billsieve.operators import store_ops as ST
from billsieve.operators.pages import capture_summaries, flag_error_pages as _flag_error_pages, page_cards
from billsieve.operators.pages import split_cards as _split_cards, stored_pages
from billsieve.session import fresh_dir
from billsieve.sources import archive as AR
from billsieve.sources import searches as SE
from billsieve.sources import store as SO
from billsieve.sources.tables import read_result_pages, read_table
from billsieve.sources.tables import scan_result_pages as _scan_result_pages

BILL_OUTPUT = B.BILL_COLUMNS


# --- shared inputs -----------------------------------------------------------------


def pages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_result_pages(spark, tables_dir)


def keyed_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.keyed_cards(pages_of(spark, tables_dir))


def bills_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill table with ``first_fetched_at``, over every keyed good card."""
    return B.assemble_bills(keyed_of(spark, tables_dir))


def records_of(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return SO.read_records(read_table(spark, tables_dir, "store_files"))


def specs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.load_search_specs(read_table(spark, tables_dir, "search_params"))


def captures_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_summaries(pages_of(spark, tables_dir))


def _card_fields(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    """Per distinct card ``(capture_id, card_pos)``: extracted fields; repeats removed after extraction."""
    cards = page_cards(pages_of(spark, tables_dir))
    return cards.select(*X.CARD_KEYS, *cols).dropDuplicates(X.CARD_KEYS)


# --- pages and cards -----------------------------------------------------------------


def scan_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages, one row per capture, with ``page_no`` from the URL."""
    return _scan_result_pages(spark, tables_dir)


def flag_error_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(capture_id, is_error)`` for every capture."""
    return _flag_error_pages(pages_of(spark, tables_dir))


def split_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card of each good capture, with its position and HTML."""
    return _split_cards(pages_of(spark, tables_dir)).drop("fetched_at")


def key_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(capture_id, card_pos, exp)`` for cards with a docket id; the others go to a reject table."""
    texts = _card_fields(spark, tables_dir, X.docket_text().alias("id_text")).checkpoint()
    keyed, rejects = X.split_keyed(texts)
    rejects.write.parquet(fresh_dir(spark, "rejected_cards"))
    return keyed


def unkeyed_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards without a docket id, with the text where the id should be and the reason."""
    return B.unkeyed_cards(pages_of(spark, tables_dir)).select("capture_id", "card_pos", "id_text", "reason")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole visible text of every card."""
    return _card_fields(spark, tables_dir, X.clean_text(X.CARD).alias("text"))


def extract_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.bill_type().alias("bill_type"), X.title().alias("title"))


def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.metadata().alias("metadata"))


def extract_signers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.signers().alias("signers"))


def extract_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.referrals().alias("referrals"))


def extract_proceedings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.proceedings().alias("proceedings"))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.link().alias("link"))


def extract_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_fields(spark, tables_dir, X.summary().alias("summary"))


def extract_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form cells of the signer, referral and proceeding tables of every card."""
    cards = page_cards(pages_of(spark, tables_dir))
    return X.extract_table_cells(cards).dropDuplicates(["capture_id", "card_pos", "section", "row_no", "col_no"])


def split_dockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.split_dockets(keyed_of(spark, tables_dir))


# --- bills ---------------------------------------------------------------------------


def dedup_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dedup_cards(keyed_of(spark, tables_dir))


def collect_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.collect_keywords(keyed_of(spark, tables_dir))


def assemble_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill table: one record per docket id."""
    return bills_of(spark, tables_dir).select(*BILL_OUTPUT)


def found_bills_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills found by keyword searches: type, title, keywords and number of signers."""
    keyed = keyed_of(spark, tables_dir).filter(F.col("keyword") != "")
    cards = B.first_cards(keyed)
    return cards.select(
        "exp",
        X.bill_type(F.col("card_html")).alias("bill_type"),
        X.title(F.col("card_html")).alias("title"),
        "keywords",
        F.size(X.signers(F.col("card_html"))).cast("int").alias("n_signers"),
    )


def group_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.group_by_year(bills_of(spark, tables_dir))


def multi_keyword_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.multi_keyword_bills(B.collect_keywords(keyed_of(spark, tables_dir)))


def bills_per_signer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bills_per_signer(bills_of(spark, tables_dir))


def bills_per_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bills_per_committee(bills_of(spark, tables_dir))


def bill_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bill_counts_by_year(bills_of(spark, tables_dir))


def changed_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = keyed_of(spark, tables_dir).select("exp", *B.ORDER_FIELDS, X.proceedings().alias("proceedings"))
    return A.changed_bills(cards)


def proceeding_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proceedings by year and result, from the latest card of each bill."""
    return A.proceeding_outcomes(B.latest(keyed_of(spark, tables_dir), X.proceedings().alias("proceedings")))


def new_bills_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = capture_summaries(pages_of(spark, tables_dir), with_exps=True)
    return A.new_bills_per_crawl(AU.found_exps(captures, "crawl_id"), read_table(spark, tables_dir, "crawls"))


def approx_bills_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = capture_summaries(pages_of(spark, tables_dir), with_exps=True).checkpoint()
    return A.approx_bills_per_keyword(captures, AU.found_exps(captures, "keyword"))


def senate_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-chamber committee referrals of each bill's first-seen card, with their row in its table."""
    return A.senate_referrals(B.first_cards(keyed_of(spark, tables_dir)))


def bill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every bill that the finder showed, with the time it held."""
    return H.bill_history(H.card_states(keyed_of(spark, tables_dir)))


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills and median days between consecutive proceedings, from the latest card of each bill."""
    return H.stage_durations(B.latest(keyed_of(spark, tables_dir), X.proceedings().alias("proceedings")))


def cosigner_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of legislators who sign bills together, with the number of bills."""
    return N.cosigner_network(bills_of(spark, tables_dir))


def signer_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deeply each legislator sits in the co-signing network."""
    bills = bills_of(spark, tables_dir).select("exp", "signers").checkpoint()
    return N.signer_cores(A.bills_per_signer(bills), N.cosigner_network(bills))


def dated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the search for refiled bills reads of the bill table, checkpointed."""
    return bills_of(spark, tables_dir).select("exp", "title", "metadata").checkpoint()


def refiled_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills whose title repeats an earlier bill's, with the bill that each repeats."""
    return RF.refiled_bills(dated_titles(spark, tables_dir))


def bill_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refiled bills traced back to their originals: how often, how long, and with what outcome."""
    bills = dated_titles(spark, tables_dir)
    return RF.bill_families(RF.refiled_bills(bills), bills)


# --- crawl audit ---------------------------------------------------------------------


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.page_counts(captures_of(spark, tables_dir))


def failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.failed_pages(captures_of(spark, tables_dir))


def count_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.count_cards(captures_of(spark, tables_dir))


def write_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the failed-page log (one text file per crawl) and return its lines."""
    captures = captures_of(spark, tables_dir).checkpoint()
    log = AU.error_log(captures).checkpoint()
    AU.write_error_log(log, fresh_dir(spark, "error_log"), captures)
    return log


def crawl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every crawl's keyword searches, and write the failed-page log."""
    captures = capture_summaries(pages_of(spark, tables_dir), with_exps=True).checkpoint()
    AU.write_error_log(AU.error_log(captures), fresh_dir(spark, "error_log"), captures)
    return AU.crawl_audit(captures, AU.found_exps(captures, "crawl_id", "keyword"))


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = capture_summaries(pages_of(spark, tables_dir), with_exps=True).checkpoint()
    return AU.crawl_summary(read_table(spark, tables_dir, "crawls"), captures, AU.found_exps(captures, "crawl_id"))


def page_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    keywords = SE.explode_keywords(specs_of(spark, tables_dir))
    return AU.page_frontier(read_table(spark, tables_dir, "crawls"), keywords, captures_of(spark, tables_dir).checkpoint())


def redelivered_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.redelivered_captures(read_table(spark, tables_dir, "result_pages"))


# --- saved searches ------------------------------------------------------------------


def load_search_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed search specs; values failing their type are reported to a table of their own."""
    params = read_table(spark, tables_dir, "search_params")
    SE.invalid_search_values(params).write.parquet(fresh_dir(spark, "invalid_search_values"))
    return SE.load_search_specs(params)


def invalid_search_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.invalid_search_values(read_table(spark, tables_dir, "search_params"))


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.explode_keywords(specs_of(spark, tables_dir))


def searchable_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bill columns the search rules read, checkpointed: the searches read them several times."""
    return bills_of(spark, tables_dir).select(*S.BILL_FIELDS, "title", "summary").checkpoint()


def parsed_once(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The cards of all pages with ``exp``, and the searchable bills, from one parse of the pages.

    A capture without a card, and a card without a docket id, has a row with a ``NULL`` ``exp``.
    """
    cards = stored_pages(pages_of(spark, tables_dir)).withColumn("exp", X.docket_id(X.docket_text()))
    bills = B.assemble_bills(cards.where("exp is not null"))
    return cards, bills.select(*S.BILL_FIELDS, "title", "summary").checkpoint()


def run_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = specs_of(spark, tables_dir).checkpoint()
    return S.run_searches(searchable_bills(spark, tables_dir), specs, SE.explode_keywords(specs))


def search_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = specs_of(spark, tables_dir).checkpoint()
    kws = SE.explode_keywords(specs)
    matches = S.run_searches(searchable_bills(spark, tables_dir), specs, kws)
    return S.search_match_counts(specs, kws, matches)


def search_result_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = specs_of(spark, tables_dir).checkpoint()
    cards, bills = parsed_once(spark, tables_dir)
    local = S.run_searches(bills, specs, SE.explode_keywords(specs))
    return S.search_result_diff(cards.where("exp is not null"), local)


def keyword_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl and keyword, the share of the bills found that the saved search's own rules match."""
    specs = specs_of(spark, tables_dir).checkpoint()
    cards, bills = parsed_once(spark, tables_dir)
    return S.keyword_hit_rates(cards, S.run_searches(bills, specs, SE.explode_keywords(specs)))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant bills of every saved search with keywords."""
    specs = specs_of(spark, tables_dir).checkpoint()
    bills, keywords = searchable_bills(spark, tables_dir), SE.explode_keywords(specs)
    return RK.ranked_search(bills, keywords, S.run_searches(bills, specs, keywords))


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bills of every searched keyword and their share of all bills."""
    return RK.keyword_trends(bills_of(spark, tables_dir), explode_keywords(spark, tables_dir))


def related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that would best widen the search for each keyword."""
    bills = bills_of(spark, tables_dir).select("exp", "title", "summary").checkpoint()
    return RK.related_keywords(bills, explode_keywords(spark, tables_dir))


def search_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver each saved search a report of its own, and return the rows of all reports."""
    from billsieve.plans import search_reports as SR

    specs = specs_of(spark, tables_dir).checkpoint()
    bills = bills_of(spark, tables_dir).select(*BILL_OUTPUT).checkpoint()
    matches = S.run_searches(bills, specs, SE.explode_keywords(specs))
    rows = SR.search_reports(bills, specs, matches).checkpoint()
    SR.write_search_reports(rows, fresh_dir(spark, "search_reports"))
    return rows


# --- filters (example parameters of the finder's form) -------------------------------


def filter_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_type(bills_of(spark, tables_dir), " Proyecto de Ley ").select("exp", "bill_type")


def filter_docket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_docket(bills_of(spark, tables_dir), number=None, origin="D", year=2019).select("exp", "docket_number")


def filter_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_chamber(bills_of(spark, tables_dir), "SENADO").select("exp")


def filter_signer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_signer(bills_of(spark, tables_dir), "Sal").select("exp", "n_matching")


def filter_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_committee(bills_of(spark, tables_dir), "Salud y Bienestar").select("exp")


def filter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = bills_of(spark, tables_dir)
    return P.filter_dates(bills, dt.date(2019, 1, 1), dt.date(2019, 12, 31)).select("exp", "filing_date")


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = bills_of(spark, tables_dir)
    return P.filter_keywords(bills, ["salud", "Educacion", "ano", "salud"]).select("exp", "tags")


def filter_agenda(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_agenda(bills_of(spark, tables_dir), number=None, year=2020).select("exp", "agenda_number")


def filter_law(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_law(bills_of(spark, tables_dir), 26123).select("exp")


def filter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_status(bills_of(spark, tables_dir), report_deputies=True).select("exp")


def select_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.select_sections(
        bills_of(spark, tables_dir), show_proceedings=True, show_reports=False, show_signers=True, show_committees=False
    )


# --- store ---------------------------------------------------------------------------


def scan_bill_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable store records; unreadable files are quarantined by file name."""
    records, unreadable = records_of(spark, tables_dir)
    SO.quarantine(unreadable, fresh_dir(spark, "store_quarantine"))
    return records


def validate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every store file; unreadable ones are quarantined."""
    files = read_table(spark, tables_dir, "store_files")
    _, unreadable = SO.read_records(files)
    SO.quarantine(unreadable, fresh_dir(spark, "store_quarantine"))
    return SO.validate_store(files)


def write_bill_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the bill table as a new store and read it back with the store scan."""
    path = fresh_dir(spark, "bill_store")
    SO.write_bill_store(bills_of(spark, tables_dir), path)
    cols = ["exp", "bill_type", "title", "link", "summary", "metadata", "keywords", "signers", "referrals", "proceedings"]
    return SO.scan_bill_store(spark, path).select(*cols)


def new_cards_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = records_of(spark, tables_dir)
    keyed = keyed_of(spark, tables_dir).select("capture_id", "card_pos", "exp").dropDuplicates(X.CARD_KEYS)
    return ST.new_cards_only(keyed, records).select("capture_id", "card_pos", "exp")


def reuse_stored_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = records_of(spark, tables_dir)
    return ST.reuse_stored_bills(bills_of(spark, tables_dir), records)


def upsert_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records with newly found keywords appended, written as a new store snapshot."""
    records, _ = SO.read_records(read_table(spark, tables_dir, "store_files"), with_content=True)
    updated = ST.upsert_keywords(records, B.collect_keywords(keyed_of(spark, tables_dir))).checkpoint()
    SO.retagged_documents(updated).write.parquet(fresh_dir(spark, "bill_store"))
    return updated.select("file_name", "exp", "keywords", "n_added", "title")


def stale_store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records that are older than the pages: fewer proceedings than the bill's latest card."""
    records, _ = records_of(spark, tables_dir)
    latest = B.latest(keyed_of(spark, tables_dir), F.size(X.proceedings()).cast("int").alias("latest_n_proceedings"))
    return ST.stale_records(records, latest)


def union_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = records_of(spark, tables_dir)
    stored = records.select("exp", F.lit("store").alias("source"), "title", "keywords", "written_at")
    parsed = bills_of(spark, tables_dir).select("exp", F.lit("pages").alias("source"), "title", "keywords", "first_capture_id")
    return ST.union_bills(stored, parsed).select("exp", "source", "title", "keywords", "written_at", "first_capture_id")


def refresh_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next store snapshot: stored bills with merged keywords plus newly found bills."""
    records, unreadable = SO.read_records(read_table(spark, tables_dir, "store_files"), with_content=True)
    bills = bills_of(spark, tables_dir).checkpoint()
    merged = ST.merge_with_store(bills, records, keep_store_only=True).checkpoint()
    found = bills.select("exp")
    left_out = unreadable.join(found.select(F.concat(F.translate("exp", "/", "_"), F.lit(".json")).alias("file_name")), "file_name", "left_anti")
    SO.quarantine(left_out, fresh_dir(spark, "store_quarantine"))
    kept = SO.retagged_documents(ST.upsert_keywords(records, bills.select("exp", "keywords")))
    kept.unionByName(SO.bill_documents(ST.new_cards_only(bills, records))).write.parquet(fresh_dir(spark, "bill_store"))
    return merged.select(
        "exp",
        "source",
        "bill_type",
        "title",
        "link",
        "summary",
        "keywords",
        F.size("signers").cast("int").alias("n_signers"),
        F.size("proceedings").cast("int").alias("n_proceedings"),
    )


def harvest_all(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Bills of blank searches that the store lacks, appended to the store.

    The store starts as a copy of the readable documents of ``store_files``
    under the working folder (unreadable ones are quarantined, so their bills
    are harvested again) unless ``store_path`` names an existing store.
    Returns the harvested bills; a rerun over the same pages and the updated
    store returns none.
    """
    from billsieve.plans.harvest import harvest

    if store_path is None:
        store_path = fresh_dir(spark, "bill_store")
        SO.import_store(read_table(spark, tables_dir, "store_files"), store_path, fresh_dir(spark, "store_quarantine"))
    return harvest(pages_of(spark, tables_dir), store_path, fresh_dir(spark, "rejected_cards")).select(*BILL_OUTPUT)


# --- archives ------------------------------------------------------------------------


def archive_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bill table as yearly bundles and read the archive back."""
    path = fresh_dir(spark, "archive")
    AR.write_archive(bills_of(spark, tables_dir), path)
    return AR.read_archive(spark, path).select("exp", "docket_year")


def yearly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle readable stored bills by docket year and return (and write) the manifest."""
    records, _ = records_of(spark, tables_dir)
    year = X.split_docket(F.col("exp"))["docket_year"]
    dated = records.withColumn("docket_year", year)
    path = fresh_dir(spark, "archive")
    AR.write_archive(dated, path)
    manifest = A.group_by_year(AR.read_archive(spark, path))
    AR.write_manifest(manifest, os.path.join(path, "_manifest"))
    return manifest


# --- reports -------------------------------------------------------------------------


def flatten_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flatten_report(bills_of(spark, tables_dir), extra=["first_capture_id", "first_card_pos"])


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = R.flatten_report(bills_of(spark, tables_dir), extra=["first_fetched_at", "first_capture_id", "first_card_pos"])
    return R.order_report(rows).select("exp", "row_no", "seq", "keyword")


def keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report, with its side outputs (log, store snapshot, export)."""
    from billsieve.plans.keyword_report import run_keyword_report

    return run_keyword_report(spark, pages_of(spark, tables_dir), read_table(spark, tables_dir, "store_files"), fresh_dir(spark, "keyword_report"))


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the keyword report as one CSV file and read it back."""
    from billsieve.plans.keyword_report import build_keyword_report, export_csv, read_csv

    report = build_keyword_report(pages_of(spark, tables_dir), read_table(spark, tables_dir, "store_files"))
    path = fresh_dir(spark, "report_csv")
    export_csv(report, path)
    return read_csv(spark, path)


def report_all_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report with one column per metadata label and child-table header seen in the bills."""
    bills = bills_of(spark, tables_dir).checkpoint()
    return R.flatten_all_labels(bills)
