"""Streaming jobs over a folder of input tables, run until every captured page is processed.

Each job streams ``result_pages`` from ``tables_dir`` with an
``availableNow`` trigger, waits for the stream to finish, and returns the
final state of its sink.  Sinks and checkpoints live under a new folder of the
session's working folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.session import fresh_dir
from billsieve.sources import store as SO
from billsieve.sources.tables import read_table
from billsieve.streaming import ingest as I
from billsieve.streaming import watch as WA


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.read_page_stream(spark, os.path.join(tables_dir, "result_pages*.parquet"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills added to the store by streaming every captured page."""
    out = fresh_dir(spark, "ingest")
    store_path = os.path.join(out, "store")
    SO.import_store(read_table(spark, tables_dir, "store_files"), store_path, os.path.join(out, "quarantine"))
    initial = spark.read.schema(SO.STORE_FILES_SCHEMA).parquet(store_path).checkpoint()
    _run(I.start_ingest(_pages(spark, tables_dir), store_path, os.path.join(out, "rejects"), os.path.join(out, "_checkpoint")))
    cols = ["exp", "bill_type", "title", "link", "summary", "metadata", "signers", "referrals", "proceedings"]
    records = I.added_bills(spark, store_path, initial)
    from billsieve.operators.extract import split_docket

    parts = split_docket(F.col("exp"))
    return records.select(
        "exp", *[c.alias(n) for n, c in parts.items()], *[c for c in cols if c != "exp"]
    )


def stream_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "error_counts")
    path = os.path.join(out, "hourly")
    _run(I.start_error_counts(_pages(spark, tables_dir), path, os.path.join(out, "_checkpoint")))
    return spark.read.parquet(path)


def stream_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "error_log_stream")
    _run(I.start_error_log(_pages(spark, tables_dir), out, os.path.join(out, "_checkpoint")))
    status = I.read_status(spark, os.path.join(out, "status"))
    return I.log_lines(status).select("crawl_id", "keyword", "page_no", "line")


def stream_keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bills with the keywords that the stream appended to their documents."""
    out = fresh_dir(spark, "keyword_tags")
    store_path = os.path.join(out, "store")
    SO.import_store(read_table(spark, tables_dir, "store_files"), store_path, os.path.join(out, "quarantine"))
    before = SO.scan_bill_store(spark, store_path).select("file_name", F.size("keywords").alias("n_stored")).checkpoint()
    _run(I.start_keyword_tags(_pages(spark, tables_dir), store_path, os.path.join(out, "_checkpoint")))
    tagged = SO.scan_bill_store(spark, store_path).join(before, "file_name")
    return tagged.select("file_name", "exp", "keywords", (F.size("keywords") - F.col("n_stored")).alias("n_added"))


def proceeding_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proceedings that appeared on a bill after it was first captured."""
    out = fresh_dir(spark, "proceeding_watch")
    path = os.path.join(out, "shown")
    _run(WA.start_proceeding_watch(_pages(spark, tables_dir), path, os.path.join(out, "_checkpoint")))
    return WA.read_alerts(spark, path)


def outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the finder was down: runs of server-error pages at most ten minutes apart."""
    out = fresh_dir(spark, "outage_watch")
    path = os.path.join(out, "outages")
    _run(WA.start_outage_watch(_pages(spark, tables_dir), path, os.path.join(out, "_checkpoint")))
    return spark.read.schema(WA.OUTAGE_SCHEMA).parquet(path)
