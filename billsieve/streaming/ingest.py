"""Streaming jobs over captured pages as they arrive.

Pages are read with Structured Streaming from the folder the captures land
in.  Every job checkpoints its progress, so a restart resumes where it
stopped, and every sink is idempotent: a replayed batch (after a failure, or
the same rows delivered again) adds nothing twice.

* ``start_ingest``: keep the bill store filled with every blank-search bill.
  The store itself is the state: each batch anti-joins its bills against the
  store before appending.
* ``start_error_counts``: captures and error pages per hour of fetch time.
  Repeats are dropped by capture id (stateful dedup); late rows count in
  their own window.  The hourly table is small, so it is rewritten whole.
* ``start_error_log``: the failed-page log.  Page status (error seen, good
  capture seen) is a streaming aggregation; each batch rewrites the log of
  every crawl whose pages changed.
* ``start_keyword_tags``: append newly found keywords to stored bills.  Changed
  documents become revisions of the store, which every scan of it shows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsieve.operators import audit as AU
from billsieve.operators import bills as B
from billsieve.operators.pages import PAGE_KEYS, parse_pages
from billsieve.operators.store_ops import upsert_keywords
from billsieve.plans.harvest import harvest
from billsieve.session import path_exists
from billsieve.sources import store as SO
from billsieve.sources.tables import RESULT_PAGES_SCHEMA, with_page_no


def read_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured pages as a stream from ``path`` (a folder or a glob of Parquet files), with ``page_no``."""
    reader = spark.readStream.schema(RESULT_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_page_no(reader.parquet(path))


# --- store ingestion --------------------------------------------------------------------


def start_ingest(
    page_stream: DataFrame, store_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse blank-search bills as pages arrive and append the new ones to the store.

    A harvest parses its pages once, so a batch is read from its files and
    never cached: cached pages are whole and many times their size on disk.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        harvest(df, store_path, rejects_path)

    writer = page_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def added_bills(spark: SparkSession, store_path: str, initial: DataFrame) -> DataFrame:
    """Readable store rows that were not in the ``initial`` snapshot."""
    store = spark.read.schema(SO.STORE_FILES_SCHEMA).parquet(store_path)
    new_rows = store.join(initial.select("file_name", "written_at"), ["file_name", "written_at"], "left_anti")
    records, _ = SO.read_records(new_rows)
    return records


# --- server errors per hour ---------------------------------------------------------------


def hourly_error_counts(page_stream: DataFrame) -> DataFrame:
    """Streaming ``(window_start, n_captures, n_errors)`` with repeats of a capture counted once."""
    flags = parse_pages(page_stream).select("capture_id", "fetched_at", "is_error")
    unique = flags.dropDuplicates(["capture_id"])
    hourly = unique.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_captures"), F.sum(F.col("is_error").cast("bigint")).alias("n_errors")
    )
    return hourly.select(F.col("window.start").alias("window_start"), "n_captures", "n_errors")


def start_error_counts(page_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly error table at ``out_path`` current (rewritten whole each batch: one row per hour).

    The finished rows are shuffled into one file; ``coalesce`` would have a
    single task do the counting of every partition, with the memory of all.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        df.repartition(1).write.mode("overwrite").parquet(out_path)

    writer = (
        hourly_error_counts(page_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- failed-page log ------------------------------------------------------------------------


STATUS_SCHEMA = "keyword string, page_no int, has_error boolean, has_good boolean, kw_pos int, crawl_id bigint"


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The page-status table of ``start_error_log``, with its explicit schema."""
    return spark.read.schema(STATUS_SCHEMA).parquet(status_path)


def page_status_stream(page_stream: DataFrame) -> DataFrame:
    """Streaming per-page status: error capture seen, good capture seen, keyword position."""
    caps = parse_pages(page_stream).select("crawl_id", "keyword", "kw_pos", "page_no", "is_error")
    return caps.groupBy("crawl_id", "keyword", "page_no").agg(
        F.max(F.col("is_error").cast("int")).cast("boolean").alias("has_error"),
        F.max((~F.col("is_error")).cast("int")).cast("boolean").alias("has_good"),
        F.max("kw_pos").alias("kw_pos"),
    )


def start_error_log(page_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/status`` (page status by crawl) and ``out_dir/log`` (one text log per crawl) current.

    Each batch brings the pages whose status changed; the statuses of the
    crawls involved are merged and rewritten (dynamic partition overwrite),
    then those crawls' logs are rewritten.  Other crawls are not touched.  A
    crawl whose failed pages have all been fetched again has an empty log
    (one blank line).
    """
    status_path = os.path.join(out_dir, "status")
    log_path = os.path.join(out_dir, "log")

    def batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        try:
            crawls = changed.select("crawl_id").distinct()
            merged = changed
            if path_exists(spark, status_path):
                old = read_status(spark, status_path).join(crawls, "crawl_id", "left_semi")
                old = old.join(changed.select("crawl_id", "keyword", "page_no"), ["crawl_id", "keyword", "page_no"], "left_anti")
                merged = changed.unionByName(old.select(*changed.columns))
            merged = merged.checkpoint()
            (
                AU.dealt_by_crawl(merged, crawls.count())
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("crawl_id")
                .parquet(status_path)
            )
            AU.write_error_log(log_lines(merged), log_path, crawls)
        finally:
            changed.unpersist()

    writer = page_status_stream(page_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def log_lines(status: DataFrame) -> DataFrame:
    """Log lines from page statuses, numbered per crawl as the batch log is."""
    failed = status.filter(F.col("has_error") & ~F.col("has_good"))
    positions = status.groupBy("crawl_id", "keyword").agg(F.max("kw_pos").alias("kw_pos"))
    from pyspark.sql import Window

    w = Window.partitionBy("crawl_id").orderBy(F.col("kw_pos").asc_nulls_last(), "keyword", "page_no")
    return failed.drop("kw_pos").join(positions, ["crawl_id", "keyword"]).select(
        "crawl_id",
        "keyword",
        "page_no",
        F.concat(F.col("keyword"), F.lit(": "), F.col("page_no").cast("string")).alias("line"),
        F.row_number().over(w).cast("int").alias("line_no"),
    )


# --- keyword tags -----------------------------------------------------------------------------


def start_keyword_tags(page_stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append keywords found in arriving pages to the documents of the store at ``store_path``.

    The store is the state: a batch revises only documents that lack one of its
    keywords, so a replayed batch changes nothing.  All other fields of a
    document stay.  The store must have been written or imported by this
    library, which keeps each document's ``exp`` beside it.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        tags = B.collect_keywords(B.keyed_cards(df)).where(F.size("keywords") > 0).checkpoint()
        met = SO.current_files(df.sparkSession, store_path).join(tags.select("exp"), "exp", "left_semi")
        records, _ = SO.read_records(met, with_content=True)
        grown = upsert_keywords(records, tags).where("n_added > 0").withColumn("written_at", F.current_timestamp())
        SO.revise(SO.retagged_documents(grown).checkpoint(), store_path)

    writer = page_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


__all__ = [
    "PAGE_KEYS",
    "added_bills",
    "hourly_error_counts",
    "log_lines",
    "page_status_stream",
    "read_page_stream",
    "start_error_counts",
    "start_error_log",
    "start_ingest",
    "start_keyword_tags",
]
