"""Streaming jobs: several batches, restarts and replays give the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from billsieve.operators.pages import capture_summaries
from billsieve.plans import jobs
from billsieve.sources import store as SO
from billsieve.sources.tables import read_table
from billsieve.streaming import ingest as I

from conftest import data_dir
from plain_jobs import rows_of


def arrivals(spark, tables_dir: str, folder: str, parts: int = 4) -> str:
    """Copy result_pages into ``parts`` files in arrival order (row order of the table), repeats included."""
    pages = read_table(spark, tables_dir, "result_pages").withColumn("_row", F.monotonically_increasing_id())
    pages = pages.withColumn("_part", F.ntile(parts).over(Window.orderBy("_row")))
    for p in range(1, parts + 1):
        pages.filter(F.col("_part") == p).drop("_row", "_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return os.path.join(folder, "part*", "*.parquet")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.01")


def test_ingest_matches_harvest_and_survives_restart(spark, tables_dir, scratch):
    glob = arrivals(spark, tables_dir, os.path.join(scratch, "in"))
    store = os.path.join(scratch, "store")
    read_table(spark, tables_dir, "store_files").write.parquet(store)
    initial = spark.read.parquet(store).checkpoint()
    ckpt = os.path.join(scratch, "ckpt")
    stream = I.read_page_stream(spark, glob, max_files_per_trigger=1)
    run(I.start_ingest(stream, store, os.path.join(scratch, "rejects"), ckpt))
    added = I.added_bills(spark, store, initial)
    harvested = jobs.harvest_all(spark, tables_dir)
    cols = ["exp", "bill_type", "title", "link", "summary", "metadata", "signers", "referrals"]
    assert rows_of(added, cols) == rows_of(harvested, cols)
    assert added.count() == added.select("exp").distinct().count()
    n = spark.read.parquet(store).count()
    # Restart from the checkpoint: nothing new arrives, nothing is added.
    run(I.start_ingest(I.read_page_stream(spark, glob), store, os.path.join(scratch, "rejects"), ckpt))
    # The same rows delivered again (a new checkpoint): the store already holds every bill.
    run(I.start_ingest(I.read_page_stream(spark, glob), store, os.path.join(scratch, "rejects"), os.path.join(scratch, "ckpt2")))
    assert spark.read.parquet(store).count() == n


def test_error_counts_and_log_match_batch(spark, tables_dir, scratch):
    glob = arrivals(spark, tables_dir, os.path.join(scratch, "in"))
    hourly = os.path.join(scratch, "hourly")
    run(I.start_error_counts(I.read_page_stream(spark, glob, 1), hourly, os.path.join(scratch, "c1")))
    caps = capture_summaries(read_table(spark, tables_dir, "result_pages").withColumn("page_no", F.lit(1)))
    want = caps.groupBy(F.window("fetched_at", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)), F.sum(F.col("is_error").cast("bigint"))
    )
    assert rows_of(spark.read.parquet(hourly)) == rows_of(want)

    out = os.path.join(scratch, "log")
    run(I.start_error_log(I.read_page_stream(spark, glob, 1), out, os.path.join(scratch, "c2")))
    got = rows_of(I.log_lines(I.read_status(spark, os.path.join(out, "status"))))
    assert got == rows_of(jobs.write_error_log(spark, tables_dir))
    text = {ln.value for ln in spark.read.text(os.path.join(out, "log")).collect() if ln.value != ""}
    assert text == {r.line for r in jobs.write_error_log(spark, tables_dir).collect()}


def test_keyword_tags_update_the_store(spark, tables_dir, scratch):
    glob = arrivals(spark, tables_dir, os.path.join(scratch, "in"))
    store = os.path.join(scratch, "store")
    SO.import_store(read_table(spark, tables_dir, "store_files"), store, os.path.join(scratch, "quarantine"))
    stored = {r.file_name: r for r in SO.scan_bill_store(spark, store).collect()}
    run(I.start_keyword_tags(I.read_page_stream(spark, glob, 1), store, os.path.join(scratch, "c")))
    want = {r.file_name: r for r in jobs.upsert_keywords(spark, tables_dir).collect()}
    rows = SO.scan_bill_store(spark, store).collect()
    got = {r.file_name: r for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for f, w in want.items():
        g, n_stored = got[f], len(w.keywords) - w.n_added
        assert g.keywords[:n_stored] == w.keywords[:n_stored]
        assert sorted(g.keywords[n_stored:]) == sorted(w.keywords[n_stored:])
        others = lambda r: {k: v for k, v in r.asDict().items() if k not in ("keywords", "written_at")}
        assert others(g) == others(stored[f])
    assert any(w.n_added for w in want.values())
    # The same pages delivered again, with a new checkpoint, append nothing twice.
    run(I.start_keyword_tags(I.read_page_stream(spark, glob), store, os.path.join(scratch, "c2")))
    assert {r.file_name: r.keywords for r in SO.scan_bill_store(spark, store).collect()} == {f: r.keywords for f, r in got.items()}


def test_harvest_rerun_adds_nothing(spark, tables_dir, scratch):
    from billsieve.sources.tables import read_result_pages

    store = os.path.join(scratch, "store")
    SO.import_store(read_table(spark, tables_dir, "store_files"), store, os.path.join(scratch, "quarantine"))
    first = jobs.harvest_all(spark, tables_dir, store_path=store).count()
    assert first > 0
    assert jobs.harvest_all(spark, tables_dir, store_path=store).count() == 0
    exps = SO.stored_exps(spark, store)
    assert exps.count() == exps.distinct().count()
    plan = SO.stored_exps(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert "exp:string" in plan
    assert read_result_pages(spark, tables_dir).count() > 0


def test_a_lookup_of_some_years_skips_the_others(spark, scratch):
    exps = [f"{n}-D-{year}" for year in range(2000, 2020) for n in range(2_000)] + ["12/98", "no docket id"]
    bills = spark.createDataFrame([(e,) for e in exps], "exp string").coalesce(1)
    empty = {f.name: F.lit(None).cast(f.dataType) for f in SO.RECORD_SCHEMA.fields if f.name != "exp"}
    store = os.path.join(scratch, "store")
    SO.write_bill_store(bills.withColumns(empty), store)
    found = SO.stored_exps(spark, store, [2003, 1998, None])
    assert {r.exp for r in found.collect()} == {e for e in exps if e.endswith(("-2003", "12/98", "id"))}
    assert "In(docket_year" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.exp for r in SO.stored_exps(spark, store).collect()} == set(exps)
