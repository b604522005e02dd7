"""The public operators compose into the same results as the jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from billsieve import api
from billsieve.plans import jobs
from billsieve.sources.tables import read_result_pages, read_table, table_path

from plain_jobs import rows_of


def test_operators_compose_like_the_jobs(spark, small_dir, scratch):
    pages = read_result_pages(spark, small_dir)
    store = read_table(spark, small_dir, "store_files")
    assert rows_of(api.keyword_report(pages, store)) == rows_of(jobs.keyword_report(spark, small_dir))
    harvested = api.harvest_all(pages, store)
    assert rows_of(harvested.select("exp")) == rows_of(jobs.harvest_all(spark, small_dir).select("exp"))
    assert api.scan_result_pages(spark, table_path(small_dir, "result_pages")).count() == jobs.scan_result_pages(spark, small_dir).count()

    cards = api.split_cards(pages)
    cells = api.extract_table_cells(cards, "dp-firmantes", "Firmantes")
    assert cells.select("section").distinct().collect()[0].section == "Firmantes"
    keyed, rejects = api.key_cards(cards)
    bills = api.assemble_bills(keyed)
    assert rows_of(bills.select("exp")) == rows_of(jobs.assemble_bills(spark, small_dir).select("exp"))

    # Made-up text for the cleanup operator.
    df = spark.createDataFrame([("a\tb\nc", "<b>x</b>&amp;y")], "plain string, markup string")
    out = api.clean_text(api.clean_text(df, ["plain"]), ["markup"], html=True).collect()[0]
    assert (out.plain, out.markup) == ("abc", "x &y")

    path = os.path.join(scratch, "archive")
    api.archive_by_year(bills, path)
    assert spark.read.json(path).filter(F.col("docket_year") == 2019).count() == bills.filter("docket_year = 2019").count()
    report = api.keyword_report(pages, store)
    api.export_report(report, os.path.join(scratch, "report"), fmt="parquet")
    assert spark.read.parquet(os.path.join(scratch, "report")).count() == report.count()
