"""How the streaming jobs handle a batch: work stays spread over the tasks, pages are not cached."""

from __future__ import annotations

import datetime as dt
import os

from billsieve.sources.tables import RESULT_PAGES_SCHEMA
from billsieve.streaming import ingest as I


def page_stream(spark, folder: str):
    """A stream of one blank-search page, made up for the test."""
    row = (1, 1, 1, 0, "", "https://example.org/?pagina=1", dt.datetime(2020, 1, 1), "<html></html>")
    spark.createDataFrame([row], RESULT_PAGES_SCHEMA).write.parquet(folder)
    return I.read_page_stream(spark, folder)


def test_hourly_counts_are_worked_out_by_all_tasks(spark, scratch):
    stream = page_stream(spark, os.path.join(scratch, "in"))
    query = I.start_error_counts(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    sizes = [tracker.getStageInfo(s).numTasks for s in stages]
    # Repeats are dropped in one stage and hours are counted in another, each over every shuffle partition.
    assert sizes.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 1


def test_ingested_pages_are_not_cached(spark, scratch, monkeypatch):
    levels = []
    monkeypatch.setattr(I, "harvest", lambda pages, store_path, rejects_path: levels.append(pages.storageLevel))
    stream = page_stream(spark, os.path.join(scratch, "in"))
    I.start_ingest(stream, os.path.join(scratch, "store"), os.path.join(scratch, "rejects"), os.path.join(scratch, "ckpt")).awaitTermination()
    assert [level.useMemory or level.useDisk for level in levels] == [False]
