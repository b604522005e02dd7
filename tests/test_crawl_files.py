"""Logs of many crawls are written by many tasks, one file each."""

from __future__ import annotations

import os
from pathlib import Path

from billsieve.operators.audit import CRAWLS_PER_TASK, write_error_log


def test_logs_of_many_crawls_are_written_by_many_tasks(spark, scratch):
    n = 3 * CRAWLS_PER_TASK
    crawls = spark.range(n).withColumnRenamed("id", "crawl_id")
    log = crawls.where("crawl_id % 2 = 0").selectExpr("crawl_id", "1 as line_no", "concat('agua: ', crawl_id) as line")
    path = os.path.join(scratch, "log")
    write_error_log(log, path, crawls)
    files = list(Path(path).glob("crawl_id=*/part-*"))
    assert len(files) == n
    assert len({f.name.split("-")[1] for f in files}) == 3
    assert (next(Path(path, "crawl_id=4").glob("part-*")).read_text(), next(Path(path, "crawl_id=5").glob("part-*")).read_text()) == ("agua: 4\n", "\n")
