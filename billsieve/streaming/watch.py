"""Watching bills and the finder itself as captured pages arrive.

Both jobs keep partial results whose parts can only improve (an earliest
time, a set, a count of distinct captures), so late rows correct them, however
late they come.  Both are restartable from their checkpoints, and a replayed
batch replaces what it wrote before.

* ``start_proceeding_watch``: proceedings that appear on a bill captured
  earlier without them.
* ``start_outage_watch``: when the finder was down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsieve.config import LABELS, Labels
from billsieve.operators import bills as B
from billsieve.operators import extract as X
from billsieve.operators.pages import parse_pages

SHOWN_SCHEMA = "exp string, kind string, proceeding_date string, result string, shown_at timestamp, batch_id long"
OUTAGE_SCHEMA = "started_at timestamp, ended_at timestamp, n_errors long, n_crawls long"
#: Error pages further apart than this belong to different outages.
GAP_MINUTES = 10


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- new proceedings ----------------------------------------------------------------------


def first_shown(pages: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(exp, kind, proceeding_date, result, shown_at)``: when each bill, and each of its proceedings, was first shown.

    ``kind`` is ``bill`` (both texts ``NULL``) or ``proceeding``.  Works on
    batches and streams.  The earliest times are found before the shuffle, so a
    bill on very many pages makes no task larger.
    """
    seen = lambda kind, date, result: F.struct(F.lit(kind).alias("kind"), date.alias("proceeding_date"), result.alias("result"))
    nothing = F.lit(None).cast("string")
    listed = F.transform(
        X.proceedings(),
        lambda p: seen("proceeding", F.try_element_at(p, F.lit(labels.proceeding_date)), F.try_element_at(p, F.lit(labels.proceeding_result))),
    )
    rows = B.keyed_cards(pages).select("exp", "fetched_at", F.inline(F.concat(F.array(seen("bill", nothing, nothing)), listed)))
    return rows.groupBy("exp", "kind", "proceeding_date", "result").agg(F.min("fetched_at").alias("shown_at"))


def start_proceeding_watch(page_stream: DataFrame, shown_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``shown_path`` current: the times of ``first_shown`` that each batch touched, under its batch id."""

    def batch(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(shown_path)
        )

    return _start(first_shown(page_stream).writeStream.outputMode("update").foreachBatch(batch), checkpoint, available_now)


def proceeding_alerts(shown: DataFrame) -> DataFrame:
    """``(exp, proceeding_date, result, first_shown_at)``: proceedings that a bill did not show when first captured.

    ``shown`` holds the rows of ``first_shown``, also several of one key (from
    several batches): the earliest counts.  A late capture can therefore add an
    alert, correct its time, or withdraw it.
    """
    kinds = ["exp", "kind", "proceeding_date", "result"]
    firsts = shown.groupBy(*kinds).agg(F.min("shown_at").alias("first_shown_at"))
    bill = firsts.where("kind = 'bill'").select("exp", F.col("first_shown_at").alias("_since"))
    later = firsts.where("kind = 'proceeding'").join(bill, "exp").where("first_shown_at > _since")
    return later.select("exp", "proceeding_date", "result", "first_shown_at")


def read_alerts(spark: SparkSession, shown_path: str) -> DataFrame:
    """The current alerts of the table that ``start_proceeding_watch`` keeps."""
    return proceeding_alerts(spark.read.schema(SHOWN_SCHEMA).parquet(shown_path))


# --- outages --------------------------------------------------------------------------------


def error_slots(page_stream: DataFrame) -> DataFrame:
    """``(first_at, last_at, n_errors, crawls)`` of the error pages of every ten minutes, repeats of a capture counted once.

    Error pages within ten minutes belong to one outage whatever lies between
    them, so each slot is one piece of an outage, and the table never has more
    rows than the calendar has slots.
    """
    errors = parse_pages(page_stream).where("is_error").select("capture_id", "crawl_id", "fetched_at").dropDuplicates(["capture_id"])
    slots = errors.groupBy(F.window("fetched_at", f"{GAP_MINUTES} minutes")).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_errors"),
        F.collect_set("crawl_id").alias("crawls"),
    )
    return slots.drop("window")


def outages(slots: DataFrame) -> DataFrame:
    """``(started_at, ended_at, n_errors, n_crawls)``: slots joined where the next error follows within ten minutes, ten included.

    The slots are few (one per ten minutes of the calendar), so one task orders them.
    """
    order = Window.orderBy("first_at")
    apart = F.col("first_at") > F.lag("last_at").over(order) + F.expr(f"interval {GAP_MINUTES} minutes")
    runs = slots.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy("_run").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum("n_errors").alias("n_errors"),
        F.size(F.array_distinct(F.flatten(F.collect_list("crawls")))).cast("long").alias("n_crawls"),
    ).drop("_run")


def start_outage_watch(page_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the outage table at ``out_path`` current; each batch rewrites it, as late errors can join two outages."""

    def batch(df: DataFrame, batch_id: int) -> None:
        outages(df).write.mode("overwrite").parquet(out_path)

    return _start(error_slots(page_stream).writeStream.outputMode("complete").foreachBatch(batch), checkpoint, available_now)
