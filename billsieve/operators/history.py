"""Bills over time: the versions that the finder showed, and how long proceedings take.

First-seen order is that of ``bills``: ``(fetched_at, capture_id, card_pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.config import LABELS, MARKUP, Labels, Markup
from billsieve.functions.html import let
from billsieve.operators import extract as X
from billsieve.operators.analytics import comparable_rows
from billsieve.operators.bills import ORDER_FIELDS, order_key

STATE = ["bill_type", "title", "link", "summary", "metadata", "signers", "referrals", "proceedings"]


def card_states(keyed: DataFrame, markup: Markup = MARKUP) -> DataFrame:
    """``exp``, first-seen position and every extracted field of each keyed card."""
    return keyed.select("exp", *ORDER_FIELDS, *X.bill_fields(X.CARD, markup))


def _fingerprint() -> Column:
    """SHA-256 of a state: lists compare in order, maps regardless of order, nulls equal each other."""
    scalars = [F.col(c) for c in STATE[:4]]
    rows = [comparable_rows(F.col(c)).alias(c) for c in STATE[5:]]
    whole = F.struct(*scalars, F.array_sort(F.map_entries("metadata")).alias("metadata"), *rows)
    return F.sha2(F.to_json(whole, {"ignoreNullFields": "false"}), 256)


def bill_history(states: DataFrame) -> DataFrame:
    """``(exp, version, valid_from, valid_to, <state>)``: one row per unbroken run of cards with equal state.

    ``states`` is ``card_states``.  A return to an earlier state is a version
    of its own; the last version's ``valid_to`` is ``NULL``.

    Equal states of a bill within an hour are first collapsed to one row, in
    the task that parsed them where possible.  Only changes inside an hour, and
    one row per hour, then go to the bill's own sort, so a bill that is shown on
    a large share of all pages sends no more than its hours and its changes.
    The full states wait in the checkpoint and join the starts of versions.
    """
    held = states.withColumn("_sign", _fingerprint()).withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    keys = ["exp", "_hour", "_sign"]
    hourly = held.groupBy(*keys).agg(
        F.min_by(F.struct(*STATE), order_key()).alias("_state"), F.collect_set(order_key()).alias("_seen")
    ).checkpoint()

    seen = hourly.select(*keys, F.explode(F.array_sort("_seen")).alias("_at"))
    in_hour = Window.partitionBy("exp", "_hour").orderBy("_at")
    changes = seen.withColumn("_before", F.lag("_sign").over(in_hour)).where("_before is null or _before != _sign")
    in_bill = Window.partitionBy("exp").orderBy("_at")
    starts = changes.withColumn("_before", F.lag("_sign").over(in_bill)).where("_before is null or _before != _sign")
    versions = starts.select(
        *keys,
        F.row_number().over(in_bill).cast("int").alias("version"),
        F.col("_at.fetched_at").alias("valid_from"),
        F.lead("_at.fetched_at").over(in_bill).alias("valid_to"),
    )
    full = versions.join(hourly.select(*keys, "_state"), keys)
    return full.select("exp", "version", "valid_from", "valid_to", "_state.*")


def stage_durations(latest: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(from_result, to_result, n_bills, median_days)`` of consecutive proceedings.

    ``latest`` is ``(exp, proceedings)`` of each bill's latest card.  Proceedings
    without a result, or whose date is no real date written ``dd/MM/yyyy``, are
    left out; the others are ordered by date, those of one day as the table
    lists them.  A bill's steps are paired up inside its row, and each pair of
    results marks the bill once, so counting bills needs no distinct rows.
    """
    written = lambda p: F.try_element_at(p, F.lit(labels.proceeding_date))
    real = lambda text: F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    dated = F.transform(
        F.coalesce(F.col("proceedings"), F.array()),
        lambda p, i: F.struct(real(written(p)).alias("day"), i.alias("at"), F.try_element_at(p, F.lit(labels.proceeding_result)).alias("result")),
    )
    usable = F.array_sort(F.filter(dated, lambda p: p["day"].isNotNull() & (F.coalesce(p["result"], F.lit("")) != "")))

    def steps(own: Column) -> Column:
        later = F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0)))
        return F.transform(
            later,
            lambda p, i: F.struct(
                F.get(own, i)["result"].alias("from_result"),
                p["result"].alias("to_result"),
                F.date_diff(p["day"], F.get(own, i)["day"]).alias("days"),
            ),
        )

    def marked(own: Column) -> Column:
        pair = lambda s: F.struct(s["from_result"], s["to_result"])
        pairs = F.transform(own, pair)
        return F.transform(own, lambda s, i: F.struct(s.alias("step"), (F.array_position(pairs, pair(s)) == i + 1).cast("long").alias("first")))

    rows = latest.select(F.inline(let(let(usable, steps), marked)))
    return rows.groupBy(F.col("step.from_result").alias("from_result"), F.col("step.to_result").alias("to_result")).agg(
        F.sum("first").alias("n_bills"), F.percentile("step.days", F.lit(0.5)).alias("median_days")
    )
