"""Full harvest: bills listed by blank searches that the store does not hold yet.

The store is the only state.  Pages are parsed once, into the first-seen card
of each bill and the cards without a docket id.  Bills with a readable record
are dropped before any field is read (anti-join on the docket id), the rest
are assembled and appended to the store.  Running the harvest again over the
same pages and the updated store therefore finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.operators import bills as B
from billsieve.operators import extract as X
from billsieve.operators.pages import page_cards
from billsieve.operators.store_ops import new_cards_only
from billsieve.session import path_exists
from billsieve.sources import store as SO


def blank_search_cards(pages: DataFrame) -> DataFrame:
    """What a harvest reads of the blank searches (keyword ``''``), from one parse of their pages.

    One row per bill, its first-seen card, and one per card without a docket id
    (``exp`` and ``card_html`` are null there): ``exp, fetched_at, capture_id,
    card_pos, card_html, id_text``.
    """
    cards = page_cards(pages.filter(F.col("keyword") == "")).withColumn("id_text", X.docket_text())
    cards = cards.withColumn("exp", X.docket_id(F.col("id_text")))
    keyed = F.col("exp").isNotNull()
    own_place = F.when(~keyed, F.struct(*X.CARD_KEYS)).alias("own_place")
    html = F.when(keyed, F.col("card_html")).alias("card_html")
    first = F.min(F.struct(*B.ORDER_FIELDS, html, "id_text")).alias("first")
    return cards.groupBy("exp", own_place).agg(first).select("exp", "first.*")


def new_bills(cards: DataFrame, records: DataFrame) -> DataFrame:
    """Bills of ``blank_search_cards`` without a readable stored record.

    ``records`` needs only an ``exp`` column: the docket ids already stored.
    A blank search adds no keyword, so these bills have none.
    """
    fresh = new_cards_only(cards.where("exp is not null"), records)
    return B.read_bills(
        fresh.select(
            "exp",
            "card_html",
            F.array().cast("array<string>").alias("keywords"),
            F.col("capture_id").alias("first_capture_id"),
            F.col("card_pos").alias("first_card_pos"),
            F.col("fetched_at").alias("first_fetched_at"),
        )
    )


def harvest(pages: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Append new blank-search bills to the store at ``store_path`` and return them.

    Cards without a docket id are quarantined at ``rejects_path``, each once
    however often the pages are harvested.  Of the stored ids, only those of
    the docket years on these pages are read.  The new bills are checkpointed before the append, so the returned rows are the
    rows written, not a recomputation against the grown store.
    """
    spark = pages.sparkSession
    cards = blank_search_cards(pages).checkpoint()
    years = cards.where("exp is not null").select(X.split_docket(F.col("exp"))["docket_year"]).distinct().collect()
    bills = new_bills(cards, SO.stored_exps(spark, store_path, [year for (year,) in years])).checkpoint()
    rejects = cards.where("exp is null").select(*X.CARD_KEYS, "id_text", F.lit("no_docket_id").alias("reason"))
    if path_exists(spark, rejects_path):
        rejects = rejects.join(spark.read.parquet(rejects_path), X.CARD_KEYS, "left_anti").checkpoint()
    rejects.write.mode("append").parquet(rejects_path)
    SO.write_bill_store(bills, store_path, mode="append")
    return bills
