"""What keywords tell about bills: relevance ranking, monthly trends and related words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.config import LABELS, Labels
from billsieve.functions.text import fold
from billsieve.operators.filters import filing_date
from billsieve.operators.refiled import words
from billsieve.operators.search import keyword_matches

#: How fast repeats of a term stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def _text_words(split) -> Column:
    return F.concat(*[F.coalesce(split(F.col(c)), F.array().cast("array<string>")) for c in ("title", "summary")])


def _first_by_code_point(order: list[Column], *keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")


def ranked_search(bills: DataFrame, keyword_searches: DataFrame, matches: DataFrame, best: int = 10) -> DataFrame:
    """``(search_id, rank, exp, score)``: the ``best`` most relevant bills that each search with keywords finds.

    ``matches`` is ``run_searches``.  The score is BM25 over the words of title
    and summary, rounded to 6 decimals; ties go to the first docket id by code
    point.  Each word's weight in a bill is worked out once, only for words
    that some search uses, and kept as one map per bill; a search then adds up
    the weights of its own words.  Each task keeps its own ten best before the
    shuffle.
    """
    asked = keyword_searches.where("keyword != ''").select("search_id", F.explode(words(F.col("keyword"))).alias("word"))
    terms = asked.groupBy("search_id").agg(F.array_sort(F.collect_set("word")).alias("terms"))

    texts = bills.select("exp", _text_words(words).alias("words")).withColumn("length", F.size("words"))
    n_bills, mean_length = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    held = texts.select("exp", "length", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
    counts = held.groupBy("exp", "length", "word").agg(F.count(F.lit(1)).alias("f")).checkpoint()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_bills) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    weights = (
        counts.join(spread, "word")
        .groupBy("exp")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", weight.alias("weight")))).alias("weights"))
    )
    own = F.transform("terms", lambda t: F.coalesce(F.try_element_at("weights", t), F.lit(0.0)))
    found = matches.join(terms, "search_id", "left").where("keyword != ''").select("search_id", "exp", "terms").distinct()
    scored = found.join(weights, "exp", "left").select(
        "search_id", "exp", F.round(F.coalesce(F.aggregate(own, F.lit(0.0), lambda a, w: a + w), F.lit(0.0)), 6).alias("score")
    )
    ranked = scored.withColumn("rank", _first_by_code_point([F.desc("score"), F.col("exp")], "search_id"))
    return ranked.where(F.col("rank") <= best).select("search_id", "rank", "exp", "score")


def folded_keywords(keyword_searches: DataFrame) -> DataFrame:
    """The distinct folded keywords (``fk``) of all saved searches."""
    return keyword_searches.where("keyword != ''").select(fold("keyword").alias("fk")).distinct()


def keyword_trends(bills: DataFrame, keyword_searches: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(keyword, month, n_bills, share, share_12m)`` for every keyword and month in which a bill was filed.

    ``share_12m`` covers the month and the eleven calendar months before it.
    The months are as many as the calendar holds, so they are broadcast.
    """
    filed = bills.select("exp", "title", "summary", F.trunc(filing_date(labels), "month").alias("month")).where("month is not null").checkpoint()
    keywords = folded_keywords(keyword_searches).checkpoint()
    months = filed.groupBy("month").agg(F.count(F.lit(1)).alias("filed"))
    hits = keyword_matches(filed, keywords).join(filed.select("exp", "month"), "exp").groupBy("fk", "month").agg(F.count(F.lit(1)).alias("n_bills"))
    grid = keywords.join(F.broadcast(months)).join(hits, ["fk", "month"], "left").withColumn("n_bills", F.coalesce("n_bills", F.lit(0)))
    year = Window.partitionBy("fk").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-11, 0)
    return grid.select(
        F.col("fk").alias("keyword"),
        "month",
        "n_bills",
        (F.col("n_bills") / F.col("filed")).alias("share"),
        (F.sum("n_bills").over(year) / F.sum("filed").over(year)).alias("share_12m"),
    )


def related_keywords(bills: DataFrame, keyword_searches: DataFrame, best: int = 10) -> DataFrame:
    """``(keyword, rank, word, n_added, score)``: words tied to a keyword's bills that also find bills it misses.

    The score is the likelihood ratio of keyword and word occurring
    independently, rounded to 6 decimals; ``n_added`` is the number of bills
    with the word that the keyword does not match.  Words that contain the
    keyword, or are no more frequent among its bills than elsewhere, are left out.
    """
    only_letters = lambda text: F.regexp_extract_all(fold(text), F.lit(r"\p{L}+"), F.lit(0))
    n_bills = bills.count()
    held = bills.select("exp", F.explode(F.array_distinct(_text_words(only_letters))).alias("word")).checkpoint()
    with_word = held.groupBy("word").agg(F.count(F.lit(1)).alias("w"))
    matched = keyword_matches(bills, folded_keywords(keyword_searches)).checkpoint()
    found = matched.groupBy("fk").agg(F.count(F.lit(1)).alias("k"))
    both = matched.join(held, "exp").groupBy("fk", "word").agg(F.count(F.lit(1)).alias("b")).join(found, "fk").join(with_word, "word")
    n, k, w, b = F.lit(n_bills), F.col("k"), F.col("w"), F.col("b")

    def part(size: Column, a: Column, c: Column) -> Column:
        return F.when(size > 0, size * F.log(size * n / (a.cast("double") * c))).otherwise(0.0)

    score = 2 * (part(b, k, w) + part(k - b, k, n - w) + part(w - b, n - k, w) + part(n - k - w + b, n - k, n - w))
    tied = both.where(~F.contains("word", F.col("fk")) & (b * n > k * w) & (w > b)).select(
        F.col("fk").alias("keyword"), "word", (w - b).alias("n_added"), F.round(score, 6).alias("score")
    )
    ranked = tied.withColumn("rank", _first_by_code_point([F.desc("score"), F.col("word")], "keyword"))
    return ranked.where(F.col("rank") <= best).select("keyword", "rank", "word", "n_added", "score")
