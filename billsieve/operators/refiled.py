"""Bills that bring back an earlier bill's text, and the families they form."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.config import LABELS, Labels
from billsieve.functions.html import let
from billsieve.functions.text import fold
from billsieve.operators.filters import filing_date, meta

PHRASE_WORDS = 3
#: Texts that one part of a common phrase's list holds.
PART_TEXTS = 2_000


def words(text: Column) -> Column:
    """The runs of letters and decimal digits of a folded text."""
    return F.regexp_extract_all(fold(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def phrases(own: Column) -> Column:
    """The distinct runs of three words; one or two words are one phrase, no words give none."""

    def runs(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - PHRASE_WORDS + 1, F.lit(1)))
        every = F.transform(starts, lambda i: F.array_join(F.slice(own, i, PHRASE_WORDS), " "))
        return F.when(F.size(own) > 0, F.array_sort(F.array_distinct(every)))

    return let(own, runs)


def similar_texts(texts: DataFrame, least: float = 0.8) -> DataFrame:
    """``(text_id, other_id, similarity)``: texts that share at least ``least`` of their phrases, each pair once.

    ``texts`` is ``(text_id, phrases, since)``; pairs of one ``since`` are left
    out.  Similarity is the phrases in both over the phrases in either.  The
    search is exact: two such texts share a phrase among the rarest few of
    each, so only those are matched, and only between texts of like size.  The
    list of a phrase that very many texts hold among their rarest is cut into
    parts for separate tasks.

    Texts bring their phrases along, as numbers, and are compared where they
    meet.  So what moves between tasks follows the number of texts, not that of
    their meetings.
    """
    held = texts.select("text_id", "since", F.explode("phrases").alias("phrase"))
    counts = held.groupBy("phrase").agg(F.count(F.lit(1)).alias("texts")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    rarest_first = F.array_sort(F.collect_list(F.struct("texts", "number")))["number"]
    ranked = held.join(counts, "phrase").groupBy("text_id").agg(F.first("since").alias("since"), rarest_first.alias("phrases"))
    needed = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    chosen = (
        ranked.withColumn("n", F.size("phrases"))
        .withColumn("size", F.floor(F.log("n") / -log(least) + 1e-9).cast("int"))
        .select(F.explode(F.slice("phrases", F.lit(1), needed.cast("int"))).alias("phrase"), "size", "text_id", "n", "since", "phrases")
        .checkpoint()
    )
    lists = chosen.groupBy("phrase", "size").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).cast("int").alias("parts"))
    posted = chosen.join(lists, ["phrase", "size"]).withColumn("part", F.pmod(F.xxhash64("text_id"), "parts").cast("int"))
    # A text looks among those of its own size class and the next smaller one; texts further apart cannot reach the least similarity.
    looking = chosen.withColumn("size", F.explode(F.array(F.col("size"), F.col("size") - 1))).join(lists, ["phrase", "size"])
    looking = looking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a, b = looking.alias("a"), posted.alias("b")
    smaller = (F.col("b.n") < F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("b.text_id") < F.col("a.text_id")))
    shared = F.size(F.array_intersect("a.phrases", "b.phrases"))
    total = F.col("a.n") + F.col("b.n")
    # A plain bound first: the quotient is worked out only for pairs that reach it.
    alike = shared >= total * (least / (1 + least)) - 1e-6
    return (
        a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("phrase", "size", "part")])
        .where(smaller & (F.col("b.n") >= F.col("a.n") * least - 1e-9) & (F.col("a.since") != F.col("b.since")) & alike)
        .select(F.col("a.text_id").alias("text_id"), F.col("b.text_id").alias("other_id"), (shared / (total - shared)).alias("similarity"))
        .where(F.col("similarity") >= least)
        .distinct()
    )


def refiled_bills(bills: DataFrame, least: float = 0.8, labels: Labels = LABELS) -> DataFrame:
    """``(exp, previous_exp, similarity)``: bills whose title repeats that of a bill filed on an earlier date.

    ``previous_exp`` is the most similar earlier bill; ties go to the latest
    filing date, then to the first docket id by code point.  Bills without a
    readable filing date or without a word in the title take no part.

    Titles of equal phrases count as one text, however many bills carry it.  A
    bill that is not the text's first repeats the text's date before; only
    first dates are compared with other texts.
    """
    own = phrases(words(F.col("title")))
    titled = bills.select("exp", filing_date(labels).alias("filed"), own.alias("phrases")).where("filed is not null and phrases is not null")
    titled = titled.withColumn("text_id", F.unhex(F.sha2(F.array_join("phrases", "\n"), 256))).checkpoint()

    dates = titled.groupBy("text_id", "filed").agg(F.min("exp").alias("first_exp"))
    in_text = Window.partitionBy("text_id").orderBy("filed")
    repeats = dates.select("text_id", "filed", F.lag("first_exp").over(in_text).alias("previous_exp")).where("previous_exp is not null")
    repeats = repeats.withColumn("similarity", F.lit(1.0))

    texts = titled.groupBy("text_id").agg(F.first("phrases").alias("phrases"), F.min("filed").alias("since")).checkpoint()
    pairs = similar_texts(texts, least).checkpoint()
    both = pairs.union(pairs.select("other_id", "text_id", "similarity"))
    earlier = dates.select(F.col("text_id").alias("other_id"), F.col("filed").alias("then"), "first_exp")
    met = both.join(texts.select("text_id", "since"), "text_id").join(earlier, "other_id").where("then < since")
    nearest = F.struct((-F.col("similarity")).alias("s"), F.date_diff("since", "then").alias("days"), F.col("first_exp").alias("exp"))
    best = met.groupBy("text_id", F.col("since").alias("filed")).agg(F.min(nearest).alias("best"))
    edited = best.select("text_id", "filed", F.col("best.exp").alias("previous_exp"), (-F.col("best.s")).alias("similarity"))

    found = repeats.unionByName(edited)
    return titled.select("exp", "text_id", "filed").join(found, ["text_id", "filed"]).select("exp", "previous_exp", "similarity")


def bill_families(refiled: DataFrame, bills: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(original_exp, n_bills, generations, first_filed, last_filed, n_laws)`` per family of refiled bills.

    A family is a bill that repeats no other with all bills that lead back to
    it over ``refiled (exp, previous_exp)``.  Each round doubles the distance
    that every bill looks back, so the rounds follow the logarithm of the
    longest line of descent.
    """
    back = refiled.select("exp", F.col("previous_exp").alias("top"), F.lit(1).alias("steps")).checkpoint()
    while True:
        above = back.select(F.col("exp").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        further = back.join(above, "top", "left")
        if not further.where("next is not null").limit(1).count():
            break
        back = further.select(
            "exp", F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        ).checkpoint()
    originals = back.select(F.col("top").alias("exp"), "top", F.lit(0).alias("steps")).distinct()
    facts = bills.select("exp", filing_date(labels).alias("filed"), meta(labels.law).isNotNull().cast("long").alias("law"))
    return (
        back.union(originals)
        .join(facts, "exp")
        .groupBy(F.col("top").alias("original_exp"))
        .agg(
            F.count(F.lit(1)).alias("n_bills"),
            F.max("steps").alias("generations"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
            F.sum("law").alias("n_laws"),
        )
    )
