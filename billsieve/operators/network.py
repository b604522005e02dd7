"""The co-signing network of legislators: who signs with whom, and how tightly knit they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.config import LABELS, Labels

#: Signers of one bill that are paired up in one row at a time.
BLOCK = 64
#: Up to so many linked signers have their standing sent to every task; more of them are joined by a shuffle.
SMALL_SIGNERS = 5_000_000


def signer_names(labels: Labels = LABELS) -> Column:
    """A bill's distinct, non-empty signer names by code point."""
    names = F.transform(F.coalesce(F.col("signers"), F.array()), lambda s: F.try_element_at(s, F.lit(labels.signer_name)))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: F.coalesce(n, F.lit("")) != "")))


def cosigner_network(bills: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """``(signer_a, signer_b, n_bills)``: every pair of names that signed a bill together, ``signer_a`` first by code point.

    A bill's names are cut into blocks, and each pair of blocks is dealt out as
    a row of its own, so a bill with thousands of signers is paired up by many
    tasks.  Counts are summed before the shuffle.
    """
    names = bills.select("exp", signer_names(labels).alias("names")).where(F.size("names") > 1)
    last = F.floor((F.size("names") - 1) / BLOCK).cast("int")
    block = lambda i: F.slice("names", i * BLOCK + 1, BLOCK)
    lefts = names.select("exp", "names", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = lefts.select("exp", "i", block(F.col("i")).alias("left"), F.posexplode(F.transform(F.sequence("i", "last"), block)).alias("j", "right"))
    dealt = blocks.repartition("exp", "i", "j")
    pairs = F.flatten(
        F.transform(
            "left",
            lambda a: F.transform(F.filter("right", lambda b: b > a), lambda b: F.struct(a.alias("signer_a"), b.alias("signer_b"))),
        )
    )
    return dealt.select(F.inline(pairs)).groupBy("signer_a", "signer_b").agg(F.count(F.lit(1)).alias("n_bills"))


def lowered(links: DataFrame, standing: DataFrame, few: bool) -> DataFrame:
    """``(signer, core)``: the largest k such that k neighbours stand at k or more, at most one's own number of links.

    ``links (signer, other)`` dealt out by ``signer`` stay where they are when ``few`` signers take part.
    """
    others = standing.select(F.col("signer").alias("other"), F.col("core").alias("value"))
    near = links.join(F.broadcast(others) if few else others, "other")
    counted = near.groupBy("signer", "value").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("signer").orderBy(F.desc("value"))
    reached = counted.withColumn("reached", F.least("value", F.sum("n").over(down)))
    return reached.groupBy("signer").agg(F.max("reached").alias("core"))


def signer_cores(signers: DataFrame, network: DataFrame) -> DataFrame:
    """``(signer, n_cosigners, core)`` for every row of ``signers (signer)``.

    ``core`` is the largest k for which the signer belongs to a group whose
    members are each linked to at least k others of the group.  Everyone starts
    with their number of links.  Each round lowers a signer to the largest k
    such that k of their neighbours still stand at k or more, until nobody
    moves; the values left are the core numbers.

    The links, with signers as numbers, are dealt out by signer once and stay
    where they are: a round moves only the standing of the signers, two numbers
    each, and is checkpointed.  One signer has at most as many links as there are others.
    """
    both = network.select(F.col("signer_a").alias("signer"), F.col("signer_b").alias("other")).union(
        network.select("signer_b", "signer_a")
    )
    degrees = both.groupBy("signer").agg(F.count(F.lit(1)).alias("n_cosigners"))
    degrees = degrees.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = both.join(degrees.select("signer", F.col("number").alias("_signer")), "signer").join(
        degrees.select(F.col("signer").alias("other"), F.col("number").alias("_other")), "other"
    )
    links = numbered.select(F.col("_signer").alias("signer"), F.col("_other").alias("other")).repartition("signer").persist()
    standing = degrees.select(F.col("number").alias("signer"), F.col("n_cosigners").alias("core"))
    (total, linked), before = standing.agg(F.sum("core"), F.count(F.lit(1))).first(), None
    while total != before:
        standing = lowered(links, standing, linked <= SMALL_SIGNERS).checkpoint()
        total, before = standing.agg(F.sum("core")).first()[0], total
    links.unpersist()
    cores = degrees.join(standing.withColumnRenamed("signer", "number"), "number").select("signer", "n_cosigners", "core")
    return (
        signers.select("signer")
        .join(cores, "signer", "left")
        .select("signer", F.coalesce("n_cosigners", F.lit(0)).alias("n_cosigners"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    )
