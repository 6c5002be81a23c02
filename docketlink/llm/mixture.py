"""Mix sources to target weights with Sainte-Lague apportionment.

Each source gets a target share of the words. Equal blocks of words are allotted
to the sources by highest quotients. A source lays its documents out in a seeded
order and the first blocks are taken; past the end it starts again, so documents
repeat evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlink.llm.slices import join_on, running_total, slice_count
from docketlink.sources.sinks import shared_work_dir, write_and_reload

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times all words. No target passes ``most`` times its source's size:
    what is cut off goes to the others by weight. That settles at one level for
    all sources below their limit, found here from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    every = Window.partitionBy()
    rows = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
    )
    up_to = Window.orderBy("level")
    full = F.sum("limit").over(up_to) + F.col("level") * (F.sum("weight").over(every) - F.sum("weight").over(up_to))
    rows = rows.withColumn("full", full <= F.col("wanted"))
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("wanted") - spent) / open_weight * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def apportion(parties: DataFrame, keys: list[str], party: str, votes: str, seats: Column, name: str) -> DataFrame:
    """Sainte-Lague: in each group of ``keys`` the highest quotients ``votes / (2s + 1)`` win a seat.

    With n parties, rounding ``votes / divisor`` is off by n/2 seats at most, so two
    divisors bracket the result and only the quotients between them are ranked.
    """
    group = Window.partitionBy(*keys)
    rows = (
        parties.withColumn("seats", F.greatest(seats.cast("long"), F.lit(0)))
        .withColumn("quota", F.col(votes) / F.greatest(F.sum(votes).over(group), F.lit(1e-300)))
        .withColumn("half", F.count(F.lit(1)).over(group) / 2)
        .withColumn("low", F.floor(F.col("quota") * F.greatest(F.col("seats") - F.col("half"), F.lit(0)) + 0.5))
        .withColumn("low", F.when(F.col("seats") > F.col("half"), F.col("low")).otherwise(0))
        .withColumn("high", F.floor(F.col("quota") * (F.col("seats") + F.col("half")) + 0.5) + 1)
        .withColumn("open", F.col("seats") - F.sum("low").over(group))
    )
    quotient = F.col(votes) / (2 * F.col("s") + 1)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(quotient.desc(), F.col(party).asc_nulls_last(), "s"))
    won = (
        rows.withColumn("s", F.explode(F.sequence(F.col("low"), F.col("high"))))
        .withColumn("won", ((rank <= F.col("open")) & (F.col(votes) > 0)).cast("long"))
        .groupBy(*dict.fromkeys([*keys, party]))
        .agg((F.first("low") + F.sum("won")).alias(name))
    )
    return join_on(parties, won, list(dict.fromkeys([*keys, party])))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    seed: int = 17,
) -> DataFrame:
    """Words that the mix takes of each document.

    Returns doc_id, source, size, source_size, target (the source's) and taken,
    repeats counted. A null text has no words and gives none. Equal seeds give
    equal mixes.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    folder = shared_work_dir(spark, "mixture")
    turn = F.xxhash64("doc_id", F.lit(seed)).alias("turn")
    sized = write_and_reload(docs.select("doc_id", "source", size.alias("size"), turn), f"{folder}/sizes")

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = write_and_reload(apportion(targets, [], "source", "target", blocks, "blocks"), f"{folder}/blocks")

    laid_out = running_total(sized, ["source"], ["turn", "doc_id", "size"], F.col("size"), slice_count(sized.count()), "before")
    placed = join_on(laid_out, quotas, ["source"])
    words = F.least(F.col("blocks") * block_words, F.floor(F.col("source_size") * F.lit(float(most))))
    rounds = F.floor(words / F.greatest(F.col("source_size"), F.lit(1)))
    rest = words - rounds * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``, whatever their names.

    The one document per source where the last block ends is taken whole or not at all,
    whichever is nearer. Rows are told apart by doc_id, source and text together; rows
    equal in all three share what they give.
    """
    rows = docs.select(F.xxhash64("doc_id", "source", "text").alias("doc_id"), "source", "text", F.struct("*").alias("row"))
    mix = mix_documents(rows.select("doc_id", "source", "text"), **options)
    times = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    slim = mix.where("size > 0").groupBy("doc_id").agg(times).where("times > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("times")))
    return rows.join(slim, "doc_id").select("row", copy).select("row.*")
