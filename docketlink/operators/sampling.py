"""Reproducible equal-chance sampling of distinct ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import shared_work_dir, write_and_reload

#: Up to so many sampled ids are put in order together; larger samples are cut by hash ranges.
MOST_ORDERED = 100_000


def sample_exact_n(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, distinct ids)`` distinct ids, each with the same chance.

    Every distinct id gets a pseudo-random rank from a 64-bit hash of the seed
    and the id; the ``n`` lowest ranks are kept (ties broken by the id). The
    draw depends only on the set of ids, the seed and n, never on partitioning
    or on how often an id repeats.

    A small sample is a distributed top-n: each partition keeps its own n best
    before one merge. For a large one, ids are counted by the first 16 bits of
    their rank. All ids below the range that holds the n-th rank are in, and only
    that range, a 65,536th of all ids, is put in order.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    rank = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    if n <= MOST_ORDERED:
        return ids.orderBy(rank, F.col(id_col)).limit(int(n)).select(id_col)

    ranked = ids.select(id_col, rank.alias("rank"), F.shiftright(rank, 48).alias("range"))
    ranked = write_and_reload(ranked, shared_work_dir(df.sparkSession, "sample"))
    upto = F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    edge = ranked.groupBy("range").count().withColumn("upto", upto).where(F.col("upto") >= n).orderBy("range").first()
    if edge is None:
        return ranked.select(id_col)
    last = ranked.where(F.col("range") == edge["range"]).orderBy("rank", id_col).limit(n - edge["upto"] + edge["count"])
    return ranked.where(F.col("range") < edge["range"]).select(id_col).union(last.select(id_col))
