"""Connected components of a link table, also where one node has most of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.sinks.storage import cut_lineage

# A key with more than this part of all rows is busy; there can only be fewer than BUSY_SHARE such keys.
BUSY_SHARE = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row per ``key`` and in ``n`` the number of its rows.

    Busy keys, of which there are fewer than ``BUSY_SHARE`` whatever the size of
    the data, are looked up where their rows lie; only the other rows are
    shuffled. So no task receives all rows of a busy key. ``total`` is the
    number of ``rows``; rows without a match are left out.
    """
    is_busy = F.col("n") * BUSY_SHARE > total
    busy = F.broadcast(per_key.where(is_busy).drop("n"))
    others = rows.join(F.broadcast(per_key.where(is_busy).select(key)), key, "left_anti")
    return rows.join(busy, key).unionByName(others.join(per_key.where(~is_busy).drop("n"), key))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two columns of node ids) with the smallest id it can reach.

    Returns ``node`` and ``component`` for the nodes that are linked to another
    one; null ids and links of a node to itself count for nothing. In each pass
    a node's larger neighbours, then its smaller ones, are linked to its
    smallest neighbour, until every component is a star around its smallest
    node. The number of passes grows with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"), F.count("*").alias("n"))
        larger = join_per_key(both, least, "node", 2 * state[0]).where("low > node")
        drawn = cut_lineage(larger.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = drawn.groupBy("node").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        smaller = join_per_key(drawn, least, "node", state[0]).select(F.col("low").alias("node"), F.col("least").alias("low"))
        own = least.select("node", F.col("least").alias("low"))
        stars = cut_lineage(smaller.unionByName(own).where("node != low").distinct())
        before, state = state, _state(stars)
        if state == before:
            centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return stars.select("node", F.col("low").alias("component")).unionByName(centres)


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum of them all."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
