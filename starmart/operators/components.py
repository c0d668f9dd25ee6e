"""Connected components of a graph given as a table of links.

Every round rewires the links twice. The large-star step links all larger
neighbours of a node to the smallest node around it; the small-star step does
the same with the smaller neighbours. Long chains shrink by a constant factor
each round, so the rounds grow with the logarithm of a component's size, and
the links never outnumber those given. When nothing changes, every node links
straight to the smallest node of its component. A node with very many links
costs one row per link in a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, on_round=None) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``links``.

    ``links`` has two columns of one orderable type, whatever their names; a
    link to the node itself names a node without neighbours, links with a null
    are ignored. ``on_round`` is called with the number of each finished round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(
        a.isNotNull() & b.isNotNull()).distinct().checkpoint()
    alone = links.where("node = near").select("node")
    links = links.where("node > near")
    state, rounds = _state(links), 0
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        rounds += 1
        if on_round:
            on_round(rounds)
        before, state = state, _state(links)
        if state == before:
            break
    centres = links.select(F.col("near").alias("node")).union(alone).distinct()
    lone = centres.join(links, "node", "left_anti").select("node", F.col("node").alias("component"))
    return links.select("node", F.col("near").alias("component")).union(lone)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    around = links.union(links.select("near", "node"))
    smallest = around.groupBy("node").agg(F.min("near").alias("seen"))
    return (links.select(F.col("near").alias("node"), F.col("node").alias("far")).join(smallest, "node")
            .select(F.col("far").alias("node"), F.least("node", "seen").alias("near")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("near").alias("seen"))
    moved = links.join(smallest, "node").where("near > seen").select(F.col("near").alias("node"), "seen")
    return moved.union(smallest).distinct().toDF("node", "near")
