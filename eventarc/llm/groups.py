"""Groups of linked rows: connected components, and comparing all rows of a group without one task holding it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node, component (its smallest node) for every node that has a link to another one.

    Each round, every node joins the neighbour that a random order puts first,
    or stays; joined nodes become one. So a star is one node after two rounds, a
    chain shrinks by a constant factor, and no component is held in one task.
    Links are cut from their lineage by ``checkpoint()`` after each round.
    """
    links = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).where("a != b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(node), node.alias("node"))
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best")).select(
            F.col("a").alias("node"), F.least(F.col("best"), order(F.col("a")))["node"].alias("joined")).checkpoint()
        steps.append(step)
        to = lambda name: step.select(F.col("node").alias(name), F.col("joined").alias(f"new_{name}"))
        links = links.join(to("a"), "a").join(to("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct().checkpoint()
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    follow = lambda known, step: known.join(step.select(F.col("node").alias("joined"), F.col("joined").alias("next")), "joined", "left").select(
        "node", F.coalesce("next", "joined").alias("joined"))
    last = reduce(follow, steps[1:], steps[0])
    smallest = last.groupBy("joined").agg(F.min("node").alias("component"))
    return last.join(smallest, "joined").select("node", "component")


def tiles(rows: DataFrame, keys: list[str], spread: Column, block_rows: int) -> DataFrame:
    """``rows`` with block, tile_a and tile_b, so that any two rows of a group meet in one (keys, tile_a, tile_b).

    A group is cut into blocks of about ``block_rows`` rows by the hash
    ``spread``, and each block is sent to one tile for every block of its group.
    In a tile of two different blocks, only rows of different blocks are to be compared.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blocks"))
    cut = rows.join(sizes, keys).withColumn("block", F.pmod(spread, F.col("n_blocks")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return met.withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}).drop("other", "n_blocks")
