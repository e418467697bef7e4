"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.staging import staged


def _below(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _above(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), "least")
    return least.union(others).select("a", F.col("least").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.shiftrightunsigned(F.xxhash64("a", "b"), 24))).first())


def components(links: DataFrame) -> DataFrame:
    """`id, component` for every node of `links(a, b)`; a component is named by its smallest id.

    Links with a null end or from a node to itself count for nothing; repeated
    ones and either direction are fine. The number of rounds grows with the
    logarithm of the longest chain, and a round's links never outnumber the last
    round's by more than the nodes, however many links meet in one node.
    """
    ends = [F.col(links.columns[0]).cast("long"), F.col(links.columns[1]).cast("long")]
    links = links.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b"),
                         (ends[0] != ends[1]).alias("_link")).filter("_link").select("a", "b")
    links = staged(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        links = staged(_above(_below(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
