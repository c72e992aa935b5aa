"""Connected components of a link table, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railtally.llm.steps import Steps


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node move, else those below it
    and the node itself. Minima are pre-aggregated and joined back, so a node
    with very many neighbours is never gathered in one place.
    """
    if larger_only:
        sides = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = sides.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        moved = sides.where("low > high").join(nearest, "high").select(F.col("low").alias("high"), "root")
    else:
        nearest = links.groupBy("high").agg(F.min("low").alias("root"))
        moved = (links.join(nearest, "high").select(F.col("low").alias("high"), "root")
                 .unionByName(nearest.select("high", "root")))
    return moved.where("high > root").select("high", F.col("root").alias("low")).distinct()


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """(doc_id, component_id) for every document with a link; links are (high, low), high > low.

    The alternation of the two moves ends, after a number of turns that grows
    with the logarithm of the component size, when every node points at the
    smallest of its component.
    """
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()

    links = steps.store(links.select("high", "low").distinct())
    before = state(links)
    while before[0]:
        links = steps.store(_toward_minimum(_toward_minimum(links, True), False))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("doc_id"), F.col("low").alias("component_id"))
