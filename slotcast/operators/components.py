"""Connected components of a bipartite graph (items linked through shared hubs), as DataFrames.

Every hub is first replaced by links from its items to one of them. Then the graph shrinks: each round every
linked item moves to the one that comes first among itself and its neighbours, in an order that a hash draws
anew for the round. Links follow their ends, and those that fall together or become loops are dropped. A
part of the items is left behind in every round, whatever the shape of the graph, so a long chain takes few rounds
and later rounds are small. At the end, following the moves leads each item to the last one of its component.

All minima are aggregations that combine map-side, so a hub linked to a third of all items costs one partial
minimum per task. Each round's moves and links are written to the shared work folder, which keeps the plans short
and lets a lost executor recompute at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.sources.scratch import written


def _links(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def connected_components(edges: DataFrame, item: str, hub: str, max_rounds: int = 100_000) -> DataFrame:
    """(item, label) for every item with at least one edge; ``edges`` has columns ``item`` and ``hub``.

    The label is the smallest item of the component.
    """
    e = written(edges.select(F.col(item).alias("_i"), F.col(hub).alias("_h")).distinct(), "component-edges")
    firsts = e.groupBy("_h").agg(F.min("_i").alias("_f"))
    links = e.join(firsts, "_h").filter("_i <> _f").select(*_links("_i", "_f")).distinct()
    rounds: list[DataFrame] = []
    while not (links := written(links, "component-links")).isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError(f"components still linked after {max_rounds} rounds")
        place = F.lit(len(rounds))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.withColumn("_o", F.xxhash64("b", place)).groupBy("a").agg(
            F.min_by("b", "_o").alias("_b"), F.min("_o").alias("_o"))
        moves = written(first.select("a", F.when(F.col("_o") < F.xxhash64("a", place), F.col("_b")).otherwise(
            F.col("a")).alias("to")), "component-moves")
        rounds.append(moves)
        links = links.join(moves.select("a", F.col("to").alias("_a")), "a").join(
            moves.select(F.col("a").alias("b"), F.col("to").alias("_b")), "b").filter("_a <> _b").select(
            *_links("_a", "_b")).distinct()
    items = e.select("_i").distinct()
    if not rounds:
        return items.select(F.col("_i").alias(item), F.col("_i").alias("label"))
    last = rounds.pop()
    while rounds:
        further = last.select(F.col("a").alias("to"), F.col("to").alias("_to"))
        last = rounds.pop().join(further, "to", "left").select("a", F.coalesce("_to", "to").alias("to"))
    ends = written(items.join(last, F.col("_i") == F.col("a"), "left").select("_i", F.coalesce("to", "_i").alias("_r")),
                   "component-ends")
    labels = ends.groupBy("_r").agg(F.min("_i").alias("label"))
    return written(ends.join(labels, ends["_r"].eqNullSafe(labels["_r"])).select(F.col("_i").alias(item), "label"), "components")
