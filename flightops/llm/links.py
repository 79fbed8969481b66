"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.common import stored

FEW = 200_000  # links that one task follows to their end


def _followed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id`` and ``parent`` of each node, one parent for all nodes that these links connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    yield pd.DataFrame({"id": [*root], "parent": [find(x) for x in root]}, dtype="int64")


def _parents(links: DataFrame, turn: int) -> DataFrame:
    """``id`` and ``parent`` of each node: the first of its neighbours in the order of this turn, or that one's own parent."""
    ranked = lambda name: F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("id"))
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "next")
    parent = both.groupBy("id").agg(F.min(ranked("next")).alias("first")).select("id", F.least("first", ranked("id"))["id"].alias("parent"))
    parent = stored(parent, "parents")
    return stored(parent.join(parent.toDF("parent", "grand"), "parent").select("id", F.col("grand").alias("parent")), "parents")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link; ``links`` has ``a`` and ``b``.

    In each pass every node points to the first of its neighbours, or stays if it comes before them,
    pointers are followed once, and the links are redrawn between the nodes pointed to. The order is drawn
    anew for each pass, so a constant share of the nodes is expected to go, also along a chain. Once few
    links remain, a single task follows them to their end, which saves the passes over small tables.
    """
    links = stored(links, "links")
    labels: DataFrame | None = None
    turn = 0
    while count := links.count():
        if count <= FEW:
            parent = stored(links.select("a", "b").repartition(1).mapInPandas(_followed, "id long, parent long"), "parents")
        else:
            parent = _parents(links, turn)
        if labels is None:
            labels = parent.toDF("id", "component")
        else:
            moved = parent.toDF("component", "parent")
            labels = stored(labels.join(moved, "component", "left").select("id", F.coalesce("parent", "component").alias("component")), "labels")
        if count <= FEW:
            break
        left, right = parent.toDF("a", "x"), parent.toDF("b", "y")
        links = stored(
            links.join(left, "a").join(right, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
        turn += 1
    if labels is None:
        return links.toDF("id", "component")
    smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return stored(labels.join(smallest, "component").select("id", F.col("smallest").alias("component")), "labels")
