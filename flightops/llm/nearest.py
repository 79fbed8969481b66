"""Exact top-k search by inner product with a KD-tree per shard.

Every shard of vectors becomes one tree: median splits of the widest dimension, with the tight bounding
box of each node. A query visits the boxes in the order of the best score that a vector in them could
reach, and stops at the first box that cannot beat its kth score so far. The kth scores are passed from
shard to shard. Queries travel in blocks, so that the queries of a block share each look at a tree.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.common import read_table, stored

SHARD = 8192  # vectors in a tree
LEAF = 256
QUERIES = 512  # queries in a block
ROUND = 8  # shards that a task takes one after another


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Vectors in leaf order, and first row, end and bounding box of each leaf."""
    order, leaves, todo = np.arange(len(ids)), [], [(0, len(ids))]
    while todo:
        a, b = todo.pop()
        part = vectors[order[a:b]]
        low, high = part.min(axis=0), part.max(axis=0)
        if b - a <= LEAF or (low == high).all():
            leaves.append((a, b, low, high))
            continue
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(part[:, np.argmax(high - low)], middle)]
        todo += [(a, a + middle), (a + middle, b)]
    begin, end, low, high = zip(*leaves)
    return {"ids": ids[order], "vectors": vectors[order], "begin": np.array(begin), "end": np.array(end), "low": np.array(low), "high": np.array(high)}


def search_tree(tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
    """Improve each query's best scores and the ids they belong to, both sorted from the best on, in place.

    A box that could only equal the kth score is still opened, as ties go to the smaller id.
    """
    k = best.shape[1]
    reach = np.maximum(queries, 0) @ tree["high"].T + np.minimum(queries, 0) @ tree["low"].T
    visits = np.argsort(-reach, axis=1, kind="stable")
    alive = np.arange(len(queries))
    for turn in range(len(tree["begin"])):
        leaf = visits[alive, turn]
        going = reach[alive, leaf] >= best[alive, -1]
        alive, leaf = alive[going], leaf[going]
        if not len(alive):
            return
        for n in np.unique(leaf):
            rows = alive[leaf == n]
            span = slice(tree["begin"][n], tree["end"][n])
            scores = queries[rows] @ tree["vectors"][span].T
            there = np.broadcast_to(tree["ids"][span], scores.shape)
            scores = np.where(there == ids[rows, None], LOWEST, scores)
            scores, there = np.hstack([best[rows], scores]), np.hstack([found[rows], there])
            order = np.lexsort((there, -scores))[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(there, order, 1)


LOWEST = np.iinfo(np.int64).min + 1
NOBODY = np.iinfo(np.int64).max


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(raw: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(raw)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", value: str = "embedding", scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, the match's ``key`` and the ``score`` of the ``k`` best other rows of each query.

    Components count as floor(scale * x). Scores are their integer inner products; ties go to the smaller
    key. Rows with a null key, a null vector, or null, infinite or NaN components take no part; vectors of
    different lengths do not meet. Rows that repeat a key count once, with the first vector in order.
    A query with fewer partners gets them all. An empty table gives an empty result.
    """
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = stored(
        vectors.select(F.col(key).cast("long").alias("id"), F.col(value).cast("array<double>").alias("v"), is_query.alias("query"))
        .where(F.col("id").isNotNull() & sound)
        .select("id", "query", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")).withColumn("size", F.size("v")),
        "whole-vectors",
    )
    shapes = whole.groupBy("size").agg(F.count("*").alias("n"), F.count_if("query").alias("q")).collect()
    shards = {r["size"]: -(-r.n // SHARD) for r in shapes}
    blocks = {r["size"]: -(-r.q // QUERIES) for r in shapes}
    if not shapes:
        return whole.selectExpr("id AS query_id", "1 AS rank", f"id AS {key}", "id AS score")

    def number(of: dict[int, int]) -> Column:
        count = F.coalesce(F.create_map(*(F.lit(x) for pair in of.items() for x in pair))[F.col("size")], F.lit(1))
        return F.pmod(F.xxhash64("id"), F.greatest(count, F.lit(1))).cast("long")

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        raw = _packed(**build_tree(rows["id"].to_numpy(), np.array(rows["v"].tolist(), dtype=np.int64)))
        return pd.DataFrame({"size": rows["size"].iloc[:1], "shard": rows["shard"].iloc[:1], "tree": [raw]})

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        raw = _packed(ids=rows["id"].to_numpy(), vectors=np.array(rows["v"].tolist(), dtype=np.int64))
        return pd.DataFrame({"size": rows["size"].iloc[:1], "block": rows["block"].iloc[:1], "queries": [raw]})

    trees = stored(whole.withColumn("shard", number(shards)).groupBy("size", "shard").applyInPandas(tree, "size int, shard long, tree binary"), "trees")
    queries = whole.where("query").withColumn("block", number(blocks)).groupBy("size", "block").applyInPandas(block, "size int, block long, queries binary")
    rounds = F.create_map(*(F.lit(x) for n, s in shards.items() for x in (n, -(-s // ROUND))))[F.col("size")]
    asked = queries.withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), (rounds - 1).cast("long"))))
    blocks_of = F.create_map(*(F.lit(x) for n, b in blocks.items() for x in (n, max(b, 1))))[F.col("size")]
    offered = trees.withColumn("round", F.floor(F.col("shard") / ROUND)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (blocks_of - 1).cast("long"))))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if asked.empty or offered.empty:
            return pd.DataFrame(columns=columns, dtype="int64")
        given = _unpacked(asked["queries"].iloc[0])
        ids, vectors = given["ids"], given["vectors"]
        best, found = np.full((len(ids), k), LOWEST), np.full((len(ids), k), NOBODY)
        for raw in offered.sort_values("shard")["tree"]:
            part = _unpacked(raw)
            # Products of small integers are exact as floating-point numbers, which multiply faster.
            if float(np.abs(vectors).max(initial=0)) * np.abs(part["vectors"]).max(initial=0) * vectors.shape[1] < 2**52:
                wide, kept = best.astype(float), found
                search_tree({n: a.astype(float) if n in ("vectors", "low", "high") else a for n, a in part.items()}, ids, vectors.astype(float), wide, kept)
                best = np.where(kept == NOBODY, LOWEST, wide.clip(-(2.0**62), 2.0**62).astype(np.int64))
            else:
                search_tree(part, ids, vectors, best, found)
        row, place = np.nonzero(found != NOBODY)
        return pd.DataFrame({"query_id": ids[row], "id": found[row, place], "score": best[row, place]})

    keys = ["size", "round", "block"]
    met = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
