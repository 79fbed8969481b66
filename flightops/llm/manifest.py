"""Tamper-evident manifest of a dataset: a hash tree whose parents keep their hash states.

Every record has a digest. The digests of a group, in key order, are hashed together in runs of
``fanout`` until one is left, the group's subroot; the subroots give the root in the same way. A parent
keeps a copy of its hash state before each child slot. To see what a changed record does to the root, each
parent on its way up resumes the state before the record's slot, with the new digest and the siblings to
its right only.

The tree is cut into blocks of a few thousand neighbours. A task holds one block and the way from there
up to the root, so groups of any size are spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.common import numbered, stored

BLOCK = 4096  # nodes that a task holds at once, about
WAY = "array<struct<left:string,right:string>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256, in lower-case hex, of a record: each value as byte count, colon and text, or a dash if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """Parents over a row of neighbouring digests, up to one node or for a given number of levels."""

    def __init__(self, nodes: list[str], fanout: int, levels: int | None = None):
        self.fanout, self.rows, self.states = fanout, [[n.encode() for n in nodes]], []
        while len(self.states) != levels if levels is not None else len(self.rows[-1]) > 1:
            row, states, parents = self.rows[-1], [], []
            for first in range(0, len(row), fanout):
                state = hashlib.sha256()
                for child in row[first : first + fanout]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(parents)

    @property
    def root(self) -> str:
        return self.rows[-1][0].decode()

    def siblings(self, place: int) -> Iterator[tuple[bytes, bytes]]:
        """For each parent above a node, the digests to the left and to the right of the way up."""
        for row in self.rows[:-1]:
            first = place - place % self.fanout
            yield b"".join(row[first:place]), b"".join(row[place + 1 : first + self.fanout])
            place //= self.fanout

    def fold(self, place: int, digest: bytes) -> bytes:
        """The root with another digest at this place."""
        for row, states in zip(self.rows, self.states):
            state = states[place].copy()
            state.update(digest)
            state.update(b"".join(row[place + 1 : place - place % self.fanout + self.fanout]))
            digest, place = state.hexdigest().encode(), place // self.fanout
        return digest


class Upward:
    """The way from a block up to the root, with the hash states kept before the block's slots."""

    def __init__(self, way: list[dict]):
        self.siblings = "".join(step["left"] + step["right"] for step in way).encode()
        self.steps = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in way]

    def fold(self, digest: bytes) -> bytes:
        for before, right in self.steps:
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        return digest


def _levels(fanout: int) -> int:
    """Levels of a block that is not a group's only one."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    return levels


def _in_blocks(nodes: DataFrame, fanout: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per block: ``group``, its number ``block``, ``nodes`` in order, and ``levels`` (null: up to one node)."""
    levels = _levels(fanout)
    width = fanout**levels
    alone = F.max("total") <= width
    return nodes.groupBy("group", F.floor(F.col("position") / width).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *carried))).alias("nodes"),
        F.ceil(F.max("total") / width).alias("total"), F.when(~alone, levels).alias("levels"),
    )


def _parents(blocks: DataFrame, fanout: int) -> DataFrame:
    """The blocks as nodes of the level above them."""

    @F.pandas_udf("string")
    def top(digests: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([Subtree(list(d), fanout, None if pd.isna(n) else int(n)).root for d, n in zip(digests, levels)])

    return stored(blocks.select("group", F.col("block").alias("position"), "total", top("nodes.digest", "levels").alias("digest")), "parents")


def _ways(nodes: DataFrame, fanout: int) -> DataFrame:
    """Per node of ``group``, ``position``, ``total`` and ``digest``: its ``way`` to the group's ``root``."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("group", "position", F.array().cast(WAY).alias("way"), F.col("digest").alias("root"))

    @F.pandas_udf(f"array<{WAY}>")
    def steps(digests: pd.Series, levels: pd.Series) -> pd.Series:
        out = []
        for d, n in zip(digests, levels):
            tree = Subtree(list(d), fanout, None if pd.isna(n) else int(n))
            out.append([[{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] for i in range(len(d))])
        return pd.Series(out)

    blocks = stored(_in_blocks(nodes, fanout), "blocks")
    above = _ways(_parents(blocks, fanout), fanout).toDF("_group", "_block", "above", "root")
    inside = blocks.select("group", "block", F.explode(F.arrays_zip(F.col("nodes.position").alias("position"), steps("nodes.digest", "levels").alias("way"))).alias("n"))
    met = inside.join(above, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
    return met.select("group", "n.position", F.concat("n.way", "above").alias("way"), "root")


def check_manifest(records: DataFrame, key: str, group: str, leaf: str = "leaf", found: str = "found", fanout: int = 2) -> DataFrame:
    """Per record: ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` is the digest on record and ``found`` the one that a later look at the data gives, both from
    :func:`record_digest`. The proof is the digest of all siblings on the record's way up; the folded root
    is what the root would be with ``found`` in place of ``leaf`` alone, and ``verified`` tells that nothing
    changed.

    Records are ordered by key within their group, null keys first and equal keys by digest; null is a group
    of its own, before all others. Repeated records each have a leaf. Other columns do not matter; an
    empty table gives an empty result.
    """
    rows = stored(records.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(leaf).alias("digest"), F.col(found).alias("found")), "leaves")
    leaves = numbered(rows, ["group"], ["key", "digest", "found"], "sorted-leaves")

    @F.pandas_udf("array<struct<proof:string,folded:string>>")
    def checked(digests: pd.Series, others: pd.Series, levels: pd.Series, ways: pd.Series) -> pd.Series:
        out = []
        for d, other, n, way in zip(digests, others, levels, ways):
            tree, up = Subtree(list(d), fanout, None if pd.isna(n) else int(n)), Upward(way)
            out.append([
                {
                    "proof": hashlib.sha256(b"".join(a + b for a, b in tree.siblings(i)) + up.siblings).hexdigest(),
                    "folded": up.fold(tree.fold(i, new.encode())).decode(),
                }
                for i, new in enumerate(other)
            ])
        return pd.Series(out)

    blocks = stored(_in_blocks(leaves, fanout, ("key", "found")), "leaf-blocks")
    inside = stored(_ways(_parents(blocks, fanout), fanout), "ways")
    subroots = stored(inside.where("position = 0").select("group", F.col("root").alias("digest")), "subroots")
    ordered = numbered(subroots.withColumn("all", F.lit(0)), ["all"], ["group"], "sorted-subroots")
    across = _ways(ordered.select(F.lit(0).alias("group"), "position", "total", "digest"), fanout)
    tops = ordered.select(F.col("group").alias("_top"), "position").join(across.drop("group").toDF("position", "rest", "all_root"), "position")
    way = inside.join(tops.drop("position"), F.col("group").eqNullSafe(F.col("_top"))).select(
        F.col("group").alias("_group"), F.col("position").alias("_block"), F.concat("way", "rest").alias("way"), F.col("root").alias("subroot"), F.col("all_root").alias("root")
    )
    met = blocks.join(way, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
    each = met.select("subroot", "root", F.explode(F.arrays_zip(
        F.col("nodes.key").alias("key"), F.col("nodes.digest").alias("leaf"), checked("nodes.digest", "nodes.found", "levels", "way").alias("c")
    )).alias("n"))
    return each.select(
        F.col("n.key").alias(key), "n.leaf", "subroot", "root", F.col("n.c.proof").alias("proof_sha256"), F.col("n.c.folded").alias("folded_root"),
        (F.col("n.c.folded") == F.col("root")).alias("verified"),
    )
