"""Exact similarity join of documents by the word shingles that they share.

For each set of shingles, an inverted index tells how many of them each other set has. The lists of all its
shingles are counted together, so that a thousand edited copies of one text, which share nearly everything,
take little longer than other sets.

The index is never held in one place. A set that lacks shared shingles has no partner and drops out first.
The others fall into islands, groups that share none of the rare shingles by which partners meet, and a
task searches the islands of a few hundred sets. An island too large for that, such as the edited copies of
one text, is dealt out at random: most copies then link within their part, and what remains to be found
lies between the groups so formed. Whatever is still too large after some rounds is searched part by part.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import maybe_in, read_table, stored
from flightops.llm.links import components
from flightops.llm.neardup import shingle_hashes

PART = 1024  # sets that a task searches at once, about
ROUNDS = 3  # random deals of large islands before they are searched part by part
COUNTED = 1 << 20  # entries of inverted lists that are counted at once


def linked_sets(sets: list[np.ndarray], groups: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of this similarity, enough to connect all that are linked; ``groups`` are connected already."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(places, kind="stable")
    lists = np.repeat(np.arange(len(sets)), sizes)[order]  # the inverted lists, end to end
    heads = (np.cumsum(counts) - counts)[places]  # where the list of each entry starts
    before = np.empty_like(order)  # how many earlier sets have the shingle
    before[order] = np.arange(len(order))
    before -= heads
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    first: dict[int, int] = {}
    for i, g in enumerate(groups):
        root[i] = first.setdefault(g, i)
    step = max(1, COUNTED // len(sets))
    for i, end in enumerate(ends):
        found = np.arange(end - sizes[i], end)
        found = found[before[found] > 0]
        if 100 * len(found) < percent * sizes[i]:
            continue
        shared = np.zeros(len(sets), dtype=np.int64)
        for at in range(0, len(found), step):
            some = found[at : at + step]
            length = before[some]
            starts = np.repeat(heads[some] - np.cumsum(length) + length, length)
            shared += np.bincount(lists[starts + np.arange(len(starts))], minlength=len(sets))
        for j in np.flatnonzero((100 + percent) * shared[:i] >= percent * (sizes[i] + sizes[:i])).tolist():
            if find(i) != find(j):
                root[find(i)] = find(j)
                yield i, j


def _pieces(frames: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The rows in small frames, so that a task holds few sets at once."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]


def _digest(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def _described(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """Per document a number, ``node``, its set's size and digest, and the smallest quarter of the set, see :func:`_shared`."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _pieces(frames):
            sets = [shingle_hashes(t, size) for t in part["text"]]
            yield pd.DataFrame({
                "id": part["id"], "n_shingles": [len(h) for h in sets], "digest": [_digest(h) for h in sets],
                "start": [h[: len(h) // 5 + max(1, len(h) // 20)].view(np.int64) for h in sets],
            })

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = texts.mapInPandas(measure, "id long, n_shingles long, digest binary, start array<long>")
    return found.withColumn("node", F.monotonically_increasing_id())


def _shared(described: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes with enough shingles in common with others to have a partner at four fifths or more.

    Linked sets lack at most a fifth of their shingles in each other. The first twentieth of what they
    share, in the order of the hashes, is thus within the first quarter of both.
    """
    starts = described.select("node", F.xxhash64("digest").alias("set"), F.explode("start").alias("shingle"))
    common = starts.groupBy("shingle").agg(F.min("set").alias("x"), F.max("set").alias("y")).where("x <> y").select("shingle")
    found = starts.select("node", "shingle").join(common, "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("found"))
    return nodes.join(found, "node").where(F.col("found") >= F.greatest(F.lit(1), F.floor(F.col("n_shingles") * 0.04))).drop("found")


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``node`` and the whole ``shingles`` of each node."""

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _pieces(frames):
            sets = [shingle_hashes(t, size) for t in part["text"]]
            rows = pd.DataFrame({"node": part["node"], "shingles": [h.view(np.int64) for h in sets]})
            yield rows[[_digest(h) == d for h, d in zip(sets, part["digest"])]]

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    met = texts.where(maybe_in(nodes)("id")).join(nodes.select("id", "node", "digest"), "id")
    return met.select("node", "digest", "text").mapInPandas(whole, "node long, shingles array<long>").dropDuplicates(["node"])


def _islands(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``island`` of each set that may have a partner outside its component.

    Only shingles found in several components count, from rare to frequent. What follows a pair's first
    common shingle bounds what the two share, so partners meet in a shingle near the start of both.
    """
    rows = sets.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    between = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    ordered = rows.join(between.select("shingle", "found"), "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("order"))
    spare = F.size("order") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    starts = stored(ordered.where(spare > 0).select("node", F.explode(F.slice("order", F.lit(1), spare)).alias("x")).select("node", "x.shingle"), "starts")
    first = starts.groupBy("shingle").agg(F.min("node").alias("first"))
    met = starts.join(first, "shingle").where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    return components(met).toDF("node", "island")


def _search(dealt: DataFrame, percent: int) -> DataFrame:
    """Links within each ``part``."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        pairs = [*linked_sets(list(rows["shingles"]), rows["component"].tolist(), percent)]
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return dealt.groupBy("part").applyInPandas(links, "a long, b long")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all nodes which pairs of this similarity connect."""
    labelled, links = sets.withColumn("component", F.col("node")), None
    for turn in range(ROUNDS + 1):
        islands = _islands(labelled, percent)
        sizes = islands.groupBy("island").agg(F.count(F.lit(1)).alias("n"))
        placed = stored(labelled.join(islands.join(sizes, "island"), "node"), "islands")
        parts = F.ceil(F.col("n") / PART)
        large = parts > 1
        deal = F.pmod(F.xxhash64("node", F.lit(turn)), parts)
        together = F.pmod(F.xxhash64("island"), F.lit(-(-placed.count() // PART) or 1))
        small = placed.where(~large).withColumn("part", F.array(F.lit(-1), together))
        if turn < ROUNDS:
            rest = placed.where(large).withColumn("part", F.array("island", deal))
        else:
            other = placed.where(large).withColumn("deal", deal).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            rest = other.withColumn("part", F.array("island", F.least("deal", "other"), F.greatest("deal", "other")))
        found = stored(_search(small.unionByName(rest, allowMissingColumns=True), percent), "set-links")
        links = found if links is None else links.union(found)
        if placed.where(large).isEmpty():
            break
        labels = components(links).toDF("node", "label")
        labelled = stored(placed.where(large).select("node", "shingles").join(labels, "node", "left").select("node", "shingles", F.coalesce("label", "node").alias("component")), "labelled")
    return links


def group_by_overlap(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Documents are linked if their sets of shingles have a Jaccard similarity of ``percent`` or more, at
    least 80. ``key`` is a column of integers. A null or empty text has no shingles and is linked with
    nothing; a null key stays null unless the row is linked with others. Rows that repeat a key are judged
    by their own texts. Other columns do not matter; an empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("the search for partners holds from 80 percent on")
    described = stored(_described(docs, size, key, text), "described")
    nodes = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"))
    nodes = stored(nodes, "nodes")
    shared = stored(_shared(described, nodes), "shared")
    labels = components(_links(stored(_full_sets(docs, shared, size, key, text), "sets"), percent))
    grouped = nodes.select("digest", "id", "node").join(labels.toDF("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "component").select("digest", "component_id")
    return described.drop("start", "node").join(found, "digest", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return group_by_overlap(read_table(spark, folder, "documents"))
