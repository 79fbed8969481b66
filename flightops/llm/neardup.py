"""Near-duplicate documents through a forest of sorted MinHash signatures.

Each document becomes the set of its word shingles, and each set a MinHash signature. A tree of the
forest sorts all signatures by their values in an order of its own, so that similar documents become
neighbours with a long common prefix. A run of neighbours that share the first few values is a region;
a region with too many documents is split by its next values, as deep as it takes. Within a region the
signatures pick the pairs worth a look. Full shingle sets confirm every link before it counts.

Where documents are too crowded for that, as in large families of pages from one template, an exact join
on their rarest shingles finds the links that are left.

Documents with equal sets are one node throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import read_table, stored, texts_of, words_of
from flightops.llm.links import components

HASHES = 128  # values in a signature
TREES = 14
DEPTH = 3  # values that all documents of a region share at least
REGION = 512  # documents in a region before it is split deeper
NEIGHBOURS = 4  # uncertain candidates per document and region


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    ASCII letters count as lower case. A text with fewer words is one shingle; one without words has none.
    """
    found = words_of(text)
    if not found:
        return np.zeros(0, dtype=np.uint64)
    raw = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(size, len(raw))
    mixed = np.full(len(raw) - size + 1, len(raw) if len(raw) < size else size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ raw[i : len(raw) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``len(factors)`` hash functions over the set, as 32-bit integers."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(hashes), 4096):
        np.minimum(low, (hashes[first : first + 4096, None] * factors).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def describe(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key as ``id``, ``n_shingles``, a 128-bit ``digest`` of the set, and the ``signature``."""

    @F.pandas_udf("struct<n_shingles:long,digest:binary,signature:binary>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import hashlib

        factors = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for texts in batches:
            rows = []
            for t in texts:
                h = shingle_hashes(t, size)
                rows.append((len(h), hashlib.blake2b(h.tobytes(), digest_size=16).digest(), signature(h, factors).tobytes()) if len(h) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return docs.select(F.col(key).alias("id"), measure(F.col(text)).alias("m")).select("id", "m.*")


def _pairs_of_region(ids: np.ndarray, values: np.ndarray, likely: float) -> Iterator[tuple[int, int]]:
    """Pairs of a region that may be linked, few enough to keep their number near that of its documents.

    Pairs that agree so well that they are linked almost surely only need to span their group. Of the
    others, each document keeps its best candidates outside its group. A document with more partners than
    these is crowded and also comes paired with itself, so that no link hangs on an unconfirmed one.
    """
    n = len(ids)
    same = np.zeros((n, n), dtype=np.uint8)
    for column in values.T:
        same += column[:, None] == column[None, :]
    left, right = np.nonzero(np.triu(same >= likely * values.shape[1], 1))
    agree = same[left, right]
    order = np.argsort(-agree.astype(int), kind="stable")
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    sure, tried, crowded = 0.93 * values.shape[1], [0] * n, set()
    for i, j, a in zip(left[order].tolist(), right[order].tolist(), agree[order].tolist()):
        x, y = find(i), find(j)
        if x == y:
            crowded |= {i, j}
            continue
        if a >= sure:
            root[x] = y
        elif min(tried[i], tried[j]) >= NEIGHBOURS:
            crowded |= {i, j}
            continue
        else:
            tried[i] += 1
            tried[j] += 1
        yield ids[i], ids[j]
    yield from ((ids[i], ids[i]) for i in crowded)


def _overfull(keys: np.ndarray, begun: bool, open_end: bool) -> np.ndarray:
    """Per sorted signature, whether its region is too long to compare all pairs, or is not all here.

    ``begun`` and ``open_end`` tell that the first and the last region may have more documents elsewhere.
    """
    edges = np.flatnonzero((keys[1:, : DEPTH + 1] != keys[:-1, : DEPTH + 1]).any(axis=1)) + 1
    lengths = np.diff([0, *edges.tolist(), len(keys)])
    over = lengths > REGION
    over[0] |= begun
    over[-1] |= open_end
    return np.repeat(over, lengths)


def _regions(keys: np.ndarray, depth: int = DEPTH) -> Iterator[slice]:
    """Runs of sorted signatures that share at least ``depth`` values, each split deeper if it is too long."""
    changes = np.flatnonzero((keys[1:, :depth] != keys[:-1, :depth]).any(axis=1)) + 1
    for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(keys)]):
        if b - a <= REGION:
            if b - a > 1:
                yield slice(a, b)
        elif depth < keys.shape[1]:
            for part in _regions(keys[a:b], depth + 1):
                yield slice(a + part.start, a + part.stop)
            # Neighbours on both sides of a deeper split still meet.
            for start in range(a, b - 1, REGION // 2):
                yield slice(start, min(b, start + REGION))
        else:
            for start in range(a, b - 1, REGION // 2):
                yield slice(start, min(b, start + REGION))


def candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes that some tree of the forest puts close together.

    A node that may have more partners than these is also paired with itself: ``a = b``.
    The trees are sorted by range, so a region of any size is spread over as many tasks as it needs.
    """
    orders = [np.random.default_rng(100 + t).permutation(HASHES)[:8] for t in range(TREES)]
    # Four bits of each value are enough to compare neighbours; one in 16 agrees by chance.
    agree = similarity + (1 - similarity) / 16
    likely = agree - 4 * (agree * (1 - agree) / HASHES) ** 0.5

    @F.pandas_udf("array<binary>")
    def sort_keys(signatures: pd.Series) -> pd.Series:
        values = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, HASHES)
        keys = [np.ascontiguousarray(values[:, order].astype(">u4")) for order in orders]
        return pd.Series([[bytes([t]) + k[row].tobytes() for t, k in enumerate(keys)] for row in range(len(values))])

    @F.pandas_udf("binary")
    def short(signatures: pd.Series) -> pd.Series:
        values = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, HASHES)
        return pd.Series([row.tobytes() for row in (values[:, ::2] & 15 | (values[:, 1::2] & 15) << 4).astype(np.uint8)])

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, begun = None, True
        for frame in _and_last(frames):
            last = frame is None
            rest = frame if rest is None else rest if last else pd.concat([rest, frame], ignore_index=True)
            if rest is None or not len(rest):
                continue
            raw = np.frombuffer(b"".join(rest["key"]), dtype=np.uint8).reshape(len(rest), -1)
            keys = np.column_stack([raw[:, 0].astype(np.uint32), raw[:, 1:].copy().view(">u4")])
            ids = rest["id"].to_numpy()
            packed = np.frombuffer(b"".join(rest["short"]), dtype=np.uint8).reshape(len(rest), -1)
            values = np.hstack([packed & 15, packed >> 4])
            # The last region may go on in the next batch; a very long one is taken in parts that overlap.
            end = len(keys)
            if not last:
                open_run = (keys[:, : DEPTH + 1] == keys[-1, : DEPTH + 1]).all(axis=1)
                end = int(np.argmax(open_run))
                if len(keys) - end > 8 * REGION:
                    end = len(keys)
            pairs = {(min(p), max(p)) for run in _regions(keys[:end], DEPTH + 1) for p in _pairs_of_region(ids[run], values[run], likely)}
            pairs |= {(i, i) for i in ids[:end][_overfull(keys[:end], begun, last)]}
            yield pd.DataFrame(list(pairs), columns=["a", "b"], dtype="int64")
            begun = end == len(keys) or begun and end == 0
            rest = rest.iloc[end if end < len(keys) else max(0, len(keys) - REGION // 2) :] if not last else None

    rows = nodes.select("id", F.explode(sort_keys("signature")).alias("key"), short("signature").alias("short"))
    return rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInPandas(meet, "a long, b long").distinct()


def _and_last(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def rare_pairs(docs: DataFrame, crowded: DataFrame, size: int, similarity: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Distinct pairs ``a < b`` with every pair of this similarity between different components of ``crowded``.

    ``crowded`` has the columns ``id`` and ``component``. All sets are put in one order: shingles of a
    single component, then the others from rare to frequent. What follows a pair's first common shingle
    bounds what the two sets share, so similar sets meet in a shingle near the start of both. Pages of one
    template don't meet there, as their own shingles come first.
    """
    percent = round(100 * similarity)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start : start + 256]
                sets = [shingle_hashes(t, size) for t in part["text"]]
                n = np.array([len(x) for x in sets], dtype=np.int64)
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), n), "component": np.repeat(part["component"].to_numpy(), n),
                    "n": np.repeat(n, n), "shingle": np.concatenate(sets).view(np.int64),
                })

    texts = texts_of(docs, crowded, key, text).select("id", "component", "text")
    rows = stored(texts.mapInPandas(spread, "id long, component long, n long, shingle long"), "shingles")
    between = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    ordered = rows.join(between.select("shingle", "found"), "shingle").groupBy("id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("order")
    )
    # ``rest`` counts the shingles from this one on.
    places = ordered.select("id", "component", "n", F.size("order").alias("size"), F.posexplode("order").alias("i", "x")).select(
        "id", "component", "n", (F.col("size") - F.col("i")).cast("long").alias("rest"), "x.shingle"
    )
    places = stored(places.where(F.col("rest") * 100 >= F.col("n") * percent), "rare-shingles")
    short = places.where(F.col("rest") * (100 + percent) >= F.col("n") * (2 * percent)).alias("s")
    meet = f"""s.shingle = l.shingle AND s.component <> l.component AND (s.n < l.n OR s.n = l.n AND s.id < l.id)
        AND least(s.rest, l.rest) * {100 + percent} >= (s.n + l.n) * {percent}"""
    return short.join(places.alias("l"), F.expr(meet)).select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, similarity: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pairs whose full shingle sets have at least this Jaccard similarity."""
    percent = round(100 * similarity)

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, size).tobytes() for t in texts])

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out)

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(texts_of(docs, wanted, key, text).select("id", full_set("text").alias("set")), "shingle-sets")
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(linked("set_a", "set_b")).select("a", "b")
    )


def group_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``component_id`` (smallest key of its group) and ``kept``.

    ``key`` is a column of integers. A null or empty text has no shingles and is linked with nothing;
    rows with a null key have a null group and are kept. Rows that repeat a key are grouped by the first
    row's set and each gives a row. Other columns do not matter; an empty table gives an empty result.
    """
    described = stored(describe(docs, size, key, text).withColumn("id", F.col("id").cast("long")), "described")
    nodes = stored(
        described.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "nodes"
    )
    pairs = stored(candidates(nodes, similarity), "candidates")
    links = stored(confirmed(pairs.where("a < b"), docs, size, similarity, key, text), "confirmed")
    groups = components(links)
    crowded = pairs.where("a = b").select(F.col("a").alias("id"))
    if not crowded.isEmpty():
        crowded = stored(crowded.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "crowded")
        more = stored(rare_pairs(docs, crowded, size, similarity, key, text), "rare-pairs")
        groups = components(links.union(confirmed(more, docs, size, similarity, key, text)))
    grouped = nodes.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return described.drop("signature").join(grouped, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their four-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), size=4)
