"""Packing documents into as few fixed-size token sequences as possible.

The plan depends only on how many pieces there are of each length, at most one number per length, so
it is made on the driver whatever the size of the corpus. It is a branch-and-bound over bin
completions: the largest piece left is put together with undominated fillings in turn, and a branch
ends when its waste shows that it cannot beat the best plan so far. Best fit gives the first plan to beat. Spark then gives every
piece its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.common import read_table, stored
from flightops.llm.tokens import OUTPUT_BYTES, BytePairs, RankEncoder, blocks, tokenizer_path

# A filling as pairs of a length and how many pieces of it; a step of a plan repeats one filling.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]
T = TypeVar("T")


def _reachable(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """For each number of ``lengths`` taken into use, a bit per sum up to ``room`` that their pieces can add up to."""
    sums, mask = [1], (1 << (room + 1)) - 1
    for n in lengths:
        total, left, step = sums[-1], min(counts[n], room // n), 1
        while left > 0:
            take = min(step, left)
            total |= (total << (take * n)) & mask
            left, step = left - take, step * 2
        sums.append(total)
    return sums


def best_fit_filling(counts: dict[int, int], room: int) -> Filling:
    """The largest piece that fits, again and again."""
    filling = []
    for n in sorted((n for n in counts if n <= room), reverse=True):
        if k := min(counts[n], room // n):
            filling.append((n, k))
            room -= n * k
    return tuple(filling)


def fullest_filling(counts: dict[int, int], room: int, even: bool) -> Filling:
    """A filling that leaves the least room: with the largest piece possible, or the largest smallest piece if ``even``."""
    lengths = sorted((n for n in counts if n <= room), reverse=not even)
    # Sums of the pieces that are still to come after each length.
    sums = _reachable(counts, lengths[::-1], room)[::-1]
    filling, rest = [], sums[0].bit_length() - 1
    for i, n in enumerate(lengths):
        if not rest:
            break
        most = min(counts[n], rest // n)
        if even and sums[i + 1] >> rest & 1:
            continue
        k = next(k for k in (range(1, most + 1) if even else range(most, -1, -1)) if sums[i + 1] >> (rest - k * n) & 1)
        if k:
            filling.append((n, k))
            rest -= k * n
    return tuple(filling)


def dominated(filling: Filling, counts: dict[int, int], room: int) -> bool:
    """Whether one unused piece could replace some pieces of the filling that are together no larger.

    Those pieces are then easier to place elsewhere than the one, so the filling need not be tried.
    """
    used, slack = dict(filling), room - sum(n * k for n, k in filling)
    for x in (n for n, c in counts.items() if c > used.get(n, 0)):
        smaller = {n: k for n, k in filling if n < x}
        if _reachable(smaller, list(smaller), x)[-1] >> max(x - slack, 0):
            return True
    return False


def undominated_fillings(counts: dict[int, int], room: int) -> Iterator[Filling]:
    """Every filling that is not dominated, fullest first."""
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    sums = _reachable(counts, lengths[::-1], room)[::-1]

    def exactly(rest: int, i: int) -> Iterator[Filling]:
        if not rest:
            yield ()
        elif sums[i] >> rest & 1:
            n = lengths[i]
            for k in range(min(counts[n], rest // n), -1, -1):
                for more in exactly(rest - k * n, i + 1):
                    yield ((n, k), *more) if k else more

    for full in range(room, -1, -1):
        yield from (f for f in exactly(full, 0) if not dominated(f, counts, room))


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """No plan has fewer sequences: all tokens need room, and no two pieces over half a sequence share one."""
    return max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))


def _use(counts: dict[int, int], filling: Filling, repeat: bool) -> tuple[Filling, int, dict[int, int]]:
    """Put ``filling`` around the largest piece: once, or in as many sequences as there are pieces for."""
    largest, need = max(counts), dict(filling)
    need[largest] = need.get(largest, 0) + 1
    times = min(counts[n] // k for n, k in need.items()) if repeat else 1
    left = {n: c - times * need.get(n, 0) for n, c in counts.items()}
    return tuple(sorted(need.items(), reverse=True)), times, {n: c for n, c in left.items() if c}


def _around_largest(fill: Callable[[dict[int, int], int], T], counts: dict[int, int], capacity: int) -> T:
    largest = max(counts)
    return fill({n: c - (n == largest) for n, c in counts.items() if c > (n == largest)}, capacity - largest)


def _better_plan(
    counts: dict[int, int], capacity: int, fewest: int, fillings: Callable[[dict[int, int], int], Iterator[Filling]], repeat: bool, steps: int
) -> Plan | None:
    """The first plan found with fewer than ``fewest`` sequences, if any within ``steps`` steps.

    A branch ends at the first filling whose waste rules out such a plan, as those after it are no fuller.
    """
    path = [(counts, None, 0, _around_largest(fillings, counts, capacity))]
    while path and steps:
        left, _, used, untried = path[-1]
        filling = next(untried, None)
        steps -= 1
        if filling is None:
            path.pop()
            continue
        made, times, rest = _use(left, filling, repeat)
        if used + times + fewest_possible(rest, capacity) >= fewest:
            path.pop()
        elif rest:
            path.append((rest, (made, times), used + times, _around_largest(fillings, rest, capacity)))
        else:
            return [*(step for _, step, _, _ in path if step), (made, times)]
    return None


def plan_sequences(counts: dict[int, int], capacity: int, dives: int = 24, steps: int = 2000) -> Plan:
    """Fillings, and how often to use each, that hold all pieces.

    Best fit gives the first plan. Dives then repeat fillings as often as they can, each with its own mix
    of three kinds that are never dominated: best fit, and the two fullest. At last all undominated fillings
    are tried one sequence at a time. Each of these searches has ``steps`` steps at most, which is enough to
    prove the fewest sequences for some dozen pieces. All of it ends as soon as a plan meets the lower bound.
    """
    best: Plan = []
    left = counts
    while left:
        filling, times, left = _use(left, _around_largest(best_fit_filling, left, capacity), repeat=True)
        best.append((filling, times))
    bound, used = fewest_possible(counts, capacity), lambda: sum(times for _, times in best)
    for dive in range(dives):
        if used() <= bound:
            return best
        draw = random.Random(dive)
        loose, even = draw.random() ** 2, draw.random()

        def mixed(left: dict[int, int], room: int) -> Iterator[Filling]:
            first = draw.random() < even
            if draw.random() < loose:
                yield best_fit_filling(left, room)
            yield fullest_filling(left, room, first)
            yield fullest_filling(left, room, not first)

        best = _better_plan(counts, capacity, used(), mixed, True, steps) or best
    while used() > bound and (better := _better_plan(counts, capacity, used(), undominated_fillings, False, steps)):
        best = better
    return best


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2, text: str = "text") -> DataFrame:
    """One row per piece of each document's tokens: ``piece``, ``start``, ``length`` and ``ids``, before the other columns.

    A null or empty text is the ``end`` token alone. Only documents longer than ``capacity`` are cut,
    into full pieces after a first one that takes the remainder. Columns with the four names are replaced.
    """

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, last = RankEncoder(BytePairs(tokenizer)), np.array([end], dtype="<u4").tobytes()
        for texts in batches:
            for block in blocks((ids + last for ids in encoder.encode(texts)), len, OUTPUT_BYTES):
                yield pd.Series([pieces_of(ids) for ids in block])

    def pieces_of(ids: bytes) -> list[dict]:
        size = len(ids) // 4
        edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
        return [{"piece": n, "start": a, "length": b - a, "ids": ids[4 * a : 4 * b]} for n, (a, b) in enumerate(zip(edges, edges[1:]))]

    names = {"piece", "start", "length", "ids"}
    others = [c for c in docs.columns if c not in names]
    return docs.select(F.explode(cut(F.col(text))).alias("_cut"), *others).select("_cut.*", *(c for c in others if c != text))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; needs a column ``length`` from 1 to ``capacity``.

    Ranks are counted per task and length, so that no length, however common, gathers in one place. The
    columns ``_task`` and ``_rank`` are the operator's own.
    """

    @F.pandas_udf("long")
    def rank_in_task(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for lengths in batches:
            yield lengths.groupby(lengths).cumcount() + seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)

    ranked = stored(pieces.withColumns({"_task": F.spark_partition_id(), "_rank": rank_in_task.asNondeterministic()("length")}), "pieces")
    by_task = ranked.groupBy("length", "_task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_task.select("length", "_task", F.coalesce(before, F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each length, the ranks from which another filling takes over.
    starts: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    used, sequence = dict.fromkeys(counts, 0), 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for n, k in filling:
            starts[n].append((used[n], k, sequence, offset))
            used[n] += k * times
            offset += k * n
        sequence += times
    tables = {n: np.array(rows, dtype=np.int64).T for n, rows in starts.items()}

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), dtype=np.int64)
        for n, rows in length.groupby(length).indices.items():
            ranks = rank.to_numpy()[rows]
            first, k, sequences, offsets = tables[n]
            step = np.searchsorted(first, ranks, side="right") - 1
            turn = ranks - first[step]
            out[:, rows] = sequences[step] + turn // k[step], offsets[step] + turn % k[step] * n
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return (
        ranked.join(offsets, ["length", "_task"])
        .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
        .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
        .drop("_place", "_task", "_rank", "_before")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_corpus(read_table(spark, folder, "documents"), tokenizer_path())


def pack_corpus(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Cut and pack ``docs``; each piece carries the CRC-32 of its ids instead of the ids."""
    pieces = cut_documents(docs.select("doc_id", "text"), tokenizer, capacity)
    digested = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digested, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
