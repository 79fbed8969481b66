"""Repair of damaged conversations at least cost, as a shortest path over the turns.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn. Each
turn may be kept, given another role or deleted, and empty turns may be inserted. The cheapest edits are a
Viterbi path through the few states that such a conversation can be in.

Long conversations are cut into chunks that run in parallel, though each needs the costs of what follows.
Every chunk starts from a guess. Costs soon forget where they started, up to a constant that all states
share, so chunks rerun with their neighbour's result only until nothing but constants changes. From the
costs of all that follows, each edit is then read off in order, the first letter winning a tie; chunks
settle in the same way on the state in which they begin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.common import numbered, stored

CHUNK = 1024  # turns that are read as one
BLANK, SENTENCE_END = r"^[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"
DELETE, CHANGE = 4, 3  # cost of deleting a turn; of a new role, an inserted turn or a truncated one that stays

# What a conversation can be in the middle of, and the state that each role's turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that fits, other than a system turn
NAMES = {"u": "user", "a": "assistant"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in NEEDED:
        costs = [min(c, CHANGE + costs[NEXT[q, NEEDED[q]]]) for q, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])  # cost of ending in each state


def _choices(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in ascending order of their letters, each with its cost and the state after it.

    A turn is the initial of its role, in upper case if truncated, or ``x`` if it has to go.
    """
    yield "D", DELETE, state
    if turn != "x":
        stays = CHANGE if turn.isupper() else 0
        if (state, turn.lower()) in NEXT:
            yield "K", stays, NEXT[state, turn.lower()]
        yield "R", stays + CHANGE, NEXT[state, NEEDED[state]]


@lru_cache(maxsize=4096)
def _before(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from before a turn on, less the least of them, and that least cost."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _choices(turn, q)) for q in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


def costs_before(turns: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from before ``turns`` on, up to a constant, given those from after them on."""
    for turn in reversed(turns):
        after, _ = _before(turn, after)
    return after


def cheapest_edits(turns: str, after: tuple[int, ...], state: int, last: bool) -> tuple[str, int, int, list[list[str]]]:
    """Letters of the edits, their cost, the state at the end, and what to write in place of each turn.

    That is a list of roles for inserted turns and, for the turn itself, ``=`` and its new role, if any.
    """
    ahead = [after]
    for turn in reversed(turns):
        ahead.append(_before(turn, ahead[-1])[0])
    letters, cost, written = [], 0, []

    def insert(to: list[str]) -> None:
        nonlocal state, cost
        to.append(NAMES[NEEDED[state]])
        letters.append("I")
        state, cost = NEXT[state, NEEDED[state]], cost + CHANGE

    for turn in turns:
        here, then = ahead.pop(), ahead[-1]
        less, lines = _before(turn, then)[1], []
        while True:
            found = [c for c in _choices(turn, state) if c[1] + then[c[2]] - less == here[state]]
            if found[:1] and found[0][0] == "D" or here[state] != CHANGE + here[NEXT[state, NEEDED[state]]]:
                break
            insert(lines)
        letter, price, to = found[0]
        if letter != "D":
            lines.append("=" + (NAMES[NEEDED[state]] if letter == "R" else ""))
        letters.append(letter)
        state, cost = to, cost + price
        written.append(lines)
    while last and state not in (START, ASSISTANT):
        insert(written[-1])
    return "".join(letters), cost, state, written


def _settled(chunks: DataFrame, run: Callable[[Column, Column], Column], guess: Column, neighbour: Callable[[str], Column], name: str) -> DataFrame:
    """``chunks`` with what each is ``given``, once that is what its neighbour ``found``.

    A chunk without such a neighbour keeps its first guess, which has to be right. Only chunks that are
    given something new run again.
    """
    order = Window.partitionBy("conv").orderBy("chunk")
    state = chunks.withColumn("given", guess)
    state = stored(state.withColumn("found", run(F.col("turns"), F.col("given"))), name)
    while True:
        met = state.withColumn("met", F.coalesce(neighbour("found").over(order), "given"))
        if met.where("met <> given").isEmpty():
            return state.drop("found")
        again = run(F.when(F.col("met") != F.col("given"), F.col("turns")), F.col("met"))
        state = stored(met.withColumn("found", F.coalesce(again, "found")).withColumn("given", F.col("met")).drop("met"), name)


def _run_costs(turns: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else costs_before(t, tuple(map(int, a))) for t, a in zip(turns, after)])


def _run_state(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else cheapest_edits(t, tuple(map(int, a)), int(s), False)[2] for t, a, s in zip(turns, after, state)], dtype="Int32")


def _run_edits(turns: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(t, tuple(map(int, a)), int(s), bool(z)) for t, a, s, z in zip(turns, after, state, last)]
    return pd.DataFrame([(audit, cost, written) for audit, cost, _, written in found], columns=["audit", "cost", "written"])


def _digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines, joined by line breaks, read as a stream in their order."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, digest = None, None
        for frame in frames:
            done = []
            for number, line in zip(frame["number"], frame["line"]):
                if number != state:
                    if digest:
                        done.append((state, digest.hexdigest()))
                    state, digest = number, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["number", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(state, digest.hexdigest())], columns=["number", "repaired_sha256"])

    placed = rows.repartition("number").sortWithinPartitions("number", "position")
    return placed.select("number", "line").mapInPandas(read, "number string, repaired_sha256 string")


def repair_conversations(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Per conversation of ``expected``, which has distinct ``conv_id``: its faults, the cheapest edits and their result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns do not matter. Turns are taken
    by number, null first, and equal numbers by role and text. A null role or text counts as one space.
    Repeated rows are faults like any other. A conversation without turns, and every one if the table is
    empty, has no faults, no edits and the digest of an empty text. Null is a conversation of its own.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = numbered(turns.select("conv_id", "turn", space("role"), space("text")), ["conv_id"], ["turn", "role", "text"], "turns")
    rows = rows.withColumn("conv", F.struct("conv_id")).withColumn("chunk", F.floor(F.col("position") / CHUNK))
    initial = F.substring("role", 1, 1)
    facts = rows.select(
        "conv", "chunk", "position", "total", "turn", F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("said"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), F.rlike("text", F.lit(BLANK)).alias("blank"), (~F.rlike("text", F.lit(SENTENCE_END))).alias("cut"),
    )
    first = facts.groupBy("conv", "said").agg(F.min("position").alias("first"))
    faulty = facts.join(first, ["conv", "said"]).withColumn("again", ~F.col("blank") & (F.col("position") > F.col("first"))).withColumn("cut", F.col("cut") & ~F.col("blank") & ~F.col("again"))
    letter = F.when(F.col("blank") | F.col("again"), "x").when(F.col("cut"), F.upper("role")).otherwise(F.col("role"))
    in_order = lambda what: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", what.alias("x")))), lambda r: r["x"]), "")
    order = Window.partitionBy("conv").orderBy("chunk")
    chunks = faulty.groupBy("conv", "chunk").agg(
        in_order(letter).alias("turns"), in_order(F.col("role")).alias("roles"), (F.max("position") + 1 == F.max("total")).alias("last"),
        F.count_if("blank").alias("blank"), F.count_if("again").alias("duplicate"), F.count_if("cut").alias("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"),
    )
    # What spans two chunks: a pair of roles, and a turn number that goes on.
    linked = F.concat(F.coalesce(F.lag(F.right("roles", F.lit(1))).over(order), F.lit("")), "roles")
    numbers = F.col("numbers") - F.coalesce((F.lag("high").over(order) == F.col("low")).cast("int"), F.lit(0))
    chunks = chunks.withColumn("illegal", F.length(linked) - 1 - F.regexp_count(linked, F.lit("s(?=u)|u(?=a)|a(?=u)"))).withColumn("numbers", numbers).drop("roles")

    ends = F.when(F.col("last"), F.array(*map(F.lit, END))).otherwise(F.array(*[F.lit(0)] * 4))
    run_costs, run_state = F.pandas_udf(_run_costs, "array<int>"), F.pandas_udf(_run_state, "int")
    run_edits = F.pandas_udf(_run_edits, "struct<audit:string,cost:long,written:array<array<string>>>")
    chunks = _settled(stored(chunks, "chunks"), run_costs, ends, F.lead, "costs").withColumnRenamed("given", "after")
    begins = F.when(F.col("chunk") == 0, START).otherwise(ASSISTANT)
    chunks = _settled(chunks, lambda t, state: run_state(t, F.col("after"), state), begins, F.lag, "states")
    edited = stored(chunks.withColumn("edits", run_edits("turns", "after", "given", "last")).drop("turns", "after", "given"), "edits")

    own = F.get("edits.written", (F.col("position") % CHUNK).cast("int"))
    line = lambda x: F.when(x == "=", F.concat("role", F.lit(":"), "text")).when(x.startswith("="), F.concat(F.substr(x, F.lit(2)), F.lit(":"), "text")).otherwise(F.concat(x, F.lit(":")))
    lines = rows.join(edited.select("conv", "chunk", "edits"), ["conv", "chunk"]).where(F.size(own) > 0).select(
        F.to_json("conv").alias("number"), "position", F.array_join(F.transform(own, line), "\n").alias("line")
    )
    whole = edited.groupBy("conv").agg(
        (F.max("high") - F.min("low") + 1 - F.sum("numbers")).alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.sum("edits.cost").alias("cost"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "edits.audit"))), lambda r: r["audit"]), "").alias("audit"),
    )
    result = expected.select("conv_id", F.struct("conv_id").alias("conv")).join(whole, "conv", "left").withColumn("number", F.to_json("conv")).join(_digests(lines), "number", "left")
    return result.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
