"""Conversation repair against an exhaustive search, on short made-up conversations."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from flightops.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def search(turns):
    """Faults, cost, audit and digest of the cheapest repair, from all edits in order of cost and letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[fits[-1]]
        heapq.heappush(queue, (cost + 3, audit + "I", i, fits[-1], (*lines, name + ":")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, fits[-1], (*lines, f"{name}:{text}")))
                if role[:1] and role[:1] in fits:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def made_up_turns(seed):
    """Made-up turns with every kind of damage."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \n", " ", "Why?\n", "É.", None]
    for conversation in (None, *range(40)):
        for _ in range(draw.choice([0, 1, 2, 5, 12, 40])):
            text = draw.choice(texts)
            yield conversation, draw.choice([None, *range(50)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), f"{draw.randrange(99)} {text}" if text and draw.random() < 0.8 else text


@pytest.mark.parametrize("chunk", [1024, 3, 1])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    rows, by_id = [*made_up_turns(8)], defaultdict(list)
    for conversation, turn, role, text in rows:
        by_id[conversation].append((turn, " " if role is None else role, " " if text is None else text))
    asked = [*by_id, 999]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(table, spark.createDataFrame([(i,) for i in asked], "conv_id long")).collect()}
    order = lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())
    assert found == {i: search(sorted(by_id[i], key=order)) for i in asked}


def test_no_turns_at_all(spark):
    asked = spark.createDataFrame([(5,)], "conv_id long")
    row = repair.repair_conversations(spark.createDataFrame([], SCHEMA), asked).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_chunks_forget_what_follows_them():
    """Costs before enough turns are the same, up to a constant, whatever comes after."""
    turns = "".join(random.Random(2).choices("suaUAo", k=60))
    assert repair.costs_before(turns, repair.END) == repair.costs_before(turns, (0, 0, 0, 0))
