"""Plans of sequences against the fewest that any packing needs."""

from __future__ import annotations

import random
from collections import Counter

from flightops.llm.packing import dominated, plan_sequences, undominated_fillings


def fewest_by_trying_all(pieces: list[int], capacity: int) -> int:
    best = len(pieces)

    def place(rest: list[int], rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            at = rooms.index(room)
            place(rest[1:], (*rooms[:at], room - rest[0], *rooms[at + 1 :]))
        place(rest[1:], (*rooms, capacity - rest[0]))

    place(sorted(pieces, reverse=True), ())
    return best


def test_plans_need_the_fewest_sequences():
    draw = random.Random(7)
    for _ in range(150):
        capacity = draw.choice([10, 20, 50])
        pieces = [draw.randint(1, capacity // draw.choice([1, 2])) for _ in range(draw.randint(0, 10))]
        plan = plan_sequences(dict(Counter(pieces)), capacity)
        placed = Counter()
        for filling, times in plan:
            assert sum(n * k for n, k in filling) <= capacity
            for n, k in filling:
                placed[n] += k * times
        assert placed == Counter(pieces)
        assert sum(times for _, times in plan) == fewest_by_trying_all(pieces, capacity)


def test_equally_full_fillings_need_not_dominate_each_other():
    counts = {6: 1, 5: 2, 4: 1}
    assert set(undominated_fillings(counts, 10)) == {((6, 1), (4, 1)), ((5, 2),)}
    assert dominated(((5, 2),), counts | {10: 1}, 10)
    assert dominated(((5, 1), (4, 1)), counts, 10)
