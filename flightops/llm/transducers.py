"""Weighted finite-state transducers that write one symbol for each symbol they read."""

from __future__ import annotations

from dataclasses import dataclass

# What a state does on reading a symbol: the symbols it may write, each with a weight and the next state.
State = dict[str, list[tuple[str, float, int]]]


@dataclass(frozen=True)
class Transducer:
    """States by number, the first one the start, and the states in which a tape may end."""

    states: tuple[State, ...]
    final: frozenset[int]


def state(symbols: str, following: int, changes: State) -> State:
    """A state that copies each symbol and goes on to ``following``, but for the given ``changes``."""
    return {c: changes.get(c, [(c, 0.0, following)]) for c in symbols}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with all that ``first`` writes; weights add up."""
    numbers, pairs, states = {(0, 0): 0}, [(0, 0)], []
    for a, b in pairs:  # grows as new pairs are reached
        made: State = {}
        for read, arcs in first.states[a].items():
            made[read] = []
            for middle, weight, next_a in arcs:
                for written, more, next_b in second.states[b][middle]:
                    pair = next_a, next_b
                    if pair not in numbers:
                        numbers[pair] = len(pairs)
                        pairs.append(pair)
                    made[read].append((written, weight + more, numbers[pair]))
        states.append(made)
    return Transducer(tuple(states), frozenset(n for (a, b), n in numbers.items() if a in first.final and b in second.final))


def best_path(machine: Transducer, tape: str, silent: str) -> str:
    """What the heaviest path over the whole tape writes, without the ``silent`` symbol; empty if no path can end.

    Of equally heavy paths, that with the greatest output in character order counts.
    """
    live = {0: (0.0, "")}
    for read in tape:
        reached: dict[int, tuple[float, str]] = {}
        for at, (total, output) in live.items():
            for written, weight, after in machine.states[at][read]:
                path = total + weight, output if written == silent else output + written
                if after not in reached or path > reached[after]:
                    reached[after] = path
        live = reached
    return max((path for at, path in live.items() if at in machine.final), default=(0.0, ""))[1]
