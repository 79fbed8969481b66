"""Composition and best paths against all paths tried one by one, and the patterns of single clauses."""

import itertools
import random

from flightops.llm import toxicity
from flightops.llm.transducers import Transducer, best_path, compose


def all_paths(machine, tape):
    paths = [(0, 0.0, "")]
    for read in tape:
        paths = [(after, total + w, out + c) for at, total, out in paths for c, w, after in machine.states[at][read]]
    return [(total, out) for at, total, out in paths if at in machine.final]


def made_machine(draw):
    arcs = lambda: [(draw.choice("ab."), float(draw.randint(-3, 3)), draw.randrange(3)) for _ in range(draw.randint(0, 2))]
    return Transducer(tuple({c: arcs() for c in "ab."} for _ in range(3)), frozenset({0, draw.randrange(3)}))


def test_composition_equals_one_after_the_other():
    draw = random.Random(1)
    for _ in range(60):
        first, second = made_machine(draw), made_machine(draw)
        both = compose(first, second)
        for tape in map("".join, itertools.product("ab", repeat=3)):
            want = sorted((w + v, out) for w, middle in all_paths(first, tape) for v, out in all_paths(second, middle))
            assert sorted(all_paths(both, tape)) == want
            best = max(((w, out.replace(".", "")) for w, out in want), default=(0.0, ""))
            assert best_path(both, tape, ".") == best[1]


def test_patterns_of_clauses():
    clauses = toxicity.Clauses(toxicity.FIRST_WEIGHTS)
    # Roles of the words, and the patterns: a target may come later, and a negation reaches three words.
    want = {"": "", "...": "", "T..": "", "I": "I", "T.I": "A", "I..T": "A", "N..I": "D", "N...I": "I", "R.....TI": "Q", "H": "H", "TH": "K",
            "NTH": "S", "RH.T": "S", "N.I..TI": "A", "I.H": "IH", "TIIH": "AK"}
    assert {c: clauses[c] for c in want} == want
