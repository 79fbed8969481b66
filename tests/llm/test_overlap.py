"""The overlap join and connected components against brute force, on small made-up documents."""

import random

import numpy as np
import pytest

from flightops.llm import links, overlap

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, size=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def joined(pairs, nodes):
    """Smallest node reachable from each node."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def edited_copies(seed):
    """Made-up texts: families of edited copies around the threshold, a passage that many share, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    passage = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([8, 60, 120]))]
        for _ in range(draw.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = word()
            yield " ".join(copy)
        yield " ".join([word() for _ in range(40)] + passage)
    yield from [None, "", " \n", "One", "one ", "é É", "É É", "a b c d", "A b c D", " ".join(["again"] * 3000)]


@pytest.mark.parametrize("part", [1024, 8])
def test_groups_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(overlap, "PART", part)
    texts = [*edited_copies(5)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = joined(pairs, range(len(sets)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.group_by_overlap(table).collect()}
    assert found == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_repeated_and_null_keys_are_judged_by_their_texts(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    table = spark.createDataFrame([(4, a, ""), (4, b, ""), (7, b, ""), (None, a, ""), (None, "alone", ""), (9, None, "")], SCHEMA)
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in overlap.group_by_overlap(table).collect()]
    assert sorted(found, key=str) == sorted([(4, 2, 4), (4, 2, 4), (7, 2, 4), (None, 2, 4), (None, 1, None), (9, 0, 9)], key=str)
    assert overlap.group_by_overlap(table.limit(0)).count() == 0


def test_a_long_chain_of_revisions_is_one_component_within_few_passes(spark, monkeypatch):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    written = []
    store = links.stored
    monkeypatch.setattr(links, "stored", lambda frame, name: written.append(name) or store(frame, name))
    found = links.components(chain.union(spark.createDataFrame([(5001, 5000)], "a long, b long"))).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0) for i in range(1001)} | {(5000, 5000), (5001, 5000)}
    assert written.count("links") <= 20


@pytest.mark.parametrize("few, passes, tables", [(links.FEW, 1, 3), (0, 20, 80)])
def test_few_links_are_followed_at_once_and_many_in_passes(spark, monkeypatch, few, passes, tables):
    monkeypatch.setattr(links, "FEW", few)
    written = []
    store = links.stored
    monkeypatch.setattr(links, "stored", lambda frame, name: written.append(name) or store(frame, name))
    chain = spark.range(1000).selectExpr("id + 1 AS a", "id AS b").union(spark.createDataFrame([(5001, 5000), (7000, 7000)], "a long, b long"))
    found = links.components(chain).collect()
    assert sorted((r.id, r.component) for r in found) == [(i, 0) for i in range(1001)] + [(5000, 5000), (5001, 5000), (7000, 7000)]
    assert written.count("links") <= passes and len(written) <= tables


def test_long_lists_are_counted_piece_by_piece(monkeypatch):
    sets = [np.arange(i, i + 40) for i in (0, 30, 2, 90, 6, 91)]
    whole = [*overlap.linked_sets(sets, [*range(6)], 80)]
    monkeypatch.setattr(overlap, "COUNTED", 1)
    assert [*overlap.linked_sets(sets, [*range(6)], 80)] == whole == [(2, 0), (4, 2), (5, 3)]
