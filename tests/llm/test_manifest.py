"""The dataset manifest against a plain hash tree, on small made-up records."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightops.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(row, place, fanout):
    """Root of a row of digests, and the siblings on the way up from one of them."""
    siblings = ""
    while len(row) > 1:
        first = place - place % fanout
        siblings += "".join(x for i, x in enumerate(row[first : first + fanout], first) if i != place)
        row, place = [digest(*row[i : i + fanout]) for i in range(0, len(row), fanout)], place // fanout
    return row[0], siblings


def expected(rows, fanout):
    """Rows of (key, group, leaf, found), as counted results in no order."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [r[2] for r in groups[g]] for g in names}
    tops = [climb(leaves[g], 0, fanout)[0] for g in names]
    for n, g in enumerate(names):
        for i, (key, _, leaf, found) in enumerate(groups[g]):
            (top, inner), (root, outer) = climb(leaves[g], i, fanout), climb(tops, n, fanout)
            changed = climb([*leaves[g][:i], found, *leaves[g][i + 1 :]], i, fanout)[0]
            folded = climb([*tops[:n], changed, *tops[n + 1 :]], n, fanout)[0]
            yield key, leaf, top, root, digest(inner + outer), folded, folded == root


SCHEMA = "doc_id long, lang string, leaf string, found string, root string"


@pytest.mark.parametrize("fanout,block", [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(i, lang, digest(f"{i}{lang}"), digest(f"{i}{lang}" + "!" * (i % 5 == 0))) for lang, n in [("en", 37), ("é", 1), (None, 6), ("", 16)] for i in range(n)]
    rows += [(None, "en", digest("?"), digest("?")), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = manifest.check_manifest(table, "doc_id", "lang", fanout=fanout).collect()
    order = lambda r: (str(r[0]), *map(str, r[1:]))
    assert sorted(map(tuple, found), key=order) == sorted(expected(rows, fanout), key=order)


def test_one_record_and_none(spark):
    leaf = digest("x")
    table = spark.createDataFrame([(1, None, leaf, leaf, "")], SCHEMA)
    assert [tuple(r) for r in manifest.check_manifest(table, "doc_id", "lang").collect()] == [(1, leaf, leaf, leaf, digest(), leaf, True)]
    assert manifest.check_manifest(table.limit(0), "doc_id", "lang").count() == 0


def test_record_digests_tell_null_and_empty_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (12, ""), (None, None), (7, "x" * 200_000)], "n long, t string")
    found = [r[0] for r in rows.select(manifest.record_digest([F.col("n"), F.col("t")])).collect()]
    assert found == [digest("1:12:é"), digest("2:120:"), digest("--"), digest("1:7200000:" + "x" * 200_000)]
