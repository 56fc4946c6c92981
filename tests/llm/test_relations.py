"""Repeated windows, filter audits and manifests on small built rows, against
brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import audit, manifest, windows


def _words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with shared passages, copies and odd texts; some
    share an id or have none."""
    rnd = random.Random(5)
    texts = [_words(rnd, rnd.randint(1, 150)) for _ in range(40)]
    passage, exact = _words(rnd, 50), _words(rnd, 35)
    texts += [f"{_words(rnd, 20)}\n\n {passage}\t{_words(rnd, 20)}" for _ in range(8)]
    texts += [exact, exact, exact + " more", "start " + exact.rsplit(" ", 1)[0], None, "", " \n", "a " * 3000, "a " * 34]
    texts += [texts[0]] * 4 + ["é\x0b" + passage.upper(), passage + " " + passage]
    ids = [*range(len(texts) - 3), 7, None, None]
    return list(zip(ids, texts, strict=True))


def test_repeated_windows_match_brute_force(spark, rows):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, rest string").repartition(3)
    found = Counter((r.doc_id, r.n_words, r.kept, r.rest, sum(s["last"] - s["first"] + 1 for s in r.spans))
                    for r in windows.remove_repeated_windows(df, keep=["rest"]).collect())
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = Counter()
    for i, words in split:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 34):
            gone[k : k + 35] |= seen[tuple(words[k : k + 35])] > 1
        expected[i, len(words), " ".join(np.array(words, object)[~gone]), "x", int(gone.sum())] += 1
    assert found == expected


def test_sketch_never_counts_too_low():
    keys = np.random.default_rng(2).integers(0, 3000, 9000).astype(np.uint64)
    sketch = windows.CountMin(500)  # crowded, so that it also counts too high
    for part in np.array_split(keys, 7):
        sketch.add(part)
    own, count = np.unique(keys, return_counts=True)
    assert (sketch.counts(own) >= np.minimum(count, 2)).all()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 12])
def test_manifest_of_groups(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    made = [(i, g, f"text {i}") for g, n in [(None, 1), ("", 2), ("a", 11), ("b", 5)] for i in range(n)] + [(None, "b", None), (3, "b", "again")]
    df = spark.createDataFrame(made, "doc_id long, lang string, text string").repartition(3)
    found = manifest.build_manifest(df, manifest.row_digest(F.col("doc_id"), F.col("text")), keep=["text"])
    found = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("siblings"))).collect()

    def digest(i, text):
        fields = ["-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)]
        return hashlib.sha256("".join(fields).encode()).hexdigest()

    subroots = []
    for group in (None, "", "a", "b"):
        own = sorted([(i is not None, i or 0, digest(i, t)) for i, g, t in made if g == group])
        subroots.append(_root([d for *_, d in own]))
    root = _root(subroots)
    assert len(found) == len(made)
    assert {r.subroot for r in found} == set(subroots)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.leaf == digest(r.doc_id, r.text) for r in found)


def test_manifest_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.build_manifest(empty, manifest.row_digest(F.col("doc_id"))).count() == 0


def test_audit_of_every_order(spark):
    rnd = random.Random(6)
    made = [(i, rnd.choice(["x", "y", ""]), rnd.random() < 0.5, "".join(f for f in "ABC" if rnd.random() < 0.4)) for i in range(60)]
    made += [(100, "clean", True, "")]
    rows = spark.createDataFrame(made, "id long, part string, good boolean, fails string")
    failing = {f: rows.filter(F.contains("fails", F.lit(f))).select("id") for f in "ABC"}
    found = {(r.part, r.filter_order, r.step): r for r in audit.audit_filters(rows, failing, ["good"]).collect()}
    assert len(found) == 4 * 6 * 3
    for part in ("x", "y", "", "clean"):
        removed = Counter()
        for order in permutations("ABC"):
            left = [r for r in made if r[1] == part]
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[3]]
                left = [r for r in left if name not in r[3]]
                removed[name] += len(gone)
                row, own = found[part, "".join(order), step + 1], [r for r in made if r[1] == part and name in r[3]]
                assert (row.kept, row.removed, row.good_lost) == (len(left), len(gone), sum(r[2] for r in gone))
                assert (row.redundant, row.unique_fails) == (len(own) - len(gone), sum(r[3] == name for r in own))
        for (p, order, step), row in found.items():
            assert p != part or row.shapley == removed[order[step - 1]]


def test_audit_of_odd_documents(spark):
    """Made-up rows: nulls, repeated ids and labels, an empty table."""
    docs = spark.createDataFrame([(1, None, None), (1, "", "s"), (2, "", "s"), (None, "", "s"), (3, "A $", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    last = {r.part: r for r in audit.audit_documents(docs, labels).filter("filter_order = 'EABCD' and step = 1").collect()}
    assert (last[""].kept, last[""].removed) == (1, 0)
    assert (last["s"].kept, last["s"].removed, last["s"].good_lost, last["s"].toxic_lost) == (3, 1, 1, 1)
    assert audit.audit_documents(docs.limit(0), labels).count() == 0
