"""Near-duplicate groups against all pairs compared in Python."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import REGISTERS, merge_registers, near_duplicates, plausible, registers
from quarry.llm.storage import Scratch
from tests.llm import corpus


def _set(text: str | None, words: int) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))) if own else frozenset()


def _groups(data: list[tuple], words: int) -> list[tuple]:
    """(doc_id, set size, component) of every row that has an id."""
    named = [(d, _set(t, words)) for d, t, *_ in data if d is not None]
    label = [d for d, _ in named]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(named):
            for j, (_, b) in enumerate(named):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return sorted((d, len(s), c) for (d, s), c in zip(named, label))


@pytest.mark.parametrize("words", [2, 5])
def test_matches_all_pairs(spark, words):
    data = corpus.rows(3)
    got = near_duplicates(corpus.frame(spark, data).withColumn("node", F.lit("clash")), words=words).collect()
    assert len(got) == len(data)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == _groups(data, words)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_dense_group_with_near_misses(spark):
    """Many copies of one text, some changed too much: linked ones meet in one group, the others stay alone."""
    import random
    r = random.Random(5)
    base = corpus.prose(r, 120).split()
    data = []
    for i in range(80):
        words = list(base)
        for at in r.sample(range(120), 3 if i % 4 else 14):
            words[at] = f"new{i}x{at}"
        data.append((i, " ".join(words), None, None, None))
    got = near_duplicates(corpus.frame(spark, data), words=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(data, 2)


def test_large_group_meets_at_its_centre(spark, monkeypatch):
    """The pairs compared are no more than the documents, however large a group of near copies is."""
    import random

    from quarry.llm import near_duplicates as module
    r = random.Random(8)
    base = corpus.prose(r, 150).split()
    data = [(0, " ".join(base), None, None, None)]
    for i in range(1, 90):
        words = list(base)
        for at in r.sample(range(150), 6):
            words[at] = f"new{i}x{at}"
        data.append((i, " ".join(words), None, None, None))
    compared, confirm = [], module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    assert {x.component_id for x in near_duplicates(corpus.frame(spark, data), words=2).collect()} == {0}
    assert sum(compared) < len(data)


def test_edge_of_a_group_meets_its_centre_only(spark, monkeypatch):
    """Texts that are linked with a large group through one of its members aren't compared with all the others."""
    import random

    from quarry.llm import near_duplicates as module
    r = random.Random(4)
    base = corpus.prose(r, 150).split()

    def changed(i: int, words: list[str], places: list[int]) -> tuple:
        return i, " ".join(f"new{i}x{at}" if at in places else word for at, word in enumerate(words)), None, None, None

    edited = [*base[:75], "edited", *base[76:]]
    data = [changed(0, base, []), changed(1, edited, [])]
    data += [changed(i, edited, [r.randrange(3, 70)]) for i in range(2, 62)]
    data += [changed(i, base, r.sample(range(80, 148, 2), 8)) for i in range(62, 92)]  # near enough to text 0 alone
    compared, confirm = [], module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    got = near_duplicates(corpus.frame(spark, data), words=2).collect()
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in got) == _groups(data, 2)
    assert {x.component_id for x in got} == {0}
    assert sum(compared) < 2 * len(data), compared


def test_empty_table(spark):
    assert near_duplicates(corpus.frame(spark, [])).collect() == []


def test_registers_merge_and_estimate():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = values[:2000], values[200:]
    assert (merge_registers(registers(a), registers(b)) == registers(values)).all()
    equal = (registers(values[:2000]) == registers(values[200:2200])).mean()
    assert abs(equal - 1800 / 2200) < 4 * (0.25 / REGISTERS) ** 0.5
    sketches = np.array([registers(values[:1000]), registers(values[50:1050]), registers(values[700:1700])])
    n = np.full(2, 1000.0)
    assert plausible(sketches[[0, 0]], sketches[1:], n, n, 0.8).tolist() == [True, False]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    scratch = Scratch(spark, "test")
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100}
