"""Spelling variants against counting words and comparing all pairs by hand."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import spelling_variants as variants
from tests.llm import corpus


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def words_by_hand(rows: list[tuple]) -> Counter:
    total: Counter[str] = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            total[run] += 1
    return total


def forms_by_hand(words: dict[str, int]) -> list[tuple]:
    out = {}
    for word, n in words.items():
        around = [w for w in words if near(w, word)]
        best = min(around, key=lambda w: (-words[w], w), default=None)
        out[word] = (best if best and words[best] >= 5 * n else None, len(around))
    rows = []
    for word, n in words.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        form = out[word][0]
        rows.append((word, form, root, n, out[word][1], words[form] if form else None))
    return sorted(rows)


def made_up_words(seed: int) -> dict[str, int]:
    """Words over few letters, so that many are near each other, with runs of equal letters and one long common start."""
    r = random.Random(seed)
    words = {"".join(r.choice("abé") for _ in range(r.randint(1, 7))) for _ in range(150)}
    words |= {"commonstart" + "".join(r.choice("ab") for _ in range(r.randint(1, 6))) for _ in range(60)}
    words |= {"x" * n for n in (3, 4, 5, 7, 99, 100, 101, 2000, 2001)} | {"x" * 1200 + "y" + "x" * 799}
    return {w: r.choice([1, 2, 5, 5, 30, 170, 900]) for w in words}


@pytest.mark.parametrize("part_words", [2, 20_000])
def test_variants_equal_all_pairs(spark, part_words):
    words = made_up_words(part_words)
    found = variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), part_words)
    assert sorted(map(tuple, found.collect())) == forms_by_hand(words)


def test_words_are_counted_over_whole_texts(spark):
    rows = corpus.rows(seed=8, n=50) + [(900 + i, "Straße ÀB×c ÷ TEXTURE texture text" * 20, None, None, None) for i in range(60)]
    counted = variants.count_words(corpus.frame(spark, rows).withColumnRenamed("lang", "word"))
    assert {r["word"]: r["n"] for r in counted.collect()} == {w: n for w, n in words_by_hand(rows).items() if len(w) >= 6}


def test_no_words(spark):
    assert variants.group_variants(variants.count_words(corpus.frame(spark, []))).collect() == []
    assert variants.group_variants(spark.createDataFrame([("single", 7)], "word string, n long")).collect() == [("single", None, "single", 7, 0, None)]


def test_acceptor_is_minimal_and_gives_each_pair_once():
    words = sorted("".join(p) for n in range(1, 5) for p in itertools.product("ab", repeat=n))
    acceptor = variants.Acceptor(words)
    assert len({id(a) for a in acceptor._known.values()}) <= 5
    pairs = list(acceptor.one_edit_pairs(""))
    assert len(pairs) == len(set(pairs)) and {frozenset(p) for p in pairs} == {frozenset(p) for p in itertools.combinations(words, 2) if near(*p)}
