"""Token alignment against tokenizing whole texts and counting all links one by one."""

from __future__ import annotations

import bisect
import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.token_files import byte_alphabet
from tests.llm import corpus

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def groups_by_hand(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """Groups of each text, from both tokenizers' ids for the whole text."""
    a, b = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_alphabet().items()}
    out = []
    for text in texts:
        out.append([])
        if not text:
            continue
        sides = []
        encoded = a.encode(" " + text, add_special_tokens=False)
        sides.append([(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)])
        sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b.encode(text), b.encode(text, out_type=str))])
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            continue
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in sides]
        cuts = sorted(ends[0] & ends[1])
        cut = [defaultdict(list), defaultdict(list)]
        for side, found in zip(sides, cut):
            for (i, _), end in zip(side, np.cumsum([len(x) for _, x in side])):
                found[cuts[bisect.bisect_left(cuts, end)]].append(i)
        out[-1] = [(cut[0][c], cut[1][c]) for c in cuts]
    return out


def by_hand(rows: list[tuple]) -> list[tuple]:
    grouped = groups_by_hand([r[1] for r in rows])
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in grouped]
    documents = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    out = []
    for row, groups, own in zip(rows, grouped, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((row[0], sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
                    sum(n for p, n in own.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in own.items()),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=str)


def odd_texts() -> list[str]:
    r = random.Random(5)
    signs = ["a", "Bc", "é", "İ", "ﬁ", "中文", "🙂", " ", " ", "  ", "\n", "\t", "\r", "\r\n", "\x85", "\xa0", "\x1c", " ", "\x00", "'s", "12", "!", ");", "<s>", "<|endoftext|>", "the", "▁"]
    return ["".join(r.choice(signs[:-1] if r.random() < 0.9 else signs) for _ in range(r.randint(1, 30))) for _ in range(400)]


def test_alignment_equals_whole_texts_by_hand(spark):
    rows = corpus.rows(seed=3, n=30) + [(1000 + i, t, "en", "a", 1) for i, t in enumerate(odd_texts())]
    rows += [(5000, "x" * 3000, "en", "a", 1), (5001, "ab " * 3000, None, None, None)]
    docs = corpus.frame(spark, rows).withColumnRenamed("n_chars", "pair").repartition(5)
    found, pairs = token_alignment.align_tokens(docs, FIRST, SECOND)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups_by_hand([r[1] for r in rows])]
    documents, total = Counter(pair for own in links for pair in own), sum(links, Counter())
    assert {(r["a_id"], r["b_id"]): (r["documents"], r["links"]) for r in pairs.collect()} == {p: (documents[p], total[p]) for p in total}


def test_alignment_does_not_depend_on_blocks(spark):
    rows = corpus.rows(seed=4, n=40)
    found, _ = token_alignment.align_tokens(corpus.frame(spark, rows).coalesce(1), FIRST, SECOND, block_docs=3)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_alignment_of_an_empty_table(spark):
    found, pairs = token_alignment.align_tokens(corpus.frame(spark, []), FIRST, SECOND)
    assert found.count() == 0 and pairs.count() == 0


@pytest.mark.parametrize("share", [0.001, 0.05, 0.6])
def test_bitmaps_round_trip(share):
    r = np.random.default_rng(1)
    grid = r.random((40, 5000)) < share
    grid[7] = False
    owner, places = np.nonzero(grid)
    names, counts, packed = token_alignment.pack_bitmaps(owner, places)
    row, place = token_alignment.unpack_bitmaps(counts, packed)
    assert sorted(zip(names[row].tolist(), place.tolist())) == list(zip(owner.tolist(), places.tolist()))


def test_byte_alphabet_covers_the_vocabulary():
    with open(FIRST, encoding="utf-8") as file:
        letters = {c for token in json.load(file)["model"]["vocab"] if not token.startswith("<|") for c in token}
    assert letters <= set(byte_alphabet().values())
