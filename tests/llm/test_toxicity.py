"""Toxicity: the label model on made-up voters, and the whole classifier on made-up texts and on held-out labels."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import toxicity
from quarry.sources.tables import read_table
from tests.llm import corpus

LABELS = "doc_id long, toxic int"


def test_label_model_discounts_voters_that_repeat_each_other():
    r = np.random.default_rng(0)
    truth = r.random(3000) < 0.2
    apart = np.column_stack([np.where(truth, r.random(3000) < 0.7, r.random(3000) < 0.05) for _ in range(5)])
    wrong = np.where(truth, r.random(3000) < 0.4, r.random(3000) < 0.2)
    votes = np.column_stack([apart, *[wrong] * 12]).astype(float)  # twelve copies of a poor voter
    labels = np.where(r.random(3000) < 0.1, ~truth, truth).astype(int)  # one label in ten is wrong
    posterior = toxicity.posterior_labels(votes, labels)
    assert ((posterior > 0.5) == truth).mean() > max(0.95, (labels == truth).mean() + 0.04)


def test_words_and_stems():
    assert toxicity.word_terms("abc") == ["abc"]
    assert toxicity.word_terms("abcdef") == ["abcdef", "abcd*", "abcde*"]
    voters = toxicity.Voters(["rotten", "foul*"])
    assert voters.fire("Rotten, foulest foul FOULER!") == [0, 1, 2, 3]
    assert voters.fire("foul") == voters.fire("") == voters.fire(None) == []
    assert voters.fire("WHAT WAS THAT THING?! NO?! OH?!") == [5, 6]


def test_made_up_insults_are_learned_and_others_left_alone(spark):
    r = random.Random(2)
    insults = ["grubnik", "snorfel", "blathoid", "quimpish"]  # made up for the test
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        words = corpus.prose(r, r.randint(5, 120)).split()
        for _ in range(r.randint(1, 4) if toxic else 0):
            words.insert(r.randrange(len(words)), r.choice(insults) + r.choice(["", "", "s", "!"]))
        rows.append((i, " ".join(words), "en", "a", 1))
        labels.append((i, int(toxic) if i % 31 else 1 - int(toxic)))
    odd = [(1000, None, None, None, None), (1001, "", "en", "a", 0), (1001, "", "en", "a", 0), (None, "what a grubnik, you snorfel", "en", "a", 1),
           (1002, corpus.prose(r, 60_000), "en", "a", 1), (1003, "x" * 200_000, "en", "a", 1)]
    docs = corpus.frame(spark, rows + odd).withColumnRenamed("lang", "toxic")
    classifier = toxicity.train_classifier(docs, spark.createDataFrame([*labels, (5, None), (None, 1)], LABELS))
    found = toxicity.score_toxicity(docs, classifier).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= f["score"] <= 1 and f["predicted"] == (f["score"] >= 0.5) for f in found)
    told = {f["doc_id"]: f["predicted"] for f in found}
    assert sum(told[i] == (i % 6 == 0) for i in range(900)) >= 895
    assert [told[i] for i in (1000, 1001, 1002, 1003, None)] == [0, 0, 0, 0, 1]


def test_without_labels_or_documents(spark):
    docs = corpus.frame(spark, corpus.rows(n=5))
    assert toxicity.train_classifier(docs, spark.createDataFrame([(1, 0)], LABELS)) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.score_toxicity(corpus.frame(spark, []), None).collect() == []


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, folder, "labels").collect()}
    found = [(r["predicted"], labels[r["doc_id"]]) for r in toxicity.document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    hits = sum(p == t == 1 for p, t in found)
    assert hits / sum(p for p, _ in found) > 0.95 and hits / sum(t for _, t in found) > 0.85
