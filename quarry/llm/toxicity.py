"""Toxicity scores by weak supervision.

No single hint decides whether a text is toxic, so many voters say what they can. Each lexicon voter knows one word or
word stem that toxic texts use more often than others, further voters look for several such words or for patterns of
writing, and the people who labelled texts are a voter that can err, too. A generative model estimates, without taking any
voter's word for granted, how often each one fires on toxic and on other texts, and which voters repeat each other,
so that a stem and its forms don't count many times. Its posterior labels train a linear classifier, which scores
all texts by their words and patterns alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality import held_out
from quarry.llm.storage import Scratch, small
from quarry.llm.wordhash import slices
from quarry.sources.tables import read_table

# Labelled texts that the model learns from, chosen by a hash; and the score from which a text is called toxic.
SAMPLE_ROWS = 12_000
TOXIC_FROM = 0.5
# Lexicon terms, the toxic texts that each must be in, and the least log-likelihood ratio of its use in both kinds of text.
MOST_TERMS, LEAST_TEXTS, LEAST_RATIO = 300, 5, 8.0
_STEMS = range(4, 11)
_SEVERAL = (2, 3, 5)  # different words of the lexicon in one text
_PATTERNS = [re.compile(p) for p in (r"\b[A-ZÀ-Ý]{4,}\b", r"[!?]{2,}", r"\w[*@#$]+\w")]
_PATTERN_TIMES = 3
_ANNOTATOR_TEXTS = 0.1  # the trust in labels that is given from the start, as a share of the sample
_WORD = re.compile(r"[^\W\d_]+")
_SLICE_BYTES = 1 << 19


def word_terms(word: str) -> list[str]:
    """The word, and the stems (``stem*``) that it continues."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if n < len(word))]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class Voters:
    """All voters that read texts. Those that fire on a text are named by their numbers."""

    def __init__(self, terms: list[str]):
        self.places = {t: i for i, t in enumerate(terms)}
        self.size = len(terms) + len(_SEVERAL) + len(_PATTERNS)
        self._known: dict[str, tuple[int, ...]] = {}

    def _of_word(self, word: str) -> tuple[int, ...]:
        if len(self._known) > 500_000:
            self._known.clear()
        self._known[word] = found = tuple(self.places[t] for t in word_terms(word) if t in self.places)
        return found

    def fire(self, text: str | None) -> list[int]:
        known = self._known
        hits = [own for w in text_words(text) if (own := known[w] if w in known else self._of_word(w))]
        fired = {i for own in hits for i in own}
        at = len(self.places)
        fired.update(at + i for i, n in enumerate(_SEVERAL) if len(hits) >= n)
        at += len(_SEVERAL)
        for i, pattern in enumerate(_PATTERNS):
            if next((True for n, _ in enumerate(pattern.finditer(text or ""), 1) if n == _PATTERN_TIMES), False):
                fired.add(at + i)
        return sorted(fired)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of all voters (rows of 0 and 1) and of the given labels.

    Expectation maximization: voters' rates on toxic and other texts follow from the posterior, and the posterior from
    the rates. A voter's evidence is divided by how much its errors correlate with those of all voters.
    """
    posterior = np.where(labels == 1, 0.95, 0.05)
    start = _ANNOTATOR_TEXTS * len(labels)
    mean = votes.mean(axis=0)
    for _ in range(steps):
        share = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        toxic, other = ((p @ votes + 0.2 * mean + 1e-3) / (p.sum() + 0.2 + 2e-3) for p in (posterior, 1 - posterior))
        errors = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, other)
        spread = np.sqrt((errors ** 2).sum(axis=0)) + 1e-9
        alike = np.abs(errors.T @ errors / np.outer(spread, spread))
        alike[alike < 0.1] = 0
        np.fill_diagonal(alike, 1)
        weight = 1 / alike.sum(axis=1)
        hit, slip = ((p @ labels + start * rate) / (p.sum() + start) for p, rate in ((posterior, 0.9), (1 - posterior, 0.02)))
        told = np.where(labels == 1, math.log(hit / slip), math.log((1 - hit) / (1 - slip)))
        silent = weight * np.log((1 - toxic) / (1 - other))
        posterior = _sigmoid(math.log(share / (1 - share)) + told + votes @ (weight * np.log(toxic / other) - silent) + silent.sum())
    return posterior


def fit_linear(votes: np.ndarray, targets: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the bias."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights, ridge = np.zeros(x.shape[1]), np.ones(x.shape[1])
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + np.diag(ridge)
        weights -= 0.7 * np.linalg.solve(curve, x.T @ (p - targets) + ridge * weights)
    return weights


def _ratio(a: int, b: int, toxic: int, other: int) -> float:
    """Log-likelihood ratio of a term's use in a of the toxic and b of the other texts; 0 if it's no more common in toxic ones."""
    p, q, both = (a + 0.5) / (toxic + 1), (b + 0.5) / (other + 1), (a + b + 1) / (toxic + other + 2)
    if p <= q:
        return 0.0
    gain = lambda k, n, r: k * math.log(r / both) + (n - k) * math.log((1 - r) / (1 - both))
    return gain(a + 0.5, toxic + 1, p) + gain(b + 0.5, other + 1, q)


def _texts_with(sample: DataFrame, among: dict[str, int] | None) -> DataFrame:
    """term and n: the texts that hold each term (of ``among``, if given)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                total: Counter[str] = Counter()
                for text in part.column("text").to_pylist():
                    terms = {t for w in text_words(text) for t in word_terms(w)}
                    total.update(terms if among is None else terms & among.keys())
                yield pa.RecordBatch.from_pydict({"term": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    return sample.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def find_terms(sample: DataFrame) -> list[str]:
    """The lexicon: words and stems that the toxic texts of ``sample`` (text, toxic) use most distinctly."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    used = {r["term"]: r["n"] for r in _texts_with(sample.where("toxic = 1"), None).where(F.col("n") >= LEAST_TEXTS).toLocalIterator()}
    elsewhere = {r["term"]: r["n"] for r in _texts_with(sample.where("toxic = 0"), used).toLocalIterator()}
    ranked = sorted(((_ratio(n, elsewhere.get(t, 0), sizes.get(1, 0), sizes.get(0, 0)), t) for t, n in used.items()), key=lambda r: (-r[0], len(r[1]), r[1]))
    chosen: dict[tuple, str] = {}
    for ratio, term in ranked:
        if ratio >= LEAST_RATIO:  # of a word and stems that are in the same number of texts, one is enough
            chosen.setdefault((term[:4], used[term], elsewhere.get(term, 0)), term)
    return list(chosen.values())[:MOST_TERMS]


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray] | None:
    """Lexicon and weights, from about ``rows`` labelled documents outside the held-out fifth; None unless both labels occur."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    scratch = Scratch(docs.sparkSession, "toxicity-sample")
    every = max(1, round(known.count() / rows))
    chosen = scratch.keep(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
    sample = scratch.keep(docs.select("doc_id", "text").join(small(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic"))
    if sample.select("toxic").distinct().count() < 2:
        return None
    terms = find_terms(sample)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                fired = pa.array([voters.fire(t) for t in part.column("text").to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), fired], names=["doc_id", "toxic", "fired"])

    got = sorted(sample.mapInArrow(vote, "doc_id long, toxic int, fired array<int>").toLocalIterator())
    votes = np.zeros((len(got), Voters(terms).size))
    for i, row in enumerate(got):
        votes[i, row["fired"]] = 1
    return terms, fit_linear(votes, posterior_labels(votes, np.array([r["toxic"] for r in got])))


def score_toxicity(docs: DataFrame, classifier: tuple[list[str], np.ndarray] | None) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for toxic) and predicted (1 from TOXIC_FROM on) of every row.

    Reads doc_id and the whole text, and nothing else. A null text is scored like an empty one. Without a classifier
    every score is 0. Repeated rows stay apart; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = classifier or ([], None)
        voters = Voters(terms)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                values = np.zeros(len(part))
                if classifier:
                    values = _sigmoid(np.array([weights[voters.fire(t)].sum() + weights[-1] for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_classifier(docs, read_table(spark, tables_dir, "labels")))
