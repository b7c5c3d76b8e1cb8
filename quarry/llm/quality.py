"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, but it's single passages that make one bad. Every passage is encoded from
the kinds of characters that follow each other in it. A gated attention network learns from the document
labels which passages matter; the score comes from the attention-weighted mean of all passages' encodings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch, small
from quarry.llm.wordhash import byte_view, slices
from quarry.sources.tables import read_table

PASSAGE_BYTES = 1024
SAMPLE_ROWS = 6000
KEEP_FROM = 0.3
_HIDDEN, _GATE = 24, 12

_KINDS = np.full(256, 15, dtype=np.uint8)
for _i, _members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?",
                               b"#$%&*", b"|", b"\"'`", b"()[]{}<>", b"-_=+/\\:;@^~", range(0x80, 0xC0), range(0xC0, 0x100)]):
    _KINDS[list(_members)] = _i
_FEATURES = 16 * 16 + 1


def encode_passages(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and where each text's begin. An empty text has one passage."""
    data, offsets = byte_view(part.column("text"))
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    features = np.zeros((bounds[-1], _FEATURES), dtype=np.float32)
    if len(data) > 1:
        kinds = _KINDS[data]
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))
        passage = bounds[owner] + (np.arange(len(data)) - offsets[owner]) // PASSAGE_BYTES
        pairs = passage[:-1] * 256 + kinds[:-1] * np.int64(16) + kinds[1:]
        pairs = pairs[owner[1:] == owner[:-1]]
        features[:, :256] = np.bincount(pairs, minlength=bounds[-1] * 256).reshape(-1, 256)
        total = features.sum(axis=1, keepdims=True)
        features = np.sqrt(features / np.maximum(total, 1))
        features[:, 256:] = np.log1p(total) / np.log(PASSAGE_BYTES)
    return features, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionScorer:
    """Passage encoder, gated attention over a document's passages, and a logistic output."""

    def __init__(self, features: np.ndarray, seed: int = 0):
        r = np.random.default_rng(seed)
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 0.02
        self.weights = [r.normal(0, 0.06, (_FEATURES, _HIDDEN)), np.zeros(_HIDDEN), r.normal(0, 0.2, (_HIDDEN, _GATE)),
                        r.normal(0, 0.2, (_HIDDEN, _GATE)), r.normal(0, 0.2, _GATE), np.zeros(_HIDDEN), np.zeros(1)]

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, shift, content, gate, weigh, out, bias = self.weights
        x = (features - self.mean) / self.spread
        hidden = np.tanh(x @ encode + shift)
        told, open_ = np.tanh(hidden @ content), _sigmoid(hidden @ gate)
        attention = np.exp(np.clip((told * open_) @ weigh, -30, 30))
        attention /= np.repeat(np.add.reduceat(attention, bounds[:-1]), np.diff(bounds))
        document = np.add.reduceat(attention[:, None] * hidden, bounds[:-1], axis=0)
        return x, hidden, told, open_, attention, document, _sigmoid(document @ out + bias)

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of a good text, for each document."""
        return self._forward(features, bounds)[-1] if len(bounds) > 1 else np.zeros(0)

    def fit(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 25, rate: float = 0.005, seed: int = 0) -> None:
        """Adam on the logistic loss of the documents."""
        r, step = np.random.default_rng(seed), 0
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(epochs):
            for docs in np.array_split(r.permutation(len(labels)), max(1, len(labels) // 64)):
                sizes = np.diff(bounds)[docs]
                inner = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.repeat(bounds[docs] - inner[:-1], sizes) + np.arange(inner[-1])
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(features[rows], inner, labels[docs]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + 1e-3 * w)

    def _gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, content, gate, weigh, out, _ = self.weights
        x, hidden, told, open_, attention, document, score = self._forward(features, bounds)
        error = (score - labels) / len(labels)
        into = np.repeat(error[:, None] * out, np.diff(bounds), axis=0)
        pull = attention * (hidden * into).sum(axis=1)
        logit = pull - attention * np.repeat(np.add.reduceat(pull, bounds[:-1]), np.diff(bounds))
        spread = logit[:, None] * weigh
        to_told, to_open = spread * open_ * (1 - told ** 2), spread * told * open_ * (1 - open_)
        to_hidden = (attention[:, None] * into + to_told @ content.T + to_open @ gate.T) * (1 - hidden ** 2)
        return [x.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ to_told, hidden.T @ to_open, (told * open_).T @ logit, document.T @ error, np.array([error.sum()])]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_scorer(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AttentionScorer | None:
    """Fit on about ``rows`` labelled documents that a hash selects; None unless both labels occur."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    every = max(1, round(known.count() / rows))
    chosen = Scratch(docs.sparkSession, "quality-sample").keep(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, bounds = encode_passages(part)
                packed = [features[a:b].astype(np.float16).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(packed, pa.binary())], names=["doc_id", "quality", "features"])

    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(small(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    got = sorted(sample.mapInArrow(encode, "doc_id long, quality int, features binary").toLocalIterator())
    targets = np.array([r["quality"] for r in got])
    if len(set(targets.tolist())) < 2:
        return None
    bags = [np.frombuffer(r["features"], dtype=np.float16).reshape(-1, _FEATURES) for r in got]
    features, bounds = np.concatenate(bags).astype(np.float32), np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    scorer = AttentionScorer(features)
    scorer.fit(features, bounds, targets)
    return scorer


def score_quality(docs: DataFrame, scorer: AttentionScorer | None) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for better) and predicted (1 from KEEP_FROM on) of every row.

    Reads doc_id and the whole text, and nothing else. Null and empty texts are scored like any other. Without
    a scorer every score is 0.5. Repeated rows stay apart; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = scorer.scores(*encode_passages(part)) if scorer else np.full(len(part), 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, train_scorer(docs, read_table(spark, tables_dir, "labels")))
