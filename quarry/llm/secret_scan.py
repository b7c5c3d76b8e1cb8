"""Secrets in texts: fixed forms, and further strings that a character network takes for secrets.

Assignments to secret names, access keys and long hexadecimal strings have forms that a rule can check.
Findings of these forms, and other strings of the same length, are labelled examples for a convolutional
network over characters, which sees a string together with the characters around it. A long string is seen in
overlapping parts, of which the highest score counts. Half of the examples
are shown without their surroundings, so that the network also judges the string itself. Its scores are
calibrated on held-out examples, and the threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import Cover, Span, digest, joined
from quarry.llm.storage import Scratch
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex")
MODEL = "model"
EXAMPLES = 6000
RECALL = 0.95
_log = logging.getLogger(__name__)

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}+")
_BEFORE, _INSIDE, _AFTER = 20, 40, 4
_WIDTH, _EMBED, _FILTERS = 5, 12, 24
_LENGTH = _BEFORE + _INSIDE + _AFTER
_STEP = _INSIDE // 2
# Of a very long example, so many parts spread over its length are learned from.
_EXAMPLE_PARTS = 32


def secrets(text: str) -> list[Span]:
    """All findings of a fixed form."""
    out = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    out += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return out + [("hex", *m.span()) for m in _HEX.finditer(text)]


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Other strings of at least 12 characters that a secret can have, long words included."""
    cover = Cover(known)
    for match in _CANDIDATE.finditer(text):
        if not cover.overlaps(*match.span()):
            yield match.span()


def string_views(text: str, start: int, end: int, surroundings: bool = True, most: int | None = None) -> list[np.ndarray]:
    """Character codes of a string's overlapping parts, which cover it: 0 for none, 127 for other letters.

    The first and the last part also show what surrounds the string. ``most`` spreads so many parts over a longer one.
    """
    before = text[max(0, start - _BEFORE):start] if surroundings else ""
    after = text[end:end + _AFTER] if surroundings else ""
    begins = range(start, max(start + 1, end - _INSIDE + _STEP), _STEP)
    out = []
    for a in begins[::max(1, -(-len(begins) // most))] if most else begins:
        b = min(a + _INSIDE, end)
        seen = (before if a == start else "").rjust(_BEFORE, "\0") + text[a:b].ljust(_INSIDE, "\0") + (after if b == end else "").ljust(_AFTER, "\0")
        out.append(np.minimum(np.frombuffer(seen.encode("utf-32-le", "replace"), dtype=np.uint32), 127).astype(np.uint8))
    return out


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the maximum over positions, and a logistic output with its calibration."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    precision: float = 1.0

    @classmethod
    def fresh(cls, seed: int = 0) -> "CharacterNetwork":
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.3, (128, _EMBED)), r.normal(0, 0.15, (_WIDTH * _EMBED, _FILTERS)), np.zeros(_FILTERS), np.zeros(_FILTERS + 1))

    def _pooled(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = self.embed[views]
        stacked = np.concatenate([x[:, k:_LENGTH - _WIDTH + 1 + k] for k in range(_WIDTH)], axis=2)
        active = stacked @ self.filters + self.bias
        where = active.argmax(axis=1)
        return stacked, where, np.maximum(np.take_along_axis(active, where[:, None], axis=1)[:, 0], 0)

    def logits(self, views: np.ndarray) -> np.ndarray:
        parts = [self._pooled(views[i:i + 512])[2] @ self.out[:-1] + self.out[-1] for i in range(0, len(views), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, logits: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))

    def fit(self, views: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the logistic loss, with both classes weighing the same."""
        r, parameters = np.random.default_rng(seed), [self.embed, self.filters, self.bias, self.out]
        first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        for _ in range(epochs):
            for rows in np.array_split(r.permutation(len(views)), max(1, len(views) // 64)):
                stacked, where, pooled = self._pooled(views[rows])
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.out[:-1] + self.out[-1], -30, 30)))
                error = (p - labels[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.out[:-1] * (pooled > 0)
                windows = np.take_along_axis(stacked, where[:, :, None], axis=1)
                embed = np.zeros_like(self.embed)
                into = back[:, :, None] * self.filters.T[None]
                for k in range(_WIDTH):
                    letters = np.take_along_axis(views[rows], where + k, axis=1)
                    np.add.at(embed, letters, into[:, :, k * _EMBED:(k + 1) * _EMBED])
                gradients = [embed, np.einsum("nf,nfd->df", back, windows), back.sum(0), np.append(error @ pooled, error.sum())]
                step += 1
                for p_, g, m, v in zip(parameters, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p_ -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, recall: float, totals: tuple[int, int] = (1, 1)) -> None:
        """Logistic calibration of held-out scores, then the highest threshold that keeps ``recall``.

        ``precision`` is what share of the strings above it are labelled secrets, where ``totals`` strings have each label.
        """
        a, b = 1.0, 0.0
        target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
        for _ in range(300):
            p = 1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30)))
            a, b = max(1e-3, a - 0.05 * ((p - target) * logits).mean()), b - 0.5 * (p - target).mean()
        self.scale = (a, b)
        scores = self.scores(logits)
        self.threshold = float(np.quantile(scores[labels == 1], 1 - recall, method="lower"))
        found = [strings * (scores[labels == label] >= self.threshold).mean() for label, strings in enumerate(totals)]
        self.precision = float(found[1] / sum(found))


def highest(logits: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The highest value of each string, whose parts' values begin at ``begins``."""
    return np.maximum.reduceat(logits, begins) if len(begins) else logits


def _labelled(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and label of the strings to learn from: findings and other candidates.

    Strings of digits only are left out: they are as often card or order numbers as secrets.
    """
    known = secrets(text)
    found = [(*m.span(1), 1) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12] + [(a, b, 1) for k, a, b in known if k != "assign"]
    found += [(a, b, 0) for a, b in candidates(text, known)]
    return (x for x in found if not text[x[0]:x[1]].isdigit())


def labelled_examples(docs: DataFrame, most: int = EXAMPLES) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]:
    """Up to ``most`` strings of each label, which a hash selects from those of all documents.

    Returns the views of their parts, where each string's views begin, the strings' labels, and how many
    strings of each label there are in all.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, seen = ([], []), [0, 0]  # heaps of those with the least hashes, and the number of all
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                for a, b, label in _labelled(text):
                    seen[label] += 1
                    key = f"{name}:{a}:{text[a:b]}".encode("utf-8", "replace")
                    order, heap = int.from_bytes(blake2b(key, digest_size=7).digest()), least[label]
                    if len(heap) < most or -order > heap[0][0]:
                        item = -order, b"".join(v.tobytes() for v in string_views(text, a, b, order % 2 == 0, _EXAMPLE_PARTS))
                        heappush(heap, item) if len(heap) < most else heapreplace(heap, item)
        rows = [(label, -order, views, 0 if i else seen[label]) for label, heap in enumerate(least) for i, (order, views) in enumerate(heap)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    schema = pa.schema([("label", pa.int32()), ("at", pa.int64()), ("views", pa.binary()), ("seen", pa.int64())])
    scratch = Scratch(docs.sparkSession, "secret-examples")
    found = scratch.keep(docs.select("doc_id", "text").mapInArrow(examples, "label int, at long, views binary, seen long"))
    rows = [r for label in (0, 1) for r in found.where(F.col("label") == label).orderBy("at", "views").limit(most).collect()]
    totals = {r["label"]: r["n"] for r in found.groupBy("label").agg(F.sum("seen").alias("n")).collect()}
    scratch.drop(found)
    views = np.frombuffer(b"".join(r["views"] for r in rows), dtype=np.uint8).reshape(-1, _LENGTH)
    sizes = np.array([len(r["views"]) // _LENGTH for r in rows], dtype=np.int64)
    return views, np.cumsum(sizes) - sizes, np.array([r["label"] for r in rows], dtype=np.int64), (totals.get(0, 0), totals.get(1, 0))


def train_network(docs: DataFrame) -> CharacterNetwork | None:
    """A network fitted on findings in ``docs``; None, with a warning, if all of them hold too few of either label."""
    views, begins, labels, totals = labelled_examples(docs)
    held = np.arange(len(labels)) % 4 == 0
    if min(np.bincount(labels[held], minlength=2)) < 5:
        _log.warning("Only strings of a fixed form are found: %d secrets and %d other strings are too few to learn from", (labels == 1).sum(), (labels == 0).sum())
        return None
    network = CharacterNetwork.fresh()
    sizes = np.diff(begins, append=len(views))
    one = begins + np.random.default_rng(0).integers(0, sizes)  # of each string
    network.fit(views[one[~held]], labels[~held])
    network.calibrate(highest(network.logits(views), begins)[held], labels[held], RECALL, totals)
    _log.log(logging.INFO if network.precision >= 0.5 else logging.WARNING,
             "To find %.0f%% of the secrets, %.1f%% of what the network finds are labelled ones", 100 * RECALL, 100 * network.precision)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Secrets in every whole text: one row per row of ``docs``, which needs doc_id and text.

    Returns doc_id, the number of each kind of KINDS, base_sha256 (digest of their joined spans) and spans:
    those and the further ones, of kind MODEL, that ``network`` finds. A null text counts as empty. Repeated
    ids and rows stay apart. An empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                base, other, begins, views = [], [], [], []
                for i, text in enumerate(part.column("text")):
                    text = text.as_py() or ""
                    base.append(secrets(text))
                    for a, b in candidates(text, base[-1]) if network else ():
                        other.append((i, a, b))
                        begins.append(len(views))
                        views += string_views(text, a, b)
                spans = [list(s) for s in base]
                if views:
                    for (i, a, b), score in zip(other, network.scores(highest(network.logits(np.array(views)), np.array(begins)))):
                        if score >= network.threshold:
                            spans[i].append((MODEL, a, b))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), *[pa.array([sum(s[0] == k for s in own) for own in base], pa.int64()) for k in KINDS],
                    pa.array([digest(joined(own, KINDS)) for own in base]), pa.array([joined(own, (*KINDS, MODEL)) for own in spans])],
                    names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, {counts}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_secrets(docs, train_network(docs))
