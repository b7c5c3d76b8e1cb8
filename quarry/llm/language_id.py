"""Language identification by fusing what a row says about itself with what its text looks like.

Evidence: the likelihood of the text's character trigrams under each language, the language that the markup
declares, the address suffix, and how often its host writes in each language. Each is a likelihood or prior
over languages; their logs are added. How far a declaration, a suffix or a host can be trusted is counted
over all rows of the corpus by grouped aggregation. A host's counts are smoothed towards those of its parent
domain, and those towards the whole corpus, so that a host with few pages says little of its own.

The trigram model is fitted on a bounded sample of each language's labelled texts. A further class stands for any other
language: it expects every trigram equally, and wins where a text fits none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch, small
from quarry.llm.wordhash import byte_view, slices
from quarry.sources.tables import read_table

# Texts that the trigram model learns each language from, and the fewest that it can learn one from.
SAMPLE_ROWS, LEAST_TEXTS = 1000, 5
UNKNOWN = "und"
# A long text's trigrams are far from independent, so it counts as at most this many.
_MOST_TRIGRAMS = 60.0
_HOST_ROWS, _DOMAIN_ROWS = 10.0, 50.0

# Letters a-z have classes of their own, bytes of other letters share the rest, anything else is 0.
_CLASSES = np.zeros(256, dtype=np.int32)
_CLASSES[ord("a"):ord("z") + 1] = _CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CLASSES[128:] = 27 + np.arange(128) % 37
_N = 64 ** 3
# Texts are read in slices, and the trigrams of a long one looked up in blocks, so that memory doesn't grow with languages or lengths.
_SLICE_BYTES, _BLOCK_CELLS = 1 << 18, 1 << 19


def _trigrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams that hold a letter, and where each text's begin."""
    data, offsets = byte_view(part.column("text"))
    classes = _CLASSES[data]
    if len(classes) < 3:
        return np.zeros(0, dtype=np.int32), np.zeros(len(part) + 1, dtype=np.int64)
    codes = (classes[:-2] * 64 + classes[1:-1]) * 64 + classes[2:]
    inner = np.ones(len(codes), dtype=bool)
    for back in (1, 2):  # trigrams that reach into the next text
        edges = offsets[1:-1] - back
        inner[edges[(edges >= 0) & (edges < len(codes))]] = False
    at = np.flatnonzero(inner & (codes > 0))
    return codes[at], np.searchsorted(at, offsets)


def fit_trigrams(texts: DataFrame, languages: list[str], rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Log-probabilities of trigrams, one row per language and one for any other.

    ``texts`` has text, lang and doc_id; about ``rows`` texts of each language are used, chosen by a hash, or all if there are fewer.
    """
    labelled = texts.where(F.col("lang").isin(languages) & F.col("text").isNotNull())
    every = {r["lang"]: max(1, r["count"] // rows) for r in labelled.groupBy("lang").count().collect()}
    if every:
        share = F.create_map(*[F.lit(x) for pair in every.items() for x in pair])[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), share) == 0)
    sample = labelled.select("lang", "text").repartition(8)
    places = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                codes, at = _trigrams(part)
                names = np.array([places[x] for x in part.column("lang").to_pylist()], dtype=np.int64)
                cells, counts = np.unique(np.repeat(names, np.diff(at)) * _N + codes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"cells": [cells.tobytes()], "counts": [counts.astype(np.int64).tobytes()]})

    model = np.zeros((len(languages) + 1, _N), dtype=np.float32)
    for row in sample.mapInArrow(count, "cells binary, counts binary").toLocalIterator():
        model.reshape(-1)[np.frombuffer(row["cells"], dtype=np.int64)] += np.frombuffer(row["counts"], dtype=np.int64)
    for i in range(len(languages)):
        smooth = model[i].astype(np.float64)
        smooth += 0.05 * (smooth.sum() > 0) + 1e-9
        model[i] = np.log(smooth / smooth.sum())
    model[-1] = -np.log(_N)
    return model


def _sums(model: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the model's rows for the codes of each text."""
    sums = np.zeros((len(at) - 1, model.shape[1]))
    step = max(1, _BLOCK_CELLS // model.shape[1])
    for begin in range(0, len(codes), step):
        end = min(begin + step, len(codes))
        texts = np.arange(np.searchsorted(at, begin, side="right") - 1, np.searchsorted(at, end, side="left"))
        texts = texts[at[texts] < at[texts + 1]]
        sums[texts] += np.add.reduceat(model[codes[begin:end]], np.maximum(at[texts] - begin, 0), axis=0, dtype=np.float64)
    return sums


def score_texts(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Replaces ``text`` by ``fit``: the log-likelihood of the text under each language (null without letters)."""
    shared = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T))
    others = [c for c in rows.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(others).schema) + ", fit array<double>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                codes, at = _trigrams(part)
                sums = _sums(shared.value, codes, at)
                n = np.maximum(np.diff(at), 1)[:, None]
                fits = sums / n * np.minimum(n, _MOST_TRIGRAMS)
                values = [f.tolist() if k else None for f, k in zip(fits, np.diff(at))]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(values, pa.list_(pa.float64()))], names=[*others, "fit"])

    return rows.mapInArrow(score, schema)


def identify_languages(rows: DataFrame, keys: list[str], model: np.ndarray, languages: list[str], evidence: Mapping[str, Column]) -> DataFrame:
    """``keys`` of each row with ``language``, ``confidence`` (its posterior) and ``text_language`` (by the text alone).

    Reads ``text`` and what ``evidence`` names; other columns of ``rows`` don't matter. It may name ``declared``, ``suffix``, ``host`` and ``domain`` (the host's parent); null
    says nothing. A text without any letter is UNKNOWN whatever else is said;
    so is one that fits no language of the model. An empty table gives an empty result.
    """
    spark, names = rows.sparkSession, [*languages, UNKNOWN]
    given = {k: evidence.get(k, F.lit(None)).cast("string") for k in ("declared", "suffix", "host", "domain")}
    given["domain"] = F.coalesce(given["domain"], F.lit(""))
    scored = score_texts(rows.select(*keys, "text", *[v.alias(f"id_{k}") for k, v in given.items()]), model)
    best = F.array_position("fit", F.array_max("fit")).cast("int")
    scratch = Scratch(spark, "languages")
    scored = scratch.keep(scored.withColumn("guess", best))

    def counts(*by: str) -> DataFrame:
        """Rows by value, in all and for each language that the text alone suggests."""
        hits = [F.count(F.when(F.col("guess") == i + 1, 1)).alias(f"n{i}") for i in range(len(names))]
        return scored.where(F.col(by[0]).isNotNull() & F.col("guess").isNotNull()).groupBy(*by).agg(*hits)

    whole = scored.agg(*[F.count(F.when(F.col("guess") == i + 1, 1)).alias(f"n{i}") for i in range(len(names))]).first()
    every = sum(whole) + len(names)
    overall = [(n + 1) / every for n in whole]
    total = [F.log(F.lit(p)) for p in overall]
    found = scored
    for name in ("declared", "suffix"):
        logs = [F.log((F.col(f"n{i}") + 0.5) / (whole[i] + 5.0)).alias(f"{name}_{i}") for i in range(len(names))]
        table = scratch.keep(counts(f"id_{name}").select(f"id_{name}", *logs))
        found = found.join(small(table), f"id_{name}", "left")
        total = [t + F.coalesce(f"{name}_{i}", F.lit(0.0)) for i, t in enumerate(total)]
    size = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0))
    hosts = counts("id_host", "id_domain")
    domains = (hosts.groupBy("id_domain").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))])
               .select("id_domain", *[((F.col(f"n{i}") + _DOMAIN_ROWS * overall[i]) / (size + _DOMAIN_ROWS)).alias(f"d{i}") for i in range(len(names))]))
    priors = hosts.join(domains, "id_domain").select("id_host", "id_domain", *[
        F.log((F.col(f"n{i}") + _HOST_ROWS * F.col(f"d{i}")) / (size + _HOST_ROWS) / overall[i]).alias(f"host_{i}") for i in range(len(names))])
    found = found.join(small(scratch.keep(priors)), ["id_host", "id_domain"], "left")
    total = [t + F.coalesce(f"host_{i}", F.lit(0.0)) + F.get("fit", F.lit(i)) for i, t in enumerate(total)]
    found = found.withColumn("score", F.array(*total)).withColumn("top", F.array_max("score"))
    label = F.array(*map(F.lit, names))
    language = F.when(F.col("fit").isNull(), UNKNOWN).otherwise(F.get(label, F.array_position("score", F.col("top")).cast("int") - 1))
    confidence = 1 / F.aggregate("score", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return found.select(*keys, language.alias("language"), F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
                        F.coalesce(F.get(label, F.col("guess") - 1), F.lit(UNKNOWN)).alias("text_language"))


def page_evidence() -> dict[str, Column]:
    """What a web page with columns url and html says about its language."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    section = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://[^/?#]+/([a-zA-Z]{2})(?:/|$)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2})", 1))
    suffix = F.when(section != "", section).otherwise(F.regexp_extract(host, r"\.([a-z]+)$", 1))
    return {"declared": F.nullif(declared, F.lit("")), "suffix": F.nullif(suffix, F.lit("")),
            "host": F.nullif(host, F.lit("")), "domain": F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit(""))}


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def known_languages(documents: DataFrame) -> list[str]:
    """Labels with enough texts to learn the language from, however small their share."""
    counts = documents.where("lang is not null and text is not null").groupBy("lang").count()
    return sorted(r["lang"] for r in counts.where(F.col("count") >= LEAST_TEXTS).collect())


def accepted(languages: list[str], label: Column) -> Column:
    """Whether a row of ``identify_languages`` is in a known language, or in one labelled with too few texts to know it.

    Texts without letters, whose confidence is 0, are never accepted.
    """
    unlearned = F.coalesce(~label.isin(languages), F.lit(False)) & (F.col("confidence") > 0)
    return (F.col("language") != UNKNOWN) | unlearned


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page (doc_id or page_id is set), and whether it's accepted.

    A document's label is never evidence for its language; its source counts as its host.
    """
    documents, pages = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "pages")
    languages = known_languages(documents)
    model = fit_trigrams(documents, languages)
    nothing = F.lit(None).cast("string")
    rows = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", *[nothing.alias(k) for k in ("declared", "suffix")],
                            F.col("source").alias("host"), nothing.alias("domain"), F.col("lang").alias("label"))
    rows = rows.unionByName(pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", visible_text(F.col("html")).alias("text"),
                                         *[v.alias(k) for k, v in page_evidence().items()], nothing.alias("label")))
    found = identify_languages(rows, ["doc_id", "page_id", "label"], model, languages, {k: F.col(k) for k in ("declared", "suffix", "host", "domain")})
    return found.select("doc_id", "page_id", "language", "confidence", "text_language", accepted(languages, F.col("label")).alias("kept"))
