"""Repeated passages: remove runs of words that an earlier document already has.

Anchors are non-overlapping blocks of half a window's words. Any window that two documents share holds a
whole block of the one, wherever that block lies in the other. So every document probes the blocks of all
others with each of its own runs of that length (a rolling hash). Only windows around a hit are extended and
compared as a whole, by a 64-bit hash of all their words; overlapping matches merge into maximal repeats.

Hashes travel in packed arrays, dealt to tasks by value. A slice of some thousand documents settles among
itself what it can: an anchor or window that many of its documents hold is sent once. So a passage that a
third of all documents share doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.wordhash import PIECE_BYTES, slices, window_hashes, word_hashes
from quarry.sources.tables import read_table

WINDOW = 50
_NOBODY = np.iinfo(np.int64).min
_PACKED = "part int, rows binary, docs binary, counts binary, values binary, extra binary"


def _packed(parts: int, dealt_by: np.ndarray, rows: np.ndarray, docs: np.ndarray, owner: np.ndarray, values: np.ndarray, extra: np.ndarray) -> pa.RecordBatch:
    """Entries dealt by a hash: one record per part, with the entries of each document together.

    ``owner`` is an entry's document, as an index into ``rows`` and ``docs``.
    """
    part = (dealt_by % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((owner, part))
    owner, values, extra = owner[order], values[order], extra[order]
    at = np.searchsorted(part[order], np.arange(parts + 1))
    out = []
    for i in np.flatnonzero(np.diff(at)):
        own = slice(at[i], at[i + 1])
        who, counts = np.unique(owner[own], return_counts=True)
        out.append((int(i), rows[who].tobytes(), docs[who].tobytes(), counts.astype(np.int32).tobytes(), values[own].tobytes(), extra[own].tobytes()))
    columns = list(zip(*out)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                      names=["part", "rows", "docs", "counts", "values", "extra"])


def _unpacked(table: pa.Table, value: type, extra: type) -> tuple[np.ndarray, ...]:
    """row, doc, value and extra of every entry of a part."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)

    counts = column("counts", np.int32)
    return np.repeat(column("rows", np.int64), counts), np.repeat(column("docs", np.int64), counts), column("values", value), column("extra", extra)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the values, where each distinct one begins, and the group of each sorted entry."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[order][1:] != values[order][:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _by_row(rows: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """One entry per row with lists of what belongs to it."""
    order = np.argsort(rows, kind="stable")
    names, first = np.unique(rows[order], return_index=True)
    offsets = pa.array(np.append(first, len(rows)).astype(np.int32))
    return [pa.array(names), *[pa.ListArray.from_arrays(offsets, pa.array(c[order].astype(np.int32))) for c in columns]]


def _anchors(texts: DataFrame, block: int, parts: int) -> DataFrame:
    """(row, anchors): 32-bit hashes of a document's runs that are another document's block, or the reverse."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 * PIECE_BYTES):
                words, bounds = word_hashes(part.column("text"))
                values, starts = window_hashes(words, bounds, block)
                if not len(values):
                    continue
                owner = np.searchsorted(bounds, starts, side="right") - 1
                order, first, group = _groups(values)
                owner, values = owner[order], values[order]
                aligned = (starts[order] - bounds[owner]) % block == 0
                held = np.logical_or.reduceat(aligned, first)
                shared = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
                new = np.ones(len(values), dtype=bool)  # a document's repeats of a run count once
                new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
                settled = (held & shared)[group]
                rows = part.column("row").to_numpy()
                # Settled ones go back to their documents; the others must hear of them, once for the slice.
                send = new & ~settled
                send[first[held & shared]] = True
                owner_out = np.where(settled, len(rows), owner)
                flags = np.where(settled, True, held[group]).astype(np.uint8)
                halves = (values >> np.uint64(32)).astype(np.uint32)
                known = np.append(rows, _NOBODY)
                yield _packed(parts, values[send], known, known, owner_out[send], halves[send], flags[send])
                back = new & settled
                if back.any():
                    nobody = np.full(len(rows), _NOBODY)
                    yield _packed(parts, values[back], rows, nobody, owner[back], halves[back], np.zeros(int(back.sum()), dtype=np.uint8))

    def match(table: pa.Table) -> pa.Table:
        rows, docs, values, held = _unpacked(table, np.uint32, np.uint8)
        settled = (docs == _NOBODY) & (rows != _NOBODY)
        order, first, group = _groups(values[~settled])
        own = rows[~settled][order]
        hit = np.zeros(0, dtype=bool)
        if len(own):
            several = (np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)) | (np.minimum.reduceat(own, first) == _NOBODY)
            hit = (several & np.maximum.reduceat(held[~settled][order], first).astype(bool))[group] & (own != _NOBODY)
        names = np.concatenate([own[hit], rows[settled]])
        found = np.concatenate([values[~settled][order][hit], values[settled]])
        return pa.Table.from_arrays(_by_row(names, found.view(np.int32)), names=["row", "anchors"])

    sent = texts.select("row", "text").mapInArrow(probe, _PACKED)
    return sent.groupBy("part").applyInArrow(match, "row long, anchors array<int>")


def _repeats(anchored: DataFrame, window: int, block: int, parts: int) -> DataFrame:
    """(row, starts, ends): word ranges of windows that a document with a smaller doc_id has."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 * PIECE_BYTES):
                words, bounds = word_hashes(part.column("text"))
                runs, at = window_hashes(words, bounds, block)
                lists = part.column("anchors")
                known = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy())) << 32 | lists.flatten().to_numpy().view(np.uint32).astype(np.int64)
                keys = (np.searchsorted(bounds, at, side="right") - 1) << 32 | (runs >> np.uint64(32)).astype(np.int64)
                upto = np.zeros(len(words) + 1, dtype=np.int64)
                upto[at[np.isin(keys, known)] + 1] = 1
                upto = np.cumsum(upto)
                values, starts = window_hashes(words, bounds, window)
                near = upto[starts + window - block + 1] > upto[starts]
                values, starts = values[near], starts[near]
                if not len(values):
                    continue
                owner = np.searchsorted(bounds, starts, side="right") - 1
                rows, docs = part.column("row").to_numpy(), part.column("doc_id").to_numpy()
                order, first, group = _groups(values)
                values, owner, place = values[order], owner[order], (starts - bounds[owner])[order].astype(np.int32)
                least = np.minimum.reduceat(docs[owner], first)[group]
                later = docs[owner] > least
                if later.any():  # settled within the slice; a document's windows stay together
                    yield _packed(parts, rows[owner[later]].view(np.uint64) >> np.uint64(7), rows, np.full(len(rows), _NOBODY), owner[later], values[later], place[later])
                yield _packed(parts, values[~later], rows, docs, owner[~later], values[~later], place[~later])

    def match(table: pa.Table) -> pa.Table:
        rows, docs, values, place = _unpacked(table, np.uint64, np.int32)
        settled = docs == _NOBODY
        order, first, group = _groups(values[~settled])
        own, names, spot = docs[~settled][order], rows[~settled][order], place[~settled][order]
        later = own > np.minimum.reduceat(own, first)[group] if len(own) else np.zeros(0, dtype=bool)
        names, spot = np.concatenate([names[later], rows[settled]]), np.concatenate([spot[later], place[settled]])
        order = np.lexsort((spot, names))
        names, spot = names[order], spot[order]
        new = np.ones(len(names) + 1, dtype=bool)  # runs of consecutive windows are one range
        new[1:-1] = (names[1:] != names[:-1]) | (spot[1:] > spot[:-1] + 1)
        begins = np.flatnonzero(new)
        return pa.Table.from_arrays(_by_row(names[begins[:-1]], spot[begins[:-1]], spot[begins[1:] - 1] + window), names=["row", "starts", "ends"])

    return anchored.mapInArrow(extend, _PACKED).groupBy("part").applyInArrow(match, "row long, starts array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts in a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared exactly. Windows are judged on the
    input, not on what is left. Returns one row per input row: doc_id, n_words, n_removed and kept (the
    other words, joined by single spaces). Reads doc_id and text; other columns don't matter.

    A null text has no words. Rows without a doc_id and rows that share one don't cover each other; the
    former stay whole. An empty table gives an empty result.
    """
    scratch, block = Scratch(docs.sparkSession, "repeats"), window // 2
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    named = texts.where("doc_id is not null and text is not null")
    anchors = _anchors(named, block, parts).groupBy("row").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))  # of one text
    ranges = scratch.keep(_repeats(named.join(anchors, "row"), window, block, parts))
    ranges = ranges.groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends")):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(ranges, "row", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
