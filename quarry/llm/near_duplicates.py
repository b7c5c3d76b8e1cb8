"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A document is the set of its runs of ``words`` consecutive words. Its sketch holds, for each of m hash
functions, the minimum over the set on an exponential scale, truncated to an integer. Such registers
are equal in two sketches with a probability close to the sets' Jaccard similarity, and the sketch of a
union is the elementwise maximum. Documents that agree on a whole band of registers are candidates; the
registers' joint likelihood rules out most pairs that are not similar enough; the rest are compared on
their full sets.

No group is ever paired out. Documents with equal sets count as one. Each document is first compared with one
other, the most typical among its candidates, so that a large group meets at its centre. Candidates that are still
apart are compared only where they share a rare shingle: first with its most typical owner, then with all that this
leaves apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import Scratch, small
from quarry.llm.wordhash import mix, slices, window_hashes, word_hashes
from quarry.sources.tables import read_table

BANDS, BAND_ROWS = 40, 6
REGISTERS = BANDS * BAND_ROWS
SCALE_BASE, SCALE_RATE, TOP = 1.01, 20.0, 65_534
# Pairs whose sketches are this much likelier (log) at another similarity than at the threshold are ruled out.
SURE = 14.0
_SLICE_BYTES = 1 << 18

_seeds = np.random.Generator(np.random.PCG64(7))
_FACTORS = _seeds.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _seeds.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (x[at:at + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)), 0, TOP).astype(np.uint16)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def _log_likelihood(similarity, share, above, below, equal) -> np.ndarray:
    """Log-likelihood of register comparisons; ``share`` is the first set's share of both sizes."""
    def p(x):
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)

    more, less = p(share - (1 - share) * similarity), p(1 - share - share * similarity)
    tiny = 1e-12
    return (above * np.log(np.maximum(more, tiny)) + below * np.log(np.maximum(less, tiny))
            + equal * np.log(np.maximum(1 - more - less, tiny)))


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sketches (rows of ``a`` and ``b``) may belong to sets at least ``threshold`` similar."""
    share = (n_a / (n_a + n_b))[:, None]
    counts = [(x.sum(axis=1))[:, None] for x in (a > b, a < b, a == b)]
    top = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    grid = np.linspace(0, 1, 101)[None, :] * top[:, None]
    scores = _log_likelihood(grid, share, *counts)
    alike = np.where(grid >= threshold, scores, -np.inf).max(axis=1)
    at = _log_likelihood(np.full_like(share, threshold), share, *counts)[:, 0]
    return (top >= threshold) & (np.maximum(alike, at) >= scores.max(axis=1) - SURE)


def _distinct_shingles(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices with the sorted distinct shingle hashes of all their texts and where each text's begin."""
    for part in slices(batch, "text", _SLICE_BYTES):
        hashes, bounds = word_hashes(part.column("text"), lower=True)
        runs, starts = window_hashes(hashes, bounds, words)
        doc = np.searchsorted(bounds, starts, side="right") - 1
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
        if len(short):  # the whole text is its only shingle
            whole = [mix(np.bitwise_xor.accumulate(mix(hashes[bounds[i]:bounds[i + 1]] + np.arange(1, bounds[i + 1] - bounds[i] + 1, dtype=np.uint64))))[-1] for i in short]
            runs, doc = np.concatenate([runs, np.array(whole, dtype=np.uint64)]), np.concatenate([doc, short])
        order = np.lexsort((runs, doc))
        runs, doc = runs[order], doc[order]
        if len(runs):
            new = np.ones(len(runs), dtype=bool)
            new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
            runs, doc = runs[new], doc[new]
        yield part, runs, np.searchsorted(doc, np.arange(len(part) + 1))


def _name(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (doc_id, text): number of shingles, a 64-bit name of the set (``node``), and its registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, runs, at in _distinct_shingles(batch, words):
                sets = [runs[at[i]:at[i + 1]] for i in range(len(part))]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(at)),
                    pa.array([_name(s) for s in sets], pa.int64()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["doc_id", "n_shingles", "node", "registers"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, node long, registers binary")


def _band_keys(nodes: DataFrame) -> DataFrame:
    """(key, node): one row for each band of a node's registers."""
    width = 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])
    return nodes.select("node", F.explode(keys).alias("key"))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, set): the whole shingle set of each wanted node, as sorted 64-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, runs, at in _distinct_shingles(batch, words):
                named = [(name, own) for i, name in enumerate(part.column("node").to_pylist()) if _name(own := runs[at[i]:at[i + 1]]) == name]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in named], pa.int64()), pa.array([s.tobytes() for _, s in named], pa.binary())], names=["node", "set"])

    return docs.join(wanted, "doc_id").mapInArrow(collect, "node long, set binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Those of the written pairs (a, b) whose full sets are at least ``threshold`` similar."""
    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                a, b = (np.frombuffer(b"".join(part.column(f"registers_{x}").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for x in "ab")
                n_a, n_b = (part.column(f"n_shingles_{x}").to_numpy().astype(float) for x in "ab")
                keep = pa.array(plausible(a, b, n_a, n_b, threshold))
                yield part.select(["a", "b"]).filter(keep)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared * 1_000_000 >= round(threshold * 1_000_000) * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def met(table: DataFrame, chosen: DataFrame, *columns: str) -> DataFrame:
        chosen = small(chosen)
        return side(table, "b", *columns).join(chosen, "b").join(side(table, "a", *columns).join(chosen, "a", "left_semi"), "a")

    sketched = met(nodes, pairs, "n_shingles", "registers").where(
        F.least("n_shingles_a", "n_shingles_b") >= threshold * F.greatest("n_shingles_a", "n_shingles_b") - 1e-6)
    likely = scratch.keep(sketched.mapInArrow(sift, "a long, b long"))
    return scratch.keep(met(sets, likely, "set").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets are linked by a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text``; other columns don't matter. A-Z count as a-z. Returns one row per input
    row: doc_id, n_shingles (size of the set), component_id (the least doc_id that links reach, itself
    included) and kept (doc_id = component_id).

    A text with fewer than ``words`` words is one shingle. Null, empty and blank texts have no shingle and
    are linked with nothing. Rows without a doc_id take no part: they return a null component and are kept.
    Rows that repeat a doc_id are compared like other documents. An empty table gives an empty result.

    Candidates: at a similarity of 0.8 a pair shares no band with probability 6e-6, less for closer pairs.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = scratch.keep(_sketches(texts, words))
    nodes = scratch.keep(rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")))
    linked = _linked(texts, nodes, words, threshold, scratch)
    named = scratch.keep(nodes.select("node", "doc_id", "copies").join(small(linked), "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = scratch.keep(named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1").drop("size"))
    named = named.join(small(least), "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    grouped = scratch.keep(named.where("copies > 1 or component_id <> doc_id").select("node", "component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "node").join(small(grouped), "node", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _linked(texts: DataFrame, nodes: DataFrame, words: int, threshold: float, scratch: Scratch) -> DataFrame:
    """(node, component) of every node that links connect with the one that names its component."""
    keys = _band_keys(nodes)
    buckets = scratch.keep(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    members = scratch.keep(keys.join(small(buckets), "key"))
    typical = scratch.keep(_most_typical(members, scratch))
    wanted = scratch.keep(nodes.join(small(typical), "node", "left_semi").select("node", "doc_id"))
    sets = scratch.keep(_full_sets(texts, small(wanted), words))
    pairs = scratch.keep(typical.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")))
    components = _roots(_confirmed(pairs, nodes, sets, threshold, scratch), scratch)

    placed = scratch.keep(members.select("key", "node").join(small(components), "node", "left").withColumn("component", F.coalesce("component", "node")))
    split = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("high")).where("least < high").drop("high")
    apart = scratch.keep(placed.join(small(scratch.keep(split)), "key"))
    if apart.isEmpty():
        return components
    places = scratch.keep(_rare_shingles(apart, nodes, sets, threshold, scratch))
    tried = scratch.keep(_central_partners(places, threshold))
    near = _confirmed(tried.select("a", "b"), nodes, sets, threshold, scratch)
    moved = scratch.keep(tried.join(small(near), ["a", "b"]).groupBy(F.col("component_b").alias("component")).agg(F.max("component_a").alias("to")))
    places = places.join(small(moved), "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to")
    pairs = scratch.keep(_rare_partners(places, threshold, scratch))
    found = near.unionByName(_confirmed(pairs, nodes, sets, threshold, scratch))
    return components if found.isEmpty() else _merged(components, found, scratch)


def _most_typical(members: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, leader) for each node of ``members`` (key, node, size): the candidate, or itself, that shares most buckets with others.

    The centre of a group of near copies agrees with most of them in most bands, so all of them get the same leader.
    """
    weights = scratch.keep(members.groupBy("node").agg(F.sum("size").alias("weight")))
    first = members.join(small(weights), "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("first"))
    chosen = members.join(small(scratch.keep(first)), "key").groupBy("node").agg(F.max("first").alias("first"))
    return chosen.select("node", F.col("first.node").alias("leader"))


def _roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) from links (a, b) that give each b one a, without circles: the a that has none itself."""
    found = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    while True:
        above = small(found.select(F.col("node").alias("component"), F.col("component").alias("above")))
        higher = scratch.keep(found.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")))
        found = higher.select("node", "component")
        if higher.where("moved").isEmpty():
            return found


def _rare_shingles(members: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """The rare shingles of members (key, node, component), at one of which any two that are linked meet.

    Shingles are ordered from rare to common. The first one that two linked sets share, in that order, stands
    near the start of both, since everything else that they share comes after it (``left`` counts it and what
    follows). ``previous`` is the one before it, and ``typical`` says how common a node's shingles are.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, runs in zip(batch.column("node").to_pylist(), batch.column("set")):
                runs = np.frombuffer(runs.as_buffer(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), node))], names=["shingle", "node"])

    present = members.select("node", "component").distinct()
    present = small(scratch.keep(present.join(nodes.select("node", F.col("n_shingles").alias("n")), "node")))
    owned = sets.join(present.select("node"), "node").mapInArrow(single, "shingle long, node long")
    common = owned.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    of_node = Window.partitionBy("node")
    in_order = of_node.orderBy("owners", "shingle")
    # A node's shingles that nobody else has come first; they are only counted.
    ranked = (owned.join(common, "shingle").withColumn("shared", F.count("*").over(of_node)).withColumn("met", F.sum("owners").over(of_node))
              .withColumn("place", F.row_number().over(in_order)).withColumn("previous", F.lag("shingle").over(in_order)).join(present, "node")
              .select("shingle", "node", "component", "n", "previous", (F.col("met") / F.col("n")).alias("typical"), (F.col("shared") - F.col("place") + 1).alias("left")))
    return ranked.where(F.col("left") >= F.col("n") * threshold - 1e-6)


def _may_link(threshold: float) -> Column:
    """Whether a and b, of different components, can be linked if the shingle where they meet is the first that they share."""
    needed = (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-6
    return (F.col("component_a") != F.col("component_b")) & (F.least("left_a", "left_b") >= needed)


def _central_partners(places: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each node (b) with the most typical owner (a) of each of its rare shingles, and their components.

    What lies at the edge of a large group is linked with its centre, if with anything, and need not meet all the others.
    """
    first = places.groupBy("shingle").agg(F.max(F.struct("typical", "node", "component", "n", "left")).alias("first"))
    first = first.select("shingle", *[F.col(f"first.{c}").alias(f"{c}_a") for c in ("node", "component", "n", "left")])
    b = places.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "left")])
    return b.join(first, "shingle").where(_may_link(threshold)).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "component_a", "component_b").distinct()


def _rare_partners(places: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of nodes of different components that meet at a rare shingle and may still be linked."""
    # Of two components at a shingle, one isn't the largest there, so each pair has a member that is outside.
    sizes = places.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    split = scratch.keep(places.join(largest.select("shingle", F.col("largest.component").alias("largest")), "shingle").drop("typical"))
    a, b = (split.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in split.columns if c != "shingle"]) for x in "ab")
    once = (F.col("component_b") == F.col("largest_b")) | (F.col("node_a") < F.col("node_b"))
    # Two nodes that also share the shingle before have met there.
    new = F.col("previous_a").isNull() | F.col("previous_b").isNull() | (F.col("previous_a") != F.col("previous_b"))
    met = a.where("component_a <> largest_a").join(b, "shingle").where(_may_link(threshold) & once & new)
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _merged(components: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Components after adding links between nodes of different ones."""
    ends = links
    for end in "ab":
        named = small(components).select(F.col("node").alias(end), F.col("component").alias("of"))
        ends = ends.join(named, end, "left").withColumn(end, F.coalesce("of", end)).drop("of")
    joined = connected_components(ends, scratch)
    above = small(joined).select(F.col("node").alias("component"), F.col("component").alias("above"))
    return scratch.keep(components.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component")).unionByName(joined))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of two words; one row per document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
