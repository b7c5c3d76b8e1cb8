"""Benchmark decontamination: find test items inside documents, by containment of word shingles.

A test item of a few dozen words is a tiny part of a long document, so their Jaccard similarity is near
zero and ordinary MinHash signatures of the two never meet. The search therefore sketches the items only:
an item's sketch is its k least shingle hashes, and a document is a candidate if it holds any of them.
Items are partitioned by size, and k follows from the largest size of the partition, such that a document
which misses every sketched shingle also misses too much of the item to count. No leak is lost this way.
Candidates are then verified by exact containment of the whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch, small
from quarry.sources.tables import read_table


def shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words; case and everything but letters and digits don't matter."""
    hashed = F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        firsts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)]))

    # Bound once, so that the split text isn't evaluated again for every word.
    return F.flatten(F.transform(F.array(hashed), runs))


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least that share of an item's shingles.

    Reads doc_id and text of ``docs``, item_id and text of ``items``; other columns don't matter. Items or
    documents without an id, with a null or empty text or with fewer than ``words`` words match nothing. Of
    repeated rows with one id, the best match counts. Empty tables give an empty result.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    tests = scratch.keep(items.where("item_id is not null").select("item_id", F.array_distinct(shingle_hashes(F.col("text"), words)).alias("test"))
                         .where(F.size("test") > 0).withColumn("n", F.size("test")))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.col("n"))))  # of the item's size partition
    depth = F.least(F.floor(largest * (1 - containment) + 1e-9) + 1, F.col("n")).cast("int")
    sketches = scratch.keep(tests.select("item_id", F.explode(F.slice(F.array_sort("test"), F.lit(1), depth)).alias("shingle")))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    found = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), words)).alias("shingle"))
    candidates = scratch.keep(found.join(small(sketches), "shingle").select("doc_id", "item_id").distinct())

    suspects = texts.join(small(scratch.keep(candidates.select("doc_id").distinct())), "doc_id", "left_semi")
    shingled = scratch.keep(suspects.select("doc_id", F.array_distinct(shingle_hashes(F.col("text"), words)).alias("held")))
    share = F.size(F.array_intersect("test", "held")) / F.col("n")
    return (shingled.join(small(candidates), "doc_id").join(small(tests), "item_id")
            .select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
