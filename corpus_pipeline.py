"""From raw documents to a token corpus: language, near-duplicates, benchmark leaks, mix, token files.

Each stage takes the documents that its predecessor kept. ``run`` writes what a stage returns to the
session's shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_id, mixing, near_duplicates, token_files
from quarry.llm.storage import Scratch, small
from quarry.sources.tables import read_table


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without each doc_id of ``verdicts`` (doc_id, kept) of which no row is kept."""
    gone = verdicts.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(small(Scratch(docs.sparkSession, "rejected").keep(gone)), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the corpus, however rare; those without letters or in any other language go."""
    languages = language_id.known_languages(docs)
    model = language_id.fit_trigrams(docs, languages)
    found = language_id.identify_languages(docs, ["doc_id", "lang"], model, languages, {"host": F.col("source")})
    return _without(docs, found.select("doc_id", language_id.accepted(languages, F.col("lang")).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of each group of near copies."""
    scratch = Scratch(spark, "copies")
    groups = scratch.keep(near_duplicates.near_duplicates(docs))
    left = _without(docs, groups)
    repeated = scratch.keep(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    once = left.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(small(repeated), "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id", F.lit(False).alias("kept")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents selected to the target weights; one that several epochs use is repeated."""
    tokens = mixing.word_count(F.col("text"))
    levels = {"domain": mixing.length_domain(tokens), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, tokens, mixing.WEIGHTS).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, and where each one lies in them."""
    return token_files.encode_corpus(docs, token_files.word_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one returns."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
