"""Businesses to recommend to each reviewer, learned from what all reviewers liked.

Alternating least squares gives every reviewer and business a short vector, whose product says how well they suit
each other. How much that counts beside plain popularity is decided on likings held out from learning: where taste
can't be told from the reviews, the best-liked businesses are recommended. The best businesses of a reviewer are
found without scoring all of them: long vectors come first, and a reviewer is done when no shorter one can win.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import dense_keys
from quarry.operators.sampling import sample_per_group
from quarry.plans.reviews import daily_snapshots, latest_per_review, parse_business_lines
from quarry.sources.tables import read_table

INDIFFERENT = 2.5  # stars that say neither like nor dislike
RANK, ITERATIONS, REGULARIZATION, CONFIDENCE = 12, 8, 0.1, 4.0
TASTE_WEIGHTS = (0.0, 0.5, 0.8, 0.95)
HELD_OUT, SAMPLED = 10, 20
BLOCK = 8192  # businesses scored at once
_REVIEWERS_AT_ONCE = 256


def likings(latest: DataFrame) -> DataFrame:
    """``user_id, business_id, liking`` for each reviewed pair: mean stars above or below indifference.

    A pair whose reviews all lack stars counts as a visit that was neither good nor bad.
    """
    pairs = latest.where("user_id is not null and business_id is not null").groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    return pairs.select("user_id", "business_id", (F.coalesce("stars", F.lit(3.0)) - INDIFFERENT).alias("liking"))


def learn_vectors(liked: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``reviewer, taste`` and ``business, taste, popularity`` from numbered pairs ``reviewer, business, liking``."""
    blocks = max(10, liked.sparkSession.sparkContext.defaultParallelism)
    model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARIZATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed, numUserBlocks=blocks,
                numItemBlocks=blocks, userCol="reviewer", itemCol="business", ratingCol="liking", checkpointInterval=4).fit(liked)
    fans = liked.groupBy("business").agg(F.log1p(F.count_if(F.col("liking") > 0)).alias("fans"))
    most = fans.agg(F.greatest(F.max("fans"), F.lit(1.0))).first()[0]
    businesses = model.itemFactors.withColumnRenamed("id", "business").join(fans, "business")
    return (model.userFactors.select(F.col("id").alias("reviewer"), F.col("features").cast("array<double>").alias("taste")),
            businesses.select("business", F.col("features").cast("array<double>").alias("taste"), (F.col("fans") / most).alias("popularity")))


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def ranking_quality(reviewers: DataFrame, businesses: DataFrame, held_out: DataFrame, seen: DataFrame,
                    weights: Sequence[float] = TASTE_WEIGHTS) -> list[float]:
    """For each weight of taste, how often a held-out liking scores above a random business the reviewer doesn't know.

    Ties count half. Empty if nothing can be compared.
    """
    others = sample_per_group(held_out, "reviewer", businesses, "business", SAMPLED, seed=1).join(seen, ["reviewer", "business"], "left_anti")

    def scored(pairs: DataFrame) -> DataFrame:
        known = pairs.join(reviewers, "reviewer").join(businesses.withColumnRenamed("taste", "offer"), "business").withColumn("match", _product("taste", "offer"))
        return known.select("reviewer", F.array(*[F.lit(w) * F.col("match") + F.lit(1 - w) * F.col("popularity") for w in weights]).alias("score"))

    both = scored(held_out.select("reviewer", "business")).join(scored(others).withColumnRenamed("score", "other"), "reviewer")
    wins = [F.avg(F.when(F.col("score")[i] > F.col("other")[i], 1.0).when(F.col("score")[i] == F.col("other")[i], 0.5).otherwise(0.0)) for i in range(len(weights))]
    return [w for w in both.agg(*wins).first() if w is not None]


def best_unseen(reviewers: DataFrame, businesses: DataFrame, seen: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` businesses with the greatest product of vectors for each reviewer, those in ``seen`` left out.

    Takes ``reviewer, vector``, ``business, vector`` and ``reviewer, business``; returns ``reviewer, rank, business,
    score``. Ties go to the longer vector, then to the smaller number. Businesses are compared in blocks by
    falling length of their vectors. A product is at most that of both lengths, so the result is exact. Only one block
    at a time is sent to all tasks, whatever the number of businesses.
    """
    length = F.sqrt(_product("vector", "vector"))
    placed = dense_keys(businesses.select("business", "vector", length.alias("length")), [F.desc("length"), "business"], "place", start=0).checkpoint()
    n = placed.count()
    best_type = "array<struct<score: double, business: int>>"
    waiting = reviewers.select("reviewer", "vector", F.array().cast(best_type).alias("best"))
    finished = waiting.withColumn("done", F.lit(True)).limit(0)
    for at in range(0, n, block):
        here = placed.where(F.col("place").between(at, at + block - 1))
        held = here.select("business", "vector").orderBy("place").toArrow()
        names = held.column("business").to_numpy()
        offers = np.array(held.column("vector").to_pylist())
        after = placed.where(F.col("place") == at + block).select("length").first()
        longest = after["length"] if after else None

        def search(batches: Iterator[pa.RecordBatch], at=at, names=names, offers=offers, longest=longest) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for first in range(0, len(whole), _REVIEWERS_AT_ONCE):
                    batch = whole.slice(first, _REVIEWERS_AT_ONCE)
                    vectors = np.array(batch.column("vector").to_pylist())
                    scores, out, done = vectors @ offers.T, [], []
                    for own, vector, known, best in zip(scores, vectors, batch.column("known").to_pylist(), batch.column("best").to_pylist()):
                        own[np.array(known or [], dtype=np.int64) - at] = -np.inf
                        least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                        top = np.flatnonzero((own >= least) & (own > -np.inf))
                        top = top[np.argsort(-own[top], kind="stable")][:k]
                        best = sorted(best + [{"score": float(own[i]), "business": int(names[i])} for i in top], key=lambda b: -b["score"])[:k]
                        out.append(best)
                        done.append(longest is None or len(best) == k and best[-1]["score"] >= longest * float(np.linalg.norm(vector)) * (1 + 1e-9))
                    yield pa.RecordBatch.from_arrays([batch.column("reviewer"), batch.column("vector"), pa.array(out, best_arrow), pa.array(done)],
                                                     names=["reviewer", "vector", "best", "done"])

        best_arrow = pa.list_(pa.struct([("score", pa.float64()), ("business", pa.int32())]))
        known = seen.join(here.select("business", "place"), "business").groupBy("reviewer").agg(F.collect_set("place").alias("known"))  # at most a block
        searched = waiting.join(known, "reviewer", "left").mapInArrow(search, f"reviewer int, vector array<double>, best {best_type}, done boolean").checkpoint()
        finished = finished.unionByName(searched.where("done"))
        waiting = searched.where("not done").drop("done")
        if waiting.isEmpty():
            break
    return finished.select("reviewer", F.posexplode("best").alias("rank", "b")).select("reviewer", (F.col("rank") + 1).alias("rank"), "b.business", "b.score")


def recommend(liked: DataFrame, offered: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, score``: up to ``k`` businesses of ``offered`` that each reviewer hasn't reviewed, best first.

    ``liked`` is what ``likings`` returns; ``offered`` has a business_id. Only reviewed businesses can be recommended.
    """
    liked = liked.checkpoint()  # read several times below
    users = dense_keys(liked.select("user_id").distinct(), ["user_id"], "reviewer").withColumn("reviewer", F.col("reviewer").cast("int")).checkpoint()
    places = dense_keys(liked.select("business_id").distinct(), ["business_id"], "business").withColumn("business", F.col("business").cast("int")).checkpoint()
    pairs = liked.join(users, "user_id").join(places, "business_id").select("reviewer", "business", F.col("liking").cast("float").alias("liking")).checkpoint()
    if pairs.isEmpty():
        return liked.sparkSession.createDataFrame([], "user_id string, rank int, business_id string, score double")
    seen = pairs.select("reviewer", "business")

    held = F.pmod(F.xxhash64("reviewer", "business"), F.lit(HELD_OUT)) == 0
    weight, rest = TASTE_WEIGHTS[0], pairs.where(~held)
    if not rest.isEmpty():
        quality = ranking_quality(*learn_vectors(rest), pairs.where(held & (F.col("liking") > 0)), seen)
        weight = TASTE_WEIGHTS[int(np.argmax(quality))] if quality else weight

    reviewers, businesses = learn_vectors(pairs)
    reviewers = reviewers.select("reviewer", F.concat(F.transform("taste", lambda x: x * weight), F.array(F.lit(1 - weight))).alias("vector"))
    businesses = businesses.select("business", F.concat("taste", F.array("popularity")).alias("vector"))
    open_ones = places.join(offered.select("business_id").distinct(), "business_id", "left_semi").select("business")
    found = best_unseen(reviewers, businesses.join(open_ones, "business", "left_semi"), seen, k)
    return found.join(users, "reviewer").join(places, "business").select("user_id", "rank", "business_id", "score")


def reviewer_business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten businesses of the feed for each reviewer, with name and city as last delivered."""
    feed = daily_snapshots(parse_business_lines(read_table(spark, tables_dir, "business_feed")))
    current = feed.groupBy("business_id").agg(F.max_by(F.struct("name", "city"), "snapshot_date").alias("now")).select("business_id", "now.*").checkpoint()
    found = recommend(likings(latest_per_review(read_table(spark, tables_dir, "reviews"))), current)
    return found.join(current, "business_id").select("user_id", "rank", "business_id", "name", "city", "score")
