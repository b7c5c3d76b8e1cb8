"""Recommendations: exact search, taste learned where there is any, popularity where there is none."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.plans.recommendations import best_unseen, likings, recommend, reviewer_business_recommendations


def test_search_in_blocks_equals_scoring_all(spark):
    r = np.random.default_rng(4)
    users, items = r.normal(size=(40, 3)), r.normal(size=(60, 3)) * r.exponential(size=(60, 1))
    items[7] = items[9]  # a tie
    seen = {(u, b) for u in range(40) for b in r.choice(60, u, replace=False).tolist()} | {(0, b) for b in range(55)}

    def frame(name, vectors):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"{name} int, vector array<double>")

    got = best_unseen(frame("reviewer", users), frame("business", items), spark.createDataFrame(sorted(seen), "reviewer int, business int"), k=10, block=16)
    per = {}
    for x in got.orderBy("reviewer", "rank").collect():
        per.setdefault(x.reviewer, []).append(x.business)
    for u in range(40):
        free = [b for b in range(60) if (u, b) not in seen]
        assert per[u] == sorted(free, key=lambda b: (-round(float(users[u] @ items[b]), 9), b))[:10]


def test_taste_beats_the_most_reviewed_list(spark):
    """Made-up reviewers of two tastes; one liking of each is kept back and should be among the ten recommended."""
    r = np.random.default_rng(5)
    rows, kept = [], {}
    for u in range(300):
        mine = (r.choice(40, 13, replace=False) * 2 + u % 2).tolist()
        kept[f"u{u}"] = f"b{mine[0]}"
        rows += [(f"u{u}", f"b{b}", 2.0) for b in mine[1:]]
    liked = spark.createDataFrame(rows, "user_id string, business_id string, liking double")
    offered = spark.createDataFrame([(f"b{b}",) for b in range(80)], "business_id string")
    got = recommend(liked, offered).collect()
    done = {(u, b) for u, b, _ in rows}
    assert len(got) == 3000 and not any((x.user_id, x.business_id) in done for x in got)
    hits = sum(kept[x.user_id] == x.business_id for x in got)
    fans = {}
    for _, b, _ in rows:
        fans[b] = fans.get(b, 0) + 1
    popular = sorted(fans, key=lambda b: -fans[b])
    plain = sum(kept[u] in [b for b in popular if (u, b) not in done][:10] for u in kept)
    assert hits > 1.5 * plain


def test_likings_of_odd_reviews(spark):
    rows = [("u", "b", 5.0), ("u", "b", 4.0), ("u", "c", None), (None, "b", 1.0), ("v", None, 1.0)]
    got = likings(spark.createDataFrame(rows, "user_id string, business_id string, stars double"))
    assert {(x.user_id, x.business_id): x.liking for x in got.collect()} == {("u", "b"): 2.0, ("u", "c"): 0.5}
    assert recommend(got.limit(0), got).collect() == []


def test_likings_are_computed_once(spark):
    """Likings come from a pass over all review texts, which must not be repeated."""
    rows = [(f"u{u}", f"b{b}", 2.0) for u in range(6) for b in range(u, u + 4)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    liked = spark.createDataFrame(rows, "user_id string, business_id string, liking double")
    recommend(liked.mapInArrow(count, liked.schema), liked).count()
    assert read.value == len(rows)


def test_recommendations_are_new_to_the_reviewer(spark, sf001):
    got = reviewer_business_recommendations(spark, sf001).cache()
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    ids = reviews.where("review_id is not null").select("user_id", "business_id")
    per = got.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.countDistinct("business_id").alias("d"))
    assert per.where("n > 10 or n != last or n != d").count() == 0 and per.count() > 1000
    latest = reviews.where("review_id is not null").groupBy("review_id").agg(F.max_by(F.struct("user_id", "business_id"), "ingested_at").alias("r")).select("r.*")
    assert got.join(latest, ["user_id", "business_id"]).count() == 0 and ids.count() > 0
