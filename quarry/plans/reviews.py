"""Review warehouse: the business snapshot feed, the type-2 business dimension and rating marts.

``business_feed`` holds one row per line of the daily business snapshot files (JSON
objects, some broken); ``reviews`` holds review records as delivered, with repeats,
re-deliveries and late rows.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import month_text, ts_literal
from quarry.functions.json_fields import integer_field, number_field, parse_object, string_field
from quarry.operators.merge import merge_into
from quarry.operators.scd import apply_snapshots, current_rows, rewind
from quarry.operators.topk import top_k, top_k_per_group
from quarry.sources.catalog import catalog_sql, managed_table_sink
from quarry.sources.files import json_scan_inferred
from quarry.sources.loads import Loads
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace

BUSINESS_FIELDS = ("business_id", "name", "city", "state", "stars", "review_count")
DIM_COLUMNS = ("business_key", "business_id", "name", "city", "valid_from", "valid_to", "is_active")
DIM_SCHEMA = ("business_key bigint, business_id string, name string, city string, "
              "valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean")
DAILY_MART_SCHEMA = "run_date date, business_id string, business_key long, avg_rating double, review_count long"
REVIEW_COLUMNS = ("review_id", "business_id", "user_id", "stars", "review_date", "ingested_at", "useful", "text")


# ---- the business feed ---------------------------------------------------------------------

def parse_business_lines(feed: DataFrame, keep_object: bool = False) -> DataFrame:
    """Each feed line against the declared business schema; wrong JSON types become null.

    A line that is not exactly one JSON object gives nulls for every field.
    """
    obj = parse_object("line")
    parsed = feed.select("snapshot_date", "file_name", "line_no", "line", obj.alias("__obj"))
    o = F.col("__obj")
    fields = [string_field(o, "business_id").alias("business_id"), string_field(o, "name").alias("name"),
              string_field(o, "city").alias("city"), string_field(o, "state").alias("state"),
              number_field(o, "stars").alias("stars"), integer_field(o, "review_count").alias("review_count")]
    extra = ["line", "__obj"] if keep_object else []
    return parsed.select("snapshot_date", "file_name", "line_no", *fields, *extra)


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: null when accepted, else ``not_json`` or ``missing_business_id``."""
    parsed = parse_business_lines(feed, keep_object=True)
    bid = F.col("business_id")
    reason = (F.when(F.col("__obj").isNull(), F.lit("not_json"))
              .when(bid.isNull() | bid.rlike(r"^\s*$"), F.lit("missing_business_id")))
    return parsed.withColumn("reason", reason).drop("__obj")


def daily_snapshots(parsed: DataFrame) -> DataFrame:
    """One row per (snapshot_date, business_id): the line with the greatest (file_name, line_no).

    ``max`` of a struct is a partial aggregate, so repeated lines collapse before the shuffle.
    """
    best = parsed.where(F.col("business_id").isNotNull()).groupBy("snapshot_date", "business_id").agg(
        F.max(F.struct("file_name", "line_no", "name", "city")).alias("__w"))
    return best.select("snapshot_date", "business_id", F.col("__w.name").alias("name"), F.col("__w.city").alias("city"))


def snapshot_conflicts(parsed: DataFrame) -> DataFrame:
    """Businesses appearing with more than one distinct (name, city) within a snapshot day."""
    versions = parsed.where(F.col("business_id").isNotNull()).groupBy("snapshot_date", "business_id", "name", "city").agg(
        F.count(F.lit(1)).alias("__n"))
    per = versions.groupBy("snapshot_date", "business_id").agg(
        F.sum("__n").cast("long").alias("line_count"), F.count(F.lit(1)).alias("distinct_versions"))
    return per.where(F.col("distinct_versions") > 1)


def update_business_dimension(dim: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply snapshot days in date order, the earliest of them as if no later day had been applied yet.

    ``snapshots`` must hold all that is known of its days and of any later one.
    """
    first = snapshots.agg(F.min("snapshot_date")).first()[0]
    if first is None:
        return dim
    base = rewind(dim, F.lit(first).cast("timestamp_ntz")).select(*DIM_COLUMNS).checkpoint(eager=True)
    return apply_snapshots(base, snapshots, "snapshot_date", "business_id", "city", ["name", "city"], "business_key")


def dimension_as_of(dim: DataFrame, t) -> DataFrame:
    """The version of each business valid at ``t`` (half-open intervals)."""
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return dim.where(valid).select("business_id", "business_key", "name", "city")


# ---- reviews -------------------------------------------------------------------------------

def rating_summary(reviews: DataFrame) -> DataFrame:
    """Mean of non-null stars and count of non-null review ids per business id (unrounded)."""
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.avg("stars").alias("avg_rating"), F.count("review_id").alias("review_count"))


def rating_mart(dim: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings of businesses with an active version, under the active surrogate key.

    Reviews are aggregated per business before the join, so a business holding a large
    share of the reviews reaches the join as one row.
    """
    active = current_rows(dim).select("business_id", "business_key")
    return rating_summary(reviews).join(active, "business_id").select("business_id", "business_key", "avg_rating",
                                                                     "review_count")


def per_business_counts(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("stars").alias("stars_sum"), F.count("stars").alias("stars_n"))


def city_review_summary(dim: DataFrame, reviews: DataFrame) -> DataFrame:
    active = current_rows(dim).select("business_id", "city")
    joined = per_business_counts(reviews).join(active, "business_id")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("rows").cast("long").alias("review_rows"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"))


def city_top_rated(mart: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    cities = current_rows(dim).select("business_id", "city").where(F.col("city").isNotNull())
    rated = mart.where(F.col("avg_rating").isNotNull()).join(cities, "business_id")
    order = [F.col("avg_rating").desc(), F.col("review_count").desc(), F.col("business_id").asc()]
    return top_k_per_group(rated, ["city"], order, k).select("city", "rank", "business_id", "business_key",
                                                            "avg_rating", "review_count")


def review_top_k(reviews: DataFrame, k: int = 100) -> DataFrame:
    counts = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"))
    return top_k(counts, [F.col("review_rows").desc(), F.col("business_id").asc()], k).select(
        "rank", "business_id", "review_rows")


def distinct_users_approx(reviews: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per business, with about ``relative_sd`` standard error.

    A sketch takes a few bytes for each reviewer until it is full, so businesses with few reviews cost little.
    """
    rows = reviews.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    # the sketch ignores empty texts, hence the sign before each id
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("user_id").cast("string")), bits)
    return rows.groupBy("business_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_users_est"))


def exact_dedup(reviews: DataFrame) -> DataFrame:
    return reviews.select(*REVIEW_COLUMNS).distinct()


def latest_per_review(reviews: DataFrame) -> DataFrame:
    """One row per non-null review_id: the latest delivery (ties: stars, useful, text; nulls lowest).

    A max over a struct is combined map-side, so many deliveries of one id shrink
    before the shuffle.
    """
    key = F.struct(*[F.col(c) for c in ("ingested_at", "stars", "useful", "text", "business_id", "user_id",
                                        "review_date")])
    best = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(F.max(key).alias("__w"))
    return best.select("review_id", *[F.col(f"__w.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]).select(
        *REVIEW_COLUMNS)


def reviewer_activity(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("business_id").alias("businesses"),
        F.avg("stars").alias("avg_stars"), F.min("review_date").alias("first_review_at"),
        F.max("review_date").alias("last_review_at"))


def orphan_report(reviews: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    known = parsed_feed.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"))
    nulls = counts.where(F.col("business_id").isNull()).select(F.lit("null_business").alias("reason"), "business_id",
                                                               "review_rows")
    unknown = counts.where(F.col("business_id").isNotNull()).join(known, "business_id", "left_anti").select(
        F.lit("unknown_business").alias("reason"), "business_id", "review_rows")
    return nulls.unionByName(unknown)


def late_arrival_counts(reviews: DataFrame, late_hours: int = 48) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", F.col("review_date"), F.col("ingested_at"))
    return reviews.groupBy(month_text("review_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count(F.when(delay_us > F.lit(late_hours * 3_600_000_000), 1)).alias("late_rows"),
        (F.max(delay_us).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("business_id").isNotNull()).groupBy(
        "business_id", month_text("review_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars"))


# ---- publishing ----------------------------------------------------------------------------

def business_dimension(ws: Workspace, feed: DataFrame, name: str = "dim_business") -> DataFrame:
    """Update the business dimension table of ``ws`` from the feed and publish the new version.

    On a first run (no table) the dimension starts empty.  Received lines are kept, so a
    day of which lines arrive late is applied again from all its lines.  The new version goes to a new
    folder and the catalog entry is repointed, so the files being read are never overwritten.
    """
    spark = ws.spark
    current = ws.read(name) if ws.exists(name) else spark.createDataFrame([], DIM_SCHEMA)
    received = ws.path(f"{name}_received")
    lines = parse_business_lines(feed).select("snapshot_date", "file_name", "line_no", "business_id", "name", "city")
    lines.write.parquet(f"{received}/run={time.time_ns()}")
    known = spark.read.parquet(received)
    days = daily_snapshots(known.join(F.broadcast(feed.agg(F.min("snapshot_date").alias("__from"))), F.col("snapshot_date") >= F.col("__from")).drop("__from"))
    updated = update_business_dimension(current, days)
    return ws.publish(updated.select(*DIM_COLUMNS), name)


def inferred_business_read(ws: Workspace, feed: DataFrame, name: str = "business_json") -> DataFrame:
    """The feed lines as JSON Lines files, read back with every field's name and type inferred.

    The inferred schema (nested objects included) is then applied to every feed row, so no
    row is lost and each keeps its file position.
    """
    path = ws.new_version_path(name)
    feed.select("line").write.mode("errorifexists").text(path)
    inferred = json_scan_inferred(ws.spark, path)
    schema = StructType([f for f in inferred.schema.fields if f.name != "_corrupt_record"])
    parsed = feed.select("snapshot_date", "file_name", "line_no", F.from_json("line", schema).alias("__j"))
    return parsed.select("snapshot_date", "file_name", "line_no", *[F.col(f"__j.`{f.name}`").alias(f.name)
                                                                   for f in schema.fields])


def raw_ingest(ws: Workspace, feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Publish the raw business table (every JSON field) and the raw review table; count the rows."""
    business = ws.publish(inferred_business_read(ws, feed), "raw_business")
    review = ws.publish(reviews, "raw_review")
    counts = [t.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(n).alias("dataset"), "rows_loaded")
              for n, t in (("business", business), ("review", review))]
    return counts[0].unionByName(counts[1])


# ---- jobs over the input tables ------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_feed")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS)


def business_feed_typed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every feed line against the business schema and publish the typed Parquet copy."""
    ws = Workspace.create(spark, "business_typed")
    return ws.publish(parse_business_lines(_feed(spark, tables_dir)), "business_typed")


def business_feed_inferred_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inferred_business_read(Workspace.create(spark, "business_inferred"), _feed(spark, tables_dir))


def business_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed: accepted lines to the typed business table, rejected ones to quarantine."""
    ws = Workspace.create(spark, "business_quarantine")
    judged = quarantine_reasons(_feed(spark, tables_dir)).checkpoint(eager=True)
    ws.publish(judged.where(F.col("reason").isNull()).drop("reason", "line"), "business_accepted")
    rejected = judged.where(F.col("reason").isNotNull()).select("snapshot_date", "file_name", "line_no", "reason", "line")
    return ws.publish(rejected, "business_quarantine")


def business_snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_conflicts(parse_business_lines(_feed(spark, tables_dir)))


def business_dimension_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_dimension(Workspace.create(spark, "business_dim"), _feed(spark, tables_dir))


def business_dimension_as_of(spark: SparkSession, tables_dir: str, t: str = "2025-01-03 12:00:00") -> DataFrame:
    dim = business_dimension(Workspace.create(spark, "business_dim_as_of"), _feed(spark, tables_dir))
    return dimension_as_of(dim, ts_literal(t))


def version_history(dim: DataFrame) -> DataFrame:
    """Per business: versions, moves from a known city, and moves to a city that it had before."""
    in_order = Window.partitionBy("business_id").orderBy("valid_from", "business_key")
    again = F.row_number().over(Window.partitionBy("business_id", "city").orderBy("valid_from", "business_key")) > 1
    moved = F.lag("city").over(in_order).isNotNull()
    steps = dim.select("business_id", moved.alias("moved"), (moved & again & F.col("city").isNotNull()).alias("back"))
    return steps.groupBy("business_id").agg(F.count("*").alias("versions"), F.count_if("moved").alias("city_moves"), F.count_if("back").alias("moves_back"))


def business_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_history(business_dimension(Workspace.create(spark, "version_history"), _feed(spark, tables_dir)))


def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_summary(_reviews(spark, tables_dir))


def review_rating_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw copies first, then the dimension, then the mart under the active business keys."""
    ws = Workspace.create(spark, "rating_mart")
    feed, reviews = _feed(spark, tables_dir), _reviews(spark, tables_dir)
    raw_ingest(ws, feed, reviews)
    dim = business_dimension(ws, feed)
    return ws.publish(rating_mart(dim, ws.read("raw_review")), "business_rating_mart")


def run_warehouse_day(ws: Workspace, runs: Loads, day: dt.date, feed: DataFrame, reviews: DataFrame) -> None:
    """One daily run: replace the raw tables, bring the stored dimension up to ``day``, and add the day's mart.

    The mart sees the dimension as it stands after ``day`` and the reviews delivered by its end. A run of a day that has
    one already replaces that day's rows; other days keep theirs.
    """
    midnight = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    snapshot = feed.where(F.col("snapshot_date") == F.lit(day))
    managed_table_sink(parse_business_lines(snapshot), ws.table("raw_business"))
    delivered = managed_table_sink(reviews.where(F.col("ingested_at") < midnight), ws.table("raw_review"))
    dim = rewind(business_dimension(ws, snapshot), midnight)
    load = runs.begin()
    runs.add(load, "daily_rating_mart", rating_mart(dim, delivered).withColumn("run_date", F.lit(day)))
    runs.commit(load, str(day))


def run_review_warehouse(ws: Workspace, feed: DataFrame, reviews: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Run the warehouse for ``days``, by default all snapshot days it hasn't run for yet, in ascending order; returns all marts.

    All state lies in the tables of ``ws``, so a later call goes on where the last one ended or was stopped.
    """
    runs = Loads(ws, {"daily_rating_mart": DAILY_MART_SCHEMA}, "warehouse_runs")
    if days is None:
        done = runs.slots()
        days = [r[0] for r in feed.select("snapshot_date").distinct().collect() if str(r[0]) not in done]
    for day in sorted(days):
        run_warehouse_day(ws, runs, day, feed, reviews)
    return runs.read("daily_rating_mart")


def review_warehouse_daily_runs(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The rating mart of every snapshot day, from one warehouse run a day in ``ws`` (by default a new one)."""
    return run_review_warehouse(ws or Workspace.create(spark, "review_warehouse"), _feed(spark, tables_dir), _reviews(spark, tables_dir))


def business_city_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = business_dimension(Workspace.create(spark, "city_summary"), _feed(spark, tables_dir))
    return city_review_summary(dim, _reviews(spark, tables_dir))


def city_top_rated_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "city_top_rated")
    dim = business_dimension(ws, _feed(spark, tables_dir))
    return city_top_rated(rating_mart(dim, _reviews(spark, tables_dir)), dim)


def business_review_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_top_k(_reviews(spark, tables_dir))


def review_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_approx(_reviews(spark, tables_dir))


def review_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup(_reviews(spark, tables_dir))


def upsert_reviews(ws: Workspace, batch: DataFrame, name: str = "reviews_latest") -> DataFrame:
    """Merge a delivery into the review table keyed by review_id; the latest delivery wins.

    Rows without a review_id are rejected and counted in the ``review_merge_log`` table.
    """
    rejected = batch.where(F.col("review_id").isNull()).agg(F.count(F.lit(1)).alias("rejected_rows"))
    rejected.write.mode("errorifexists").parquet(ws.path("review_merge_log", f"merge_at={time.time_ns()}"))
    ws.register("review_merge_log", ws.path("review_merge_log"), partitioned=True)
    return merge_into(ws, name, batch.select(*REVIEW_COLUMNS), "review_id", latest_per_review)


def review_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "review_upsert")
    return upsert_reviews(ws, _reviews(spark, tables_dir))


def reviewer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_activity(latest_per_review(_reviews(spark, tables_dir)))


def review_orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_report(_reviews(spark, tables_dir), parse_business_lines(_feed(spark, tables_dir)))


def review_late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_counts(_reviews(spark, tables_dir))


def review_monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_trend(_reviews(spark, tables_dir))


def review_feed_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "raw_ingest")
    return raw_ingest(ws, _feed(spark, tables_dir), _reviews(spark, tables_dir))


# Ad-hoc analysis over the published tables: reviews per city of the active dimension with
# at least ``min_stars`` stars, joined through the catalog by table name.  The mart says which
# businesses are rated under an active key.
ADHOC_CITY_SQL = """
SELECT d.city, count(*) AS reviews, avg(r.stars) AS avg_stars, count(DISTINCT r.business_id) AS businesses
FROM IDENTIFIER(:review_table) r
JOIN IDENTIFIER(:dim_table) d ON d.business_id = r.business_id AND d.is_active
JOIN IDENTIFIER(:mart_table) m ON m.business_key = d.business_key
WHERE r.stars >= :min_stars
GROUP BY d.city
"""


def published_tables_adhoc_sql(spark: SparkSession, tables_dir: str, min_stars: float = 4.0) -> DataFrame:
    """Publish raw, dimension and mart tables, then query them with parameterised catalog SQL."""
    ws = Workspace.create(spark, "adhoc_sql")
    feed, reviews = _feed(spark, tables_dir), _reviews(spark, tables_dir)
    raw_ingest(ws, feed, reviews)
    dim = business_dimension(ws, feed)
    ws.publish(rating_mart(dim, ws.read("raw_review")), "business_rating_mart")
    for name in ("flat_orders", "shop_orders", "order_items"):
        # registered where they lie: the catalog entry points at the input files, nothing is copied
        ws.register(name, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return catalog_sql(spark, ADHOC_CITY_SQL, {
        "review_table": f"{ws.database}.raw_review", "dim_table": f"{ws.database}.dim_business",
        "mart_table": f"{ws.database}.business_rating_mart",
        "min_stars": float(min_stars)})


# ---- expected results as DuckDB SQL over the input tables, used by the tests ---------------

TYPED_PARSE_SQL = """
WITH j AS (
  SELECT snapshot_date, file_name, line_no,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM business_feed)
SELECT snapshot_date, file_name, line_no,
  CASE WHEN json_type(j, '$.business_id') = 'VARCHAR' THEN json_extract_string(j, '$.business_id') END AS business_id,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
  CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
  CASE WHEN json_type(j, '$.state') = 'VARCHAR' THEN json_extract_string(j, '$.state') END AS state,
  CASE WHEN json_type(j, '$.stars') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
       THEN TRY_CAST(json_extract_string(j, '$.stars') AS DOUBLE) END AS stars,
  CASE WHEN json_type(j, '$.review_count') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.review_count') AS INTEGER) END AS review_count
FROM j
"""

QUARANTINE_SQL = f"""
WITH p AS ({TYPED_PARSE_SQL}),
j AS (SELECT f.*, CASE WHEN json_valid(f.line) AND json_type(f.line) = 'OBJECT' THEN true ELSE false END AS ok
      FROM business_feed f)
SELECT j.snapshot_date, j.file_name, j.line_no,
       CASE WHEN NOT j.ok THEN 'not_json' ELSE 'missing_business_id' END AS reason, j.line
FROM j JOIN p USING (file_name, line_no)
WHERE NOT j.ok OR p.business_id IS NULL OR regexp_matches(p.business_id, '^\\s*$')
"""

SNAPSHOT_CONFLICTS_SQL = f"""
WITH p AS ({TYPED_PARSE_SQL}),
g AS (SELECT snapshot_date, business_id, name, city, count(*) AS n FROM p WHERE business_id IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, business_id, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS distinct_versions
FROM g GROUP BY 1, 2 HAVING count(*) > 1
"""

DIMENSION_SQL = f"""
WITH p AS ({TYPED_PARSE_SQL}),
snap AS (
  SELECT snapshot_date, business_id, name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, business_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM p WHERE business_id IS NOT NULL) WHERE rn = 1),
ev AS (SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY business_id) AS first_seen FROM snap),
kept AS (SELECT *, lag(city) OVER (PARTITION BY business_id ORDER BY snapshot_date) AS prev
         FROM ev WHERE first_seen OR city IS NOT NULL),
v AS (SELECT * FROM kept WHERE first_seen OR prev IS DISTINCT FROM city)
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, business_id) AS BIGINT) AS business_key, business_id, name, city,
       CAST(snapshot_date AS TIMESTAMP) AS valid_from,
       CAST(lead(snapshot_date) OVER (PARTITION BY business_id ORDER BY snapshot_date) AS TIMESTAMP) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY business_id ORDER BY snapshot_date) IS NULL AS is_active
FROM v
"""

AS_OF_SQL = f"""
SELECT business_id, business_key, name, city FROM ({DIMENSION_SQL})
WHERE valid_from <= TIMESTAMP '2025-01-03 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-01-03 12:00:00' < valid_to)
"""

RATING_SUMMARY_SQL = """
SELECT business_id, avg(stars) AS avg_rating, count(review_id) AS review_count
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

RATING_MART_SQL = f"""
SELECT s.business_id, d.business_key, s.avg_rating, s.review_count
FROM ({RATING_SUMMARY_SQL}) s JOIN ({DIMENSION_SQL}) d ON d.business_id = s.business_id AND d.is_active
"""

CITY_SUMMARY_SQL = f"""
SELECT d.city, count(DISTINCT r.business_id) AS businesses, count(*) AS review_rows, avg(r.stars) AS avg_stars
FROM reviews r JOIN ({DIMENSION_SQL}) d ON d.business_id = r.business_id AND d.is_active
GROUP BY d.city
"""

CITY_TOP_RATED_SQL = f"""
WITH d AS ({DIMENSION_SQL}), m AS ({RATING_MART_SQL}),
r AS (SELECT d.city, m.*, row_number() OVER (PARTITION BY d.city ORDER BY m.avg_rating DESC, m.review_count DESC,
                                                                         m.business_id) AS rank
      FROM m JOIN d ON d.business_id = m.business_id AND d.is_active
      WHERE m.avg_rating IS NOT NULL AND d.city IS NOT NULL)
SELECT city, CAST(rank AS INT) AS rank, business_id, business_key, avg_rating, review_count FROM r WHERE rank <= 10
"""

TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) AS INT) AS rank, business_id,
       count(*) AS review_rows
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
ORDER BY rank LIMIT 100
"""

EXACT_DEDUP_SQL = "SELECT DISTINCT review_id, business_id, user_id, stars, review_date, ingested_at, useful, text FROM reviews"

UPSERT_LATEST_SQL = """
SELECT review_id, business_id, user_id, stars, review_date, ingested_at, useful, text FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, stars DESC NULLS LAST,
                               useful DESC NULLS LAST, text DESC NULLS LAST, business_id DESC NULLS LAST,
                               user_id DESC NULLS LAST, review_date DESC NULLS LAST) AS rn
  FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars,
       min(review_date) AS first_review_at, max(review_date) AS last_review_at
FROM ({UPSERT_LATEST_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

ORPHAN_SQL = f"""
WITH known AS (SELECT DISTINCT business_id FROM ({TYPED_PARSE_SQL}) WHERE business_id IS NOT NULL)
SELECT 'null_business' AS reason, CAST(NULL AS VARCHAR) AS business_id, count(*) AS review_rows
FROM reviews WHERE business_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unknown_business', business_id, count(*) FROM reviews
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM known) GROUP BY business_id
"""

LATE_ARRIVAL_SQL = """
SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS review_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(review_date) > CAST(172800000000 AS BIGINT)) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(review_date)) / 3600000000.0 AS max_delay_hours
FROM reviews GROUP BY 1
"""

MONTHLY_TREND_SQL = """
SELECT business_id, strftime(review_date, '%Y-%m') AS review_month, count(*) AS review_rows, avg(stars) AS avg_stars
FROM reviews WHERE business_id IS NOT NULL GROUP BY 1, 2
"""

RAW_INGEST_SQL = """
SELECT 'business' AS dataset, count(*) AS rows_loaded FROM business_feed
UNION ALL SELECT 'review', count(*) FROM reviews
"""

DAILY_RUNS_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date AS run_date FROM business_feed),
active AS (SELECT run_date, business_id, business_key FROM days
           JOIN ({DIMENSION_SQL}) d ON d.valid_from <= run_date AND (d.valid_to IS NULL OR d.valid_to > run_date))
SELECT run_date, business_id, business_key, avg(stars) AS avg_rating, count(review_id) AS review_count
FROM active JOIN reviews USING (business_id) WHERE ingested_at < run_date + INTERVAL 1 DAY GROUP BY ALL
"""

STREAM_RATING_MART_SQL = f"""
SELECT business_id, avg(stars) AS avg_rating, count(*) AS review_count
FROM ({UPSERT_LATEST_SQL}) WHERE business_id IS NOT NULL GROUP BY business_id
"""

DAILY_VOLUME_SQL = """
SELECT date_trunc('day', review_date) AS window_start, date_trunc('day', review_date) + INTERVAL 1 DAY AS window_end,
       count(*) AS review_rows, count(stars) AS rated_rows, avg(stars) AS avg_stars
FROM reviews GROUP BY 1, 2
"""

REVIEWS_BY_DAY_SQL = """
SELECT review_id, business_id, user_id, stars, review_date, ingested_at, useful, text,
       CAST(review_date AS DATE) AS review_day FROM reviews
"""

ADHOC_CITY_EXPECTED_SQL = f"""
SELECT d.city, count(*) AS reviews, avg(r.stars) AS avg_stars, count(DISTINCT r.business_id) AS businesses
FROM reviews r JOIN ({DIMENSION_SQL}) d ON d.business_id = r.business_id AND d.is_active
WHERE r.stars >= 4.0 GROUP BY d.city
"""
