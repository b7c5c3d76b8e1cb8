"""Streaming jobs: results equal the batch jobs whatever the batch split, restarts and retries."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.plans import reviews as rv
from quarry.sources.metric_log import READING_COLUMNS, parse_records
from quarry.sources.workspace import Workspace
from quarry.streaming import jobs


def _append_parts(df, folder, parts, part_col):
    """Append the rows of ``df`` to ``folder`` as separate files, one group of values per element of ``parts``."""
    for values in parts:
        df.where(F.col(part_col).isin(values)).coalesce(1).write.mode("append").parquet(folder)


def _retry_last_batch(checkpoint):
    """Forget the last committed batch so the next start runs it again."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _multiset(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


def test_review_ingest_exactly_once(spark, odd, scratch):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet").withColumn("__p", F.pmod(F.xxhash64("review_id", "text"), F.lit(4)))
    src, sink, ck = (os.path.join(scratch, d) for d in ("src", "sink", "ck"))
    _append_parts(reviews, src, [[0], [1]], "__p")
    jobs.run_available(jobs.start_review_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1).drop("__p"), sink, ck))
    _append_parts(reviews, src, [[2], [3]], "__p")
    _retry_last_batch(ck)
    jobs.run_available(jobs.start_review_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1).drop("__p"), sink, ck))
    got = jobs.read_review_ingest(spark, sink)
    assert _multiset(got.drop("review_day").collect()) == _multiset(reviews.drop("__p").collect())
    assert got.where(F.col("review_day") != F.to_date("review_date")).count() == 0


def test_daily_volume_counts_late_rows(spark, odd, scratch):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet").withColumn("__p", F.pmod(F.xxhash64("review_id", "text"), F.lit(3)))
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ws = Workspace.create(spark, "volume_test")
    _append_parts(reviews, src, [[0]], "__p")
    jobs.run_available(jobs.start_daily_volume(jobs.file_stream(spark, src), ws, ck))
    _append_parts(reviews, src, [[1], [2]], "__p")
    jobs.run_available(jobs.start_daily_volume(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    got = {r.window_start: (r.window_end, r.review_rows, r.rated_rows, r.avg_stars) for r in ws.read("review_daily_volume").collect()}
    want = reviews.groupBy(F.date_trunc("DAY", "review_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("k"), F.avg("stars").alias("a")).collect()
    assert len(got) == len(want)
    for r in want:
        end, n, k, a = got[r.d]
        assert (n, k) == (r.n, r.k) and (end - r.d).days == 1
        assert (a is None and r.a is None) or abs(a - r.a) < 1e-9


def test_stream_rating_mart_replaces_redeliveries(spark, odd, scratch):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    ordered = reviews.withColumn("__p", F.when(F.col("ingested_at") < "2021-01-01", 2).when(
        F.col("ingested_at") < "2023-01-01", 0).otherwise(1))
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ws = Workspace.create(spark, "mart_stream_test")
    _append_parts(ordered, src, [[0], [1]], "__p")
    jobs.run_available(jobs.start_rating_mart(jobs.file_stream(spark, src, max_files_per_trigger=1).drop("__p"), ws, ck))
    _append_parts(ordered, src, [[2]], "__p")
    _retry_last_batch(ck)
    jobs.run_available(jobs.start_rating_mart(jobs.file_stream(spark, src, max_files_per_trigger=1).drop("__p"), ws, ck))
    got = {r.business_id: (r.avg_rating, r.review_count)
           for r in jobs.rating_from_sums(ws.read("review_rating_sums")).collect()}
    want = {r.business_id: (r.avg_rating, r.review_count)
            for r in rv.rating_summary(rv.latest_per_review(reviews)).collect()}
    assert got.keys() == want.keys()
    for b, (a, n) in want.items():
        assert got[b][1] == n and ((a is None and got[b][0] is None) or abs(got[b][0] - a) < 1e-9)


def test_metric_stream_equals_batch_ingest(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/host_log_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ws = Workspace.create(spark, "metric_stream_test")
    _append_parts(lines, src, [files[:5], files[5:12]], "file_name")
    jobs.run_available(jobs.start_metric_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    _append_parts(lines, src, [files[12:20], files[20:]], "file_name")
    _retry_last_batch(ck)
    jobs.run_available(jobs.start_metric_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    got = jobs.read_metric_ingest(ws).collect()
    want = parse_records(lines).select(*READING_COLUMNS).collect()
    assert _multiset(got) == _multiset(want)


def test_log_file_in_several_parts(spark, odd, scratch):
    """Lines of the same files in five batches, some out of order and one run again, give the readings of whole files."""
    lines = spark.read.parquet(f"{odd}/host_log_lines.parquet")
    part = F.when(F.col("line_no") < 30, 1).when(F.col("line_no") < 44, 0).when(F.col("line_no") < 47, 2).when(F.col("line_no") < 61, 3).otherwise(4)
    parts = lines.withColumn("part", part)
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ws = Workspace.create(spark, "split_files")
    _append_parts(parts, src, [[0], [1], [2]], "part")
    jobs.run_available(jobs.start_metric_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    _append_parts(parts, src, [[3], [4]], "part")
    _retry_last_batch(ck)
    jobs.run_available(jobs.start_metric_ingest(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    want = parse_records(lines).select(*READING_COLUMNS).collect()
    assert _multiset(jobs.read_metric_ingest(ws).collect()) == _multiset(want)
    held = spark.read.parquet(ws.path("readings_open_lines")).where("batch_id = 4").groupBy("file_name").count()
    assert held.where("count > 6").count() == 0


def test_business_stream_equals_batch_dimension(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/business_feed.parquet")
    files = sorted(r.file_name for r in feed.select("file_name").distinct().collect())
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ws = Workspace.create(spark, "business_stream_test")
    # days arrive out of order and one day's file is split over two batches
    day3 = feed.where(F.col("file_name") == files[2])
    _append_parts(feed, src, [[files[0]], [files[1]]], "file_name")
    day3.where("line_no % 2 = 0").coalesce(1).write.mode("append").parquet(src)
    jobs.run_available(jobs.start_business_scd2(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    _append_parts(feed, src, [[files[4]], [files[3]]], "file_name")
    day3.where("line_no % 2 = 1").coalesce(1).write.mode("append").parquet(src)
    _retry_last_batch(ck)
    jobs.run_available(jobs.start_business_scd2(jobs.file_stream(spark, src, max_files_per_trigger=1), ws, ck))
    got = {tuple(r) for r in ws.read("dim_business").select(*rv.DIM_COLUMNS).collect()}
    want = {tuple(r) for r in rv.business_dimension_scd2(spark, sf001).select(*rv.DIM_COLUMNS).collect()}
    assert got == want


def test_table_stream_jobs_run(spark, odd):
    assert jobs.review_stream_ingest(spark, odd).count() == spark.read.parquet(f"{odd}/reviews.parquet").count()
    assert jobs.business_scd2_stream(spark, odd).count() == rv.business_dimension_scd2(spark, odd).count()


def test_tables_stored_as_folders(spark, odd, scratch):
    """A table of several part files streams like one stored as a single file."""
    for name in ("reviews", "host_log_lines", "business_feed"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.review_stream_ingest, jobs.review_daily_volume_stream, jobs.review_stream_rating_mart, jobs.host_metric_stream_ingest, jobs.business_scd2_stream):
        assert job(spark, scratch).count() == job(spark, odd).count()


def test_mart_survives_a_stop_between_its_steps(spark, odd, scratch, monkeypatch):
    """A batch that stops after the mart is published isn't counted again."""
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    reviews.coalesce(1).write.parquet(src)
    ws = Workspace.create(spark, "stopped_mart")

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "merge_into", stop)
        try:
            jobs.run_available(jobs.start_rating_mart(jobs.file_stream(spark, src), ws, ck))
        except Exception as error:
            assert "stopped" in str(error)
    jobs.run_available(jobs.start_rating_mart(jobs.file_stream(spark, src), ws, ck))
    got = ws.read("review_rating_sums").agg(F.sum("review_count")).first()[0]
    assert got == rv.latest_per_review(reviews).where("business_id is not null").count()
