"""Streaming jobs over arriving review, business snapshot and metric log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.merge import merge_into
from quarry.operators.scd import apply_snapshots, rewind
from quarry.plans import reviews as rv
from quarry.plans.metrics import DAY
from quarry.sources.metric_log import FILE_DAY, READING_COLUMNS, RECORD_LINES, parse_records, reading_day
from quarry.sources.workspace import Workspace

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` (optionally matching ``glob``) as a stream, oldest first."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table ``name`` as a stream, whether it is one Parquet file or a folder of part files."""
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return file_stream(spark, table)
    return file_stream(spark, tables_dir, f"{name}.parquet")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- reviews appended by review day ------------------------------------------------------------

def start_review_ingest(stream: DataFrame, sink: str, checkpoint: str, writers: int | None = None) -> StreamingQuery:
    """Append arriving reviews to a table partitioned by ``review_day``, exactly once.

    The file sink commits each micro-batch's files in its own log, so readers of ``sink``
    never see a batch twice, whatever the stops, restarts or retries.  Each batch is
    dealt by ranges of (day, review) over ``writers`` tasks (default: the cluster's cores), so
    a busy day is split over several of them and a quiet one is one file.
    """
    out = stream.select(*rv.REVIEW_COLUMNS).withColumn("review_day", F.to_date("review_date"))
    out = out.repartitionByRange(writers or stream.sparkSession.sparkContext.defaultParallelism, "review_day", F.xxhash64("review_id", "user_id"))
    return (out.writeStream.format("parquet").partitionBy("review_day").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(sink))


def read_review_ingest(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*rv.REVIEW_COLUMNS, F.col("review_day").cast("date"))


# ---- daily review volume in review-time windows ------------------------------------------------

def start_daily_volume(stream: DataFrame, ws: Workspace, checkpoint: str, name: str = "review_daily_volume") -> StreamingQuery:
    """Count reviews per calendar day of ``review_date``, late rows included.

    No watermark is set, so a late row still updates its day; the state holds one row
    per day.  Updated windows replace their rows in the result table each batch.
    """
    agg = stream.groupBy(F.window("review_date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("stars").alias("rated_rows"), F.avg("stars").alias("avg_stars"))
    updates = agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"), "review_rows", "rated_rows", "avg_stars")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        if ws.exists(name):
            kept = ws.read(name).join(fresh.select("window_start"), "window_start", "left_anti")
            fresh = kept.unionByName(fresh)
        ws.publish(fresh, name)

    return (updates.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---- per-business rating under re-deliveries -------------------------------------------------

MART_SUMS = "business_id string, review_count long, stars_sum double, stars_n long"


def _signed_sums(rows: DataFrame, sign: int) -> DataFrame:
    return rows.where(F.col("business_id").isNotNull()).select(
        "business_id", F.lit(sign).cast("long").alias("review_count"),
        (F.coalesce(F.col("stars"), F.lit(0.0)) * sign).alias("stars_sum"),
        F.when(F.col("stars").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("stars_n"))


def start_rating_mart(stream: DataFrame, ws: Workspace, checkpoint: str, latest: str = "reviews_latest",
                      mart: str = "review_rating_sums") -> StreamingQuery:
    """Keep per-business rating and count up to date; a re-delivered review replaces its old version.

    Per batch: read the stored versions of the batch's review ids, pick the new winners, and turn the replaced and replacing versions into signed
    per-business deltas of count, star sum and rated count.  The mart of sums is
    published first, in a version named after the batch, then the batch is upserted into
    the latest-per-review table (an idempotent merge).  A retried batch finds that version
    and only repeats the merge, so nothing is counted twice; a hot business costs one
    delta row per map task.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = ws.spark
        rows = batch.select(*rv.REVIEW_COLUMNS).where(F.col("review_id").isNotNull())
        applied = f"_batch{batch_id}"
        if not (ws.location(mart) or "").endswith(applied):
            incoming = rv.latest_per_review(rows)
            if ws.exists(latest):
                old = ws.read(latest).join(incoming.select("review_id"), "review_id", "left_semi")
            else:
                old = spark.createDataFrame([], incoming.schema)
            winners = rv.latest_per_review(old.unionByName(incoming))
            deltas = _signed_sums(winners.exceptAll(old), 1).unionByName(_signed_sums(old.exceptAll(winners), -1))
            current = ws.read(mart) if ws.exists(mart) else spark.createDataFrame([], MART_SUMS)
            sums = current.select("business_id", "review_count", "stars_sum", "stars_n").unionByName(deltas)
            merged = sums.groupBy("business_id").agg(*[F.sum(c).alias(c) for c in ("review_count", "stars_sum",
                                                                                   "stars_n")])
            ws.publish(merged.where(F.col("review_count") > 0), mart, tag=applied)
        merge_into(ws, latest, rows, "review_id", rv.latest_per_review)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def rating_from_sums(sums: DataFrame) -> DataFrame:
    """``business_id, avg_rating, review_count`` from the mart of sums."""
    return sums.select("business_id", F.when(F.col("stars_n") > 0, F.col("stars_sum") / F.col("stars_n"))
                       .alias("avg_rating"), F.col("review_count").cast("long").alias("review_count"))


# ---- metric log files into day partitions ------------------------------------------------------

OPEN_LINES = "host string, file_name string, line_no int, line string, lines_known long, preceded boolean, followed boolean, batch_id long, file_day string"


def _open_lines(lines: DataFrame) -> DataFrame:
    """Lines with a gap before or after them, so that lines still to come may belong to the same record."""
    near = Window.partitionBy("file_name").orderBy("line_no")
    before = F.count("*").over(near.rangeBetween(-RECORD_LINES, -1)) == F.least(F.lit(RECORD_LINES), F.col("line_no") - 1)
    after = F.count("*").over(near.rangeBetween(1, RECORD_LINES)) == RECORD_LINES
    seen = lines.select("host", "file_name", "line_no", "line", (F.col("preceded") | before).alias("preceded"), (F.col("followed") | after).alias("followed"))
    return seen.where("not (preceded and followed)")


def start_metric_ingest(stream: DataFrame, ws: Workspace, checkpoint: str, name: str = "readings") -> StreamingQuery:
    """Parse each batch of log lines and append its readings to ``day`` partitions.

    Each batch writes its own ``day=.../batch_id=N`` partitions with dynamic overwrite,
    so a retried batch replaces exactly what it wrote before and nothing is duplicated.
    A log file may arrive in several parts and batches. The few lines at the edges of what has arrived are held for
    the batches to come; a record that gets more lines then is written again, marked as a revision.
    """
    path, held_path = ws.path(name), ws.path(f"{name}_open_lines")
    header = ["file_name", "header_line"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        file_day = F.regexp_extract("file_name", FILE_DAY, 1)
        new = batch.select("host", "file_name", F.col("line_no").cast("int").alias("line_no"), "line",
                           F.lit(False).alias("preceded"), F.lit(False).alias("followed"))
        held = spark.createDataFrame([], OPEN_LINES)
        if batch_id:
            files = new.select("file_name", file_day.alias("file_day")).distinct()
            held = spark.read.schema(OPEN_LINES).parquet(held_path).where(F.col(BATCH) < batch_id).join(files, ["file_day", "file_name"], "left_semi")
            held = held.withColumn("last", F.max(BATCH).over(Window.partitionBy("file_name"))).where(F.col(BATCH) == F.col("last"))
        lines = new.unionByName(held.select(*new.columns)).repartition("file_name").groupBy("file_name", "line_no").agg(
            F.max("host").alias("host"), F.max("line").alias("line"), F.max("preceded").alias("preceded"), F.max("followed").alias("followed"))
        known = held.where("lines_known is not null").select("file_name", F.col("line_no").alias("header_line"), "lines_known")
        readings = parse_records(lines).join(known, header, "left")

        fresh = readings.where("lines_known is null or lines_after > lines_known").select(
            *READING_COLUMNS, "lines_after", F.col("lines_known").isNotNull().alias("revision"))
        out = fresh.withColumn(DAY, reading_day(F.col("ts"), F.col("file_name"))).withColumn(
            BATCH, F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY, BATCH).parquet(path))

        after = readings.select("file_name", F.col("header_line").alias("line_no"), F.greatest("lines_after", "lines_known").alias("lines_known"))
        still_open = _open_lines(lines).join(after, ["file_name", "line_no"], "left")
        still_open.withColumn("file_day", file_day).write.mode("overwrite").partitionBy("file_day").parquet(f"{held_path}/{BATCH}={batch_id}")

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_metric_ingest(ws: Workspace, name: str = "readings") -> DataFrame:
    """One reading per record: the last revision where there are any."""
    stored, header = ws.register(name, ws.path(name), partitioned=True), ["file_name", "header_line"]
    last = stored.where("revision").groupBy(*header).agg(F.max_by(F.struct(*READING_COLUMNS), "lines_after").alias("last"))
    return stored.where("not revision").join(last, header, "left_anti").select(*READING_COLUMNS).unionByName(last.select("last.*"))


# ---- business snapshots into the type-2 dimension --------------------------------------------

def start_business_scd2(stream: DataFrame, ws: Workspace, checkpoint: str, dim: str = "dim_business") -> StreamingQuery:
    """Apply arriving snapshot lines to the business dimension in snapshot-date order.

    Each batch's lines are kept under ``received/batch_id=N``.  The dimension is then
    rewound to just before the batch's earliest snapshot day and the days from there on
    are re-applied from all lines received so far.  In-order batches rewind nothing; a
    late or split day is re-applied whole; a retried batch recomputes the same version.
    """
    received = ws.path("received")

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("snapshot_date", "file_name", "line_no", "line")
        lines.write.mode("overwrite").parquet(f"{received}/{BATCH}={batch_id}")
        first_day = lines.agg(F.min("snapshot_date")).first()[0]
        if first_day is None:
            return
        start = F.lit(first_day).cast("timestamp_ntz")
        current = ws.read(dim) if ws.exists(dim) else ws.spark.createDataFrame([], rv.DIM_SCHEMA)
        base = rewind(current, start).select(*rv.DIM_COLUMNS).checkpoint(eager=True)
        all_lines = ws.spark.read.parquet(received).where(F.col("snapshot_date") >= F.lit(first_day))
        snaps = rv.daily_snapshots(rv.parse_business_lines(all_lines))
        updated = apply_snapshots(base, snaps, "snapshot_date", "business_id", "city", ["name", "city"], "business_key")
        ws.publish(updated.select(*rv.DIM_COLUMNS), dim)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ---- jobs over the input tables ------------------------------------------------------------

def review_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "review_stream")
    run_available(start_review_ingest(table_stream(spark, tables_dir, "reviews"), ws.path("reviews_by_day"),
                                      ws.path("_checkpoint")))
    return read_review_ingest(spark, ws.path("reviews_by_day"))


def review_daily_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "review_daily_volume")
    run_available(start_daily_volume(table_stream(spark, tables_dir, "reviews"), ws, ws.path("_checkpoint")))
    return ws.read("review_daily_volume").drop(BATCH)


def review_stream_rating_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "review_stream_mart")
    run_available(start_rating_mart(table_stream(spark, tables_dir, "reviews"), ws, ws.path("_checkpoint")))
    return rating_from_sums(ws.read("review_rating_sums"))


def host_metric_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "host_metric_stream")
    run_available(start_metric_ingest(table_stream(spark, tables_dir, "host_log_lines"), ws,
                                      ws.path("_checkpoint")))
    return read_metric_ingest(ws)


def business_scd2_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "business_scd2_stream")
    run_available(start_business_scd2(table_stream(spark, tables_dir, "business_feed"), ws,
                                      ws.path("_checkpoint")))
    return ws.read("dim_business")
