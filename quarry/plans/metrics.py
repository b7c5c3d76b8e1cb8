"""Host metric readings: ingest of the log lines by day, quarantine and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import hour_start
from quarry.sources.metric_log import READING_COLUMNS, bad_reason, parse_records, reading_day
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace

DAY = "day"
_RUN_BLOCK = 10_000
# Percentage points a day from which disk use counts as rising.
_LEAST_RISE = 0.000001


def write_day_partitions(ws: Workspace, name: str, readings: DataFrame) -> DataFrame:
    """Write readings into ``day=yyyyMMdd`` partitions of table ``name``, replacing only the days present.

    Dynamic partition overwrite leaves other days untouched, so rerunning a day replaces
    its partition instead of duplicating its rows.
    """
    path = ws.path(name)
    out = readings.withColumn(DAY, reading_day(F.col("ts"), F.col("file_name")))
    (out.repartitionByRange(DAY, F.xxhash64("file_name", "header_line")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))
    return ws.register(name, path, partitioned=True)


def complete_readings(readings: DataFrame) -> DataFrame:
    """Complete readings, one per (host, ts): the one with the least (file_name, header_line)."""
    done = readings.where("complete")
    best = done.groupBy("host", "ts").agg(F.min(F.struct(
        "file_name", "header_line", "cpu_pct", "mem_pct", "disk_pct", "disk_size", "mem_used_mb", "mem_total_mb")).alias("r"))
    return best.select("host", "ts", "r.*")


def hourly_rollup(readings: DataFrame) -> DataFrame:
    return complete_readings(readings).groupBy("host", hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("cpu_pct").alias("avg_cpu_pct"), F.max("cpu_pct").alias("max_cpu_pct"),
        F.avg("mem_pct").alias("avg_mem_pct"), F.max("disk_pct").alias("max_disk_pct"))


def cpu_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 CPU per host; each is an observed value whose rank is off by at
    most n / accuracy (exact for small hosts)."""
    q = F.percentile_approx("cpu_pct", [0.5, 0.95, 0.99], accuracy)
    per = complete_readings(readings).groupBy("host").agg(q.alias("q"))
    return per.select("host", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_cpu_pct", "p95_cpu_pct", "p99_cpu_pct"))])


def latest_reading(readings: DataFrame) -> DataFrame:
    best = complete_readings(readings).groupBy("host").agg(
        F.max(F.struct("ts", "cpu_pct", "mem_pct", "disk_pct", "disk_size")).alias("r"))
    return best.select("host", "r.ts", "r.cpu_pct", "r.mem_pct", "r.disk_pct", "r.disk_size")


def disk_full_forecast(readings: DataFrame) -> DataFrame:
    """Per host with two readings or more: the trend of its disk use, and the days from its latest reading until the disk is full.

    The least-squares line comes from centred moments, which tasks combine before the shuffle and which lose
    nothing to the size of the time values. ``days_to_full`` is 0 if the line has reached 100, and null if it doesn't rise.
    """
    day = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("ts")) / F.lit(86_400e6)
    use = F.col("disk_pct").cast("double")
    fits = complete_readings(readings).withColumns({"__day": day, "__use": use}).groupBy("host").agg(
        F.max(F.struct("ts", "disk_pct", "__day")).alias("latest"), F.count("*").alias("__n"), (F.min("disk_pct") == F.max("disk_pct")).alias("__flat"),
        F.regr_slope("__use", "__day").alias("__slope"), F.avg("__use").alias("__mean"), F.avg("__day").alias("__middle"))
    slope = F.when(F.col("__flat"), 0.0).otherwise(F.col("__slope"))
    line = F.col("__mean") + slope * (F.col("latest.__day") - F.col("__middle"))
    left = F.when(line >= 100, 0.0).when(slope >= _LEAST_RISE, (100 - line) / slope)
    return fits.where("__n >= 2").select("host", F.col("latest.ts").alias("latest_ts"), F.col("latest.disk_pct").alias("latest_disk_pct"),
                                         slope.alias("pct_per_day"), left.alias("days_to_full"))


def bad_records(readings: DataFrame) -> DataFrame:
    return readings.where(~F.col("complete")).select("host", "file_name", "header_line",
                                                    bad_reason(readings).alias("reason"))


# ---- jobs over the input tables ------------------------------------------------------------

def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_records(read_table(spark, tables_dir, "host_log_lines"))


def host_metric_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log lines and store one reading per record in day partitions."""
    ws = Workspace.create(spark, "host_metrics")
    table = write_day_partitions(ws, "readings", _readings(spark, tables_dir).select(*READING_COLUMNS))
    return table.select(*READING_COLUMNS)


def host_metric_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "host_metric_quarantine")
    return ws.publish(bad_records(_readings(spark, tables_dir)), "bad_records")


def host_metric_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_rollup(_readings(spark, tables_dir))


def host_metric_cpu_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpu_percentiles(_readings(spark, tables_dir))


def host_metric_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_reading(_readings(spark, tables_dir))


def host_disk_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disk_full_forecast(_readings(spark, tables_dir))


def missed_runs(schedules: DataFrame, readings: DataFrame) -> DataFrame:
    """Scheduled runs without a reading before the next one is due.

    Runs of a schedule are numbered, and a reading belongs to the run whose number its time gives, so runs
    and readings meet in an equi-join.  ``undated_readings`` counts the host's readings without a time in
    the log file of that day.
    """
    plan = ["host", "first_run_at", "every_seconds"]
    step = F.col("every_seconds").cast("long") * 1_000_000
    known = schedules.where("every_seconds >= 1 and last_run_at >= first_run_at").select(*plan, "last_run_at").distinct()
    last = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_run_at"), F.col("last_run_at")) / step)
    # runs are dealt in blocks, so that no row holds all runs of a schedule and no task makes them alone
    blocks = known.select(*plan, last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(_RUN_BLOCK).cast("long"))).alias("first"))
    blocks = blocks.repartition("host", "first")
    due = blocks.select(*plan, F.explode(F.sequence("first", F.least("last", F.col("first") + _RUN_BLOCK - 1))).alias("run"))
    run = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_run_at"), F.col("ts")) / step)
    met = readings.where("ts is not null").join(known, "host").where("ts >= first_run_at").select(*plan, run.alias("run")).distinct()
    missed = due.join(met, [*plan, "run"], "left_anti")
    at = F.timestamp_add("SECOND", F.col("run") * F.col("every_seconds"), F.col("first_run_at")).cast("timestamp_ntz")
    missed = missed.select("host", F.to_date(at).alias("day"), at.alias("scheduled_at")).distinct()
    file_day = F.regexp_extract("file_name", r"([0-9]{8})\.txt$", 1)
    undated = readings.where("ts is null").groupBy("host", file_day.alias("__day")).agg(F.count("*").alias("undated_readings"))
    return (missed.withColumn("__day", F.date_format("day", "yyyyMMdd")).join(undated, ["host", "__day"], "left")
            .select("host", "day", "scheduled_at", F.coalesce("undated_readings", F.lit(0)).cast("long").alias("undated_readings")))


def host_metric_missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_runs(read_table(spark, tables_dir, "host_schedules"), _readings(spark, tables_dir))


# ---- expected results as DuckDB SQL over the input tables ---------------------------------

READINGS_SQL = r"""
WITH l AS (SELECT host, file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM host_log_lines),
o AS (SELECT *, max(CASE WHEN regexp_matches(text, '^={3,}\s+(.*?)\s+={3,}$') THEN line_no END)
                OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS header_line FROM l),
r AS (SELECT host, file_name, header_line,
             max(CASE WHEN line_no = header_line THEN regexp_extract(text, '^={3,}\s+(.*?)\s+={3,}$', 1) END) AS x,
             max(CASE WHEN line_no = header_line + 2 THEN text END) AS cpu,
             max(CASE WHEN line_no = header_line + 4 THEN text END) AS mem,
             max(CASE WHEN line_no = header_line + 6 THEN text END) AS disk,
             count(*) - 1 AS lines_after
      FROM o WHERE header_line IS NOT NULL GROUP BY ALL),
t AS (SELECT *,
        regexp_extract(x, '^([A-Z][a-z]{2})\s+([A-Z][a-z]{2})\s+([0-9]{1,2})\s+([0-9]{2}:[0-9]{2}:[0-9]{2})\s+UTC\s+([0-9]{4})$',
                       ['wd', 'mon', 'd', 'hms', 'y']) AS p FROM r),
v AS (SELECT host, file_name, CAST(header_line AS INT) AS header_line,
        CASE WHEN p.wd IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')
                  AND list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], p.mon) > 0
             THEN try_strptime(p.y || '-' || list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], p.mon)
                               || '-' || p.d || ' ' || p.hms, '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(cpu, '[0-9]+(\.[0-9]+)?%') THEN CAST(rtrim(cpu, '%') AS DOUBLE) END AS cpu_pct,
        CASE WHEN regexp_full_match(mem, '[0-9]+/[0-9]+ MB \([0-9]+(\.[0-9]+)?%\)')
             THEN TRY_CAST(regexp_extract(mem, '^([0-9]+)/', 1) AS BIGINT) END AS mem_used_mb,
        CASE WHEN regexp_full_match(mem, '[0-9]+/[0-9]+ MB \([0-9]+(\.[0-9]+)?%\)')
             THEN TRY_CAST(regexp_extract(mem, '/([0-9]+) ', 1) AS BIGINT) END AS mem_total_mb,
        CASE WHEN regexp_full_match(disk, '[0-9]+% of \S+') THEN TRY_CAST(regexp_extract(disk, '^([0-9]+)%', 1) AS INT) END AS disk_pct,
        CASE WHEN regexp_full_match(disk, '[0-9]+% of \S+') THEN regexp_extract(disk, ' of (\S+)$', 1) END AS disk_size,
        lines_after
      FROM t)
SELECT host, file_name, header_line, ts, cpu_pct, mem_used_mb, mem_total_mb,
       CASE WHEN mem_total_mb <> 0 THEN mem_used_mb * 100.0 / mem_total_mb END AS mem_pct, disk_pct, disk_size,
       (ts IS NOT NULL AND cpu_pct IS NOT NULL AND mem_used_mb IS NOT NULL AND mem_total_mb IS NOT NULL
        AND mem_total_mb <> 0 AND disk_pct IS NOT NULL AND disk_size IS NOT NULL) AS complete, lines_after
FROM v
"""

INGEST_SQL = f"""SELECT host, file_name, header_line, ts, cpu_pct, mem_used_mb, mem_total_mb, mem_pct, disk_pct,
       disk_size, complete FROM ({READINGS_SQL})"""

BAD_RECORDS_SQL = f"""
SELECT host, file_name, header_line,
       CASE WHEN ts IS NULL THEN 'bad_header' WHEN lines_after < 6 THEN 'truncated' ELSE 'bad_value' END AS reason
FROM ({READINGS_SQL}) WHERE NOT complete
"""

_DEDUPED = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host, ts ORDER BY file_name, header_line) AS rn
               FROM ({READINGS_SQL}) WHERE complete) WHERE rn = 1
"""

HOURLY_ROLLUP_SQL = f"""
SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(cpu_pct) AS avg_cpu_pct,
       max(cpu_pct) AS max_cpu_pct, avg(mem_pct) AS avg_mem_pct, max(disk_pct) AS max_disk_pct
FROM ({_DEDUPED}) GROUP BY ALL
"""

DISK_FORECAST_SQL = f"""
WITH r AS (SELECT host, ts, disk_pct, epoch_us(ts) / 86400e6 - 20000 AS d FROM ({_DEDUPED})),
f AS (SELECT host, max(ts) AS latest_ts, arg_max(disk_pct, ts) AS latest_disk_pct, max(d) AS last_d, avg(d) AS mean_d, avg(disk_pct) AS mean_y,
             CASE WHEN min(disk_pct) = max(disk_pct) THEN 0 ELSE regr_slope(disk_pct, d) END AS pct_per_day
      FROM r GROUP BY host HAVING count(*) >= 2),
l AS (SELECT *, mean_y + pct_per_day * (last_d - mean_d) AS line FROM f)
SELECT host, latest_ts, latest_disk_pct, pct_per_day,
       CASE WHEN line >= 100 THEN 0 WHEN pct_per_day >= 0.000001 THEN (100 - line) / pct_per_day END AS days_to_full FROM l
"""

LATEST_READING_SQL = f"""
SELECT host, ts, cpu_pct, mem_pct, disk_pct, disk_size FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts DESC) AS k FROM ({_DEDUPED})) WHERE k = 1
"""
