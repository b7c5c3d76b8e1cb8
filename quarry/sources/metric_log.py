"""Host metric log files: records of eight text lines, parsed into typed readings.

A record looks like::

    ======== Tue Apr  1 00:18:02 UTC 2025 ========
    CPU Usage:
    9.6%
    Memory Usage:
    1294/4000 MB (32.35%)
    Disk Usage:
    10% of 3.6T
    <empty line>

Input rows are the files' lines (``host, file_name, line_no, line``).  Each header
line starts a record holding the lines up to the next header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = r"^={8}\s+(.*?)\s+={8}$"
# C-locale 'Www Mmm d HH:mm:ss UTC yyyy', the day one or two digits and maybe space-padded
HEADER_TIME = r"^([A-Z][a-z]{2})\s+([A-Z][a-z]{2})\s+([0-9]{1,2})\s+([0-9]{2}):([0-9]{2}):([0-9]{2})\s+UTC\s+([0-9]{4})$"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
CPU_LINE = r"^([0-9]+(?:\.[0-9]+)?)%$"
MEM_LINE = r"^([0-9]+)/([0-9]+) MB \(([0-9]+(?:\.[0-9]+)?)%\)$"
DISK_LINE = r"^([0-9]+)% of (\S+)$"
RECORD_LINES = 6  # after the header, without the empty one
FILE_DAY = r"data_log_([0-9]{8})\.txt$"

READING_COLUMNS = ("host", "file_name", "header_line", "ts", "cpu_pct", "mem_used_mb", "mem_total_mb", "mem_pct",
                   "disk_pct", "disk_size", "complete")


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _group(text: Column, pattern: str, idx: int) -> Column:
    """Capture group ``idx`` of ``pattern``, or null when the text does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx))


def header_time(x: Column) -> Column:
    """The header's time text read as C-locale ``Www Mmm d HH:mm:ss UTC yyyy``; null otherwise."""
    parts = F.split(F.regexp_replace(x, r"\s+", " "), " ")
    clock = F.split(parts[3], ":")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), parts[1])
    ok = x.rlike(HEADER_TIME) & parts[0].isin(*WEEKDAYS) & (month > 0)
    ts = F.try_make_timestamp_ntz(parts[5].cast("int"), month.cast("int"), parts[2].cast("int"),
                                  clock[0].cast("int"), clock[1].cast("int"), clock[2].cast("decimal(8,6)"))
    return F.when(ok, ts)


def parse_records(lines: DataFrame) -> DataFrame:
    """One typed reading per header line, with ``lines_after`` (record lines after the header, at most 6).

    One window pass per log file (one host and day) ordered by line number: each header
    row looks ahead with ``lead`` at the six lines that follow, and a line counts only
    while no later header has started a new record.  No aggregation stage is needed.
    """
    text = _trimmed(F.col("line"))
    marked = lines.select("host", "file_name", "line_no", text.alias("text"), text.rlike(HEADER).alias("__is_h"))
    w = Window.partitionBy("file_name").orderBy("line_no")
    cols = []
    in_record = F.lit(True)
    for k in range(1, 7):
        same_file_next = F.lead("line_no", k).over(w) == F.col("line_no") + k
        in_record = in_record & F.coalesce(same_file_next & ~F.lead("__is_h", k).over(w), F.lit(False))
        cols.append(in_record.alias(f"__in{k}"))
        if k in (2, 4, 6):
            cols.append(F.lead("text", k).over(w).alias(f"__t{k}"))
    rec = marked.select("host", "file_name", "line_no", "text", "__is_h", *cols).where("__is_h")

    def line(k: int) -> Column:
        return F.when(F.col(f"__in{k}"), F.col(f"__t{k}"))

    x = F.regexp_extract(F.col("text"), HEADER, 1)
    mem, disk = line(4), line(6)
    mem_ok, disk_ok = mem.rlike(MEM_LINE), disk.rlike(DISK_LINE)
    used = F.when(mem_ok, F.regexp_extract(mem, MEM_LINE, 1)).try_cast("long")
    total = F.when(mem_ok, F.regexp_extract(mem, MEM_LINE, 2)).try_cast("long")
    lines_after = sum((F.col(f"__in{k}").cast("int") for k in range(2, 7)), F.col("__in1").cast("int"))
    out = rec.select(
        "host", "file_name", F.col("line_no").cast("int").alias("header_line"),
        header_time(x).alias("ts"),
        _group(line(2), CPU_LINE, 1).cast("double").alias("cpu_pct"),
        used.alias("mem_used_mb"), total.alias("mem_total_mb"),
        F.when(total != 0, used.cast("double") * 100.0 / total.cast("double")).alias("mem_pct"),
        F.when(disk_ok, F.regexp_extract(disk, DISK_LINE, 1)).try_cast("int").alias("disk_pct"),
        F.when(disk_ok, F.regexp_extract(disk, DISK_LINE, 2)).alias("disk_size"),
        lines_after.cast("long").alias("lines_after"))
    values = ["ts", "cpu_pct", "mem_used_mb", "mem_total_mb", "mem_pct", "disk_pct", "disk_size"]
    complete = F.lit(True)
    for v in values:
        complete = complete & F.col(v).isNotNull()
    return out.withColumn("complete", complete)


def reading_day(ts: Column, file_name: Column) -> Column:
    """Partition name ``yyyyMMdd``: the reading's day, or the file's day when the time is unknown."""
    return F.coalesce(F.date_format(ts, "yyyyMMdd"), F.regexp_extract(file_name, FILE_DAY, 1))


def bad_reason(readings: DataFrame) -> Column:
    return (F.when(F.col("ts").isNull(), F.lit("bad_header"))
            .when(F.col("lines_after") < 6, F.lit("truncated"))
            .otherwise(F.lit("bad_value")))


def scan_log_files(spark, path: str) -> DataFrame:
    """Read raw metric log files (``<host>/data_log_yyyyMMdd.txt``) into numbered lines.

    Each file is read whole (one host-day) and split into ``host, file_name, line_no, line``
    rows; the host is the file's folder name.  ``parse_records`` then turns them into readings.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("__path"), F.col("value"))
    lines = files.select("__path", F.posexplode(F.split(F.col("value"), "\n")).alias("__i", "line"))
    rel = F.regexp_extract(F.col("__path"), r"([^/]+/[^/]+)$", 1)
    return lines.select(F.regexp_extract(rel, r"^([^/]+)/", 1).alias("host"), rel.alias("file_name"),
                        (F.col("__i") + 1).cast("int").alias("line_no"), "line")
