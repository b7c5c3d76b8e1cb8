"""File readers and writers: JSON Lines, headed CSV and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV dialect that round-trips text exactly: RFC 4180 quoting (a quote is escaped by
# doubling it), no whitespace trimming, null written as an empty field and the empty
# string written as "" so that the two stay distinct, multi-line fields allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# On reading, an empty unquoted field is reported as the null marker (hence null) while a
# quoted empty field "" stays the empty string.
_READ_NULL_MARK = "\u0000quarry-null\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": _READ_NULL_MARK, "emptyValue": ""}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}


def json_scan_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON Lines keeping every field, names and types inferred (nested objects become structs).

    Lines that do not parse are kept in ``_corrupt_record``.
    """
    return (spark.read.option("mode", "PERMISSIVE").option("samplingRatio", sampling_ratio)
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def json_scan_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines against a declared schema; missing or malformed values become null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headed CSV folder, with a declared schema or else inferring types."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_write(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column) to a new ``path``."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def parquet_write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset to a new ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
