"""Validation of incoming CSV files before or during loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    nullif,
    regexp_count,
    sha2,
    split,
    struct,
    when,
    xxhash64,
)

from ledgerspark.functions.csv_lines import LINE_END, header_status
from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import materialize


def is_data_line() -> Column:
    """Match non-empty lines after line 1, which is always treated as the header."""
    return (col("line_no") > 1) & (col("line_text") != "")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that prevent their file from loading, with line number and `reason`."""
    malformed = lines.where(is_data_line() & isnotnull("fault"))
    return malformed.select(
        "file_id", "line_no", "line_text", col("fault").alias("reason")
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Return each file's content `digest`, `accepted` flag and, if rejected, its first malformed line and reason."""
    stats_by_reason = lines.groupBy(
        "file", "path", when(is_data_line(), col("fault")).alias("reason")
    ).agg(
        count_if(is_data_line()).alias("data_lines"),
        bit_xor(xxhash64("line_no", "line_text")).alias("digest"),
        F.min("line_no").alias("line_no"),
    )
    file_stats = stats_by_reason.groupBy("file").agg(
        F.min("path").alias("path"),
        bit_xor("digest").alias("digest"),
        F.sum("data_lines").alias("data_lines"),
        F.min(when(col("reason").isNotNull(), struct("line_no", "reason"))).alias(
            "fault"
        ),
    )
    return file_stats.select(
        "file",
        "path",
        "digest",
        col("fault").isNull().alias("accepted"),
        "data_lines",
        "fault.*",
    )


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Report each archived file's header status, data line count and the earlier file it duplicates, if any.

    Contents are compared by SHA-256, so they are read once and never shuffled.
    """
    text = col("csv_text")
    summaries = materialize(
        files.select(
            "file_id",
            "arrived_at",
            header_status(split(text, LINE_END, 2)[0]).alias("header_status"),
            regexp_count(text, lit(rf"\n(?!{LINE_END}|\z)"))
            .cast("long")
            .alias("data_lines"),
            sha2(text, 256).alias("digest"),
        )
    )
    earliest_file_id = min_by("file_id", struct("arrived_at", "file_id"))
    originals = summaries.groupBy("digest").agg(earliest_file_id.alias("original"))
    return lookup(summaries, originals, ["digest"]).select(
        "file_id",
        "header_status",
        "data_lines",
        nullif("original", "file_id").alias("copy_of"),
    )
