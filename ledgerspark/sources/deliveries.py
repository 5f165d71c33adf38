"""Read incoming CSV files as numbered lines from a landing folder or an archive table.

Files are identified by path and content, and ordered by arrival time, then path. A sender can instead assign
an explicit ID by placing a file in a `file_id=<number>` folder. Files with explicit IDs sort first, by the
enclosing `arrival=<time>` folder if present, then by ID. Both values can also be given as a file name prefix,
as in `arrival=<time>.file_id=<number>.day.csv`, which avoids one directory listing per file.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    replace,
    split,
    unix_micros,
    when,
    xxhash64,
)

from ledgerspark.functions.csv_lines import LINE_END, line_fault
from ledgerspark.operators.joins import broadcast_if_small, lookup
from ledgerspark.runtime import cached, spread, use_tuned_settings
from ledgerspark.sources.files import Folder, list_input_paths

BATCH_BYTES_PER_CORE = 32 * 2**20

_LINE_READER_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `path` and `modified_at` (null for empty files) for every file under `folder`, without opening any."""
    with use_tuned_settings(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folder)
        )
    non_empty_df = files_df.select(
        _normalize_path(col("_metadata.file_path")),
        col("modificationTime").alias("modified_at"),
    )
    return (
        list_input_paths(files_df)
        .select(_normalize_path(col("value")))
        .join(non_empty_df, "path", "left")
    )


def read_lines(
    spark: SparkSession, folder: str, since: Column | None = None
) -> DataFrame:
    """Read the files under `folder` as lines for `numbered`. Files modified before `since` are not opened."""
    with use_tuned_settings(spark):
        df = spark.read.options(**_LINE_READER_OPTIONS).text(folder)
    return _select_lines_with_metadata(
        df
        if since is None
        else df.where(col("_metadata.file_modification_time") >= since)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_lines`. Each micro-batch contains whole files, oldest first.

    Every batch has the overhead of lookups and appends against whole tables. Unless `files_per_batch` is
    set, batches are therefore limited by size in bytes, so a backlog of small files needs only a few batches.
    """
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    with use_tuned_settings(spark):
        return _select_lines_with_metadata(
            spark.readStream.options(**_LINE_READER_OPTIONS, **rate_limit).text(folder)
        )


def create_empty_file_lines(files_df: DataFrame) -> DataFrame:
    """Create one empty line for each zero-byte file in `files_df`, since Spark's readers skip such files."""
    empty_files_df = files_df.where(isnull("modified_at"))
    return empty_files_df.withColumns(
        {"piece_start": lit(0).cast("long"), "line_text": lit("")}
    )


@contextmanager
def numbered(lines: DataFrame) -> Iterator[DataFrame]:
    """Add `file`, `arrival`, `line_no` and `fault` to freshly read lines. The result is valid only inside the context.

    A line number is the line's position in its file split plus the line count of all preceding splits.
    Only one row per split is shuffled to compute the offsets, and the path is parsed only once per split.
    """
    checked_df = lines.withColumns(
        {"fault": line_fault(col("line_text")), "place": monotonically_increasing_id()}
    )
    with cached(
        checked_df.withColumn("piece", xxhash64("path", "piece_start"))
    ) as indexed_df:
        by_split = indexed_df.groupBy("piece", "path", "modified_at", "piece_start")
        splits_df = _with_file_origin(
            by_split.agg(F.max("place").alias("last"), count("*").alias("lines"))
        )
        running_count = F.sum("lines").over(
            Window.partitionBy("file").orderBy("path", "piece_start")
        )
        with cached(
            splits_df.select(
                "piece", "file", "arrival", (running_count - col("last")).alias("shift")
            )
        ) as offsets_df:
            joined_df = lookup(
                indexed_df, broadcast_if_small(offsets_df), ["piece"], "inner"
            )
            yield joined_df.withColumn(
                "line_no", (col("place") + col("shift")).cast("int")
            )


def file_id(content_digest: Column) -> Column:
    """Return the sender-assigned file ID from `path`, falling back to a hash of the path and content."""
    return coalesce(_file_id_from_path(), xxhash64("path", content_digest))


def split_archived_files(files_df: DataFrame) -> DataFrame:
    """Explode each archived file's `csv_text` into (file_id, line_no, line_text, fault) rows."""
    lines = files_df.select(
        "file_id",
        posexplode_outer(split("csv_text", LINE_END)).alias("line_no", "line_text"),
    )
    return lines.withColumns(
        {"line_no": col("line_no") + 1, "fault": line_fault(col("line_text"))}
    )


def restore_files(files_df: DataFrame, folder: str, by_arrival: bool = False) -> None:
    """Restore archived files to a landing folder, encoding the file ID and optionally the arrival time in the path.

    Each file gets an extra trailing CRLF, which adds at most one empty line. On a mounted file system, tasks
    write the files directly, because Spark's writer needs one folder per file and, without Hadoop's native
    library, spawns three processes per file to set permissions.
    """
    partition_cols = ["arrival", "file_id"] if by_arrival else ["file_id"]
    content_df = spread(
        files_df.withColumn("arrival", _to_sortable_timestamp("arrived_at")).select(
            *partition_cols, "csv_text"
        ),
        "file_id",
    )
    landing_folder = Folder(files_df.sparkSession, folder)
    scheme, _, path = landing_folder.full_path().partition(":")
    if scheme != "file":
        content_df.write.mode("append").partitionBy(*partition_cols).text(
            folder, lineSep="\r\n"
        )
        return
    landing_folder.create()
    name_parts = (
        concat_ws("=", lit(col_name), col_name) for col_name in partition_cols
    )
    name = concat_ws(".", *name_parts, lit(f"{secrets.token_hex(8)}.csv"))
    output_df = content_df.sortWithinPartitions(*partition_cols).select(
        name.alias("name"), col("csv_text").cast("binary")
    )
    with use_tuned_settings(files_df.sparkSession):
        output_df.mapInArrow(partial(_write_files, path), "name string").write.format(
            "noop"
        ).mode("append").save()


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write one file for each group of consecutive (name, content) rows with the same name."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for name, file_rows in groupby(rows, lambda row: row[0].as_py()):
        temp_path = Path(folder, f"_draft-{secrets.token_hex(16)}")
        with temp_path.open("xb") as stream:
            stream.writelines(
                (content.as_py() or b"") + b"\r\n" for _, content in file_rows
            )
        temp_path.replace(temp_path.with_name(name))
    yield from ()


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    line = col("value")
    return text_df.select(
        _normalize_path(col("_metadata.file_path")),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("piece_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def _with_file_origin(splits_df: DataFrame) -> DataFrame:
    """Add `file`, which identifies a file within a single read, and `arrival`, its sort key."""
    path_arrival = regexp_extract("path", r"/arrival=([^/]+)[/.]file_id=", 1)
    arrival = when(
        _file_id_from_path().isNull(),
        concat(lit("at "), _to_sortable_timestamp("modified_at"), "path"),
    )
    file_key = coalesce(_file_id_from_path(), xxhash64("path"))
    return splits_df.withColumns(
        {"file": file_key, "arrival": arrival.otherwise(path_arrival)}
    ).drop("modified_at")


def _file_id_from_path() -> Column:
    return regexp_extract(
        "path", r"(?:/|/arrival=[^/]+[.])file_id=(-?[0-9]+)[/.][^/]+$", 1
    ).try_cast("long")


def _to_sortable_timestamp(timestamp_col: str) -> Column:
    return lpad(unix_micros(timestamp_col).cast("string"), 19, "0")


def _normalize_path(path: Column) -> Column:
    """Normalize `:///` to `:/`, since Spark uses both forms for URIs without a host."""
    return replace(path, lit(":///"), lit(":/")).alias("path")
