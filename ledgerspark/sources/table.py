"""Tables stored as plain Parquet folders, using Spark's built-in reader and writer.

Rows are appended in place. Parquet has no UPDATE, so any other change rewrites the table to a new version
folder, then updates the catalog location with a single ALTER TABLE. Concurrent writers are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod, xxhash64
from pyspark.sql.types import DecimalType, StructType

from ledgerspark.operators.joins import anti_join, prefilter_by_keys
from ledgerspark.runtime import (
    SORTED_ROWS_PER_TASK,
    cached,
    configured,
    create_small_df,
    use_tuned_settings,
)
from ledgerspark.schemas import ID, INT, LONG, VECTOR, columns
from ledgerspark.sources.files import Folder

KEY_BUCKETS = 16

# Below this many rows per file, opening the small files costs more than a shuffle to compact them.
LEAST_ROWS_PER_FILE = 5_000

_PARTITIONED_WRITE = {
    # Opening one file per partition is worth parallelizing even when the shuffle is small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Avoid the default conversion of every timestamp to and from INT96 (12 bytes of Julian day and time).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Without concurrent output writers, Spark sorts each task's rows by partition, even if they are all in the same one.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# A row group is the smallest unit a task can read, and by default holds millions of narrow rows.
_SPLITTABLE_WRITE = {"parquet.block.row.count.limit": str(SORTED_ROWS_PER_TASK // 2)}

# Discover partitions instead of tracking them in the catalog, so they follow changes to the table location.
_DISCOVER_PARTITIONS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


@dataclass(frozen=True)
class UpdateResult:
    """The result of a table update. Columns outside the table schema are retained as audit columns."""

    table: Table
    location: str
    schema: StructType
    changed_rows: int = 0
    unwritten: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the full table as of this update, including the audit columns."""
        return (
            self.table.read_at(self.location, self.schema)
            if self.unwritten is None
            else self.unwritten
        )


class Table:
    """A Parquet table under `path`, which `register` adds to the catalog as `name`.

    Every write is partitioned by `partition_by` and sorted by `cluster_by`, and fails if a
    `required` column contains a null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        required: Sequence[str] = (),
        name: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.name = name
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._required = required

    def location(self) -> str:
        """Return the path of the latest committed version."""
        committed = (
            name
            for name in reversed(self._folder.names())
            if self._folder.holds(f"{name}/_SUCCESS")
        )
        return self._numbered(int(next(committed, 0)))

    def unused_locations(self) -> list[str]:
        """List superseded or uncommitted version folders. Cleanup is left to the storage owner."""
        return sorted(
            {self._numbered(int(name)) for name in self._folder.names()}
            - {self.location()}
        )

    def is_written(self) -> bool:
        return Folder(self.spark, self.location()).holds("_SUCCESS")

    def register(self) -> None:
        """Create the catalog table if it does not exist. Subsequent writes keep it up to date."""
        Folder(self.spark, self.location()).create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_by)})"
            if self._partition_by
            else ""
        )
        if self._is_registered():
            self._point_catalog_at(self.location())
            return
        with configured(self.spark, _DISCOVER_PARTITIONS), use_tuned_settings(
            self.spark
        ):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING parquet {partition_clause} "
                f"LOCATION {to_sql_literal(self.location())}"
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return self.read_at(self.location(), self.schema)

    def read_at(self, location: str, schema: StructType) -> DataFrame:
        if not Folder(self.spark, location).exists():
            return create_small_df(self.spark, [], schema)
        with use_tuned_settings(self.spark):
            return (
                self.spark.read.schema(schema).parquet(location).select(*schema.names)
            )

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the table schema, matching columns by name and filling missing ones with null."""
        input_cols = set(rows.columns)
        exprs = {
            field: col(field.name) if field.name in input_cols else lit(None)
            for field in self.schema
        }
        return rows.select(
            *(
                expr.cast(field.dataType).alias(field.name)
                for field, expr in exprs.items()
            )
        )

    def append(self, rows: DataFrame) -> int:
        """Append `rows`, cast to the table schema, and return the number written."""
        metrics = self._write(self.conformed(rows), self.location())
        if self._is_registered():
            with use_tuned_settings(self.spark):
                self.spark.catalog.refreshTable(self.name)
        return metrics["rows"]

    def replace(self, rows: DataFrame) -> int:
        """Atomically overwrite the table with `rows`, cast to its schema, and return the number written."""
        return self._switch_to(self.conformed(rows))["rows"]

    def update(
        self,
        rows: DataFrame,
        is_changed: Column,
        changes_df: DataFrame | None = None,
        is_gathered: bool = False,
    ) -> UpdateResult:
        """Overwrite the table with `rows`, its full updated contents, unless no row satisfies `is_changed`.

        That check recomputes the shuffles upstream of `rows`. If `changes_df` (the records driving the update)
        is given, it is checked for emptiness instead. Set `is_gathered` to skip rebalancing before the write.
        """
        with use_tuned_settings(self.spark):
            if (rows.where(is_changed) if changes_df is None else changes_df).isEmpty():
                return UpdateResult(self, self.location(), rows.schema, unwritten=rows)
        metrics = self._switch_to(
            rows, count_if(is_changed).alias("changed"), is_gathered=is_gathered
        )
        return UpdateResult(self, self.location(), rows.schema, metrics["changed"])

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns, splitting large partitions across tasks."""
        return (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )

    def _switch_to(
        self, rows: DataFrame, *counts: Column, is_gathered: bool = False
    ) -> dict[str, int]:
        location = self._numbered(1 + max(map(int, self._folder.names()), default=0))
        metrics = self._write(rows, location, *counts, is_gathered=is_gathered)
        if self._is_registered():
            self._point_catalog_at(location)
        return metrics

    def _write(
        self, rows: DataFrame, location: str, *counts: Column, is_gathered: bool = False
    ) -> dict[str, int]:
        # Parquet does not enforce NOT NULL.
        null_checks = {
            name: F.expr(f"nvl({name}, raise_error('{name} must not be null'))")
            for name in self._required
        }
        observation = Observation()
        sort_keys = self._sort_keys()
        helper_cols = {
            name: expr
            for name, expr in sort_keys.items()
            if name not in self._cluster_by
        }
        rows = rows.withColumns(null_checks | helper_cols)
        rows = (rows if is_gathered else self.gathered(rows)).observe(
            observation, F.count("*").alias("rows"), *counts
        )
        if sort_keys:
            rows = rows.sortWithinPartitions(*self._partition_by, *sort_keys).drop(
                *helper_cols
            )
        writer = (
            rows.write.mode("append")
            .options(**_write_options(self.schema))
            .partitionBy(*self._partition_by)
        )
        with use_tuned_settings(
            rows.sparkSession, _PARTITIONED_WRITE if self._partition_by else None
        ):
            writer.parquet(location)
        return observation.get

    def _sort_keys(self) -> dict[str, Column]:
        """Build the `cluster_by` sort keys. Decimals sort as doubles first to avoid decoding on every comparison."""
        keys = {}
        for name in self._cluster_by:
            if isinstance(self.schema[name].dataType, DecimalType):
                keys[f"_rough_{name}"] = col(name).cast("double")
            keys[name] = col(name)
        return keys

    def _is_registered(self) -> bool:
        return bool(self.name) and self.spark.catalog.tableExists(self.name)

    def _point_catalog_at(self, location: str) -> None:
        with use_tuned_settings(self.spark):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(location)}"
            )

    def _numbered(self, number: int) -> str:
        return f"{self._folder.path}/{number:09d}"


class BatchTable(Table):
    """An append-only table with one partition per append, numbered by `batch_no` starting at 1."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ):
        super().__init__(
            spark, path, columns(schema, batch_no=LONG), ["batch_no"], name=name
        )

    def last_batch(self) -> int:
        partition_dirs = Folder(self.spark, self.location()).names("batch_no=*")
        return max(
            (int(name.removeprefix("batch_no=")) for name in partition_dirs), default=0
        )

    def read_from(self, batch_no: int) -> DataFrame:
        return self.read().where(col("batch_no") >= batch_no)

    def append(self, rows: DataFrame) -> int:
        with use_tuned_settings(rows.sparkSession, _UNSORTED_WRITE):
            return super().append(
                rows.withColumn("batch_no", lit(self.last_batch() + 1))
            )

    def gathered(self, rows: DataFrame) -> DataFrame:
        return rows


class StagingTable(BatchTable):
    """A batch table with small row groups, so downstream sorts can split its files across more tasks."""

    def append(self, rows: DataFrame) -> int:
        with use_tuned_settings(rows.sparkSession, _SPLITTABLE_WRITE):
            return super().append(rows)


class KeyedTable(Table):
    """An append-only table hash-partitioned on its first key, so lookups read only the buckets they need."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, columns(schema, bucket=INT), ["bucket"], keys)
        self._keys = keys
        self._bucket = pmod(xxhash64(keys[0]), lit(KEY_BUCKETS))

    def read(self) -> DataFrame:
        return super().read().drop("bucket")

    def near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the records whose first key appears in `rows`, using partition pruning.

        Load and event IDs mostly increase over time, so a range filter lets the scan skip older files.
        """
        key = col(self._keys[0])
        key_stats_df = rows.agg(
            collect_set(self._bucket), F.min(key), F.max(key), F.count("*")
        )
        buckets, min_key, max_key, row_count = key_stats_df.first()
        pruned_df = super().read().where(col("bucket").isin(buckets)).drop("bucket")
        if isinstance(min_key, int):
            pruned_df = pruned_df.where(key.between(min_key, max_key) | key.isNull())
        return prefilter_by_keys(pruned_df, rows, self._keys[:1], row_count)

    def append(self, rows: DataFrame) -> int:
        return super().append(rows.withColumn("bucket", self._bucket))

    def append_missing(self, rows: DataFrame) -> int:
        """Idempotently append rows whose key is not yet in the table. `rows` must have one row per key."""
        if not Folder(self.spark, self.location()).names():
            return self.append(rows)
        with cached(rows):
            return (
                0
                if rows.isEmpty()
                else self.append(anti_join(rows, self.near(rows), self._keys))
            )


def has_large_files(table_df: DataFrame, count: int) -> bool:
    """Return whether a table of `count` rows has files large enough, on average, to rewrite without compaction."""
    return count >= LEAST_ROWS_PER_FILE * max(len(table_df.inputFiles()), 1)


def to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write_options(schema: StructType) -> dict[str, str]:
    vector_leaves = [
        f"{field.name}.list.element" for field in schema if field.dataType == VECTOR
    ]
    return {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # With the default attempt ID of 0, a write would also commit task output left behind by a killed job.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
        # IDs are nearly unique, so every file would build a dictionary only to fall back to plain encoding.
        f"parquet.enable.dictionary#{ID}": "false",
        # Size and vector element statistics cannot be used for predicate pushdown, and they slow down every write.
        "parquet.size.statistics.enabled": "false",
        **{
            f"parquet.column.statistics.enabled#{leaf}": "false"
            for leaf in vector_leaves
        },
    }
