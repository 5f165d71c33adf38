"""Spark session setup, shared scratch storage, and helpers to cache or materialize intermediate results."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.sources.files import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"

# About 100 MB of transactions in memory during a sort.
SORTED_ROWS_PER_TASK = 200_000

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runs and micro-batches reuse a few hundred generated classes. By default the codegen cache holds only 100,
    # each tied to one stage ID and session, which would cause repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the library's jobs. Any session with adaptive query execution (AQE) also works."""
    builder = SparkSession.builder.appName("ledgerspark")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    local_settings = (
        {SHUFFLE_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )
    for key, value in _filter_unset_settings(
        spark, _default_job_settings(spark) | local_settings
    ).items():
        spark.conf.set(key, value)
    return spark


def use_tuned_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> AbstractContextManager[None]:
    """Temporarily apply settings tuned for many small files and wide rows, without overriding user-set values."""
    return configured(
        spark,
        _filter_unset_settings(spark, {**_default_job_settings(spark), **(more or {})}),
    )


def use_sort_settings(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Extend `use_tuned_settings` with enough scan and shuffle partitions to sort `rows` records in memory.

    Spark sizes partitions by compressed bytes, but a row takes over ten times as much space during a sort.
    """
    num_tasks = compute_task_count(spark, rows, SORTED_ROWS_PER_TASK)
    shuffle_partitions = max(num_tasks, int(spark.conf.get(SHUFFLE_TASKS_SETTING)))
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        # The 64 MB default would coalesce these partitions again and split a skewed date into equally large chunks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return use_tuned_settings(spark, partition_settings)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous session configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Return a unique scratch folder under the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TempFolder(spark, checkpoint_dir, purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, to truncate lineage and survive executor loss.

    The files are deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    materialized_df = _write_and_read(rows, folder.path)
    _register_cleanup(folder)
    return materialized_df


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete the results materialized in this context on exit, except the last one if `keep_last` is set."""
    token = _scope.set(folders := [])
    try:
        yield
    finally:
        _scope.reset(token)
        if keep_last and folders:
            _register_cleanup(folders.pop())
        for folder in folders:
            folder.remove()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    folder = new_scratch_folder(rows.sparkSession, "temporary")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so partitions are recomputed after executor loss."""
    if rows.is_cached:
        yield rows
        return
    with use_tuned_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `rows` across all cores before work that is expensive relative to its input size.

    AQE sizes partitions by bytes and would otherwise coalesce this work into a few tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_TASKS_SETTING)),
    )
    return rows.repartition(num_partitions, *keys)


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to use all cores with at most `rows_per_task` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _default_job_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # By default, partition discovery launches one listing task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The 4 MB default masks size differences between small files, so one task gets all the largest ones.
        "spark.sql.files.openCostInBytes": "16k",
        # Spark detects skew by compressed size, and rows sharing a hot key compress far better than others.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        # Otherwise a small cached DataFrame keeps all its shuffle partitions and later writes one file for each.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Limit each batch to 6 MB of vectors.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.parquet.columnarReaderBatchSize": "1000",
    }


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def _register_cleanup(folder: TempFolder) -> None:
    if (scope_folders := _scope.get()) is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with use_tuned_settings(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
