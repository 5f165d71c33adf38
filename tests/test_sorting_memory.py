"""Test the limit on rows sorted per task when writing transactions. The transactions are synthetic."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq

from ledgerspark import runtime
from ledgerspark.jobs.embedding import embed_pending
from ledgerspark.jobs.inserting import insert_new
from ledgerspark.schemas import ANALYTICS, ID, STAGING
from ledgerspark.sources import table as tables
from ledgerspark.sources.stage_log import RowCounts
from tests.support.comparing import values
from tests.support.rows import DAY, NOON, frame, make_staged_row, make_stored_row
from tests.support.sessions import (
    assert_partitioned_and_clustered,
    data_files,
    plans_run,
)

SCAN_TASKS = "spark.sql.files.minPartitionNum"


def rows_by_task(table):
    row_counts = Counter()
    for file in data_files(table):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return row_counts.values()


def test_rewrite_limits_rows_per_task_and_preserves_edge_case_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "LEAST_ROWS_PER_FILE", 1)
    monkeypatch.setattr(runtime, "SORTED_ROWS_PER_TASK", 4)
    days = [
        DAY + timedelta(days=n)
        for n in range(5 * spark.sparkContext.defaultParallelism)
    ]
    texts = ["SHOP", "SHOP", "", None]
    rows = [
        make_stored_row(f"T{day}", posting_date=day, normalized_desc=text)
        for day in days
        for text in texts
    ]
    store.analytics.append(frame(spark, ANALYTICS, rows))
    assert embed_pending(store).changed_rows == 3 * len(days)
    assert max(rows_by_task(store.transactions)) <= 8
    assert values(store.transactions.read(), ID) == [row[ID] for row in rows]
    assert_partitioned_and_clustered(store)


def test_insert_shuffle_partitions_scale_with_row_count(spark, store, monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_ROWS_PER_TASK", 2)
    num_tasks = 10 + spark.sparkContext.defaultParallelism
    rows = [make_staged_row(f"T{n}", line_no=n) for n in range(num_tasks)] * 2
    with plans_run(spark) as plans:
        assert insert_new(store, frame(spark, STAGING, rows), NOON) == RowCounts(
            2 * num_tasks, num_tasks
        )
    assert (
        f", {num_tasks}), REBALANCE" in plans[-1]
        and f", {num_tasks}), ENSURE_REQUIREMENTS" in plans[-1]
    )


def test_large_staged_file_is_split_into_bounded_row_groups(spark, store):
    df = spark.range(
        runtime.SORTED_ROWS_PER_TASK + 1, numPartitions=1
    ).withColumnRenamed("id", ID)
    store.staging.append(df)
    (footer,) = map(pq.read_metadata, data_files(store.staging))
    assert (
        max(footer.row_group(i).num_rows for i in range(footer.num_row_groups))
        <= runtime.SORTED_ROWS_PER_TASK
    )


def test_sort_settings_respect_user_overrides_and_are_reverted(spark):
    with runtime.use_sort_settings(spark, 10_000 * runtime.SORTED_ROWS_PER_TASK):
        assert spark.conf.get(SCAN_TASKS) == "10000"
    assert spark.conf.get(SCAN_TASKS, None) is None
    with runtime.configured(spark, {SCAN_TASKS: "3"}), runtime.use_sort_settings(
        spark, 10**9
    ):
        assert spark.conf.get(SCAN_TASKS) == "3"
