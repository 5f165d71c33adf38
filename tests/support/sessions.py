"""Helpers for inspecting a Spark session's query plans and output files."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def local_path(uri):
    return Path(urlparse(uri).path)


def data_files(table):
    return sorted(local_path(table.location()).rglob("*.parquet"))


def count_parquet_values(files):
    footers = [pq.read_metadata(file) for file in files]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return sum(
        group.column(i).num_values
        for group in row_groups
        for i in range(group.num_columns)
    )


def assert_partitioned_and_clustered(store):
    assert data_files(store.transactions)
    for file in data_files(store.transactions):
        columns = (
            pq.ParquetFile(file)
            .read(["user_feedback_cat", "transaction_amount"])
            .to_pydict()
        )
        sort_keys = [
            (label is not None, label, amount)
            for label, amount in zip(*columns.values())
        ]
        assert file.parent.name.startswith("posting_date=") and sort_keys == sorted(
            sort_keys
        )


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [recent.apply(i) for i in range(recent.size())]

    plans = []
    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def drop_cached_blocks(spark):
    """Simulate losing all executors by removing cached blocks without unpersisting. Return the number of RDDs."""
    context = spark.sparkContext._jsc
    rdd_ids = list(context.getPersistentRDDs())
    for rdd_id in rdd_ids:
        context.env().blockManager().master().removeRdd(rdd_id, True)
    return len(rdd_ids)


def shuffled_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
