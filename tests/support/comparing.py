"""Helpers for comparing query results with each other and with DuckDB reference queries."""

import math
from statistics import fmean

import duckdb
import pyarrow as pa

from ledgerspark.sources.datasets import SCHEMAS, table_path


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def values(df, *cols):
    """Collect the given columns as sorted tuples, nulls first. Return scalars for a single column."""
    rows = sorted(
        map(tuple, df.select(*cols).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(cols) == 1 else rows


def collect_records(df):
    return df.toArrow().to_pylist()


def accuracy(rows, label_col="label"):
    """Return the fraction of labelled records whose prediction matches the label."""
    return fmean(
        row["predicted_category"] == row[label_col]
        for row in rows
        if row[label_col] is not None
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _normalize_type(kind):
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _sorted_rows(table):
    columns = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        repr(round(value, 7) + 0.0) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return repr(got) == repr(wanted)
