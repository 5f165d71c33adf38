"""Compare each query that can be expressed in SQL with its reference SQL, run on a separate engine."""

from importlib import import_module

import pytest

from ledgerspark.plans.listing import discover_queries
from tests.support.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    name: sql
    for name, query in discover_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
FIXED_ROW_COUNTS = {
    "categorize_successive_runs": 3,
    "early_stopping_curve": 20,
    "holdout_quality_report": 2,
    "tune_network_settings": 4,
}


@pytest.mark.parametrize("data", ["small", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data, name):
    assert_same_rows(
        discover_queries()[name](spark, data).toArrow(),
        run_sql(data, REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    assert len(
        discover_queries()[name](spark, empty_data).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
