"""Test how many times a load scans its file listings. Input files and malformed lines are synthetic."""

from pathlib import Path

from ledgerspark.jobs.loading import load_folder
from ledgerspark.runtime import create_small_df
from ledgerspark.schemas import ID, LONG, columns
from ledgerspark.sources.stage_log import RowCounts
from tests.support.comparing import values
from tests.support.rows import deliver
from tests.support.sessions import plans_run


def test_retry_without_new_files_runs_one_query(spark, store, landing):
    deliver(landing, "good.csv", ["A,,,,,", "A,,,,,", "", ",,,,,"])
    deliver(landing, "bad.csv", ["too,short"])
    assert load_folder(store, landing) == RowCounts(
        rows_in=4, rows_out=3, rows_rejected=1
    )
    with plans_run(spark) as plans:
        assert load_folder(store, landing) == RowCounts()
    assert len(plans) == 1
    assert values(store.staging.read(), "line_no", ID) == [
        (2, "A"),
        (3, "A"),
        (5, None),
    ]


def test_empty_folder_loads_nothing_and_empty_file_is_recorded_as_accepted(
    store, landing
):
    Path(landing).mkdir()
    assert load_folder(store, landing) == RowCounts()
    Path(landing, "no bytes.csv").touch()
    assert load_folder(store, landing) == RowCounts()
    assert values(store.file_verdicts.read(), "accepted", "data_lines") == [(True, 0)]


def test_lookup_key_stats_are_computed_in_one_query(spark, store):
    schema = columns(key=LONG)
    table = store.keyed_table("keys", schema, ["key"])
    table.append(create_small_df(spark, [(None,), (1,), (2,), (3,)], schema))
    with plans_run(spark) as plans:
        candidates_df = table.near(
            create_small_df(spark, [(None,), (1,), (3,), (3,)], schema)
        )
    assert len(plans) == 1
    assert values(candidates_df, "key") == [None, 1, 3]
    assert table.near(create_small_df(spark, [], schema)).isEmpty()
