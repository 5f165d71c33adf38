"""Tests for per-file and per-line ingestion overhead. The transactions are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from ledgerspark.functions.csv_lines import line_fields
from ledgerspark.schemas import LANDING_FILES, TEXT
from ledgerspark.sources.deliveries import numbered, read_lines, restore_files
from tests.support.comparing import values
from tests.support.rows import deliver, evaluate, frame, after_noon
from tests.support.sessions import get_query_plan


def test_restore_preserves_file_id_and_arrival_order_without_subdirectories(
    spark, landing
):
    files = [
        {
            "file_id": n,
            "arrived_at": after_noon(days=-n),
            "csv_text": f"header\nT{n},,é,,,",
        }
        for n in (-1, 2, 10)
    ]
    restore_files(frame(spark, LANDING_FILES, files), landing, by_arrival=True)
    assert [path.is_file() for path in Path(landing).iterdir()] == [True] * 3
    with numbered(read_lines(spark, landing)) as lines_df:
        actual = values(lines_df.where("line_no = 2"), "arrival", "file", "line_text")
    assert [row[1:] for row in actual] == [(n, f"T{n},,é,,,") for n in (10, 2, -1)]


def test_partition_directories_provide_file_id_and_arrival_without_per_line_path_parsing(
    spark, landing
):
    deliver(f"{landing}/arrival=1.5/file_id=7", "day.csv", [])
    assert "regexp_extract" not in get_query_plan(read_lines(spark, landing))
    with numbered(read_lines(spark, landing)) as lines_df:
        assert values(lines_df, "arrival", "file") == [("1.5", 7)]


def test_line_is_parsed_once_for_all_fields(spark):
    parsed_df = (
        spark.range(1)
        .select(line_fields(concat("id", lit(",,,,,"))).alias("fields"))
        .select("fields.*")
    )
    assert get_query_plan(parsed_df).count("from_csv") == 1


def test_only_lines_with_quotes_use_csv_parser(spark, monkeypatch):
    monkeypatch.setattr(
        F, "from_csv", lambda line, schema, options: lit(None).cast(schema)
    )
    unquoted, quoted = evaluate(
        spark, TEXT, ["T1,, a ,-1,EUR,", 'T2,,"a",-1,EUR,'], line_fields
    )
    assert (unquoted, quoted) == (("T1", None, " a ", "-1", "EUR", None), None)
