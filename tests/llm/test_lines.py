from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from ledgerspark.llm.lines import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sorted_rows,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import values

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_based_only_on_distinct_site_count(spark):
    long_text = "\n".join(f"own line {n}\nmenu" for n in range(30_000))
    rows = [
        (1, "a", "menu\nstory one\n\nlocal\nmenu"),
        (2, "b", "  menu\r\nlocal\n"),
        (2, "b", "  menu\r\nlocal\n"),
        (2, "b", "local\nsame id, other text"),
        (None, None, "menu"),
        (4, "c", None),
        (5, "c", ""),
        (6, "a", long_text),
    ]
    docs_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).withColumns(
        {"n_chars": lit(0), "N_REMOVED": lit("old")}
    )
    results = remove_boilerplate(docs_df, min_sites=3).collect()
    assert sorted_rows(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in results
    ) == sorted_rows(
        [
            (1, "story one\n\nlocal", 5, 2),
            (2, "local\n", 3, 1),
            (2, "local\n", 3, 1),
            (2, "local\nsame id, other text", 2, 0),
            (None, "", 1, 1),
            (4, None, 0, 0),
            (5, "", 1, 0),
            (6, long_text.replace("\nmenu", ""), 60_000, 30_000),
        ]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in results
    )
    assert_conflicting_columns_preserved(results)


def test_keep_first_preserves_lines_in_first_document(spark):
    docs_df = table(
        spark, PAGES_SCHEMA, [(7, "a", "news"), (3, "b", "news"), (None, "c", "news")]
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2, keep_first=True, counts=False)
    assert cleaned_df.columns == docs_df.columns
    assert values(cleaned_df, "doc_id", "text") == [(None, ""), (3, "news"), (7, "")]


def test_exact_counts_correct_low_precision_hll_estimates(spark):
    lines_df = (
        spark.range(1, 400)
        .select(
            col("id").alias("line_hash"),
            explode(sequence(lit(1), "id")).alias("doc_id"),
        )
        .withColumn("site", xxhash64("line_hash", "doc_id"))
    )
    estimates_df = lines_df.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 7)).alias("sites")
    )
    assert not estimates_df.where("(sites >= 200) != (line_hash >= 200)").isEmpty()
    assert values(
        find_boilerplate_lines(lines_df, 200, precision=7), "line_hash"
    ) == list(range(200, 400))


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, PAGES_SCHEMA, [])).collect() == []
