"""Tests comparing sketches with exact results, and size-limit fallbacks with the default behavior."""

from collections import defaultdict

import pytest

from ledgerspark.operators.reports import QUANTILES
from ledgerspark.operators.taxonomy import categorize_by_terms
from ledgerspark.plans import governance_sql, reporting, vectors, vectors_sql
from ledgerspark.sources.datasets import read_analytics, read_table
from ledgerspark.sources.taxonomy import current_terms
from tests.support.comparing import assert_same_rows, collect_records, run_sql
from tests.support.rows import read_rows

pytestmark = pytest.mark.parametrize("data", ["odd", "medium"], indirect=True)


def test_approx_distinct_descriptions_are_within_five_percent(spark, data):
    estimates = collect_records(
        vectors.approx_distinct_descriptions(spark, data).orderBy("month")
    )
    exact_counts = (
        run_sql(data, vectors_sql.EXACT_DISTINCT_DESCRIPTIONS)
        .sort_by("month")
        .to_pylist()
    )
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert (estimate["month"], estimate["n_rows"]) == (
            exact["month"],
            exact["n_rows"],
        )
        for name in ("distinct_texts", "distinct_texts_to_date"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    amounts_by_category = defaultdict(list)
    for row in read_rows(data, "transaction_analytics"):
        label = row["user_feedback_cat"]
        amounts_by_category[
            row["predicted_category"] if label is None else label
        ].append(row["transaction_amount"])
    rows = collect_records(reporting.approx_amount_quantiles(spark, data))
    assert len(rows) == len(amounts_by_category)
    for row in rows:
        amounts = sorted(amounts_by_category[row["final_category"]])
        assert row["n_rows"] == len(amounts)
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )


def test_term_matching_falls_back_to_join_above_scan_limit(spark, data):
    terms = current_terms(read_table(spark, data, "taxonomy_versions"))
    joined_df = categorize_by_terms(read_analytics(spark, data), terms, terms_to_scan=0)
    assert_same_rows(
        joined_df.toArrow(), run_sql(data, governance_sql.TAXONOMY_TERM_CATEGORIES)
    )
