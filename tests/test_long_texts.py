"""Test that long descriptions are processed without truncation. The texts are synthetic."""

import random

import pytest

from ledgerspark.embedding.trigrams import compute_trigram_weights
from ledgerspark.operators.merchants import group_spelling_variants
from ledgerspark.operators.taxonomy import categorize_by_terms
from ledgerspark.runtime import create_small_df
from ledgerspark.schemas import ANALYTICS, TEXT, columns
from tests.support.comparing import values
from tests.support.rows import frame, make_stored_row

LONG_TEXT = "".join(random.Random(0).choices("AÉ😀", k=100_000))


def make_descriptions_df(spark, *texts):
    return frame(
        spark, ANALYTICS, [make_stored_row("T", normalized_desc=text) for text in texts]
    )


def test_groups_long_keys_only_within_one_edit_at_any_position(spark):
    one_edit_variants = [
        LONG_TEXT[1:],
        LONG_TEXT + "X",
        LONG_TEXT[:70_000] + "X" + LONG_TEXT[70_001:],
    ]
    groups_df = group_spelling_variants(
        make_descriptions_df(
            spark, LONG_TEXT, *one_edit_variants, LONG_TEXT[:-2] + "YY"
        )
    )
    assert values(groups_df, "group_keys") == [1, 4, 4, 4, 4]


def test_counts_every_trigram_in_long_text(spark):
    assert (
        sum(
            values(compute_trigram_weights(make_descriptions_df(spark, LONG_TEXT)), "n")
        )
        == len(LONG_TEXT) - 2
    )


@pytest.mark.parametrize("terms_to_scan", [0, 1])
def test_matches_term_at_end_of_long_text(spark, terms_to_scan):
    terms_df = create_small_df(
        spark, [("Fuel", "pump")], columns(category=TEXT, term=TEXT)
    )
    categorized_df = categorize_by_terms(
        make_descriptions_df(spark, LONG_TEXT + "PUMP"), terms_df, terms_to_scan
    )
    assert values(categorized_df, "category") == ["Fuel"]
