"""Check query plans for unnecessary column reads, shuffles and cross joins."""

import re

import pytest

from ledgerspark.plans.listing import discover_queries
from tests.support.sessions import get_query_plan


def test_neighbour_search_uses_only_equi_joins(spark, odd_data):
    plan = get_query_plan(
        discover_queries()["nearest_labelled_descriptions"](spark, odd_data)
    )
    assert not re.search("NestedLoop|Cartesian", plan)


def test_reporting_view_does_not_read_embeddings_or_shuffle(spark, odd_data):
    assert not re.search(
        "text_embedding|Exchange",
        get_query_plan(discover_queries()["reporting_view"](spark, odd_data)),
    )
