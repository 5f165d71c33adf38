import re

import pytest
from pyspark.sql.functions import col, concat_ws

from ledgerspark.llm import fingerprints
from ledgerspark.llm.fingerprints import LANES, fingerprint, fingerprint_documents
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    texts,
    with_conflicting_columns,
)
from tests.support.sessions import get_query_plan


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    long_text = make_paragraphs(0, 5_000)
    groups = [
        [None, "", "\n\n"],
        ["a\nb", "a\nb", "b\r\n\na\n"],
        ["a\na\nb"],
        ["a b"],
        [long_text],
        [long_text + "."],
    ]
    docs_df = with_conflicting_columns(
        texts(
            spark,
            [
                (group_id or None, text)
                for group_id, group in enumerate(groups)
                for text in group
            ],
        )
    )
    fingerprinted_df = fingerprint_documents(docs_df)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(fingerprinted_df))
    results = fingerprinted_df.collect()
    distinct_pairs = {(row.doc_id, tuple(row.fingerprint)) for row in results}
    assert (
        len(distinct_pairs)
        == len({lanes for _, lanes in distinct_pairs})
        == len(groups)
    )
    assert dict(distinct_pairs)[None] == (0,) * LANES
    assert_conflicting_columns_preserved(results)


def test_incremental_updates_and_hex_encoding_round_trip(spark):
    rows = [
        ("a\nb", "c\na"),
        (None, "a"),
        ("a", None),
        ("again\n" * 40_000, "again\n" * 30_000),
    ]
    base, change = col("base"), col("change")
    fingerprints_df = table(spark, "base string, change string", rows).select(
        "change",
        fingerprint(base).alias("before"),
        fingerprint(concat_ws("\n", change, base)).alias("after"),
    )
    checks_df = fingerprints_df.select(
        fingerprints.add_to_fingerprint(col("before"), change) == col("after"),
        fingerprints.remove_from_fingerprint(col("after"), change) == col("before"),
        fingerprints.from_hex(fingerprints.to_hex(col("after"))) == col("after"),
    )
    assert [tuple(row) for row in checks_df.collect()] == [(True, True, True)] * len(
        rows
    )


def test_similarity_estimates_paragraph_overlap(spark):
    shifted_pairs = [
        (make_paragraphs(0, 100), make_paragraphs(shift, 100 + shift), 1 - shift / 100)
        for shift in (0, 10, 50, 80, 100)
    ]
    pairs_df = table(
        spark,
        "a string, b string, share double",
        [*shifted_pairs, ("", None, 1.0), ("", "text", 0.0)],
    )
    results = pairs_df.select(
        fingerprints.fingerprint_similarity(
            fingerprint(col("a")), fingerprint(col("b"))
        ),
        "share",
    ).collect()
    assert [similarity for similarity, _ in results] == pytest.approx(
        [overlap for _, overlap in results], abs=0.2
    )
    assert all(
        0 <= similarity <= 1 and (similarity == 1) == (overlap == 1)
        for similarity, overlap in results
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(texts(spark, [])).collect() == []
