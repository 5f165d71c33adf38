import random

import pytest

from ledgerspark.llm import jaccard, queries
from ledgerspark.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    brute_force_components,
    sorted_rows,
    random_words,
    sample,
    texts,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(rows, n=5, threshold=0.8):
    tokenized_texts = [words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            overlap
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


def apply_random_edits(base_words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.random()}"
    return " ".join(edited_words)


def edge_case_rows():
    base_words = random_words(0, 200)
    chain_words = random_words(1, 400)
    long_doc_words = random_words(2, 60_000)
    near_duplicates = [
        apply_random_edits(base_words, seed, seed % 5) for seed in range(120)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)
    ]
    threshold_cases = [" ".join(random_words(3, 24)[:size]) for size in (24, 20, 16)]
    degenerate_texts = [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "two\twords",
        "Two words",
        "la " * 9,
        "la " * 30,
    ]
    all_texts = [
        *near_duplicates,
        *sliding_windows,
        *threshold_cases,
        *degenerate_texts,
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 0, 50),
    ]
    random.Random(4).shuffle(all_texts)
    return [
        *enumerate(all_texts),
        (900, "said twice"),
        (900, "said twice"),
        (None, near_duplicates[1]),
        (None, "nameless"),
    ]


@pytest.mark.parametrize(
    "settings",
    [JaccardSettings(), JaccardSettings(block_texts=7)],
    ids=["usual", "many_tiles"],
)
def test_links_and_clusters_match_brute_force(spark, settings):
    rows = edge_case_rows()
    assert sorted_rows(
        jaccard_join(with_conflicting_columns(texts(spark, rows)), settings).collect()
    ) == brute_force_clusters(rows)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in sample(small_data)]
    )
    assert (
        sorted_rows(queries.near_duplicate_classes(spark, small_data).collect())
        == expected
    )
    assert not all(is_kept for *_, is_kept in expected)


def test_dense_cluster_is_counted_exactly_without_pairwise_comparison(
    spark, monkeypatch
):
    def spread_spy(rows, key):
        row_counts.append(rows.count())
        return original_spread(rows, key)

    template = " ".join(random_words(0, 100))
    row_counts = []
    original_spread = jaccard.spread
    monkeypatch.setattr(jaccard, "spread", spread_spy)
    docs_df = texts(
        spark,
        [(doc_id, f"{template} stamp{doc_id % 1_500}") for doc_id in range(2_000)],
    )
    result_df = jaccard_join(docs_df, JaccardSettings(block_texts=20))
    assert sorted_rows(result_df.groupBy("n_links", "class_id").count().collect()) == [
        (1_999, 0, 2_000)
    ]
    assert row_counts == [0]


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = edge_case_rows()
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(texts(spark, rows)), JaccardSettings(block_texts=7)
    ).collect()
    representative_ids = {
        (doc_id,) for doc_id, *_, is_kept in brute_force_clusters(rows) if is_kept
    }
    assert sorted_rows(row[:1] for row in deduplicated_rows) == sorted_rows(
        representative_ids
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_lsh_banding_meets_target_recall_with_max_rows_per_band(threshold, recall):
    num_bands, rows_per_band = JaccardSettings(
        threshold=threshold, recall=recall
    ).banding()
    assert num_bands * rows_per_band <= 128
    assert (
        1 - (1 - threshold**rows_per_band) ** num_bands
        >= recall
        > 1 - (1 - threshold ** (rows_per_band + 1)) ** (128 // (rows_per_band + 1))
    )


def test_unreachable_recall_raises_error():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardSettings(threshold=0.01).banding()


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(texts(spark, [])).collect() == []
