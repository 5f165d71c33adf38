import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from ledgerspark.llm.substrings import (
    remove_repeated_passages,
    assign_partition_prefixes,
)
from ledgerspark.llm.suffixes import PREFIX_BITS, sample_suffixes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sorted_rows,
    random_words,
    texts,
    with_conflicting_columns,
    words,
)


def brute_force(rows, window):
    def extract_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_doc_id = {
        ngram: doc_id for doc_id, text in rows_with_id for ngram in extract_ngrams(text)
    }
    results = []
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(removed_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                [(run[0][1], run[-1][1] + 1) for run in runs],
                len(removed_positions),
            )
        )
    return sorted_rows(results)


def summarize_results(results):
    return sorted_rows(
        (row.doc_id, words(row.text), list(map(tuple, row.removed)), row.n_removed)
        for row in results
    )


def test_matches_brute_force_on_varied_passage_lengths_and_edge_cases(spark):
    rng = random.Random(0)
    passage = random_words(1, 300)
    long_text = random_words(2, 50_000)
    rows = [
        (10, " ".join(passage)),
        (11, " ".join(long_text)),
        (12, "\n".join(long_text[20_000:] + passage)),
    ]
    for doc_id in range(-20, 10):
        start = rng.randrange(200)
        size = rng.choice([20, 49, 50, 51, 90])
        doc_words = [
            *random_words(100 + doc_id, doc_id % 4),
            *passage[start : start + size],
            f"end{doc_id}",
        ]
        rows.append((doc_id, "  ".join(doc_words)))
    doubled = " ".join(random_words(3, 60) * 2)
    rows += [
        (20, doubled),
        (20, doubled),
        (20, doubled[10:]),
        (None, " ".join(passage)),
        (21, None),
        (22, ""),
        (23, " \n"),
    ]
    rows += [(24, "la " * 70), (25, "la " * 49), (26, "la " * 200), (26, "la " * 200)]
    results = remove_repeated_passages(
        with_conflicting_columns(texts(spark, rows))
    ).collect()
    assert summarize_results(results) == brute_force(rows, 50)
    assert all((row.doc_id, row.text) in rows for row in results if not row.n_removed)
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize(
    ("window", "vocabulary", "leaves"),
    [(12, 2, 4096), (12, 2, 40), (7, 4, 1), (1, 900, 5)],
)
def test_matches_brute_force_on_repetitive_random_corpus(
    spark, window, vocabulary, leaves
):
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 50, vocabulary)))
        for doc_id in range(150)
    ]
    results = remove_repeated_passages(texts(spark, rows), window, leaves).collect()
    assert summarize_results(results) == brute_force(rows, window)
    assert (
        0
        < sum(row.n_removed for row in results)
        < sum(len(words(text)) for _, text in rows)
    )


def test_partition_prefix_length_adapts_to_subtree_size(spark):
    corpus = [
        random_words(seed, 400, vocabulary=3 if seed % 2 else 40) for seed in range(60)
    ]
    batch = pa.record_batch(
        {
            "doc_id": range(60),
            "text_hash": range(60),
            "text": list(map(" ".join, corpus)),
        }
    )
    leaves_df = spark.createDataFrame(
        pa.Table.from_batches(sample_suffixes(50, [batch]))
    )
    subtrees = defaultdict(list)
    for leaf in assign_partition_prefixes(leaves_df, subtree_leaves=50).collect():
        subtrees[leaf.prefix].append(corpus[leaf.doc_id][leaf.start + leaf.lead :][:16])
    prefixes = sum(subtrees.values(), [])
    assert max(map(len, subtrees.values())) <= 50
    prefix_lengths = set()
    for members in subtrees.values():
        matches = {
            length: [p for p in prefixes if p[:length] == members[0][:length]]
            for length in PREFIX_BITS
        }
        prefix_lengths.add(
            min_length := min(
                length for length in matches if len(matches[length]) <= 25
            )
        )
        assert all(p in members for p in matches[min_length])
    assert {1, 4} <= prefix_lengths


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(texts(spark, [])).collect() == []
