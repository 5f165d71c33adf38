"""All names, addresses, numbers and passwords in these tests are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import queries
from ledgerspark.llm.identifiers import CHECKED_KINDS, mentions
from ledgerspark.llm.personal_data import BootstrapSettings, find_personal_data
from tests.llm.support import (
    sorted_rows,
    sample,
    table,
    texts,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()_\na😀٣",
    "1",
    "0000255",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "+1 (202) 555-0100",
]


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        passes_luhn = (
            sum(
                sum(map(int, str(digit * (1 + index % 2))))
                for index, digit in enumerate(digits)
            )
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "email": True,
            "card": 14 <= len(digits) <= 19 and passes_luhn,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def learned_values(spark, lines, **options):
    rows = find_personal_data(texts(spark, enumerate(lines)), **options).collect()
    return {
        lines[row.doc_id][span.start : span.end]: span.kind
        for row in rows
        for span in row.spans
        if span.learned
    }


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_seeds_match_reference_patterns(text):
    seeds = [
        (seed.kind, seed.start, seed.end)
        for seed in mentions(text)
        if seed.kind in CHECKED_KINDS
    ]
    assert sorted(seeds) == sorted(find_reference_spans(text))


def test_learned_values_seed_the_next_iteration(spark):
    local_numbers = [
        f"0{n}-{'5' * (n % 5 + 4)}-{'1' * (n // 5 + 1)}" for n in range(20)
    ]
    lines = [f"please call me on +1 202 555 01{n:02d} today" for n in range(60)]
    lines += [f"please call me on {number} today" for number in local_numbers]
    lines += [f"our hotline: {number}" for number in [*local_numbers, "777/12345"]]
    lines += [f"in order {100_000 + n} we sent" for n in range(40)] + [
        "in order +1 202 555 0199 we sent"
    ] * 500
    assert learned_values(
        spark, lines, settings=BootstrapSettings(iterations=1)
    ) == dict.fromkeys(local_numbers, "phone")
    assert learned_values(spark, lines) == dict.fromkeys(
        [*local_numbers, "777/12345"], "phone"
    )


def test_custom_seeds_bootstrap_identifiers_of_the_same_kind(spark):
    numbers = [f"PX-{1000 + n}" for n in range(14)]
    seeds_df = table(
        spark,
        "value string, kind string",
        [*((number, "patient") for number in numbers[:10]), (None, None)],
    )
    lines = [
        *(f"patient number {number}." for number in numbers),
        "released 2024-01-02",
    ]
    assert learned_values(spark, lines, seeds=seeds_df) == dict.fromkeys(
        numbers, "patient"
    )


def test_high_confidence_context_matches_digit_groups_and_generic_context_is_ignored(
    spark,
):
    numbers = ["202 555 0100", "(202) 555-0101", "112"]
    lines = [f"please call me on +1 202 555 01{n:02d} today" for n in range(20)]
    lines += [f"please call me on {number} today" for number in numbers]
    lines += [f"look at 10.0.0.{n} first" for n in range(10)] + [
        f"look at {'o' * n}h first" for n in range(60)
    ]
    assert learned_values(
        spark, [*lines, "we sold 100 200 300 units"]
    ) == dict.fromkeys(numbers, "phone")


def test_seed_names_are_detected_and_bootstrap_new_names(spark):
    names = [f"Ann {letter}ow" for letter in "BCDFGHJKLM"]
    seeds_df = table(
        spark, "value string, kind string", [(name, "name") for name in names]
    )
    lines = [f"signed by {name}, clerk" for name in [*names, "Zoë Müller"]] + [
        "we met Zoë Müller",
        "or Ann Bowl",
    ]
    results = (
        find_personal_data(texts(spark, enumerate(lines)), seeds_df)
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        (lines[row.doc_id][span.start : span.end], span.kind)
        for row in results
        for span in row.spans
    ]
    assert detected == [(name, "name") for name in [*names, "Zoë Müller", "Zoë Müller"]]


def test_bootstrapping_iterates_until_convergence(spark):
    chained_ids = [f"id-{'7' * (3 + n)}" for n in range(6)]
    lines = [
        f"{'x' * (n + 1)} {value}" for n in range(5) for value in chained_ids[n : n + 2]
    ]
    seeds_df = table(spark, "value string, kind string", [(chained_ids[0], "id")])
    lenient_settings = BootstrapSettings(unknown_weight=0.0, doubt=0.01)
    assert learned_values(
        spark, lines, seeds=seeds_df, settings=lenient_settings
    ) == dict.fromkeys(chained_ids, "id")


def test_handles_edge_case_rows_and_adversarial_text(spark):
    adversarial_text = (
        "a" * 300_000 + "@ " + "1" * 300_000 + " x " + "1 " * 100_000 + "x "
    )
    rows = [
        (1, None),
        (2, ""),
        *[(3, "😀 1.2.3.4@b.example")] * 2,
        (None, "password=hunter2hunter2"),
    ]
    results = find_personal_data(
        with_conflicting_columns(
            texts(spark, [*rows, (4, adversarial_text + "10.0.0.1")])
        )
    ).collect()
    overlapping = (3, [("email", 2, 19), ("ip", 2, 9)])
    expected = [(1, []), (2, []), overlapping, overlapping, (None, [("secret", 9, 23)])]
    expected.append((4, [("ip", len(adversarial_text), len(adversarial_text) + 8)]))
    assert sorted_rows(
        (row.doc_id, [span[:3] for span in row.spans]) for row in results
    ) == sorted_rows(expected)


def test_personal_data_spans_match_reference_patterns_on_sample_data(
    spark, medium_data
):
    docs = {doc["doc_id"]: doc["text"] for doc in sample(medium_data)}
    results = queries.personal_data_spans(spark, medium_data).collect()
    assert len(results) == len(docs)
    for row in results:
        spans = find_reference_spans(docs[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", docs[row.doc_id])


def test_secret_assignments_are_detected_as_seeds():
    for prefix in (
        "token = ",
        "AUTH_TOKEN=",
        '"access_key": ',
        "secret_key  = ",
        "passphrase: ",
        "password=",
    ):
        assert [
            (seed.kind, seed.value) for seed in mentions(f'{prefix}"made-up-123"')
        ] == [("secret", "made-up-123")]
    assert not any(mention.kind for mention in mentions('tokenizer = "made-up-123"'))


def test_detects_token_assignments_in_sample_data(spark, medium_data):
    expected_spans = {
        (doc["doc_id"], f"secret:{match.start(1)}:{match.end(1)}")
        for doc in sample(medium_data)
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', doc["text"])
    }
    results = queries.personal_data_spans(spark, medium_data).collect()
    assert expected_spans and expected_spans <= {
        (row.doc_id, span) for row in results for span in row.spans.split(",")
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(texts(spark, [])).collect() == []
