"""Tests for the search hint prefilter. All names and numbers are synthetic."""

import re
import sys
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.identifiers import (
    VALUE_BUCKETS,
    SearchHints,
    _context_patterns,
    _find_phrases,
    mentions,
)
from ledgerspark.llm.lead_screen import HintPrefilter

FRAGMENTS = [
    *"   \t\n,.-'_=\0\xa0😀٣İΣςⒶǅ",
    "of",
    "The",
    "Ann ",
    "Bow",
    "ΟΔΟΣ",
    "x17",
    "w" * 61,
    " " * 63,
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=24).map("".join),
    st.randoms(use_true_random=True),
)
def test_prefilter_preserves_all_mentions(text, rng):
    phrases = [
        (line, *span)
        for line in [*text.split("\n"), "of"]
        for span in _find_phrases(line)
    ]
    line, start, end = rng.choice(phrases)
    value_hints = SearchHints(
        (),
        [(line[start], end - start), ("", 0)],
        [crc32(line[start:end].encode()) % VALUE_BUCKETS],
    )
    for hints in (
        value_hints,
        *(
            SearchHints([pattern], (), ())
            for pattern in _context_patterns(line, start, end)
        ),
    ):
        candidate_lines = HintPrefilter(hints).promising_lines(["", text])
        assert list(mentions(text, hints, candidate_lines)) == list(
            mentions(text, hints)
        )


def test_every_uppercase_letter_matches_its_lowercase_pattern():
    uppercase_chars = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.lower() != char
    ]
    lines = [f"{char} : word" for char in uppercase_chars]
    patterns = [
        re.findall(r"\w+|\S", char.lower())[-1] + " : <*>" for char in uppercase_chars
    ]
    assert HintPrefilter(SearchHints(patterns, (), ())).promising_lines(lines) == set(
        lines
    )


def test_excludes_lines_that_only_share_words_with_a_pattern():
    matching_lines = ["most of the time", "say, Ann Bow and go"]
    non_matching_lines = [
        f"the end of line {n} and so on, at last" for n in range(5_000)
    ]
    prefilter = HintPrefilter(SearchHints(["of the <*>", ", <*> and"], (), ()))
    assert prefilter.promising_lines(
        [matching_lines[0], "\n".join(non_matching_lines), matching_lines[1]]
    ) == set(matching_lines)
    assert prefilter.promising_lines(["", "\n"]) == set()
