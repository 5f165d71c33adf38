"""Vectorised prefilter that discards lines in which `SearchHints` cannot match.

Contexts are compared by hash, so the cost is independent of the number of patterns and the frequency of their
words. False positives are possible, but a line containing a slot or a known value is never discarded.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np

from ledgerspark.llm.batches import sizes_to_offsets, run_bounds
from ledgerspark.llm.identifiers import (
    CONTEXT_CHARS,
    LINE_BOUNDARY,
    JOINERS,
    VALUE_BUCKETS,
    SearchHints,
)

_WORD, _MARK, _CAPITAL, _JOINER = 1, 2, 4, 8
_CHARS_PER_BATCH = 2**16
_HASH_BITS = 22

# Each newline counts as a token, so every line has two `LINE_BOUNDARY` tokens on either side.
_SEPARATOR = "\n\n"

# The only letter that becomes two tokens when lowercased.
_DOTTED_I = "İ"


class HintPrefilter:
    """Search hints compiled into lookup tables that a task matches against its texts."""

    def __init__(self, hints: SearchHints):
        self._leads = hints
        self._initials = defaultdict(list)
        for initial, length in hints.outlines:
            self._initials[length].extend(map(ord, initial))
        self._before, self._around = np.zeros((2, 2**_HASH_BITS), bool)
        for first, second, third in map(str.split, hints.patterns):
            contexts, other = (
                (self._before, second) if third == "<*>" else (self._around, third)
            )
            contexts[_pair_hash(_token_hash(first), _token_hash(other))] = True

    def promising_lines(self, texts: list[str]) -> set[str]:
        """Return a superset of the lines in `texts` that match the hints."""
        if not self._leads:
            return set()
        lines = [line for text in texts for line in text.split("\n") if line]
        bounds = sizes_to_offsets(
            np.array([len(line) + len(_SEPARATOR) for line in lines], np.int64)
        )
        candidates = {line for line in lines if _DOTTED_I in line}
        for start, stop in pairwise(run_bounds(bounds[1:] // _CHARS_PER_BATCH)):
            for offsets in self._hits(_SEPARATOR.join(["", *lines[start:stop], ""])):
                line_indices = (
                    np.searchsorted(
                        bounds, bounds[start] + offsets - len(_SEPARATOR), "right"
                    )
                    - 1
                )
                candidates.update(
                    lines[index]
                    for index in np.unique(line_indices.clip(start, stop - 1))
                )
        return candidates

    def _hits(self, text: str) -> Iterator[np.ndarray]:
        """Yield the offsets in `text` where a slot or a known value may start."""
        points = _code_points(text)
        flags = _character_flags().take(points)
        in_word = flags & _WORD > 0
        in_token = flags & (_WORD | _MARK) > 0
        continues_word = np.concatenate(([False], in_word[1:] & in_word[:-1], [False]))
        starts = np.flatnonzero(in_token & ~continues_word[:-1])
        ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1

        hashes = np.diff(
            np.cumsum(_weights().take(points), dtype=np.uint32)[ends - 1],
            prepend=np.uint32(0),
        )
        first, last = _phrase_tokens(points, flags[starts], starts, ends)
        second_previous = hashes[first - 2]
        previous = hashes[first - 1]
        following = hashes[last + 1]
        matches = self._before.take(
            _pair_hash(second_previous, previous)
        ) | self._around.take(_pair_hash(previous, following))
        # A truncated context tokenises differently from the full line, so always treat it as a candidate.
        is_truncated = (
            np.maximum(starts[first] - starts[first - 2], ends[last + 1] - ends[last])
            > CONTEXT_CHARS
        )
        yield starts[first[matches | is_truncated]]

        for length, initials in self._initials.items():
            offsets = starts[
                np.isin(points[starts], initials) & (starts + length <= len(text))
            ]
            offsets = offsets[~continues_word[offsets + length]]
            buckets = (
                crc32(text[offset : offset + length].encode()) % VALUE_BUCKETS
                for offset in offsets.tolist()
            )
            yield offsets[
                np.array([bucket in self._leads.buckets for bucket in buckets], bool)
            ]


def _phrase_tokens(
    points: np.ndarray, flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each phrase that can fill a slot.

    A phrase is a run of words connected by joiners, or of consecutive capitalised words.
    """
    is_word = flags & _WORD > 0
    adjacent = ends[:-1] == starts[1:]
    is_joiner = np.zeros(len(starts) + 2, bool)
    is_joiner[2:-2] = (
        (flags[1:-1] & _JOINER > 0)
        & is_word[:-2]
        & is_word[2:]
        & adjacent[:-1]
        & adjacent[1:]
    )
    first = np.flatnonzero(is_word & ~is_joiner[:-2])
    last = np.flatnonzero(is_word & ~is_joiner[2:])
    is_capitalised = flags[first] & _CAPITAL > 0
    merge_indices = np.flatnonzero(is_capitalised[:-1] & is_capitalised[1:])
    gaps = ends[last[merge_indices]]
    merge_indices = merge_indices[
        (gaps + 1 == starts[first[merge_indices + 1]]) & (points[gaps] == ord(" "))
    ]
    return np.delete(first, merge_indices + 1), np.delete(last, merge_indices)


def _token_hash(token: str) -> np.ndarray:
    return _weights()[_code_points("\n" if token == LINE_BOUNDARY else token)].sum(
        dtype=np.uint32, keepdims=True
    )


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) + right) >> (32 - _HASH_BITS)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _character_flags() -> np.ndarray:
    """Return the flags that determine token and phrase boundaries, indexed by code point."""
    characters = _all_characters()
    flags = np.full(len(characters), _MARK, np.uint8)
    flags[np.strings.isspace(characters) & (characters != "\n")] = 0
    flags[np.strings.isalnum(characters) | (characters == "_")] = _WORD
    flags[np.strings.isupper(characters)] |= _CAPITAL
    flags[_code_points(JOINERS)] |= _JOINER
    return flags


@cache
def _weights() -> np.ndarray:
    """Return each code point's additive hash weight. Characters that patterns treat as equal share a weight."""
    weights = np.random.default_rng(0).integers(
        2**32, size=sys.maxunicode + 1, dtype=np.uint32
    )
    weights[_character_flags() == 0] = 0
    weights[_code_points("012345678ς")] = weights[_code_points("999999999σ")]
    capitals = np.flatnonzero(np.strings.istitle(_all_characters()))
    weights[capitals] = weights[[ord(chr(point).lower()[0]) for point in capitals]]
    return weights
