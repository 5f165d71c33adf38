"""Extract identifier mentions from a single text: rule-validated seeds and unclassified candidates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

EMAIL, IP, CARD, PHONE = CHECKED_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
KINDS = (*CHECKED_KINDS, SECRET)

# How a mention was detected: by its format, by the slot of a context pattern, or by the hash of a known value.
FORM, SLOT, HASH = "form", "slot", "hash"
VALUE_BUCKETS = 2**20

CONTEXT_CHARS = 64
LINE_BOUNDARY = "<line>"
JOINERS = "'’.@+/-"

_SECRET_NAMES = "pass(?:word|wd|phrase)|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key"

# Group 1 captures the identifier. Each regex skips a non-matching run in one step, so scanning takes linear time.
_FORMAT_REGEXES = {
    EMAIL: re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    IP: re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    CARD: re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    PHONE: re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
    SECRET: re.compile(
        rf"""(?i:{_SECRET_NAMES})["']?[ \t]*+[=:][ \t]*+["']?([A-Za-z0-9_+/-]{{8,}})"""
    ),
}
_CANDIDATE = re.compile(r"[A-Za-z0-9+][A-Za-z0-9._@+/-]{5,}")
_DIGIT_GROUPS = re.compile(
    r"(?<![A-Za-z0-9])\+?(?:\([0-9]++\)|[0-9]++)(?:[ ./-]?(?:\([0-9]++\)|[0-9]++))*+"
)
_WORD = re.compile(rf"\w++(?:[{JOINERS}]\w++)*+")
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_NON_DIGITS = re.compile(r"[^0-9]+")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_LONG_HEX = re.compile(r"[0-9a-fA-F]{16,}")
_LETTERS = re.compile(r"[A-Za-z]+")
_DIGIT = re.compile(r"[0-9]")
_INSIDE_WORD = re.compile(r"(?<=\w)\w")
_DIGIT_MASK_TABLE = str.maketrans("012345678", "9" * 9)


class Mention(NamedTuple):
    """A possible identifier. Offsets are in code points and `end` is exclusive. Only seeds have a `kind`."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]
    origin: str = FORM


class SearchHints:
    """Context `patterns` and known values to search for in addition to the built-in formats.

    Values are summarised by `outlines` (first character, length) and CRC-32 `buckets`, which stay compact
    for any number of values. There are no false negatives, but matches must be verified against the actual values.
    """

    def __init__(
        self,
        patterns: Iterable[str],
        outlines: Iterable[tuple[str, int]],
        buckets: Iterable[int],
    ):
        self.patterns = set(patterns)
        self.outlines = set(outlines)
        self.buckets = set(buckets)
        self._lengths = defaultdict(list)
        self._contexts = defaultdict(list)
        for first_char, length in self.outlines:
            self._lengths[first_char].append(length)
        for tokens in map(str.split, self.patterns):
            required = set(tokens) - {"<*>", LINE_BOUNDARY}
            self._contexts[max(required, key=len, default=LINE_BOUNDARY)].append(
                (required, tokens[tokens.index("<*>") - 1])
            )

    def __len__(self) -> int:
        return len(self.patterns) + len(self.outlines) + len(self.buckets)

    def __or__(self, other: SearchHints) -> SearchHints:
        return SearchHints(
            self.patterns | other.patterns,
            self.outlines | other.outlines,
            self.buckets | other.buckets,
        )

    def slots(self, line: str) -> Iterator[tuple[int, int]]:
        """Yield the spans from `_find_phrases` that fill the slot of a context pattern."""
        line_tokens = (
            {LINE_BOUNDARY, *_CONTEXT_TOKEN.findall(_normalize_context(line))}
            if self.patterns
            else set()
        )
        contexts = (
            context
            for token in self._contexts.keys() & line_tokens
            for context in self._contexts[token]
        )
        if not (
            prev_tokens := tuple(
                prev_token
                for required, prev_token in contexts
                if required <= line_tokens
            )
        ):
            return
        for start, end in _find_phrases(line):
            left_context = (
                _normalize_context(line[max(start - CONTEXT_CHARS, 0) : start]).rstrip()
                or LINE_BOUNDARY
            )
            if left_context.endswith(prev_tokens) and not self.patterns.isdisjoint(
                _context_patterns(line, start, end)
            ):
                yield start, end

    def values(self, line: str) -> Iterator[tuple[int, int]]:
        """Yield the token-aligned spans that may match a known value."""
        for token in _CONTEXT_TOKEN.finditer(line) if self.outlines else ():
            start = token.start()
            for length in self._lengths.get(line[start], ()):
                if (end := start + length) <= len(line) and not _INSIDE_WORD.match(
                    line, end
                ):
                    if crc32(line[start:end].encode()) % VALUE_BUCKETS in self.buckets:
                        yield start, end


def mentions(
    text: str,
    hints: SearchHints | None = None,
    candidate_lines: Container[str] | None = None,
) -> Iterator[Mention]:
    """Yield all seeds in `text`, and all candidates that do not overlap a seed.

    Candidates are tokens and digit-group sequences of six or more characters that contain a digit or an @,
    plus any spans matched by `hints`. If `candidate_lines` is given, hints are applied only to those lines.
    """
    offset = 0
    for line in text.split("\n"):
        format_spans = (
            list(_find_format_spans(line)) if _DIGIT_OR_AT.search(line) else []
        )
        for start, end, kind in format_spans:
            yield Mention(
                offset + start,
                offset + end,
                kind,
                line[start:end],
                _extraction_patterns(line, start, end),
            )
        use_hints = hints and (candidate_lines is None or line in candidate_lines)
        for (start, end), origin in (
            _find_hinted_spans(line, format_spans, hints).items() if use_hints else ()
        ):
            # Use context patterns only: ordinary words have the same shapes but are not counted as negative evidence.
            patterns = _context_patterns(line, start, end)
            yield Mention(
                offset + start, offset + end, None, line[start:end], patterns, origin
            )
        offset += len(line) + 1


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_format_spans(line: str) -> Iterator[tuple[int, int, str | None]]:
    seed_mask = bytearray(len(line))
    for kind, regex in _FORMAT_REGEXES.items():
        if kind == EMAIL and "@" not in line:
            continue
        for match in regex.finditer(line):
            if match[1] and _is_valid(kind, match[1]):
                seed_mask[match.start(1) : match.end(1)] = b"\1" * len(match[1])
                yield *match.span(1), kind
    for match in _CANDIDATE.finditer(line):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./-"))
        if (
            end - start >= 6
            and _DIGIT_OR_AT.search(line, start, end)
            and not any(seed_mask[start:end])
        ):
            yield start, end, None
    for gap in re.finditer(b"\0+", seed_mask):
        for match in _DIGIT_GROUPS.finditer(line, *gap.span()):
            if len(match[0]) >= 6 and any(
                separator in match[0].strip("()") for separator in " ()"
            ):
                yield *match.span(), None


def _find_hinted_spans(
    line: str, format_spans: list[tuple[int, int, str | None]], hints: SearchHints
) -> dict[tuple[int, int], str]:
    """Map each span that `hints` add to `format_spans` to its origin, excluding spans that overlap a seed."""
    value_spans = list(hints.values(line))
    slot_spans = list(hints.slots(line))
    if not value_spans and not slot_spans:
        return {}
    seed_mask = bytearray(len(line))
    candidate_mask = bytearray(len(line))
    for start, end, kind in format_spans:
        (seed_mask if kind else candidate_mask)[start:end] = b"\1" * (end - start)
    origins = dict.fromkeys(value_spans, HASH) | {
        span: SLOT for span in slot_spans if not all(candidate_mask[slice(*span)])
    }
    existing_spans = {(start, end) for start, end, _ in format_spans}
    return {
        span: origin
        for span, origin in origins.items()
        if span not in existing_spans and not any(seed_mask[slice(*span)])
    }


def _find_phrases(line: str) -> list[tuple[int, int]]:
    """Return word spans in any script, merging consecutive capitalised words such as the parts of a name."""
    spans, name_end = [], None
    for word in _WORD.finditer(line):
        (start, end), is_name = word.span(), word[0][0].isupper()
        if is_name and name_end == start - 1 and line[name_end] == " ":
            start, _ = spans.pop()
        spans.append((start, end))
        name_end = end if is_name else None
    return spans


def _normalize_context(context: str) -> str:
    return _DIGIT.sub("9", context.lower())


def _context_patterns(line: str, start: int, end: int) -> list[str]:
    return _extraction_patterns(line, start, end)[:2]


def _is_valid(kind: str, value: str) -> bool:
    digits = _NON_DIGITS.sub("", value)
    if kind == IP:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == CARD:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == PHONE:
        return 10 <= len(digits) <= 15
    return kind == EMAIL or bool(digits)


def _extraction_patterns(line: str, start: int, end: int) -> list[str]:
    """Build the lexical patterns that match this span from its neighbouring tokens, its shape, and both combined."""

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(_normalize_context(context))

    *_, second_prev_token, prev_token = (
        LINE_BOUNDARY,
        LINE_BOUNDARY,
        *tokenize(line[max(start - CONTEXT_CHARS, 0) : start]),
    )
    next_token, *_ = *tokenize(line[end : end + CONTEXT_CHARS]), LINE_BOUNDARY
    value = line[start:end]
    is_hex = _LONG_HEX.fullmatch(value) and not value.isdigit()
    shape = "hex" if is_hex else _LETTERS.sub("a", value.translate(_DIGIT_MASK_TABLE))
    return [
        f"{second_prev_token} {prev_token} <*>",
        f"{prev_token} <*> {next_token}",
        f"{prev_token} <{shape}>",
        f"<{shape}>",
    ]
