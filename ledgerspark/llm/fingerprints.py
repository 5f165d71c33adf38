"""Homomorphic multiset fingerprints of texts (Bellare and Micciancio, 1997), using built-in Spark functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo a power of two. It ignores paragraph order but not multiplicity, and can be updated
incrementally when a paragraph is inserted or deleted, without rereading the rest of the text.

The identity lanes sum 32-bit hashes and distinguish multisets. The sign lanes sum +1 or -1 values, which
`fingerprint_similarity` uses to estimate overlap. The hashes guard against accidental collisions, not forgery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ledgerspark.llm.frames import evaluate_once

IDENTITY_LANES = 32
SIGN_LANES = 128
LANES = IDENTITY_LANES + SIGN_LANES

_IDENTITY_DIGITS, _SIGN_DIGITS = 8, 4
_IDENTITY_MODULUS = 16**_IDENTITY_DIGITS
_SIGN_MODULUS = 16**_SIGN_DIGITS


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Return `docs` with the `fingerprint` of each text in `output_col`, replacing that column if it exists.

    Rows are hashed independently, without a shuffle. Duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn(output_col, fingerprint(col(text_col)))


def fingerprint(text: Column) -> Column:
    """Return a text's lane array, treating each non-empty line as a paragraph. Null and empty texts give zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), r"\r?\n"), "")
    paragraph_hashes = transform(
        paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))
    )

    def compute_lanes(hashes: Column) -> Column:
        def sum_lane(lane: Column, mask: int) -> Column:
            zero = lit(0).cast("long")
            return aggregate(
                hashes,
                zero,
                lambda acc, seed: acc + xxhash64(lane, seed).bitwiseAND(mask),
            )

        identity = transform(
            _lane_indices(0, IDENTITY_LANES),
            lambda lane: sum_lane(lane, _IDENTITY_MODULUS - 1),
        )
        signs = transform(
            _lane_indices(IDENTITY_LANES, LANES),
            lambda lane: sum_lane(lane, 2) - size(hashes),
        )
        return concat(identity, signs)

    return _reduce_lanes(evaluate_once(paragraph_hashes, compute_lanes))


def add_to_fingerprint(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text `paragraphs` at any line boundary."""
    return _reduce_lanes(
        zip_with(lanes, fingerprint(paragraphs), lambda current, delta: current + delta)
    )


def remove_from_fingerprint(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing the lines in `paragraphs`."""
    return _reduce_lanes(
        zip_with(lanes, fingerprint(paragraphs), lambda current, delta: current - delta)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two fingerprints as a Dice coefficient between 0 and 1.

    The signs of different paragraphs cancel out in the dot product, leaving an error of about 0.09.
    Identical fingerprints score exactly 1.
    """

    def decode_sign_lanes(lanes: Column) -> Column:
        half = _SIGN_MODULUS // 2
        sign_lanes = F.slice(lanes, IDENTITY_LANES + 1, SIGN_LANES)
        return transform(sign_lanes, lambda lane: (lane + half) % _SIGN_MODULUS - half)

    def dot(u: Column, v: Column) -> Column:
        products = zip_with(u, v, lambda a, b: a * b)
        return aggregate(
            products, lit(0).cast("long"), lambda acc, product: acc + product
        )

    dice = evaluate_once(
        decode_sign_lanes(left),
        lambda a: evaluate_once(
            decode_sign_lanes(right),
            lambda b: try_divide(2 * dot(a, b), dot(a, a) + dot(b, b)),
        ),
    )
    return when(left == right, 1.0).otherwise(greatest(dice, lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a fixed-length hex string."""
    digits = transform(
        lanes, lambda value, lane: lpad(F.hex(value), _hex_width(lane), lit("0"))
    )
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a string produced by `to_hex` into fingerprint lanes."""

    def parse_lane(lane: Column) -> Column:
        start = lane * _SIGN_DIGITS + least(lane, lit(IDENTITY_LANES)) * (
            _IDENTITY_DIGITS - _SIGN_DIGITS
        )
        return conv(substring(hex_string, start + 1, _hex_width(lane)), 16, 10).cast(
            "long"
        )

    return transform(_lane_indices(0, LANES), parse_lane)


def _lane_indices(start: int, stop: int) -> Column:
    return sequence(lit(start), lit(stop - 1))


def _hex_width(lane: Column) -> Column:
    return when(lane < IDENTITY_LANES, _IDENTITY_DIGITS).otherwise(_SIGN_DIGITS)


def _reduce_lanes(lanes: Column) -> Column:
    def apply_modulus(value: Column, lane: Column) -> Column:
        return value.bitwiseAND(
            when(lane < IDENTITY_LANES, _IDENTITY_MODULUS - 1).otherwise(
                _SIGN_MODULUS - 1
            )
        )

    return transform(lanes, apply_modulus)
