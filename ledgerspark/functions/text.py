"""Normalize and hash merchant descriptions, names and ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    conv,
    lit,
    md5,
    nullif,
    regexp_replace,
    trim,
    upper,
)

# Code points with the Unicode White_Space property. Spark's trim only strips U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def normalized_description(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace and convert to uppercase."""
    return upper(btrim(text, lit(WHITE_SPACE)))


def merchant_key(description: Column) -> Column:
    """Strip digits (store and receipt numbers) and extra spaces from the description. The result may be empty."""
    return trim(regexp_replace(regexp_replace(description, "[0-9]+", ""), " {2,}", " "))


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name for comparison. Blank names become null."""
    return nullif(upper(trim(name)), lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def stable_bucket(text: Column, num_buckets: int) -> Column:
    """Return a portable hash bucket: the first eight hex digits of the MD5, modulo `num_buckets`."""
    return (conv(md5(text).substr(1, 8), 16, 10).cast("long") % num_buckets).cast("int")
