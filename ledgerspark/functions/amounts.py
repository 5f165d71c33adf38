"""Parse and validate signed amount strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, ltrim, when

from ledgerspark.schemas import MONEY

# Sign, digits with at most one decimal point, exponent. A plain cast would also accept NaN, Infinity and 12.50D.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Fast path covering nearly all amounts. Matching values never overflow or need rounding.
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?+[0-9]{1,18}+(?:\.[0-9]{1,9}+)?+\z"

_UNDERFLOW_THRESHOLD = 1e-10
_OVERFLOW_THRESHOLD = 1e29


def is_number(text: Column) -> Column:
    return coalesce(text.rlike(NUMBER_PATTERN), lit(False))


def is_debit(text: Column) -> Column:
    return ltrim(text).startswith("-")


def amount_size(text: Column) -> Column:
    """Parse the absolute amount, rounded half up to nine decimals. Return null if it is non-numeric or overflows.

    The value is parsed as an exact decimal. The cast to double only filters out extreme exponents, which
    the decimal parser would expand digit by digit.
    """
    unsigned = btrim(text, lit(" +-"))
    approx = unsigned.try_cast("double")
    exact = when(approx < _UNDERFLOW_THRESHOLD, lit(0).cast(MONEY)).when(
        approx <= _OVERFLOW_THRESHOLD, unsigned.try_cast(MONEY)
    )
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), F.abs(text.try_cast(MONEY))).when(
        is_number(text), exact
    )


def is_bad_amount(text: Column) -> Column:
    """Check whether `amount_size` is null, skipping the parse for plain decimals."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), False).otherwise(
        amount_size(text).isNull()
    )


def amount_difference(left: Column, right: Column) -> Column:
    """Return `left - right` to nine decimals. At full precision Spark would drop the ninth to fit a carry digit."""
    narrow_type = "decimal(37,9)"
    return coalesce(
        left.try_cast(narrow_type) - right.try_cast(narrow_type),
        (left - right).cast(MONEY),
    )
