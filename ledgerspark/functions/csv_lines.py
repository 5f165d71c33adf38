"""Strict RFC 4180 validation and parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quotes and does not expose line numbers, so each line is
validated here before it is parsed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerspark.schemas import CSV_FIELDS, TEXT, columns

LINE_END = r"\r?\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DELIMITER_COUNT = len(CSV_FIELDS) - 1

# The parser requires a second escape character and defaults to NUL. Use a line feed, which never occurs in a line.
_PARSER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\n",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def line_fault(line: Column) -> Column:
    """Return 'bad_quoting', 'too_few_fields' or 'too_many_fields', or null for a valid line."""
    return (
        when(line.rlike(_fields(f"{{{_DELIMITER_COUNT}}}")), lit(None))
        .when(~line.rlike(_fields("*")), "bad_quoting")
        .when(line.rlike(_fields(f"{{0,{_DELIMITER_COUNT}}}")), "too_few_fields")
        .otherwise("too_many_fields")
    )


def line_fields(line: Column) -> Column:
    """Parse a valid line into a struct, mapping fields by position. Empty fields become null.

    The CSV parser is reinitialized for every line, so it is only used for lines that contain quotes.
    """
    return when(~line.contains('"'), _split_fields(line)).otherwise(_parse_fields(line))


def header_status(line: Column) -> Column:
    """Classify a header line as 'expected', 'reordered', 'empty' or 'other'."""
    header = lower(regexp_replace(line, r"\A\x{FEFF}", ""))
    return (
        when(header == "", "empty")
        .when(header == ",".join(CSV_FIELDS.names), "expected")
        .when(
            sort_array(split(header, ",")) == lit(sorted(CSV_FIELDS.names)), "reordered"
        )
        .otherwise("other")
    )


def _split_fields(line: Column) -> Column:
    def to_struct(parts: Column) -> Column:
        return struct(
            *(
                when(parts[i] != "", parts[i]).alias(name)
                for i, name in enumerate(CSV_FIELDS.names)
            )
        )

    return transform(array(split(line, ",")), to_struct)[0]


def _parse_fields(line: Column) -> Column:
    # Prepend a padding field so the parser does not strip a byte-order mark from each task's first line.
    schema = columns(columns(padding=TEXT), CSV_FIELDS)
    parsed = from_csv(concat(lit(","), line), schema.simpleString(), _PARSER_OPTIONS)
    # Call dropFields inside a lambda to avoid reparsing the line for each remaining field.
    return transform(array(parsed), lambda fields: fields.dropFields("padding"))[0]


def _fields(quantifier: str) -> str:
    return rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z"
