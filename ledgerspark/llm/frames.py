"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    length,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import materialize, use_tuned_settings

# IDs may be duplicated or null, so results are joined back to documents on both ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage so they survive executor loss, and clean up upstream shuffle files."""
    with use_tuned_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def nest_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `working_cols` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unnest_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `nest_row` and add `result_cols`, replacing columns with the same name."""
    original_names = rows.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in result_cols else name: col("row")[name]
        for name in original_names
    }
    columns |= {name: col(name) for name in result_cols}
    # In a single select, a name inside a lambda would resolve to the caller's column instead of the working column.
    computed = rows.select(
        "row", *(value.alias(name) for name, value in result_cols.items())
    )
    return computed.select(*(value.alias(name) for name, value in columns.items()))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, the text and any `extra_cols`."""
    return docs.select(
        *(value.alias(name) for name, value in _document_key().items()),
        "text",
        *extra_cols,
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Nest `docs` with `nest_row` and join `results`, which must have at most one row per `DOCUMENT_KEY`."""
    return lookup(
        nest_row(docs, **_document_key()),
        hint_shuffle_hash(results),
        DOCUMENT_KEY,
        nulls_match=True,
    )


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow `build_side`, so texts are never sorted and nothing is broadcast."""
    return build_side.hint("shuffle_hash")


def unnest_with_text(rows: DataFrame, text: Column, **result_cols: Column) -> DataFrame:
    """Restore documents with `unnest_row`, replacing their text and recomputing `n_chars` if present."""
    if "n_chars" in rows.schema["row"].dataType.names:
        result_cols["n_chars"] = length("new_text").cast("long")
    return unnest_row(
        rows.withColumn("new_text", text), text=col("new_text"), **result_cols
    )


def digest(text: Column) -> Column:
    """Return a 128-bit hash of `text`. A 64-bit hash would produce collisions in a large corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise inline it into every lambda iteration."""
    return transform(array(value), lambda x: func(x))[0]


def _document_key() -> dict[str, Column]:
    return dict(zip(DOCUMENT_KEY, (col("doc_id").cast("long"), xxhash64("text"))))
