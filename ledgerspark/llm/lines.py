"""Remove boilerplate lines that appear on many distinct sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerspark.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    evaluate_once,
    stored,
    join_document_results,
    unnest_with_text,
)
from ledgerspark.llm.words import WHITESPACE
from ledgerspark.operators.joins import lookup

# Skip the exact count when an estimate is this many standard errors, plus one site, from the threshold.
_ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    counts: bool = True,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `docs` (doc_id, text), keeping all rows and columns.

    Lines are split on line feeds and compared after trimming whitespace; blank lines are always kept.
    Each site counts once, even if it repeats a line or a row, and null counts as one site. With
    `keep_first`, a line is kept in the document with the smallest id, which preserves one copy of a widely
    duplicated article. `counts` adds `n_lines` and `n_removed`, overwriting columns with the same names.

    A null text stays null and has zero lines, a text may become empty, and empty input produces empty output.
    """
    lines = stored(_hash_lines(docs, site))
    matches = lookup(
        lines, find_boilerplate_lines(lines, min_sites), ["line_hash"], "inner"
    )
    if keep_first:
        matches = matches.where(~col("doc_id").eqNullSafe(col("first_id")))
    rows = join_document_results(
        docs,
        matches.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("removed")),
    )

    text = col("row.text")
    removed = col("removed")
    cleaned_text = evaluate_once(
        _split_lines(text), lambda all_lines: _drop_lines(all_lines, removed)
    )
    arrays_to_count = (
        {"n_lines": _split_lines(text), "n_removed": removed} if counts else {}
    )
    count_cols = {
        name: zeroifnull(array_size(items)).cast("long")
        for name, items in arrays_to_count.items()
    }
    return unnest_with_text(
        rows, when(removed.isNull(), text).otherwise(cleaned_text), **count_cols
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return line_hash and first_id for the `lines` (line_hash, site, doc_id) found on at least `min_sites` sites.

    Each task shuffles one HyperLogLog sketch of at most 2^precision registers per line, regardless of the
    number of sites. An exact distinct count is run only for estimates within the error margin of the threshold.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision))
    margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / 2 ** (precision / 2)
    approx_counts = lines.groupBy("line_hash").agg(
        estimate.alias("sites"), F.min("doc_id").alias("first_id")
    )
    candidates = stored(approx_counts.where(col("sites") >= min_sites - margin))

    above_margin = col("sites") >= min_sites + margin
    exact_counts = (
        lookup(lines, candidates.where(~above_margin), ["line_hash"], "inner")
        .groupBy("line_hash", "first_id")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        candidates.where(above_margin)
        .unionByName(exact_counts.where(col("sites") >= min_sites))
        .drop("sites")
    )


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    texts = select_keyed_texts(docs, xxhash64(site).alias("site"))
    lines = texts.select(
        *DOCUMENT_KEY,
        "site",
        posexplode(_split_lines(col("text"))).alias("line_no", "line"),
    )
    trimmed = btrim("line", lit(WHITESPACE))
    return lines.where(trimmed != "").select(
        *DOCUMENT_KEY, "site", "line_no", xxhash64(trimmed).alias("line_hash")
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _drop_lines(lines: Column, removed: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
    return array_join(transform(retained_indices, lambda line_no: lines[line_no]), "\n")
