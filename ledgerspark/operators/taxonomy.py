"""Validate and resolve stored labels and predictions against a taxonomy's (category, term) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from ledgerspark.functions.rows import final_category, is_labelled
from ledgerspark.functions.text import normalize_name
from ledgerspark.operators.joins import JoinStrategy, lookup, update_where
from ledgerspark.schemas import ID
from ledgerspark.sources.taxonomy import extract_terms, filter_valid_versions

MAX_TERMS_TO_SCAN = 500
_MAX_PREFIX_LENGTH = 8


def check_conformance(analytics: DataFrame, terms: DataFrame) -> DataFrame:
    """Classify every category, label and prediction name as 'ok', 'unused' or 'unknown' to the taxonomy."""
    pair_counts = analytics.groupBy("user_feedback_cat", "predicted_category").count()
    usage_counts = pair_counts.unpivot(
        "count", ["user_feedback_cat", "predicted_category"], "role", "name"
    )
    categories = terms.select(
        lit(0).alias("count"),
        lit("category").alias("role"),
        col("category").alias("name"),
    )

    def count_rows_for_role(role: str):
        return F.sum(when(col("role") == role, col("count")).otherwise(0))

    status = (
        when(~bool_or(col("role") == "category"), "unknown")
        .when(F.sum("count") == 0, "unused")
        .otherwise("ok")
    )
    return (
        usage_counts.where(col("name").isNotNull())
        .unionByName(categories)
        .groupBy("name")
        .agg(
            count_rows_for_role("user_feedback_cat").alias("labelled_rows"),
            count_rows_for_role("predicted_category").alias("predicted_rows"),
            status.alias("status"),
        )
    )


def build_alias_lookup(terms: DataFrame) -> DataFrame:
    """Build a (spelling, category, matched_by) lookup for normalized text. Names take precedence over terms."""
    spellings = terms.select(
        "category",
        posexplode(
            array(normalize_name(col("category")), normalize_name(col("term")))
        ).alias("kind", "spelling"),
    )
    # Take the min and max category among matches of the preferred kind; if they differ, the alias is ambiguous.
    category_bounds = (
        spellings.where(col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(
            F.min(struct("kind", "category")).alias("first"),
            F.max(struct(-col("kind"), "category")).alias("last"),
        )
    )
    is_unique = col("first.category") == col("last.category")
    matched_by = (
        when(~is_unique, "ambiguous")
        .when(col("first.kind") == 0, "name")
        .otherwise("term")
    )
    return category_bounds.select(
        "spelling",
        when(is_unique, col("first.category")).alias("category"),
        matched_by.alias("matched_by"),
    )


def resolve_labels(analytics: DataFrame, terms: DataFrame) -> DataFrame:
    """Map each stored label to its taxonomy category, if any."""
    labels = (
        analytics.where(is_labelled())
        .groupBy(col("user_feedback_cat").alias("label"))
        .count()
    )
    return lookup(
        labels.withColumn("spelling", normalize_name(col("label"))),
        build_alias_lookup(terms),
        ["spelling"],
    ).select(
        "label",
        col("count").alias("n_rows"),
        "category",
        coalesce("matched_by", lit("none")).alias("matched_by"),
    )


def migrated(
    analytics: DataFrame, known: DataFrame, join: JoinStrategy = lookup
) -> DataFrame:
    """Remap labels and predictions using `known` (from `build_alias_lookup`), clearing unresolved predictions."""
    for source_col, target_col in (
        ("user_feedback_cat", "_label"),
        ("predicted_category", "_prediction"),
    ):
        mapping = known.select("spelling", col("category").alias(target_col))
        analytics = join(
            analytics.withColumn("spelling", normalize_name(col(source_col))),
            mapping,
            ["spelling"],
        )
    label = coalesce("_label", "user_feedback_cat")
    prediction = col("_prediction")
    old_label = col("user_feedback_cat")
    old_prediction = col("predicted_category")
    cleared = update_where(
        analytics,
        "prediction_cleared",
        old_prediction.isNotNull() & prediction.isNull(),
        {"confidence_score": lit(None)},
    )
    changed = (label != old_label) | ~prediction.eqNullSafe(old_prediction)
    updated = update_where(
        cleared,
        "migrated",
        changed,
        {"user_feedback_cat": label, "predicted_category": prediction},
    )
    return updated.drop("spelling", "_label", "_prediction")


def compute_change_impact(analytics: DataFrame, versions: DataFrame) -> DataFrame:
    """Diff each valid taxonomy version against the previous valid one and count the affected rows."""
    valid_versions = filter_valid_versions(versions)
    # The unpartitioned window is safe: there is only one small row per published document.
    pairs = valid_versions.select(
        "version_id",
        lag("version_id").over(Window.orderBy("version_id")).alias("before"),
    )
    compared_versions = pairs.where(col("before").isNotNull()).select(
        col("version_id").alias("edit"),
        explode(array("before", "version_id")).alias("version_id"),
    )
    is_new = col("version_id") == col("edit")
    term_presence = (
        extract_terms(valid_versions)
        .join(compared_versions, "version_id")
        .groupBy("edit", "category", "term")
        .agg(bool_or(~is_new).alias("was"), bool_or(is_new).alias("now"))
    )
    is_term = col("term").isNotNull()
    num_added = count_if(is_term & ~col("was"))
    num_removed = count_if(is_term & ~col("now"))
    change_type = (
        when(~bool_or("was"), "added")
        .when(~bool_or("now"), "removed")
        .when(num_added + num_removed > 0, "terms_changed")
    )
    changes = term_presence.groupBy(col("edit").alias("version_id"), "category").agg(
        change_type.alias("change"),
        num_added.alias("terms_added"),
        num_removed.alias("terms_removed"),
    )
    row_counts = analytics.groupBy(final_category().alias("category")).agg(
        count("*").alias("affected_rows")
    )
    return lookup(
        changes.where(col("change").isNotNull()), row_counts, ["category"]
    ).fillna({"affected_rows": 0})


def categorize_by_terms(
    analytics: DataFrame, terms: DataFrame, terms_to_scan: int = MAX_TERMS_TO_SCAN
) -> DataFrame:
    """Return each uncategorized row with the longest taxonomy term in its description and that term's category.

    Up to `terms_to_scan` terms are checked against each row without a shuffle. Larger term sets are
    matched by joining on term prefixes.
    """
    term = normalize_name(col("term"))
    candidates = terms.where(term.isNotNull()).select(
        struct((-length(term)).alias("brevity"), "category", term.alias("term")).alias(
            "match"
        )
    )
    uncategorized = analytics.where(~is_labelled() & col("predicted_category").isNull())
    uncategorized = uncategorized.select(
        ID, "normalized_desc", upper("normalized_desc").alias("text")
    )
    term_length = length("match.term")
    num_terms, min_length, max_length = candidates.agg(
        count("*"), F.min(term_length), F.max(term_length)
    ).first()
    if num_terms <= terms_to_scan:
        matched = _scan_for_terms(
            uncategorized, [row.match for row in candidates.collect()]
        )
    else:
        matched = _join_on_prefixes(uncategorized, candidates, min_length, max_length)
    return matched.select(ID, "normalized_desc", "category", "term")


def _scan_for_terms(df: DataFrame, candidates: list) -> DataFrame:
    match_exprs = [
        when(col("text").contains(term), array(lit(category), lit(term)))
        for _, category, term in sorted(set(candidates))
    ]
    matched = df.withColumn(
        "found", coalesce(*match_exprs, lit(None).cast("array<string>"))
    )
    return matched.withColumns({"category": col("found")[0], "term": col("found")[1]})


def _join_on_prefixes(
    df: DataFrame, candidates: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Join each text offset to terms by prefix, carrying only the text's hash and up to `max_length` characters."""
    df = df.withColumn("digest", unhex(sha2("text", 256)))
    texts = (
        df.select("digest", "text").distinct().withColumn("chars", split("text", ""))
    )
    substrings = transform(
        "chars",
        lambda char, offset: array_join(F.slice("chars", offset + 1, max_length), ""),
    )
    prefix_length = min(min_length, _MAX_PREFIX_LENGTH)
    exploded = texts.select(
        "digest", explode(array_distinct(substrings)).alias("onward")
    )
    terms = candidates.withColumn("opening", col("match.term").substr(1, prefix_length))
    joined = lookup(
        exploded.withColumn("opening", col("onward").substr(1, prefix_length)),
        terms,
        ["opening"],
        "inner",
    )
    matches = joined.where(col("onward").startswith(col("match.term")))
    best_matches = matches.groupBy("digest").agg(F.min("match").alias("match"))
    return lookup(
        df, best_matches.select("digest", "match.category", "match.term"), ["digest"]
    )
