"""Validate, deduplicate and parse staged rows into typed transactions, and audit what cleaning discards."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    trim,
    when,
)

from ledgerspark.functions import dates
from ledgerspark.functions.amounts import (
    amount_size,
    is_bad_amount,
    is_debit,
    is_number,
)
from ledgerspark.functions.text import (
    normalize_name,
    is_non_empty,
    normalized_description,
)
from ledgerspark.operators.joins import (
    anti_join,
    lookup,
    prefilter_by_keys,
    top_n_per_key,
)
from ledgerspark.runtime import materialize
from ledgerspark.schemas import CSV_FIELDS, ID, LINE_KEY, MONEY


def validation_error_flags() -> dict[str, Column]:
    """Return named conditions that flag staged values that are invalid for a required analytics column."""
    return {
        "null_id": col(ID).isNull(),
        "impossible_date": dates.is_impossible_date(col("posting_date")),
        "bad_amount": is_bad_amount(col("amount_ccy")),
    }


def is_invalid() -> Column:
    null_id, impossible_date, bad_amount = validation_error_flags().values()
    return null_id | impossible_date | bad_amount


def get_invalid_lines(staged: DataFrame) -> DataFrame:
    """Return distinct invalid lines with their raw fields and one flag per validation error."""
    return staged.where(is_invalid()).distinct().withColumns(validation_error_flags())


def get_valid_lines(staged: DataFrame) -> DataFrame:
    """Return distinct lines that pass validation, the complement of `get_invalid_lines`."""
    return staged.where(~is_invalid()).distinct()


def get_unrecovered_lines(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return invalid lines whose transaction id appears in neither `existing` nor a valid staged row."""
    invalid_lines = materialize(get_invalid_lines(staged))
    valid_ids = staged.where(~is_invalid()).select(ID).union(existing.select(ID))
    return lookup(
        invalid_lines,
        prefilter_by_keys(valid_ids, invalid_lines, [ID]).distinct(),
        [ID],
        "left_anti",
    )


def get_earliest_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the earliest valid row per id, so an invalid delivery does not block a later valid one.

    Loads are ordered by `arrival`, if present, then by load id. Most ids have a single row, which a ranking
    window passes through unchanged, whereas an aggregation would repack it on both sides of the shuffle.
    """
    order_cols = [name for name in ("arrival", *LINE_KEY) if name in staged.columns]
    return top_n_per_key(staged.where(~is_invalid()), [ID], order_cols, 1).drop("rank")


def to_analytics_rows(valid_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Convert valid staged rows to analytics table columns, using `run_time` as the ingestion timestamp."""
    run_time = run_time.astimezone(timezone.utc)
    return valid_rows.select(
        ID,
        dates.posting_date(col("posting_date"), run_time.date()).alias("posting_date"),
        normalized_description(col("txn_description")).alias("normalized_desc"),
        amount_size(col("amount_ccy")).alias("transaction_amount"),
        col("category_label").alias("user_feedback_cat"),
        lit(run_time).alias("ingestion_timestamp"),
    )


def get_new_transactions(
    staged: DataFrame,
    existing: DataFrame,
    run_time: datetime,
    staged_count: int | None = None,
) -> DataFrame:
    """Return one cleaned row per staged id not in `existing`. Pass the row count as `staged_count` to save a scan."""
    existing_ids = prefilter_by_keys(existing.select(ID), staged, [ID], staged_count)
    return to_analytics_rows(
        anti_join(get_earliest_valid_rows(staged), existing_ids, [ID]), run_time
    )


def flag_existing_ids(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a `known` flag to every staged row indicating whether its id is in `existing`."""
    existing_ids = (
        prefilter_by_keys(existing.select(ID), staged, [ID])
        .distinct()
        .withColumn("known", lit(True))
    )
    return lookup(staged, existing_ids, [ID]).withColumn(
        "known", col("known").isNotNull()
    )


def load_verdicts(flagged: DataFrame) -> DataFrame:
    """Summarize `flag_existing_ids` output per load: whether strict mode accepts it, or its first offending line."""
    is_new = ~col("known")
    validated = flagged.withColumn("offends", is_new & is_invalid())
    load_stats = validated.groupBy("load_id").agg(
        count("*").alias("staged_rows"),
        count_if("known").alias("known_rows"),
        count_if("offends").alias("bad_rows"),
        F.min(when(col("offends"), col("line_no"))).alias("offending_line_no"),
        F.sum(when(is_new, amount_size(col("amount_ccy")))).alias("new_amount"),
    )
    is_accepted = col("bad_rows") == 0
    return load_stats.select(
        "load_id",
        "staged_rows",
        "known_rows",
        "bad_rows",
        is_accepted.alias("accepted"),
        when(is_accepted, col("staged_rows") - col("known_rows"))
        .otherwise(0)
        .alias("inserted_rows"),
        _zero_if_null(when(is_accepted, col("new_amount"))).alias("inserted_amount"),
        "offending_line_no",
    )


def get_date_parse_status(staged: DataFrame, run_date: date) -> DataFrame:
    """Return each row's date and parse status: 'parsed', 'defaulted' (to the run date) or 'impossible'."""
    raw_date = col("posting_date")
    status = (
        when(~dates.matches_date_pattern(raw_date), "defaulted")
        .when(col("parsed_date").isNull(), "impossible")
        .otherwise("parsed")
    )
    parsed = staged.withColumn("parsed_date", dates.posting_date(raw_date, run_date))
    return parsed.select(*LINE_KEY, "parsed_date", status.alias("status"))


def get_amount_parse_status(staged: DataFrame) -> DataFrame:
    """Return each row's amount and parse status: 'ok', 'missing', 'malformed' or 'too_large'."""
    raw_amount = col("amount_ccy")
    status = (
        when(col("transaction_amount").isNotNull(), "ok")
        .when(~is_non_empty(trim(raw_amount)), "missing")
        .when(is_number(raw_amount), "too_large")
        .otherwise("malformed")
    )
    parsed = staged.withColumn("transaction_amount", amount_size(raw_amount))
    return parsed.select(*LINE_KEY, "transaction_amount", status.alias("status"))


def count_description_variants(staged: DataFrame) -> DataFrame:
    """Count rows and distinct raw spellings per normalized description."""
    variant_counts = staged.groupBy("txn_description").count()
    return variant_counts.groupBy(
        normalized_description(col("txn_description")).alias("normalized_desc")
    ).agg(
        F.sum("count").alias("n_rows"), count("txn_description").alias("raw_spellings")
    )


def get_earliest_deliveries(staged: DataFrame) -> DataFrame:
    """Return the earliest row per id, valid or not, with the id's row count and number of distinct versions."""
    value_cols = [name for name in CSV_FIELDS.names if name != ID]
    versions = (
        staged.where(col(ID).isNotNull())
        .groupBy(ID, *value_cols)
        .agg(F.min(struct(*LINE_KEY)).alias("line"), count("*").alias("copies"))
    )
    earliest_per_id = versions.groupBy(ID).agg(
        min_by(struct(*value_cols, "line.*"), "line").alias("first"),
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return earliest_per_id.select(ID, "first.*", "n_rows", "n_versions")


def find_amended_redeliveries(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Find staged lines that redeliver an existing id with a value not found in any of its existing rows.

    Both sides are unpivoted to (id, field, value) and joined on all three, which avoids a many-to-many
    join when an id has many rows on both sides.
    """
    staged_values = {
        "date_changed": dates.parse_calendar_date(col("posting_date")),
        "desc_changed": normalized_description(col("txn_description")),
        "amount_changed": amount_size(col("amount_ccy")),
        "label_changed": col("category_label"),
    }
    existing_values = map(
        col,
        ["posting_date", "normalized_desc", "transaction_amount", "user_feedback_cat"],
    )

    def unpivot_values(df: DataFrame, keys: list[str], values) -> DataFrame:
        field_values = posexplode(
            array(*[value.cast("string") for value in values])
        ).alias("field", "value")
        matched = lookup(df, shared_ids, [ID], "left_semi")
        return matched.select(*keys, field_values).where(col("value").isNotNull())

    shared_ids = (
        staged.select(ID)
        .distinct()
        .join(existing.select(ID).distinct(), ID, "left_semi")
    )
    changes = lookup(
        unpivot_values(staged, [*LINE_KEY, ID], staged_values.values()),
        unpivot_values(existing, [ID], existing_values).distinct(),
        [ID, "field", "value"],
        "left_anti",
    )
    change_flags = [
        bool_or(col("field") == index).alias(name)
        for index, name in enumerate(staged_values)
    ]
    return changes.groupBy(*LINE_KEY, ID).agg(*change_flags)


def compute_signed_totals(staged: DataFrame) -> DataFrame:
    """Sum staged debits and credits by currency and label, deduplicated by id. Cleaned rows lack sign and currency."""
    raw_amount = col("amount_ccy")
    deduplicated = get_earliest_valid_rows(
        staged.drop("txn_description", "loaded_at")
    ).withColumn("size", amount_size(raw_amount))
    return deduplicated.groupBy(
        normalize_name(col("currency_code")).alias("currency"), "category_label"
    ).agg(
        count("*").alias("n_rows"),
        _zero_if_null(F.sum(when(is_debit(raw_amount), col("size")))).alias(
            "debit_total"
        ),
        _zero_if_null(F.sum(when(~is_debit(raw_amount), col("size")))).alias(
            "credit_total"
        ),
    )


def _zero_if_null(amount: Column) -> Column:
    return coalesce(amount, lit(0).cast(MONEY))
