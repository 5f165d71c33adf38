"""Streaming health metrics for incoming loads and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    shiftright,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import (
    matches_date_pattern,
    utc_day,
    parse_calendar_date,
)
from ledgerspark.functions.rows import REVIEW_THRESHOLD
from ledgerspark.functions.scores import valid_entries
from ledgerspark.operators.cleaning import is_invalid
from ledgerspark.runtime import SHUFFLE_TASKS_SETTING, cached, configured
from ledgerspark.schemas import DATE, BOOLEAN, INT, LONG, columns
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import Table
from ledgerspark.streaming.sink import start_stream

_COUNT_COLUMNS = columns(
    n_rows=LONG, bad_rows=LONG, defaulted_rows=LONG, late_rows=LONG
)
_BLOCK_KEY_COLUMNS = columns(load_day=DATE, load_id=LONG, block=INT)

# Counts are partially aggregated before the shuffle, so more state partitions would only add files to each batch.
_SMALL_STATE_CONF = {SHUFFLE_TASKS_SETTING: "4"}

LOAD_QUALITY = columns(columns(load_day=DATE), _COUNT_COLUMNS)
CONFIDENCE_WINDOWS = columns(
    model_id=LONG, window_start=DATE, n_rows=LONG, low_rows=LONG, alert=BOOLEAN
)


def load_quality(store: Store) -> Table:
    return store.table("load_quality", LOAD_QUALITY)


def monitor_loads(
    store: Store, staged: DataFrame, late_after_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain `load_quality`: counts of total, invalid, undated and late lines per load day.

    Each line must be counted once, no matter how often or how late it is redelivered. Counts are
    therefore stored as bitmaps (one bit per line, 64 lines per row), which makes updates idempotent.
    """
    bitmaps_table = store.table(
        "load_line_bitmaps",
        columns(_BLOCK_KEY_COLUMNS, _COUNT_COLUMNS),
        partition_by=["load_day"],
    )
    is_valid = ~col("bad")
    date_text = col("posting_date")
    metric_conditions = {
        "n_rows": lit(True),
        "bad_rows": ~is_valid,
        "defaulted_rows": is_valid & ~matches_date_pattern(date_text),
        "late_rows": is_valid
        & (datediff("load_day", parse_calendar_date(date_text)) > late_after_days),
    }
    line_mask = expr("shiftleft(1L, line_no & 63)")

    def count_batch(batch_df: DataFrame) -> None:
        bitmap_aggs = [
            bit_or(when(condition, line_mask).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ]
        with cached(
            batch_df.groupBy(*_BLOCK_KEY_COLUMNS.names).agg(*bitmap_aggs)
        ) as incoming_df:
            if not bitmaps_table.append(incoming_df):
                return
            min_day, max_day = incoming_df.agg(
                F.min("load_day"), F.max("load_day")
            ).first()
        by_block = (
            bitmaps_table.read()
            .where(col("load_day").between(min_day, max_day))
            .groupBy(*_BLOCK_KEY_COLUMNS.names)
        )
        block_counts_df = by_block.agg(
            *[bit_count(bit_or(name)).alias(name) for name in metric_conditions]
        )
        daily_counts_df = block_counts_df.groupBy("load_day").agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )
        _upsert(load_quality(store), daily_counts_df, ["load_day"])

    flagged_df = staged.withColumns(
        {
            "load_day": utc_day(col("loaded_at")),
            "block": shiftright("line_no", 6),
            "bad": is_invalid(),
        }
    )
    return start_stream(flagged_df, store, "load_quality", count_batch, every)


def confidence_windows(store: Store) -> Table:
    return store.table("confidence_windows", CONFIDENCE_WINDOWS)


def monitor_confidence(
    store: Store,
    scores: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    alert_share: float = 0.25,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `confidence_windows`, flagging each model's 7-day sliding windows with too many low-confidence predictions.

    There is no watermark, so late scores are never dropped; the state is one small row per model and calendar day.
    """
    is_low_confidence = coalesce(
        array_max(valid_entries(col("probs")).prob) < threshold, lit(True)
    )
    windows_df = (
        scores.select("model_id", "scored_at", is_low_confidence.alias("low"))
        .groupBy("model_id", window("scored_at", "7 days", "1 day"))
        .agg(count("*").alias("n_rows"), count_if("low").alias("low_rows"))
        .select(
            "model_id",
            utc_day(col("window.start")).alias("window_start"),
            "n_rows",
            "low_rows",
            (col("low_rows") > alert_share * col("n_rows")).alias("alert"),
        )
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        _upsert(confidence_windows(store), updates_df, ["model_id", "window_start"])

    with configured(scores.sparkSession, _SMALL_STATE_CONF):
        return start_stream(
            windows_df, store, "confidence_windows", upsert_batch, every
        )


def _upsert(table: Table, updates_df: DataFrame, keys: list[str]) -> None:
    """Upsert `updates_df` on `keys`. This rewrites the whole table, which stays small because of its daily grain."""
    with cached(updates_df):
        table.replace(
            updates_df.unionByName(table.read().join(updates_df, keys, "left_anti"))
        )
