"""Row count reconciliation: expected input and output counts per stage, and summaries of completed runs."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from ledgerspark.functions.pointers import has_vector
from ledgerspark.functions.rows import is_embedded, is_labelled
from ledgerspark.jobs.categorize import STAGES
from ledgerspark.operators.cleaning import is_invalid
from ledgerspark.operators.joins import anti_join
from ledgerspark.runtime import cached, use_tuned_settings
from ledgerspark.schemas import BOOLEAN, ID, INT, LINE_KEY, LONG, columns
from ledgerspark.sources.stage_log import StageLog
from ledgerspark.sources.store import Store

RUN_SUMMARY_SCHEMA = columns(
    run_no=INT,
    loaded_files=LONG,
    rejected_files=LONG,
    staged_rows=LONG,
    bad_rows=LONG,
    inserted_rows=LONG,
    embedded_rows=LONG,
    first_scored_rows=LONG,
    table_rows=LONG,
    gate_rows=LONG,
    gate_passed=BOOLEAN,
    correct_rows=LONG,
)


def get_store_totals(store: Store) -> Row:
    """Count the store's loaded and rejected files, and its total, scored and correctly predicted rows."""
    is_correct = has_vector() & (col("predicted_category") == col("user_feedback_cat"))
    with use_tuned_settings(store.spark):
        file_counts = (
            store.file_verdicts.read()
            .agg(count_if("accepted"), count_if(~col("accepted")))
            .first()
        )
        row_counts = (
            store.transactions.read()
            .agg(count("*"), count("scored_by"), count_if(is_correct))
            .first()
        )
    return Row("loaded", "rejected", "rows", "scored", "correct")(
        *file_counts, *row_counts
    )


def summarize_run(log: StageLog, run_id: int, before: Row, after: Row) -> tuple:
    """Build a `RUN_SUMMARY_SCHEMA` row from a completed run's log and `get_store_totals` before and after it."""
    stages = ("load_staging", "insert_new", "embed", "gate")
    load, insert, embed, gate = (
        log.last_try(run_id, STAGES.index(stage) + 1) for stage in stages
    )
    file_counts = after.loaded - before.loaded, after.rejected - before.rejected
    row_counts = (
        load.rows_out,
        insert.rows_rejected,
        insert.rows_out,
        embed.rows_out,
        after.scored - before.scored,
    )
    return (
        run_id,
        *file_counts,
        *row_counts,
        after.rows,
        gate.rows_in,
        gate.outcome == "success",
        after.correct,
    )


def log_row_counts(log: StageLog, staged_df: DataFrame, stored_df: DataFrame) -> int:
    """Log dry-run row counts for the validate, dedupe, insert, embed and gate stages, and return the run id."""
    flags = struct(
        col("txn_description").isNotNull().alias("embeddable"),
        col("category_label").isNotNull().alias("labelled"),
    )
    by_id = staged_df.where(~is_invalid()).groupBy(ID)
    stored_flags_df = stored_df.select(
        (col("normalized_desc").isNotNull() | is_embedded()).alias("embeddable"),
        is_labelled().alias("labelled"),
    )
    with (
        cached(
            by_id.agg(
                count("*").alias("good_rows"),
                min_by(flags, struct(*LINE_KEY)).alias("first"),
            )
        ) as deduped_df,
        cached(
            _count_by_flags(anti_join(deduped_df, stored_df, [ID]).select("first.*"))
        ) as insert_counts_df,
        cached(
            _count_by_flags(stored_flags_df)
            .unionByName(insert_counts_df)
            .where("embeddable")
        ) as embed_counts_df,
    ):
        output_counts = {
            "validate": deduped_df.agg(F.sum("good_rows")),
            "dedupe": deduped_df.agg(count("*")),
            "insert": insert_counts_df.agg(F.sum("count")),
            "embed": embed_counts_df.agg(F.sum("count")),
            "gate": embed_counts_df.where("labelled").agg(F.sum("count")),
        }
        run_id, row_count = log.next_run_id(), staged_df.count()
        for stage_no, (stage, count_df) in enumerate(output_counts.items(), 1):
            with log.attempt(run_id, stage_no, stage) as entry:
                entry.rows_in = row_count + (
                    stored_df.count() if stage == "embed" else 0
                )
                entry.rows_out = row_count = count_df.first()[0] or 0
                entry.rows_rejected = entry.rows_in - entry.rows_out
    return run_id


def _count_by_flags(flags_df: DataFrame) -> DataFrame:
    return flags_df.groupBy("embeddable", "labelled").count()
