"""Root-cause analysis on the stage log and on the log of embedding calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    max_by,
    nullif,
    size,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from ledgerspark.embedding.service import QUOTA_MARKERS, RetryPolicy
from ledgerspark.functions.dates import MICROS_PER_SECOND
from ledgerspark.operators.joins import first_per_key
from ledgerspark.operators.ordered import exact_median

STAGES_PER_RUN = 10


def find_restart_points(
    stage_log: DataFrame, num_stages: int = STAGES_PER_RUN
) -> DataFrame:
    """Report whether each run is complete and, if not, the stage to resume from and its last attempt's outcome."""
    succeeded = (col("outcome") == "success").alias("done")
    effective_attempts = [
        F.max(
            when(
                col("stage_no") == stage_no,
                struct(succeeded, "try_no", "outcome", "error_text"),
            )
        )
        for stage_no in range(1, num_stages + 1)
    ]
    runs = stage_log.groupBy("run_id").agg(array(*effective_attempts).alias("tries"))
    success_flags = transform(
        "tries", lambda attempt: coalesce(attempt.done, lit(False))
    )
    resume_stage = nullif(array_position(success_flags, False), lit(0)).cast("int")
    last_attempt = get("tries", resume_stage - 1)
    status = when(resume_stage.isNull(), "complete").otherwise(
        coalesce(last_attempt.outcome, lit("not_logged"))
    )
    return runs.select(
        "run_id",
        size(array_remove(success_flags, False)).cast("long").alias("stages_done"),
        resume_stage.alias("resume_stage"),
        status.alias("status"),
        last_attempt.error_text.alias("error_text"),
    )


def summarize_failures(stage_log: DataFrame) -> DataFrame:
    """Summarize attempts, failures, runs recovered by a retry, the most common error and median duration per stage."""
    attempts = stage_log.distinct()
    failed = col("outcome") == "failed"
    succeeded = col("outcome") == "success"
    run_stats = attempts.groupBy("stage_no", "run_id").agg(
        count("*").alias("tries"),
        count_if(failed).alias("failed_tries"),
        (
            F.min(when(failed, col("try_no"))) < F.max(when(succeeded, col("try_no")))
        ).alias("recovered"),
    )
    stage_counts = run_stats.groupBy("stage_no").agg(
        F.sum("tries").alias("tries"),
        F.sum("failed_tries").alias("failed_tries"),
        count_if("recovered").alias("recovered_runs"),
    )
    error_counts = (
        attempts.where(failed & col("error_text").isNotNull())
        .groupBy("stage_no", lower(trim("error_text")).alias("top_error"))
        .count()
    )
    top_errors = first_per_key(
        error_counts, ["stage_no"], [-col("count"), "top_error"]
    ).drop("count")
    durations = attempts.where(succeeded & col("ended_at").isNotNull()).select(
        "stage_no",
        (unix_micros("ended_at") - unix_micros("started_at")).alias("micros"),
    )
    medians = exact_median(durations, ["stage_no"], "micros").select(
        "stage_no", (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )
    return stage_counts.join(top_errors, "stage_no", "left").join(
        medians, "stage_no", "left"
    )


def audit_retries(calls: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Report each embedding batch's final outcome and how often it was retried sooner than `policy` allows."""
    batch_keys = ["run_id", "try_no", "batch_no"]
    error = col("error_text")
    is_quota_error = coalesce(
        greatest(*[error.contains(marker) for marker in QUOTA_MARKERS]), lit(False)
    )
    outcome = (
        when(error.isNull() & (col("vectors_returned") == col("texts_sent")), "ok")
        .when(error.isNull(), "count_mismatch")
        .when(~is_quota_error, "fatal")
        .when(col("call_no") > policy.max_retries, "gave_up")
        .otherwise("unfinished")
    )
    deduped = calls.distinct().withColumn("call_no", col("call_no").cast("long"))
    retries = deduped.select(
        *batch_keys,
        (col("call_no") - 1).alias("call_no"),
        col("called_at").alias("retried_at")
    )
    wait_seconds = (
        unix_micros("retried_at") - unix_micros("called_at")
    ) / MICROS_PER_SECOND
    return (
        deduped.join(retries, [*batch_keys, "call_no"], "left")
        .groupBy(*batch_keys)
        .agg(
            count("*").alias("calls"),
            count_if(is_quota_error).alias("quota_errors"),
            max_by(outcome, "call_no").alias("outcome"),
            count_if(
                is_quota_error & (wait_seconds < policy.least_wait(col("call_no")))
            ).alias("early_retries"),
        )
    )
