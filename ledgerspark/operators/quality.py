"""Model evaluation against human labels, and prediction drift monitoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    inline_outer,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from ledgerspark.functions.dates import utc_month
from ledgerspark.functions.rows import is_predicted
from ledgerspark.functions.scores import (
    is_probability,
    log_loss,
    probability_of,
    top_entry,
)
from ledgerspark.functions.text import is_non_empty
from ledgerspark.operators.joins import lookup
from ledgerspark.operators.ordered import RangePartitionedRows, sum_before
from ledgerspark.operators.scores import explode_label_probabilities
from ledgerspark.runtime import materialize
from ledgerspark.schemas import ID

_METRICS = ("precision", "recall", "f1")


def get_labelled_predictions(analytics: DataFrame) -> DataFrame:
    """Return (label, predicted_category, confidence_score) for rows with both a label and a prediction."""
    labelled = analytics.where(is_non_empty(col("user_feedback_cat")) & is_predicted())
    return labelled.select(
        col("user_feedback_cat").alias("label"),
        "predicted_category",
        "confidence_score",
    )


def truths(analytics: DataFrame) -> DataFrame:
    """Return each id's ground-truth label as `truth`, excluding ids with conflicting labels."""
    label = col("user_feedback_cat")
    ids = (
        analytics.where(is_non_empty(label))
        .groupBy(ID)
        .agg(F.min(label).alias("truth"), F.max(label).alias("last"))
    )
    return ids.where(col("truth") == col("last")).drop("last")


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per (label, prediction) pair and compute each pair's share of the label total."""
    label_total = F.sum("n_rows").over(Window.partitionBy("label"))
    return _count_label_prediction_pairs(predictions).withColumn(
        "label_share", col("n_rows") / label_total
    )


def compute_class_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute precision, recall and F1 per group for every category that occurs as a label or a prediction."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    pair_categories = explode(array_distinct(array("label", "predicted_category")))
    is_label = col("label") == col("category")
    is_prediction = col("predicted_category") == col("category")
    class_counts = (
        _count_label_prediction_pairs(predictions, *group_cols)
        .withColumn("category", pair_categories)
        .groupBy(*group_cols, "category")
        .agg(
            count_rows_where(is_label).alias("labelled_rows"),
            count_rows_where(is_prediction).alias("predicted_rows"),
            count_rows_where(is_label & is_prediction).alias("correct_rows"),
        )
    )
    correct = col("correct_rows")
    labelled = col("labelled_rows")
    predicted = col("predicted_rows")
    return class_counts.withColumns(
        {
            "precision": zeroifnull(try_divide(correct, predicted)),
            "recall": zeroifnull(try_divide(correct, labelled)),
            "f1": 2 * correct / (labelled + predicted),
        }
    )


def compute_averaged_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the 'macro', 'weighted' and 'micro' averages of `compute_class_metrics`."""
    total_rows = F.sum("labelled_rows")
    average_fns = {
        "macro": lambda metric: avg(metric),
        "weighted": lambda metric: F.sum(col(metric) * col("labelled_rows"))
        / total_rows,
        "micro": lambda _: F.sum("correct_rows") / total_rows,
    }
    results = [
        struct(
            lit(name).alias("averaging"),
            zeroifnull(total_rows).alias("n_rows"),
            *[average_fn(metric).alias(metric) for metric in _METRICS],
        )
        for name, average_fn in average_fns.items()
    ]
    groups = (
        compute_class_metrics(predictions, *group_cols)
        .groupBy(*group_cols)
        .agg(array(*results).alias("results"))
    )
    return groups.select(*group_cols, inline("results"))


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean confidence, accuracy and Brier score in equal-width confidence bins."""
    confidence = col("confidence_score")
    correct = (col("label") == col("predicted_category")).cast("double")
    bin_index = least(floor(confidence * num_bins), lit(num_bins - 1)).cast("int")
    return (
        predictions.where(is_probability(confidence))
        .groupBy(bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg(confidence).alias("mean_confidence"),
            avg(correct).alias("accuracy"),
            avg((confidence - correct) * (confidence - correct)).alias("brier"),
        )
    )


def compute_roc_auc(samples: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the exact ROC AUC for each group of (prob, is_positive) samples; ties count as half.

    Samples are aggregated to one row per distinct score, and a range-partitioned running sum counts the
    negatives below each score. This avoids sorting a whole group in one task.
    """
    counts = samples.groupBy(*group_cols, "prob").agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
    )
    ranked = (
        RangePartitionedRows.of(counts, group_cols, ["prob"])
        .running(below=sum_before(col("negatives")))
        .frame()
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return ranked.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def compute_one_vs_rest_auc(analytics: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the one-vs-rest AUC for each model and label."""
    entries = explode_label_probabilities(
        lookup(scores, truths(analytics), [ID], "inner"), "truth"
    )
    samples = entries.withColumn("is_positive", col("label") == col("truth"))
    return compute_roc_auc(samples, ["model_id", "label"])


def compute_summary_metrics(predictions: DataFrame) -> DataFrame:
    """Compute macro and weighted precision, recall, F1 and one-vs-rest AUC from (label, predicted_category, probs)."""
    entries = predictions.select(col("label").alias("truth"), inline("probs"))
    samples = entries.withColumn("is_positive", col("label") == col("truth"))
    class_auc = compute_roc_auc(samples, ["label"]).where(col("auc").isNotNull())
    auc = class_auc.agg(
        avg("auc").alias("macro"),
        (F.sum(col("auc") * col("positives")) / F.sum("positives")).alias("weighted"),
    )
    return compute_averaged_metrics(predictions).join(
        auc.unpivot([], auc.columns, "averaging", "auc"), "averaging"
    )


def build_leaderboard(analytics: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute accuracy, mean confidence and log loss for each model, counting every id once."""
    probs, truth = col("probs"), col("truth")
    predictions = (
        lookup(scores, truths(analytics), [ID], "inner")
        .groupBy("model_id", ID, "truth")
        .agg(
            F.min(top_entry(probs)).alias("top"),
            F.max(probability_of(probs, truth)).alias("truth_prob"),
        )
        .where(col("top").isNotNull())
    )
    return predictions.groupBy("model_id").agg(
        count("*").alias("n_ids"),
        avg((col("top.label") == truth).cast("double")).alias("accuracy"),
        avg("top.prob").alias("mean_confidence"),
        avg(log_loss(col("truth_prob"))).alias("log_loss"),
    )


def compute_prediction_drift(analytics: DataFrame) -> DataFrame:
    """Compute each ingestion month's smoothed prediction distribution and population stability index (PSI)."""
    counts = materialize(
        analytics.where(is_predicted())
        .groupBy(
            utc_month(col("ingestion_timestamp")).alias("month"), "predicted_category"
        )
        .agg(count("*").alias("n_rows"))
    )
    # Both collected lists stay small: at most one entry per calendar month.
    monthly_totals = counts.groupBy("month").agg(F.sum("n_rows").alias("month_rows"))
    all_months = monthly_totals.agg(
        collect_list(struct("month", "month_rows"))
    ).scalar()
    counts_by_month = map_from_entries(collect_list(struct("month", "n_rows")))
    num_categories = counts.agg(count_distinct("predicted_category")).scalar()
    monthly_shares = (
        counts.groupBy("predicted_category")
        .agg(counts_by_month.alias("by_month"))
        .withColumn("months", all_months)
        .select("predicted_category", "by_month", inline_outer("months"))
        .withColumn("n_rows", zeroifnull(try_element_at("by_month", "month")))
        .withColumn("share", (col("n_rows") + 1) / (col("month_rows") + num_categories))
        .withColumn(
            "previous_share",
            lag("share").over(
                Window.partitionBy("predicted_category").orderBy("month")
            ),
        )
    )
    share = col("share")
    previous_share = col("previous_share")
    psi = F.sum((share - previous_share) * log(share / previous_share)).over(
        Window.partitionBy("month")
    )
    return monthly_shares.select(
        "month",
        "predicted_category",
        "n_rows",
        share,
        previous_share,
        psi.alias("month_psi"),
    )


def _count_label_prediction_pairs(
    predictions: DataFrame, *group_cols: str
) -> DataFrame:
    return predictions.groupBy(*group_cols, "label", "predicted_category").agg(
        count("*").alias("n_rows")
    )
