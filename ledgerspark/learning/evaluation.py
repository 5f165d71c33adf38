"""Evaluate classifiers on unseen data using holdout sets, cross-validation and backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from ledgerspark.embedding.embedder import Embedder, embed_column
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.functions.dates import utc_month
from ledgerspark.functions.rows import REVIEW_THRESHOLD
from ledgerspark.functions.scores import probability_of, top_entry
from ledgerspark.functions.text import stable_bucket
from ledgerspark.learning.classifier import Classifier, NetworkSettings
from ledgerspark.learning.examples import (
    validation_split,
    build_text_examples,
    build_vector_examples,
)
from ledgerspark.learning.training import (
    BASELINE_NETWORK,
    FitResult,
    Trial,
    train,
    train_trials,
)
from ledgerspark.operators.joins import salted_lookup
from ledgerspark.operators.quality import compute_averaged_metrics
from ledgerspark.operators.training_sets import is_held_out
from ledgerspark.runtime import spread
from ledgerspark.schemas import CLASS_SCORES, ID


def predict_top_or_null(model: Classifier | None, vector: Column) -> Column:
    """Return the model's top prediction, or a null column if there was no data to train a model on."""
    return (
        model.top(vector)
        if model
        else lit(None).cast(CLASS_SCORES["probs"].dataType.elementType)
    )


def prediction_columns() -> list[Column]:
    return [
        col("top.label").alias("predicted_category"),
        col("top.prob").alias("confidence_score"),
    ]


def holdout_scores(
    df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Train without the holdout ids, then return `probs` and the derived prediction columns for each holdout row."""
    model = train(build_vector_examples(df.where(~is_held_out())), settings).model
    probs = model.distribution(col("text_embedding")) if model else lit(None)
    scored = df.where(is_held_out()).withColumn(
        "probs", probs.cast(CLASS_SCORES["probs"].dataType)
    )
    label_prob = zeroifnull(probability_of(col("probs"), col("label")))
    return scored.withColumn("top", top_entry(col("probs"))).select(
        ID, "label", *prediction_columns(), label_prob.alias("label_prob"), "probs"
    )


def fit_holdout_curve(df: DataFrame, settings: NetworkSettings) -> FitResult:
    """Train without the holdout ids, stopping early on holdout loss. Each loss is averaged over its entire split."""
    examples = build_vector_examples(df, is_held_out().cast("int"))
    return train_trials(examples, [Trial(settings, true_holdout=True)])[0]


def compare_on_holdout(
    df: DataFrame, candidates: Sequence[NetworkSettings]
) -> tuple[list[FitResult], DataFrame]:
    """Train all candidates in shared passes over the data. Return the fits and weighted metrics by `candidate` index.

    The metrics DataFrame is empty if there are no holdout rows.
    """
    fits = train_trials(
        build_vector_examples(df.where(~is_held_out())),
        [Trial(settings) for settings in candidates],
    )
    predictions = array(
        *[predict_top_or_null(fit.model, col("text_embedding")).label for fit in fits]
    )
    scored = df.where(is_held_out()).select(
        "label", posexplode(predictions).alias("candidate", "predicted_category")
    )
    return fits, compute_averaged_metrics(scored, "candidate").where(
        col("averaging") == "weighted"
    )


def score_out_of_fold(
    df: DataFrame,
    num_folds: int = 5,
    threshold: float = REVIEW_THRESHOLD,
    settings: NetworkSettings = BASELINE_NETWORK,
) -> DataFrame:
    """Return out-of-fold predictions. `suspect` flags confident predictions that disagree with the label."""
    with_folds = df.withColumn("fold", stable_bucket(col(ID), num_folds))
    training_folds = [
        [other for other in range(num_folds) if other != fold]
        for fold in range(num_folds)
    ]
    trials = [
        Trial(settings, fold_ids, [num_folds + other for other in fold_ids])
        for fold_ids in training_folds
    ]
    fits = train_trials(
        build_vector_examples(with_folds, col("fold") + num_folds * validation_split()),
        trials,
    )
    fold_predictions = [
        predict_top_or_null(fit.model, when(col("fold") == fold, col("text_embedding")))
        for fold, fit in enumerate(fits)
    ]
    is_suspect = (col("top.label") != col("label")) & (col("top.prob") >= threshold)
    return with_folds.withColumn("top", coalesce(*fold_predictions)).select(
        ID,
        "label",
        "fold",
        *prediction_columns(),
        coalesce(is_suspect, lit(False)).alias("suspect"),
    )


def backtest_latest_month(
    texts: DataFrame,
    embedder: Embedder = trigram_vectors,
    settings: NetworkSettings = BASELINE_NETWORK,
) -> DataFrame:
    """Train on labelled texts from earlier ingestion months and predict categories for the latest month."""
    month = utc_month(col("ingestion_timestamp"))
    is_test = month == lit(texts.agg(F.max(month)).first()[0])
    model = train(build_text_examples(texts.where(~is_test), embedder), settings).model
    distinct_texts = texts.groupBy("normalized_desc").agg(
        bool_or(is_test).alias("tested"), bool_or(~is_test).alias("text_seen")
    )
    predictions = spread(distinct_texts.where("tested")).withColumn(
        "top",
        predict_top_or_null(model, embed_column(col("normalized_desc"), embedder)),
    )
    scored = salted_lookup(
        texts.where(is_test & lit(model is not None)), predictions, ["normalized_desc"]
    )
    return scored.select(
        ID, "normalized_desc", "label", "text_seen", *prediction_columns()
    )
