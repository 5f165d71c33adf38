"""Class-weighted softmax regression. The objective is convex, so the baseline is reproducible."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from ledgerspark.learning.shards import ConvergenceError, shard_count, sharded
from ledgerspark.runtime import cached

# The optimizer runs about a hundred cheap iterations, so startup overhead would dominate smaller tasks.
_MIN_ROWS = 2_000


def fit_linear(
    df: DataFrame, l2_penalty: float = 0.0005, max_iterations: int = 1_000
) -> PipelineModel | None:
    """Minimize the class-balanced mean log loss plus `l2_penalty` times the squared coefficients.

    Duplicate rows are aggregated first. Returns None for fewer than two classes, and raises
    `ConvergenceError` if the fit does not converge within `max_iterations`.
    """
    with cached(df.groupBy("label", "text_embedding").count()) as examples_df:
        class_sizes_df = examples_df.groupBy("label").agg(
            F.sum("count").alias("rows"), count("*").alias("examples")
        )
        classes = sorted(class_sizes_df.collect())
        if len(classes) < 2:
            return None
        indexer = StringIndexerModel.from_labels(
            [row.label for row in classes], "label", "class"
        )
        class_size = lit([row.rows for row in classes])[col("class").cast("int")]
        weighted_df = indexer.transform(_with_features(examples_df)).select(
            "class", "features", (col("count") / class_size).alias("weight")
        )
        regression = LogisticRegression(
            labelCol="class",
            weightCol="weight",
            family="multinomial",
            standardization=False,
            regParam=2 * l2_penalty,
            tol=1e-10,
            maxIter=max_iterations,
        )
        with sharded(
            weighted_df, shard_count(sum(row.examples for row in classes), _MIN_ROWS)
        ) as shards:
            model = regression.fit(shards.rows)
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"The regression has not converged in {max_iterations} iterations."
        )
    return PipelineModel([indexer, model])


def mean_true_class_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the row count and mean predicted true-class probability for each label."""
    true_class_prob = vector_to_array("probability")[col("class").cast("int")]
    scored_df = model.transform(_with_features(df))
    return scored_df.groupBy("label").agg(
        count("*").alias("training_rows"), avg(true_class_prob).alias("mean_own_prob")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("text_embedding"))
