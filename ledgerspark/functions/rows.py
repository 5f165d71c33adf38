"""Column expressions for the category and processing status of analytics table rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from ledgerspark.functions.text import is_non_empty
from ledgerspark.functions.vectors import has_values, is_model_input

# Written as SQL so the reporting view definition can reuse it. Only null counts as missing.
FINAL_CATEGORY_SQL = "coalesce(user_feedback_cat, predicted_category)"
CATEGORY_SOURCE_SQL = "nvl2(user_feedback_cat, 'Historical', nvl2(predicted_category, 'Predicted', 'Uncategorized'))"

REVIEW_THRESHOLD = 0.5


def final_category() -> Column:
    """Return the user's label, falling back to the predicted category."""
    return expr(FINAL_CATEGORY_SQL)


def category_source() -> Column:
    """Return the source of `final_category`: 'Historical', 'Predicted' or 'Uncategorized'."""
    return expr(CATEGORY_SOURCE_SQL)


def is_labelled() -> Column:
    return col("user_feedback_cat").isNotNull()


def is_predicted() -> Column:
    return is_non_empty(col("predicted_category"))


def is_embedded() -> Column:
    return has_values(col("text_embedding"))


def needs_vector() -> Column:
    return col("normalized_desc").isNotNull() & ~is_embedded()


def needs_prediction() -> Column:
    """Check whether the row has an embedding but no prediction, regardless of its label."""
    return ~is_predicted() & is_embedded()


def is_trainable() -> Column:
    return is_labelled() & is_model_input(col("text_embedding"))
