"""Row-level expressions for class probability distributions stored as arrays of (label, prob)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    transform,
)

MIN_PROBABILITY = 1e-15


def is_probability(value: Column) -> Column:
    return value.between(0.0, 1.0)


def valid_entries(probs: Column) -> Column:
    """Return the entries with a non-null label and a probability in [0, 1]."""
    return F.filter(
        probs, lambda entry: entry.label.isNotNull() & is_probability(entry.prob)
    )


def ranked_entries(probs: Column) -> Column:
    """Sort the valid entries by descending probability, breaking ties by label."""
    return sort_array(_to_sortable_entries(probs))


def top_entry(probs: Column) -> Column:
    """Return the first of `ranked_entries`, or null. Aggregate with `min` to get the top entry across rows."""
    return array_min(_to_sortable_entries(probs))


def probability_of(probs: Column, label: Column) -> Column:
    """Return the highest valid probability for `label`, or null."""
    return array_max(
        F.filter(valid_entries(probs), lambda entry: entry.label == label).prob
    )


def log_loss(probability: Column) -> Column:
    """Return -ln(p), clipping zero or null probabilities to `MIN_PROBABILITY` to keep the loss finite."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def _to_sortable_entries(probs: Column) -> Column:
    return transform(
        valid_entries(probs),
        lambda entry: struct(
            (-entry.prob).alias("order"),
            entry.label.alias("label"),
            entry.prob.alias("prob"),
        ),
    )
