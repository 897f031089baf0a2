"""Prediction, confusion matrix and F1 expressions. The positive class is success (label 1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundcast.settings import THRESHOLD

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predicted_outcome(
    probability: Column, threshold: Column | float = THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0. Nulls propagate."""
    return (probability > threshold).cast("int")


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. Returns false for NaN."""
    return value.between(0.0, 1.0)


def total(value: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def confusion_counts(
    actual: Column, predicted: Column, weight: Column | int = 1
) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, weighting each row by ``weight``."""
    return [
        total(F.when((actual == label) & (predicted == prediction), weight)).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_f1(n_true_positives: Column, n_actual: Column, n_predicted: Column) -> Column:
    """Return the F1 score for one class, or 0 if it has no true positives."""
    return ratio_or_zero(2 * n_true_positives, n_actual + n_predicted)


def weighted_f1() -> Column:
    """Compute the support-weighted F1 score from the four confusion matrix columns.

    Returns null if all four counts are 0.
    """
    tn, fp, fn, tp = (F.col(cell) for cell in CONFUSION_CELLS)
    n_neg, n_pos = tn + fp, fn + tp
    return F.try_divide(
        n_neg * class_f1(tn, n_neg, tn + fn) + n_pos * class_f1(tp, n_pos, fp + tp),
        n_neg + n_pos,
    )
