"""Naive reference implementations of features, metrics and model fits for validating Spark."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence

import numpy as np

from fundcast.schemas import NUMERIC_FEATURES


def terms(text: str, stop_words: Collection[str]) -> list[str]:
    stop_set = {word.lower() for word in stop_words}
    return [
        token
        for token in re.findall("[a-z0-9_]+", text.lower())
        if token not in stop_set
    ]


def sort_by_frequency(values: Iterable[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def build_feature_matrix(
    rows: Sequence[dict], stop_words: Collection[str]
) -> tuple[list[tuple[str, str]], np.ndarray, np.ndarray]:
    """Return the feature names, dense feature matrix and labels for rows with a country."""
    documents = [terms(row["text"], stop_words) for row in rows]
    vocabulary = sort_by_frequency(term for document in documents for term in document)
    doc_freq = Counter(term for document in documents for term in set(document))
    valid_rows = [
        (row, words)
        for row, words in zip(rows, documents)
        if row["country2"] is not None
    ]

    columns = {}
    for term in vocabulary:
        idf = math.log((len(rows) + 1) / (doc_freq[term] + 1))
        columns["term", term] = [words.count(term) * idf for _, words in valid_rows]
    for name in NUMERIC_FEATURES:
        columns["number", name] = [row[name] for row, _ in valid_rows]
    for kind in ("country", "currency"):
        categories = [row[f"{kind}2"] for row, _ in valid_rows]
        for category in sort_by_frequency(categories)[:-1]:
            columns[kind, category] = [value == category for value in categories]

    labels = np.array([row["final_status"] for row, _ in valid_rows], dtype=float)
    return list(columns), np.array(list(columns.values()), dtype=float).T, labels


def auc(predictions: Iterable[tuple[int, float]]) -> float | None:
    """Compute pairwise ROC AUC from ``(label, probability)`` rows; None if a class is missing."""
    predictions = list(predictions)
    negatives, positives = (
        [p for label, p in predictions if label == target] for target in (0, 1)
    )
    if not negatives or not positives:
        return None
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def weighted_f1(
    predictions: Iterable[tuple[int, float]], threshold: float = 0.3
) -> float:
    confusion = Counter(
        (label, int(probability > threshold)) for label, probability in predictions
    )
    weighted_sum = 0.0
    for target, other in ((0, 1), (1, 0)):
        tp = confusion[target, target]
        actual = tp + confusion[target, other]
        predicted = tp + confusion[other, target]
        weighted_sum += actual * 2 * tp / (actual + predicted) if tp else 0.0
    return weighted_sum / confusion.total()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def entropy(labels: np.ndarray) -> float:
    base_rate = labels.mean()
    return -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)


def minimize_l1_objective(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> float:
    """Return the minimum L1-penalised log loss on standardised features, via proximal gradient."""
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    design = np.column_stack([np.ones(len(scaled)), scaled])
    step = 4 * len(design) / np.linalg.norm(design, 2) ** 2
    weights = np.zeros(design.shape[1])
    for _ in range(3000):
        weights -= step * design.T @ (sigmoid(design @ weights) - labels) / len(design)
        weights[1:] = np.sign(weights[1:]) * np.maximum(
            np.abs(weights[1:]) - step * penalty, 0
        )
    return log_loss(design @ weights, labels) + penalty * np.abs(weights[1:]).sum()


def fit_maximum_likelihood(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit unpenalised logistic regression by Newton's method; return the intercept and weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design @ weights)
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        weights += np.linalg.solve(hessian, design.T @ (labels - probabilities))
    return weights
