"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

The corpus is a mixture of positive (high-quality) text, with class prior ``prior``, and negative
text. The loss on negatives is therefore the corpus loss minus ``prior`` times the loss on the
trusted documents. With the sigmoid loss and scores s, training minimises the non-negative PU risk

    prior * mean(1 - s over trusted) + max(0, mean(s over all) - prior * mean(s over trusted))

where clamping at 0 prevents overfitting to the trusted sample (Kiryo et al., 2017). The prior comes
from best-bin estimation (Garg et al., 2021).

Texts are read once. Each training iteration is then one Spark pass over the statistics of all
documents, and returns a few small matrices. Computing the statistics dominates the cost, so a job
that trains on and scores the same corpus computes them once, with ``compute_text_statistics``.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.batches import make_text_udf
from fundcast.llm.staging import scratch_tables, stored
from fundcast.llm.text_statistics import STATISTICS, text_statistics
from fundcast.llm.totals import sum_over_batches

MIN_QUALITY_SCORE = 0.5

# The L2 penalty on the weights of the standardised statistics is this value plus
# 1 / (number of trusted documents), which prevents overfitting to a small sample.
REG_PARAM = 1e-4

# Training stops after MAX_PASSES passes, or once a pass lowers the risk by less than _TOLERANCE.
MAX_PASSES = 30
_TOLERANCE = 1e-5

# Line search step sizes, all evaluated in a single pass.
_STEP_LENGTHS = np.array([4, 2, 1, 0.5, 0.2, 0.05])

# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.02

# Bin edges of the density ratio histogram used to estimate the prior, and the failure probability
# of the estimate's confidence bound.
_RATIO_EDGES = np.sinh(np.linspace(-5, 5, 2001))
_PRIOR_RISK = 0.1

_N_COEFFICIENTS = len(STATISTICS) + 1


@dataclass(frozen=True)
class QualityModel:
    """Linear model with weights for ``STATISTICS``, an intercept, and the estimated class prior."""

    weights: tuple[float, ...] = (0.0,) * _N_COEFFICIENTS
    prior: float | None = None

    def scores(self, texts: pa.Array, measured: bool = False) -> pa.Array:
        """Score each text. If ``measured``, ``texts`` holds lists of precomputed statistics."""
        statistics = _statistics_matrix(texts) if measured else text_statistics(texts)
        return pa.array(
            _sigmoid(_add_intercept_column(statistics) @ np.array(self.weights))
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        fields = json.loads(text)
        return cls(tuple(fields["weights"]), fields["prior"])


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Compute and materialise ``(doc_id, statistics)`` for every row, treating null text as empty.

    Pass the result to ``fit_quality_model`` or ``score_quality`` in place of the documents, with
    ``measured=True``.
    """
    return stored(_compute_statistics(documents))


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    measured: bool = False,
) -> QualityModel:
    """Fit a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    These should be a random sample of the high-quality documents. Every row, including duplicates,
    is an unlabelled example, and null text is treated as empty. A null id is never trusted. If no
    document is trusted (e.g. empty input), the returned model scores every text 0.5.
    """
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features = (
        documents.select("doc_id", "statistics")
        if measured
        else _compute_statistics(documents)
    )
    with scratch_tables(documents.sparkSession) as materialise:
        table = materialise(
            features.join(labels, "doc_id", "left").drop("doc_id").fillna(False)
        )
        moments = _sum_by_sample(
            table, lambda x: x.T @ x, (_N_COEFFICIENTS, _N_COEFFICIENTS)
        )
        if not moments[1].any():
            return QualityModel()
        return _QualityTrainer(table, moments).model(prior)


def score_quality(
    documents: DataFrame, model: QualityModel, measured: bool = False
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, based only on its full text.

    Null text is treated as empty. An existing ``score`` is overwritten; other columns are preserved.
    """
    if measured:
        score_udf = F.arrow_udf(
            lambda statistics: model.scores(statistics, measured=True), "double"
        )
        return documents.withColumn("score", score_udf("statistics"))
    return documents.withColumn("score", make_text_udf(model.scores, "double")("text"))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that score at least 0.5."""
    return documents.filter(
        make_text_udf(model.scores, "double")("text") >= MIN_QUALITY_SCORE
    )


class _QualityTrainer:
    """Fits the model on standardised statistics. Aggregates are (all rows, trusted rows) pairs."""

    def __init__(self, table: DataFrame, moments: np.ndarray):
        self._table = table
        self._sizes = moments[:, -1, -1]
        second_moments = moments / self._sizes[:, None, None]
        means = second_moments[0, -1, :-1]
        variances = np.diag(second_moments[0])[:-1] - means**2
        stddevs = np.sqrt(np.maximum(variances, _MIN_STDDEV**2))
        self._scaling = np.diag(np.append(1 / stddevs, 1))
        self._scaling[-1, :-1] = -means / stddevs
        self._penalty = (REG_PARAM + 1 / self._sizes[1]) * np.append(
            np.ones(_N_COEFFICIENTS - 1), 0.01
        )

        # Least-squares fit of the density ratio p(x | trusted) / p(x): 1 / prior if positive, else 0.
        moments_all, moments_trusted = self._scaling.T @ second_moments @ self._scaling
        ridge = np.diag(
            np.append(np.full(_N_COEFFICIENTS - 1, _N_COEFFICIENTS / self._sizes[1]), 0)
        )
        self._ratio = np.linalg.solve(moments_all + ridge, moments_trusted[-1])

    def model(self, prior: float | None) -> QualityModel:
        prior = self._estimate_prior() if prior is None else prior
        # Initialise the log-odds to 3 where the density ratio predicts positive, -3 where negative.
        candidates = [6 * prior * self._ratio - 3 * np.eye(_N_COEFFICIENTS)[-1]]
        weights, best_risk = candidates[0], np.inf
        for _ in range(MAX_PASSES):
            results = zip(candidates, self._score_moments(np.array(candidates)))
            risk, best_candidate, step = min(
                (self._assess(*x, prior) for x in results), key=lambda x: x[0]
            )
            if risk > best_risk - _TOLERANCE:
                break
            weights, best_risk = best_candidate, risk
            candidates = weights + _STEP_LENGTHS[:, None] * step
        return QualityModel(tuple((self._scaling @ weights).round(6).tolist()), prior)

    def _means(self, agg_fn, shape: tuple[int, ...]) -> np.ndarray:
        scaling = self._scaling
        sums = _sum_by_sample(self._table, lambda x: agg_fn(x @ scaling), shape)
        return (sums.T / self._sizes).T

    def _estimate_prior(self) -> float:
        """Estimate the prior as the ratio of overall to trusted mass in the positive-only tail."""
        ratio_weights = self._ratio
        n_bins = len(_RATIO_EDGES) + 1
        bin_fractions = self._means(
            lambda x: np.bincount(
                _RATIO_EDGES.searchsorted(x @ ratio_weights), minlength=n_bins
            ),
            (n_bins,),
        )
        tail_fractions = np.cumsum(bin_fractions[:, ::-1], axis=1)
        tail_all, tail_trusted = tail_fractions[:, tail_fractions[1] > 0]
        # The ratio was fitted on these same rows, so the bound widens with its number of weights.
        error_margin = np.sqrt(
            (_N_COEFFICIENTS + np.log(4 / _PRIOR_RISK)) / (2 * self._sizes)
        ).sum()
        best_bin = np.argmin((tail_all + error_margin) / tail_trusted)
        return round(min(float(tail_all[best_bin] / tail_trusted[best_bin]), 1.0), 9)

    def _score_moments(self, candidates: np.ndarray) -> np.ndarray:
        """Return mean(s(1 - s) x x') per candidate and sample, with a row of mean(s) appended."""

        def sum_moments(x: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.vstack(
                        [(x.T * (s * (1 - s))) @ x, np.full(_N_COEFFICIENTS, s.sum())]
                    )
                    for s in _sigmoid(candidates @ x.T)
                ]
            )

        return self._means(
            sum_moments, (len(candidates), _N_COEFFICIENTS + 1, _N_COEFFICIENTS)
        ).swapaxes(0, 1)

    def _assess(self, weights: np.ndarray, moments: np.ndarray, prior: float):
        """Return the risk at ``weights``, the weights, and a natural-gradient step from them."""
        (score_all, score_trusted), (grad_all, grad_trusted) = (
            moments[:, -1, 0],
            moments[:, -2],
        )
        pos_risk = prior * (1 - score_trusted) + self._penalty @ weights**2 / 2
        pos_grad = self._penalty * weights - prior * grad_trusted
        neg_risk = score_all - prior * score_trusted
        neg_grad = grad_all - prior * grad_trusted

        # Descend on the negative-class risk only as far as it is expected to stay above zero.
        curvature = moments[0, :-1] + np.diag(self._penalty)
        pos_step, neg_step = -np.linalg.solve(
            curvature, np.array([pos_grad, neg_grad]).T
        ).T
        neg_step_scale = (neg_risk + neg_grad @ pos_step) / max(
            -neg_grad @ neg_step, 1e-18
        )
        step = pos_step + np.clip(neg_step_scale, 0, 1) * neg_step
        return pos_risk + max(neg_risk, 0), weights, step


def _sum_by_sample(table: DataFrame, agg_fn, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``agg_fn(statistics)`` over all rows and, separately, over the trusted rows."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        x = _add_intercept_column(_statistics_matrix(batch["statistics"]))
        return np.array([agg_fn(x), agg_fn(x[np.flatnonzero(batch["trusted"])])])

    return sum_over_batches(table, aggregate_batch, (2, *shape))


def _compute_statistics(documents: DataFrame) -> DataFrame:
    statistics_udf = make_text_udf(_statistics_lists, "array<float>")
    return documents.select("doc_id", statistics_udf("text").alias("statistics"))


def _statistics_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _statistics_lists(texts: pa.Array) -> pa.ListArray:
    values = text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS), values.ravel()
    )


def _add_intercept_column(statistics: np.ndarray) -> np.ndarray:
    return np.column_stack([statistics, np.ones(len(statistics))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
