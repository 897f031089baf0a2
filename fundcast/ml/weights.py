"""Export a logistic regression model as a table of named weights, and score campaigns with it.

The table has the columns ``kind``, ``feature``, ``idf`` and ``weight``. A campaign's margin is the
sum of weight times feature value, where the value depends on the kind: term frequency times
``idf`` for a ``term``; the named column's value for a ``number``; 1 for the matching ``country``
and ``currency``; and 1 for the ``intercept``.
"""

from collections.abc import Callable, Collection
from functools import partial
from itertools import zip_longest

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.functions import text, vectors
from fundcast.functions.metrics import CONFUSION_CELLS, sigmoid, total
from fundcast.ml.classifier import classifier_stage, feature_stage
from fundcast.operators.categories import KINDS
from fundcast.operators.evaluation import with_prediction
from fundcast.operators.relational import count_rows
from fundcast.operators.roc import compute_classification_metrics
from fundcast.operators.terms import drop_stop_words, with_term_vector
from fundcast.sources.tables import create_small_dataframe
from fundcast.sources.workspace import checkpoint_dataframe, scratch_table

# The log-odds of success are the sum of these columns.
MARGIN_PARTS = ("text_margin", "number_margin", "category_margin", "intercept")

# Maximum model size to broadcast, and the estimated size per weight excluding its feature name.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_WEIGHT = 48


def export_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Convert a fitted logistic model to a weights table that gives the same probabilities.

    One-hot encoding drops the least frequent country and currency. They are exported with weight 0
    so that scoring does not treat them as unseen.
    """
    feature_model = feature_stage(model)
    classifier = classifier_stage(model)
    coefficients = classifier.coefficients.toArray()
    slot_rows = list(
        zip_longest(range(len(coefficients)), feature_model.getIdf(), coefficients)
    )
    slot_weights_df = feature_model.slots().join(
        create_small_dataframe(spark, slot_rows, "slot int, idf double, weight double"),
        "slot",
    )
    baseline_rows = [
        (KINDS[column], label, None, 0.0)
        for column, label in feature_model.labels.rarest().collect()
    ]
    extra_rows = [
        *baseline_rows,
        ("intercept", "intercept", None, classifier.intercept),
    ]
    return create_small_dataframe(spark, extra_rows, schemas.MODEL_WEIGHTS).unionByName(
        slot_weights_df.drop("slot")
    )


def score_with_weights(
    prepared: DataFrame,
    weights_df: DataFrame,
    stop_words: Collection[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``skipped``, the ``MARGIN_PARTS``, ``probability`` and ``prediction`` to every campaign.

    Campaigns whose country or currency is not in the model are skipped and get a null probability.

    If the category and contributing term weights fit within ``max_broadcast_bytes``, they are
    broadcast to avoid a shuffle. Larger models use regular joins.
    """
    return build_weights_scorer(weights_df, stop_words, max_broadcast_bytes)(prepared)


def build_weights_scorer(
    weights_df: DataFrame,
    stop_words: Collection[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``score_with_weights`` function, e.g. for scoring micro-batches.

    The model size is estimated only once, when the scorer is built.
    """
    kind = F.col("kind")
    feature = F.col("feature")
    weight = F.col("weight")
    is_broadcast_weight = kind.isin(*KINDS.values()) | _is_contributing_term()
    summary = weights_df.agg(
        total(
            F.when(is_broadcast_weight, F.octet_length(feature) + _BYTES_PER_WEIGHT)
        ).alias("n_bytes"),
        total(F.when(kind == "intercept", weight)).alias("intercept"),
        *(
            total(F.when((kind == "number") & (feature == name), weight)).alias(name)
            for name in schemas.NUMERIC_FEATURES
        ),
    ).first()
    can_broadcast = summary.n_bytes <= max_broadcast_bytes
    effects = _get_term_contributions(weights_df, stop_words)
    if can_broadcast:
        add_text_margin = partial(
            _text_margin_by_lookup, effects.toArrow().sort_by("term")
        )
    else:
        add_text_margin = partial(_text_margin_by_join, effects)

    def score(prepared: DataFrame) -> DataFrame:
        df = add_text_margin(prepared)
        for column in KINDS:
            lookup_df = _get_category_weights(weights_df, column)
            df = df.join(
                F.broadcast(lookup_df) if can_broadcast else lookup_df, column, "left"
            )

        number_margin = sum(
            F.col(name) * summary[name] for name in schemas.NUMERIC_FEATURES
        )
        category_margin = F.col("_country2_weight") + F.col("_currency2_weight")
        margins_df = df.select(
            *prepared.columns,
            category_margin.isNull().alias("skipped"),
            "text_margin",
            number_margin.alias("number_margin"),
            category_margin.alias("category_margin"),
            F.lit(summary.intercept).alias("intercept"),
        )
        margin = sum(F.col(name) for name in MARGIN_PARTS)
        return with_prediction(margins_df.withColumn("probability", sigmoid(margin)))

    return score


def evaluate_weights(
    prepared: DataFrame, weights_df: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Evaluate a weights table on labelled campaigns.

    Returns one row with the scored and skipped counts, confusion matrix, F1 and exact AUC.
    """
    scored_df = score_with_weights(prepared, weights_df, stop_words)
    with scratch_table(
        scored_df.select("skipped", "final_status", "probability")
    ) as staged_df:
        report_df = compute_classification_metrics(
            staged_df.filter(~F.col("skipped"))
        ).select(
            F.col("n_rows").alias("n_scored"),
            count_rows(staged_df.filter("skipped")).scalar().alias("n_skipped"),
            *CONFUSION_CELLS,
            "f1",
            "auc",
        )
        return checkpoint_dataframe(report_df)


def count_skip_reasons(prepared: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Count skipped campaigns by the first matching skip reason and the label that caused it.

    Rows are aggregated by country and currency before the join to avoid skew from a hot key.
    """
    pair_counts_df = count_rows(prepared, *KINDS)
    for column in KINDS:
        pair_counts_df = pair_counts_df.join(
            _get_category_weights(weights_df, column), column, "left"
        )

    def build_reason(reason: str, column: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.col(column).alias("label"))

    skip_reason = (
        F.when(F.isnull("country2"), build_reason("null_country", "country2"))
        .when(F.isnull("_country2_weight"), build_reason("unseen_country", "country2"))
        .when(
            F.isnull("_currency2_weight"), build_reason("unseen_currency", "currency2")
        )
    )
    return (
        pair_counts_df.withColumn("finding", skip_reason)
        .filter(F.isnotnull("finding"))
        .groupBy("finding.reason", "finding.label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("row_share", F.col("n_rows") / count_rows(prepared).scalar())
    )


def _get_category_weights(weights_df: DataFrame, column: str) -> DataFrame:
    return weights_df.filter(F.col("kind") == KINDS[column]).select(
        F.col("feature").alias(column), F.col("weight").alias(f"_{column}_weight")
    )


def _is_contributing_term() -> Column:
    """Return a predicate matching terms that are valid tokens and have a non-zero contribution."""
    is_token = F.col("feature").rlike(rf"\A{text.TOKEN_PATTERN}\z")
    return (
        (F.col("kind") == "term") & (F.col("idf") * F.col("weight") != 0.0) & is_token
    )


def _get_term_contributions(
    weights_df: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the per-occurrence contribution of each ``term`` that can affect the margin."""
    effects = weights_df.filter(_is_contributing_term()).select(
        F.col("feature").alias("term"), (F.col("idf") * F.col("weight")).alias("effect")
    )
    return drop_stop_words(effects, stop_words)


def _text_margin_by_lookup(effects: pa.Table, prepared: DataFrame) -> DataFrame:
    lookup = effects.to_pydict()
    weighted_df = with_term_vector(
        prepared, "_effects", lookup["term"], lookup["effect"]
    )
    margin = vectors.array_sum(vectors.stored_values(F.col("_effects")))
    return weighted_df.select(*prepared.columns, margin.alias("text_margin"))


def _text_margin_by_join(effects: DataFrame, prepared: DataFrame) -> DataFrame:
    """Compute the margin once per distinct text. AQE handles skew from common terms and texts."""
    hashed_df = prepared.withColumn("_text_digest", F.unhex(F.sha2("text", 256)))
    margins_df = checkpoint_dataframe(
        hashed_df.select("_text_digest", "text")
        .distinct()
        .select("_text_digest", F.explode(text.tokens(F.col("text"))).alias("term"))
        .join(effects, "term")
        .groupBy("_text_digest")
        .agg(F.sum("effect").alias("text_margin"))
    )
    return hashed_df.join(margins_df, "_text_digest", "left").fillna(
        {"text_margin": 0.0}
    )
