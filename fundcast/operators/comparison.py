"""Model comparison based on logged scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions import metrics
from fundcast.functions.cleaning import parse_int_or_null
from fundcast.operators.evaluation import (
    confusion_summary,
    filter_valid_scores,
    with_prediction,
)
from fundcast.operators.relational import (
    count_rows,
    get_first_per_key,
    get_last_per_key,
)
from fundcast.operators.updates import latest_updates

_SCORE_KEY = ("model_id", "project_id")
_SCORE_ORDER = ("scored_at", "score_id")


def rank_candidates(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each candidate run's hyperparameters and F1, flagging the best with ``is_best``.

    F1 is compared at 12 decimal places; ties are broken by ascending ``reg_param``, ``vocab_size``
    and ``model_id``. A candidate with no valid scores has a null F1 and is never flagged.
    """
    model_metrics = confusion_summary(filter_valid_scores(scores), ["model_id"])
    rank_window = Window.partitionBy("stage").orderBy(
        F.round("f1", 12).desc_nulls_last(), "reg_param", "vocab_size", "model_id"
    )
    return (
        runs.filter(F.col("stage") == "candidate")
        .join(model_metrics, "model_id", "left")
        .select(
            "model_id",
            "reg_param",
            "vocab_size",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            "f1",
            (F.isnotnull("f1") & (F.row_number().over(rank_window) == 1)).alias(
                "is_best"
            ),
        )
    )


def compare_models_pairwise(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Count correct and incorrect predictions per pair of ``models`` on campaigns both scored.

    Uses each model's latest valid score per campaign. Campaigns are pre-aggregated by their
    pattern of correct and incorrect predictions (one entry per model), so model pairs are
    generated once per distinct pattern rather than once per campaign.
    """
    predictions = (
        with_prediction(filter_valid_scores(scores))
        .filter(F.isnotnull("project_id"))
        .join(models.select("model_id"), "model_id", "left_semi")
        .withColumn("right", F.col("prediction") == F.col("final_status"))
        .select(*_SCORE_KEY, *_SCORE_ORDER, "right")
    )
    campaigns = (
        get_last_per_key(predictions, _SCORE_KEY, _SCORE_ORDER)
        .groupBy("project_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_id", "right"))).alias(
                "verdicts"
            )
        )
    )
    remaining_results = F.slice("verdicts", F.col("position") + 2, F.size("verdicts"))
    model_pairs = (
        count_rows(campaigns, "verdicts")
        .select("*", F.posexplode("verdicts").alias("position", "a"))
        .select("n_rows", "a", F.explode(remaining_results).alias("b"))
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    cases = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return model_pairs.groupBy(
        F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")
    ).agg(
        F.sum("n_rows").alias("n_campaigns"),
        *(
            metrics.total(F.when(cond, F.col("n_rows"))).alias(name)
            for name, cond in cases.items()
        ),
    )


def evaluate_first_scores(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute confusion counts and F1 using each model's first score per campaign.

    Labels come from each campaign's latest update; campaigns without one count as unresolved.
    Both sides are deduplicated by key before the join to avoid skew from hot campaigns.
    """
    scored = scores.filter(
        F.isnotnull("project_id") & metrics.is_probability(F.col("probability"))
    )
    first_scores = get_first_per_key(
        scored.select(*_SCORE_KEY, *_SCORE_ORDER, "probability"),
        _SCORE_KEY,
        _SCORE_ORDER,
    )
    outcomes = latest_updates(
        updates.select("project_id", "exported_at", "update_id", "final_status")
    ).select(
        "project_id", parse_int_or_null(F.col("final_status")).alias("final_status")
    )

    summary = confusion_summary(
        first_scores.join(outcomes, "project_id", "left"), ["model_id"]
    )
    n_resolved = sum(F.col(cell) for cell in metrics.CONFUSION_CELLS)
    return summary.select(
        "model_id",
        F.col("n_rows").alias("n_campaigns"),
        (F.col("n_rows") - n_resolved).alias("n_unresolved"),
        *metrics.CONFUSION_CELLS,
        "f1",
    )
