"""Feature drift detection between training data and the campaigns to be scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.cleaning import MISSING_NUMBER
from fundcast.operators.relational import count_rows, stack_columns
from fundcast.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES

_DECILES = [i / 10 for i in range(1, 10)]

# Categories below this fraction of the baseline rows are grouped into one bin.
_RARE_SHARE = 0.005

# Added to every proportion to keep the PSI finite when a bin is empty in one dataset.
_SMOOTHING = 0.001


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature of prepared campaigns.

    PSI sums (p - q) * ln(p / q) over the bins, where p and q are a bin's proportions of
    ``current`` and ``baseline``. Values below 0.1 are commonly considered stable, and values above
    0.25 suggest retraining. It is null if either input is empty.

    Numeric features are binned at the baseline's approximate deciles. Each boundary value gets its
    own bin, since round values are very common, as does the missing-value sentinel. Each frequent
    category is a bin; rare and unseen categories share one. ``unseen_share`` is the fraction of
    current rows whose category or numeric bin is absent from the baseline.
    """
    numeric = {name: F.col(name) for name in NUMERIC_FEATURES} | {
        "text_length": F.length("text")
    }
    non_missing = (F.when(col != MISSING_NUMBER, col) for col in numeric.values())
    deciles = (F.percentile_approx(col, _DECILES) for col in non_missing)
    n_baseline, *splits = baseline.agg(F.count("*"), *deciles).first()
    bins = {
        name: _bin_index(col, edges or [])
        for (name, col), edges in zip(numeric.items(), splits)
    }

    def bin_and_unpivot(df: DataFrame, is_new: bool) -> DataFrame:
        binned = df.withColumns({**bins, "is_new": F.lit(is_new)})
        return stack_columns(
            binned, [*bins, *CATEGORY_FEATURES], "string", keep=["is_new"]
        )

    feature = F.col("column_name")
    p = F.col("p")
    q = F.col("q")
    is_rare = feature.isin(*CATEGORY_FEATURES) & (F.coalesce(q, F.lit(0)) < _RARE_SHARE)
    proportions = (
        bin_and_unpivot(baseline, False)
        .union(bin_and_unpivot(current, True))
        .groupBy(feature, "column_value")
        .agg(F.count_if("is_new").alias("p"), F.count_if(~F.col("is_new")).alias("q"))
        .withColumn("p", F.try_divide(p, count_rows(current).scalar()))
        .withColumn("q", F.try_divide(q, F.lit(n_baseline)))
        .groupBy(feature, F.when(~is_rare, F.struct("column_value")))
        .agg(
            F.sum(p).alias("p"),
            F.sum(q).alias("q"),
            F.sum(p * (q == 0).cast("int")).alias("unseen"),
        )
    )
    return proportions.groupBy(feature.alias("feature")).agg(
        F.count("*").alias("n_bins"),
        F.sum("unseen").alias("unseen_share"),
        F.sum((p - q) * F.log((p + _SMOOTHING) / (q + _SMOOTHING))).alias(
            "stability_index"
        ),
    )


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return a bin index that increases at and after each edge, or null for a missing value."""
    signs = (F.signum(value.cast("double") - edge) for edge in set(edges))
    return F.when(value != MISSING_NUMBER, sum(signs, F.lit(0)).cast("int"))
