"""Exact data profiling. Each function scans its input once, regardless of the column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundcast.functions.cleaning import MISSING_NUMBER
from fundcast.functions.hashing import row_digest
from fundcast.operators.preparation import repair_codes
from fundcast.operators.relational import count_rows, stack_columns, get_top_n_per_group


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and type, plus total column and row counts."""
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return count_rows(df).select(
        F.inline(F.array(*columns)), F.lit(len(columns)).alias("n_columns"), "n_rows"
    )


def null_count_exprs(columns: Sequence[str]) -> list[Column]:
    """Build a null-count aggregate per column, aliased to its name. Empty input yields null."""
    return [F.sum(F.isnull(name).cast("bigint")).alias(name) for name in columns]


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*null_count_exprs(df.columns))


def describe_numbers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    marker: float | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per group and column.

    Nulls and values equal to ``marker`` count toward ``n_missing`` and are otherwise excluded.
    """

    def stats_expr(name: str) -> Column:
        value = (
            F.col(name)
            if marker is None
            else F.when(F.col(name) != marker, F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(value)).alias("n_missing"),
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = df.groupBy(*by).agg(
        F.array(*map(stats_expr, columns)).alias("summaries")
    )
    return summaries.select(*by, F.inline("summaries"))


def get_top_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """The most frequent values of several columns; ``limits`` says how many of each.

    Null is a value. Ties go to null, then to the smaller number or the earlier text.
    ``column_value`` is a double if all the columns are numeric, else text.
    """
    numeric_columns = [
        name for name in limits if isinstance(df.schema[name].dataType, NumericType)
    ]
    value_type = "double" if len(numeric_columns) == len(limits) else "string"
    name = F.col("column_name")
    value = F.col("column_value")
    counts = count_rows(stack_columns(df, list(limits), value_type), name, value)

    numeric_value = F.when(name.isin(numeric_columns), value.try_cast("double"))
    order_by = [F.desc("n_rows"), numeric_value, value]
    column_limit = F.create_map(
        *(F.lit(item) for pair in limits.items() for item in pair)
    )[name]
    return (
        get_top_n_per_group(counts, ["column_name"], order_by, max(limits.values()))
        .filter(F.col("place") <= column_limit)
        .select(name, "place", value, "n_rows")
    )


def get_top_combinations(
    df: DataFrame, by: str, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the most frequent combinations of ``columns`` per ``by`` group.

    Ties are broken in ascending order, nulls first.
    """
    counts = count_rows(df, by, *columns)
    ranked = get_top_n_per_group(counts, [by], [F.desc("n_rows"), *columns], limit)
    return ranked.select(by, "place", *columns, "n_rows")


def get_top_code_pairs(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent country/currency pairs at the ``raw`` and ``repaired`` stages."""
    before = F.lit("raw"), "country", "currency"
    after = F.lit("repaired"), "country2", "currency2"
    stack_expr = F.stack(F.lit(2), *before, *after).alias(
        "stage", "country", "currency"
    )
    code_pairs = repair_codes(raw_df).select(stack_expr)
    return get_top_combinations(code_pairs, "stage", ["country", "currency"], limit)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total and distinct row counts."""
    versions = count_rows(df.filter(F.isnotnull(key)), key, row_digest(df))
    return (
        versions.groupBy(key)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def compute_success_rates(prepared_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute campaign count, success count, success rate and mean non-missing goal per group."""
    n_successful = F.count_if(F.col("final_status") == 1)
    return prepared_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        n_successful.alias("n_successful"),
        (n_successful / F.count("*")).alias("success_rate"),
        F.avg(F.when(F.col("goal") != MISSING_NUMBER, F.col("goal"))).alias(
            "mean_goal"
        ),
    )
