"""Queries that profile the raw and prepared tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.cleaning import MISSING_NUMBER, SHIFTED_FLAG
from fundcast.operators import profiling
from fundcast.operators.preparation import cast_numbers
from fundcast.plans import sql
from fundcast.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES, RAW_COLUMNS
from fundcast.sources.catalog import load, table_path

_CODE_COLUMNS = ("disable_communication", "country", "currency")
_LATE_NUMBER_COLUMNS = ("deadline", "state_changed_at", "backers_count", "final_status")

_SUMMARY_SQL = """
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, max(value) AS max_value"""


def _load_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numbers(load(spark, data_dir, "campaigns_raw"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored schemas and row counts of the raw and prepared tables to check a load."""
    profile_dfs = [
        profiling.describe_schema(
            spark.read.parquet(table_path(data_dir, table_name))
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name in ("campaigns_raw", "campaigns_prepared")
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type,
           (count(*) OVER ())::INT AS n_columns, (SELECT count(*) FROM {table_name}) AS n_rows
    FROM information_schema.columns WHERE table_name = '{table_name}'"""
    for table_name in ("campaigns_raw", "campaigns_prepared")
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the raw export, including unparseable numbers."""
    return profiling.count_nulls(_load_typed_export(spark, data_dir))


NULL_PROFILE_SQL = f"""
    SELECT {", ".join(f"sum(({name} IS NULL)::INT)::BIGINT AS {name}" for name in RAW_COLUMNS)}
    FROM {sql.TYPED}"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max of the raw goal, backer count and outcome."""
    columns = ["goal", "backers_count", "final_status"]
    return profiling.describe_numbers(
        _load_typed_export(spark, data_dir), columns
    ).drop("n_missing")


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_SUMMARY_SQL} FROM (SELECT {name} AS value FROM {sql.TYPED})"
    for name in ("goal", "backers_count", "final_status")
)


def describe_features_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for goal, campaign duration and preparation time by outcome."""
    prepared_df = load(spark, data_dir, "campaigns_prepared")
    return profiling.describe_numbers(
        prepared_df, NUMERIC_FEATURES, ["final_status"], MISSING_NUMBER
    )


DESCRIBE_FEATURES_BY_OUTCOME_SQL = " UNION ALL ".join(f"""
    SELECT final_status, '{name}' AS column_name, count(*) - count(value) AS n_missing,
           {_SUMMARY_SQL}
    FROM (SELECT final_status, nullif({name}, -1)::DOUBLE AS value FROM campaigns_prepared)
    GROUP BY final_status""" for name in NUMERIC_FEATURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of the export columns where junk and shifted fields show."""
    limits = dict.fromkeys(_CODE_COLUMNS + _LATE_NUMBER_COLUMNS, 20)
    return profiling.get_top_values(_load_typed_export(spark, data_dir), limits)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           (row_number() OVER (ORDER BY count(*) DESC, {name} NULLS FIRST))::INT AS place,
           {name}::VARCHAR AS column_value, count(*) AS n_rows
    FROM {sql.TYPED} GROUP BY {name} QUALIFY place <= 20"""
    for name in _CODE_COLUMNS + _LATE_NUMBER_COLUMNS
)

_FEATURE_LIMITS = {
    "final_status": 20,
    "days_campaign": 20,
    "hours_prep": 20,
    "goal": 200,
}


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the most frequent goals, durations and preparation times."""
    return profiling.get_top_values(
        load(spark, data_dir, "campaigns_prepared"), _FEATURE_LIMITS
    )


FEATURE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           (row_number() OVER (ORDER BY count(*) DESC, {name}))::INT AS place,
           {name}::DOUBLE AS column_value, count(*) AS n_rows
    FROM campaigns_prepared GROUP BY {name} QUALIFY place <= {limit}"""
    for name, limit in _FEATURE_LIMITS.items()
)


def country_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent country/currency pairs before and after repair."""
    return profiling.get_top_code_pairs(
        load(spark, data_dir, "campaigns_raw"), limit=50
    )


COUNTRY_CURRENCY_COUNTS_SQL = f"""
    SELECT stage, (row_number() OVER (
               PARTITION BY stage
               ORDER BY count(*) DESC, country NULLS FIRST, currency NULLS FIRST))::INT AS place,
           country, currency, count(*) AS n_rows
    FROM (SELECT 'raw' AS stage, country, currency FROM campaigns_raw
          UNION ALL SELECT 'repaired', {sql.COUNTRY}, {sql.CURRENCY} FROM campaigns_raw)
    GROUP BY stage, country, currency QUALIFY place <= 50"""


def false_country_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currency values where country is a shifted boolean, to justify the repair rule."""
    is_shifted = F.col("country").isin(SHIFTED_FLAG, SHIFTED_FLAG.lower())
    shifted_df = load(spark, data_dir, "campaigns_raw").filter(is_shifted)
    return profiling.get_top_combinations(shifted_df, "country", ["currency"], limit=50)


FALSE_COUNTRY_CURRENCIES_SQL = """
    SELECT country, (row_number() OVER (
               PARTITION BY country ORDER BY count(*) DESC, currency NULLS FIRST))::INT AS place,
           currency, count(*) AS n_rows
    FROM campaigns_raw WHERE country IN ('False', 'false')
    GROUP BY country, currency QUALIFY place <= 50"""


def distinct_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct raw deadlines in epoch seconds; unparseable values yield a single null."""
    return _load_typed_export(spark, data_dir).select("deadline").distinct()


DISTINCT_DEADLINES_SQL = f"SELECT DISTINCT deadline FROM {sql.TYPED}"


def repeated_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the raw export, distinguishing exact duplicates from conflicts."""
    return profiling.find_duplicate_keys(
        load(spark, data_dir, "campaigns_raw"), "project_id"
    )


REPEATED_CAMPAIGN_IDS_SQL = """
    SELECT project_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions
    FROM (SELECT *, count(*) AS copies FROM campaigns_raw GROUP BY ALL)
    WHERE project_id IS NOT NULL GROUP BY project_id HAVING n_rows > 1"""


def success_by_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign count, success rate and mean goal for each country/currency pair."""
    return profiling.compute_success_rates(
        load(spark, data_dir, "campaigns_prepared"), CATEGORY_FEATURES
    )


SUCCESS_BY_COUNTRY_CURRENCY_SQL = """
    SELECT country2, currency2, count(*) AS n_rows, sum(final_status)::BIGINT AS n_successful,
           avg(final_status) AS success_rate, avg(nullif(goal, -1)) AS mean_goal
    FROM campaigns_prepared GROUP BY ALL"""
