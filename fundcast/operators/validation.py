"""Data quality checks for exported rows that preparation silently drops or repairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions import cleaning
from fundcast.operators.preparation import cast_numbers, derive_features, repair_codes
from fundcast.schemas import RAW_COLUMNS


def _is_invalid_int(col_name: str) -> Column:
    return cleaning.parse_int_or_null(F.col(col_name)).isNull()


def get_validation_rules() -> dict[str, Column]:
    """Return the failure conditions for raw rows, in reporting order. None evaluates to null."""
    project_id = F.col("project_id")
    country = F.col("country")
    return {
        "missing_id": project_id.isNull() | (project_id == ""),
        "missing_text": F.isnull("name")
        | F.isnull("description")
        | F.isnull("keywords"),
        "bad_goal": _is_invalid_int("goal"),
        "bad_country": country.isNull() | cleaning.is_shifted(country),
        "bad_currency": cleaning.valid_currency_or_null(F.col("currency")).isNull(),
        "bad_time": (
            _is_invalid_int("deadline")
            | _is_invalid_int("created_at")
            | _is_invalid_int("launched_at")
        ),
        "bad_outcome": ~cleaning.is_valid_label(
            cleaning.parse_int_or_null(F.col("final_status"))
        ),
    }


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated failed rules, or an empty string for a valid row."""
    violations = [
        F.when(condition, reason)
        for reason, condition in get_validation_rules().items()
    ]
    return raw_df.withColumn("reasons", F.concat_ws(",", *violations))


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return one row counting the rows preparation drops and the kept rows it repairs or imputes."""
    unimputed_df = derive_features(repair_codes(cast_numbers(raw_df)))
    has_valid_label = cleaning.is_valid_label(F.col("final_status"))
    repair_conditions = {
        "n_country_repaired": cleaning.is_shifted(F.col("country")),
        "n_country_null": F.isnull("country2"),
        "n_currency_filled": F.isnull("currency2"),
        "n_goal_filled": F.isnull("goal"),
        "n_text_filled": get_validation_rules()["missing_text"],
        "n_days_missing": F.isnull("days_campaign"),
        "n_hours_missing": F.isnull("hours_prep"),
    }
    return unimputed_df.agg(
        F.count("*").alias("n_raw"),
        F.count_if(has_valid_label).alias("n_kept"),
        F.count_if(~has_valid_label).alias("n_dropped"),
        *(
            F.count_if(has_valid_label & condition).alias(name)
            for name, condition in repair_conditions.items()
        ),
    )


def compare_csv_read_modes(
    files_df: DataFrame, lines_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Compare line-by-line and RFC 4180 parsing counts for each ``file_id`` in ``files_df``.

    ``lines_df`` must include ``n_fields``. Lines with too few or too many fields are malformed.
    """
    is_labelled = ~get_validation_rules()["bad_outcome"]
    n_fields = F.col("n_fields")
    line_counts = lines_df.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(n_fields < len(RAW_COLUMNS)).alias("n_short"),
        F.count_if(n_fields > len(RAW_COLUMNS)).alias("n_long"),
        F.count_if(is_labelled).alias("n_labelled_lines"),
    )
    record_counts = records_df.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_labelled).alias("n_labelled_records"),
    )
    count_cols = [
        "n_lines",
        "n_short",
        "n_long",
        "n_records",
        "n_labelled_lines",
        "n_labelled_records",
    ]
    return (
        files_df.select("file_id")
        .distinct()
        .join(line_counts, "file_id", "left")
        .join(record_counts, "file_id", "left")
        .fillna(0)
        .select("file_id", *count_cols)
    )
