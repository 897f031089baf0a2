"""Profiling job: inspect a raw export before applying cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from fundcast import schemas
from fundcast.operators import profiling
from fundcast.operators.preparation import cast_numbers
from fundcast.operators.validation import audit_cleaning
from fundcast.sources.exports import read_export

_CODE_COLUMNS = ("disable_communication", "country", "currency")


def profile_export(
    spark: SparkSession, export_path: str, file_format: str = "csv", top_n: int = 20
) -> dict[str, DataFrame]:
    """Return an export's summary tables keyed by title; ``top_n`` limits the top-value lists."""
    raw_df = read_export(spark, export_path, file_format)
    typed_df = cast_numbers(raw_df)
    limits = dict.fromkeys(_CODE_COLUMNS + schemas.NUMBER_COLUMNS, top_n)
    return {
        "columns": profiling.describe_schema(typed_df),
        "nulls": profiling.count_nulls(typed_df),
        "numbers": profiling.describe_numbers(typed_df, schemas.NUMBER_COLUMNS),
        "frequent values": profiling.get_top_values(typed_df, limits).orderBy(
            "column_name", "place"
        ),
        "code pairs": profiling.get_top_code_pairs(raw_df, top_n).orderBy(
            "stage", "place"
        ),
        "cleaning": audit_cleaning(raw_df),
    }
