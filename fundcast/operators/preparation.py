"""Transformations from the raw export to the prepared table.

Every step is a row-level transformation, so the whole chain runs in one stage without a shuffle
and works unchanged on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fundcast import schemas
from fundcast.functions import cleaning
from fundcast.settings import OUTCOMES

_FILLED_COLUMNS = ("goal", "currency2", "days_campaign", "hours_prep", "text")


def cast_numbers(
    df: DataFrame, columns: Sequence[str] = schemas.NUMBER_COLUMNS
) -> DataFrame:
    """Cast ``columns`` to integers, skipping absent columns. Unparseable values become null."""
    existing = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: cleaning.parse_int_or_null(F.col(name)) for name in existing}
    )


def filter_labelled(typed_df: DataFrame) -> DataFrame:
    """Keep campaigns labelled as failed or successful."""
    return typed_df.filter(F.col("final_status").isin(*OUTCOMES))


def repair_codes(df: DataFrame) -> DataFrame:
    """Add ``country2`` (recovered from shifted rows) and ``currency2`` (null if invalid)."""
    country = F.col("country")
    currency = F.col("currency")
    return df.withColumns(
        {
            "country2": cleaning.repair_country(country, currency),
            "currency2": cleaning.valid_currency_or_null(currency),
        }
    )


def derive_features(typed_df: DataFrame) -> DataFrame:
    """Add ``days_campaign``, ``hours_prep`` and ``text``; each is null if any of its inputs is."""
    return typed_df.withColumns(
        {
            "days_campaign": cleaning.days_between(
                F.col("launched_at"), F.col("deadline")
            ),
            "hours_prep": cleaning.hours_between(
                F.col("created_at"), F.col("launched_at")
            ),
            "text": cleaning.concat_lowercase(
                F.col("name"), F.col("description"), F.col("keywords")
            ),
        }
    )


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill numeric nulls with -1 and string nulls with ``unknown``; keep NaN and empty strings."""
    fill_exprs = {}
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, NumericType):
            fill_value = F.lit(cleaning.MISSING_NUMBER).cast(data_type)
        elif isinstance(data_type, StringType):
            fill_value = F.lit(cleaning.MISSING_TEXT)
        else:
            raise TypeError(
                f"{name} is a {data_type.simpleString()}, which has no missing marker"
            )
        fill_exprs[name] = F.coalesce(name, fill_value)
    return df.withColumns(fill_exprs)


def prepare_typed(typed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform every typed row to the prepared schema, including ``final_status`` if present.

    Only the prepared columns and ``keep`` are selected, which prevents target leakage from
    columns that are only known after a campaign ends.
    """
    filled_df = fill_missing(derive_features(repair_codes(typed_df)), _FILLED_COLUMNS)
    prepared_columns = [
        name for name in schemas.PREPARED.names if name in filled_df.columns
    ]
    return filled_df.select(*prepared_columns, *keep)


def prepare_finished(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prepare the labelled campaigns in a raw export for training."""
    return prepare_typed(filter_labelled(cast_numbers(raw_df)), keep)


def prepare_pending(raw_df: DataFrame) -> DataFrame:
    """Prepare unlabelled campaigns for scoring using the training transforms, keeping all rows."""
    return prepare_typed(cast_numbers(raw_df))
