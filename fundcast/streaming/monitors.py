"""Daily quality metrics for the update feed and the score log.

Redelivered rows must be deduplicated however late they arrive, so these streams have no watermark.
The on-disk state store retains every ID along with the few columns that the metrics need.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fundcast import schemas
from fundcast.functions import metrics
from fundcast.functions.cleaning import is_shifted
from fundcast.operators.evaluation import confusion_summary, filter_valid_scores
from fundcast.operators.validation import get_validation_rules
from fundcast.schemas import BIGINT, DOUBLE
from fundcast.sources.versioned import VersionedTable
from fundcast.streaming.arrivals import FileStreamSource, deduplicate_stream

_QUALITY_COUNT_COLUMNS = (
    "n_updates",
    "n_false_country",
    "n_bad_currency",
    "n_bad_goal",
    "n_missing_text",
    "n_labelled",
)
_MODEL_DATE_KEY = ("model_id", "score_date")


def daily_quality(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of update and validation failure counts per export date.

    The table is small, so it is compacted on every commit.
    """
    schema = schemas.build_schema(
        export_date=DateType(), **dict.fromkeys(_QUALITY_COUNT_COLUMNS, BIGINT)
    )

    def merge_counts(df: DataFrame) -> DataFrame:
        return _sum_counts(df, ["export_date"], _QUALITY_COUNT_COLUMNS)

    return VersionedTable(spark, path, schema, merge_counts, max_deltas=0)


def monitor_data_quality(
    spark: SparkSession, source: FileStreamSource, output_path: str
) -> DataFrame:
    """Update ``daily_quality`` at ``output_path`` from the update feed and return its rows."""
    rules = get_validation_rules()
    count_conditions = {
        "n_updates": F.lit(True),
        "n_false_country": is_shifted(F.col("country")),
        "n_bad_currency": rules["bad_currency"],
        "n_bad_goal": rules["bad_goal"],
        "n_missing_text": rules["missing_text"],
        "n_labelled": ~rules["bad_outcome"],
    }
    flags = source.read(spark, schemas.UPDATES).select(
        "update_id",
        F.col("exported_at").cast("date").alias("export_date"),
        *(
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    table = daily_quality(spark, output_path)
    source.add_to(deduplicate_stream(flags), table)
    return table.read()


def daily_confusion(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of confusion matrix counts and weighted F1 per model and day.

    The table is small, so it is compacted on every commit.
    """
    count_fields = dict.fromkeys(metrics.CONFUSION_CELLS, BIGINT)
    schema = schemas.build_schema(
        model_id=BIGINT, score_date=DateType(), **count_fields, f1=DOUBLE
    )

    def merge_counts(df: DataFrame) -> DataFrame:
        return _sum_counts(df, _MODEL_DATE_KEY, list(count_fields)).withColumn(
            "f1", metrics.weighted_f1()
        )

    return VersionedTable(spark, path, schema, merge_counts, max_deltas=0)


def monitor_model_quality(
    spark: SparkSession, source: FileStreamSource, output_path: str
) -> DataFrame:
    """Update ``daily_confusion`` at ``output_path`` from the score log and return its rows."""
    valid_scores = (
        filter_valid_scores(source.read(spark, schemas.SCORES))
        .withColumn("score_date", F.col("scored_at").cast("date"))
        .select("score_id", *_MODEL_DATE_KEY, "final_status", "probability")
    )
    table = daily_confusion(spark, output_path)
    source.add_to(
        deduplicate_stream(valid_scores),
        table,
        partial(confusion_summary, by=_MODEL_DATE_KEY),
    )
    return table.read()


def _sum_counts(
    df: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*by).agg(*(F.sum(name).alias(name) for name in count_columns))
