"""Streaming jobs that prepare and score campaigns and track their latest state."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fundcast import schemas
from fundcast.ml.weights import MAX_BROADCAST_BYTES, build_weights_scorer
from fundcast.operators import preparation
from fundcast.operators.evaluation import with_prediction
from fundcast.operators.updates import latest_updates
from fundcast.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP
from fundcast.settings import THRESHOLD
from fundcast.sources.versioned import VersionedTable
from fundcast.streaming.arrivals import FileStreamSource

_SCORED_SCHEMA = schemas.build_schema(
    project_id=STRING, skipped=BOOLEAN, probability=DOUBLE, prediction=INT
)
_STATE_SCHEMA = schemas.build_schema(
    project_id=STRING,
    update_id=BIGINT,
    exported_at=TIMESTAMP,
    goal=INT,
    deadline=INT,
    backers_count=INT,
    final_status=INT,
)


def prepare_campaign_stream(
    spark: SparkSession, source: FileStreamSource, output_path: str
) -> DataFrame:
    """Prepare incoming finished campaigns, append them to ``output_path`` and return the table."""
    prepared = preparation.prepare_finished(source.read(spark, schemas.RAW))
    source.append_to(prepared, output_path)
    return spark.read.schema(prepared.schema).parquet(output_path)


def score_campaign_stream(
    spark: SparkSession,
    source: FileStreamSource,
    output_path: str,
    weights: DataFrame,
    stop_words: Collection[str],
    threshold: float = THRESHOLD,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Append a prediction or ``skipped`` flag per incoming campaign and return the output table.

    Each micro-batch is scored as a static DataFrame, so there is no limit on model size.
    """
    score = build_weights_scorer(weights, stop_words, max_broadcast_bytes)
    columns = _SCORED_SCHEMA.names

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        return with_prediction(score(batch_df), threshold).select(*columns)

    prepared = preparation.prepare_pending(source.read(spark, schemas.PENDING))
    source.append_each(prepared, output_path, predict_batch)
    return spark.read.schema(_SCORED_SCHEMA).parquet(output_path).select(*columns)


def get_campaign_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of each campaign's latest update, with typed numeric columns."""
    return VersionedTable(spark, path, _STATE_SCHEMA, latest_updates)


def upsert_campaign_states(
    spark: SparkSession, source: FileStreamSource, output_path: str
) -> DataFrame:
    """Upsert the update feed into the campaign state table at ``output_path`` and return its rows.

    All state is stored in the table itself. Updates are ordered by export time, not arrival time,
    so late updates are always accepted but never overwrite newer ones.
    """
    state_table = get_campaign_state_table(spark, output_path)
    typed_updates = preparation.cast_numbers(
        source.read(spark, schemas.UPDATES).select(*_STATE_SCHEMA.names)
    )
    source.add_to(typed_updates, state_table)
    return state_table.read()
