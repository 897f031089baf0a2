"""Preparation job: transform a raw export into the Parquet table used for training."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.functions.cleaning import is_valid_label
from fundcast.operators import preparation
from fundcast.operators.profiling import null_count_exprs
from fundcast.session import create_observation_session
from fundcast.sources.exports import read_export
from fundcast.sources.tables import SchemaError, get_extra_columns, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationReport:
    """Input, output and successful campaign counts, plus nulls per column after numeric casts."""

    n_raw: int
    n_prepared: int
    n_successful: int
    nulls: dict[str, int]


def run_preparation(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    file_format: str = "csv",
    extra_columns: bool = False,
) -> PreparationReport:
    """Prepare an export's finished campaigns and overwrite the table at ``output_path``.

    If any file is missing a column, the job fails before modifying the table. With
    ``extra_columns``, columns outside the known schema are passed through unchanged after the
    prepared columns. Report metrics are collected during the write.
    """
    spark = create_observation_session(spark)
    raw_df = read_export(spark, export_path, file_format, extra_columns=extra_columns)
    derived_cols = set(schemas.PREPARED.names) - set(schemas.RAW_COLUMNS)
    if conflicts := sorted(derived_cols.intersection(map(str.lower, raw_df.columns))):
        raise SchemaError(
            f"{export_path} has columns that preparation makes itself: {', '.join(conflicts)}"
        )
    typed_df = preparation.cast_numbers(raw_df)
    status = F.col("final_status")
    observation = Observation()
    observed_df = typed_df.observe(
        observation,
        F.count("*").alias("n_raw"),
        F.count_if(is_valid_label(status)).alias("n_prepared"),
        F.count_if(status == 1).alias("n_successful"),
        *null_count_exprs(schemas.RAW_COLUMNS),
    )
    labelled_df = preparation.filter_labelled(observed_df)
    passthrough_cols = get_extra_columns(raw_df, schemas.RAW)
    overwrite_table(
        preparation.prepare_typed(labelled_df, keep=passthrough_cols),
        output_path,
        [export_path],
    )

    metrics = observation.get
    null_counts = {name: metrics.pop(name) or 0 for name in schemas.RAW_COLUMNS}
    report = PreparationReport(**metrics, nulls=null_counts)
    log.info("prepared %s: %s", output_path, report)
    return report


def run_pending_preparation(
    spark: SparkSession, export_path: str, output_path: str, file_format: str = "csv"
) -> None:
    """Prepare an export of unlabelled campaigns and overwrite the table at ``output_path``."""
    pending_df = read_export(spark, export_path, file_format, schemas.PENDING)
    overwrite_table(preparation.prepare_pending(pending_df), output_path, [export_path])
