"""Jobs that validate and repair a malformed export before preparation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from fundcast.operators.realignment import realign
from fundcast.operators.relational import count_rows
from fundcast.operators.validation import get_validation_rules, with_validation_errors
from fundcast.session import create_observation_session
from fundcast.sources.exports import read_export
from fundcast.sources.tables import validate_overwrite_path, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationReport:
    """Accepted and quarantined row counts. A quarantined row counts under each rule it fails."""

    n_accepted: int
    n_quarantined: int
    rows_per_reason: dict[str, int]


def run_validation(
    spark: SparkSession,
    export: str,
    accepted_path: str,
    quarantine_path: str,
    file_format: str = "csv",
) -> ValidationReport:
    """Write valid rows to ``accepted_path`` and quarantine invalid rows with their ``reasons``."""
    checked_df = with_validation_errors(
        read_export(create_observation_session(spark), export, file_format)
    )
    validate_overwrite_path(spark, quarantine_path, inputs=[export, accepted_path])

    reasons = F.col("reasons")
    observation = Observation()
    observed_df = checked_df.observe(
        observation,
        F.count_if(reasons == "").alias("n_accepted"),
        F.count_if(reasons != "").alias("n_quarantined"),
        *(
            F.count_if(F.find_in_set(F.lit(rule), reasons) > 0).alias(rule)
            for rule in get_validation_rules()
        ),
    )
    overwrite_table(
        observed_df.filter(reasons == "").drop("reasons"), accepted_path, [export]
    )
    overwrite_table(checked_df.filter(reasons != ""), quarantine_path)

    counts = observation.get
    report = ValidationReport(
        counts.pop("n_accepted"), counts.pop("n_quarantined"), counts
    )
    log.info("validated %s: %s", export, report)
    return report


def run_realignment(
    spark: SparkSession, table: str, output_path: str
) -> dict[str, int]:
    """Write a raw landing table with shifted values realigned and return row counts per repair."""
    overwrite_table(realign(read_export(spark, table, "parquet")), output_path, [table])
    rows_per_repair = dict(
        count_rows(spark.read.parquet(output_path), "repair").collect()
    )
    log.info("realigned %s: %s", table, rows_per_repair)
    return rows_per_repair
