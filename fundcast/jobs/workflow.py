"""Run preparation and then training, resuming at training if interrupted between the two."""

import json
import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fundcast import __version__
from fundcast.jobs.prepare import PreparationReport, run_preparation
from fundcast.jobs.train import TrainingReport, run_training
from fundcast.ml.tuning import HyperparameterGrid
from fundcast.sources.exports import list_files
from fundcast.sources.files import Location
from fundcast.sources.tables import RECEIPT_NAME

log = logging.getLogger(__name__)

STEPS = ("prepare", "train")


@dataclass(frozen=True)
class WorkflowReport:
    """The report of each step, or ``None`` if the step was not requested."""

    preparation: PreparationReport | None
    training: TrainingReport | None


def run_workflow(
    spark: SparkSession,
    export: str,
    table: str,
    model_path: str,
    stop_words: Collection[str],
    file_format: str = "csv",
    steps: Collection[str] = STEPS,
    grid: HyperparameterGrid = HyperparameterGrid(),
) -> WorkflowReport:
    """Run the requested ``steps``: prepare ``export`` into ``table``, then train on that table.

    Preparation is skipped if the table was already fully written from the same export files.
    """
    if not set(steps) <= set(STEPS):
        raise ValueError(f"the steps are {', '.join(STEPS)}")
    preparation = training = None
    if "prepare" in steps:
        preparation = _prepare_if_changed(spark, export, table, file_format)
    if "train" in steps:
        training = run_training(spark, table, model_path, stop_words, grid)
    return WorkflowReport(preparation, training)


def _prepare_if_changed(
    spark: SparkSession, export: str, table: str, file_format: str
) -> PreparationReport:
    source = {
        "files": _fingerprint(spark, export),
        "format": file_format,
        "version": __version__,
    }
    marker_path = Location(spark, table) / RECEIPT_NAME
    marker = _read_completion_marker(marker_path)
    if marker.get("source") == source:
        log.info("%s is already prepared from %s", table, export)
        return PreparationReport(**marker["report"])

    report = run_preparation(spark, export, table, file_format)
    marker_path.write_text(json.dumps({"source": source, "report": asdict(report)}))
    return report


def _fingerprint(spark: SparkSession, export: str) -> list[int]:
    """Return a fingerprint that changes when an export file is added, removed or rewritten."""
    metadata_hash = F.xxhash64("source_file", "length", "modificationTime")
    return list(
        list_files(spark, export).agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    )


def _read_completion_marker(marker_path: Location) -> dict:
    """Parse the marker, returning ``{}`` if it is missing or truncated by an interrupted write."""
    try:
        return json.loads(marker_path.read_text()) if marker_path.exists() else {}
    except json.JSONDecodeError:
        return {}
