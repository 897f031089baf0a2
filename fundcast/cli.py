"""Command-line interface with a subcommand for each job, taking its input and output paths."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from typing import Any

from pyspark.sql import SparkSession

from fundcast import schemas, settings
from fundcast.jobs import (
    prepare,
    profile,
    retrain,
    score,
    threshold,
    train,
    validate,
    workflow,
)
from fundcast.jobs.maintain import PreparedStore, read_prepared
from fundcast.ml import storage
from fundcast.ml.tuning import HyperparameterGrid
from fundcast.plans import get_named_queries
from fundcast.session import build_session
from fundcast.sources.exports import FORMATS
from fundcast.sources.tables import read_stop_words, read_table, overwrite_table
from fundcast.streaming import campaigns, monitors, terms
from fundcast.streaming.arrivals import FileStreamSource

Command = Callable[[SparkSession, Namespace], Any]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "export": {"help": "an export file, or a folder of them"},
    "table": {"help": "the prepared table"},
    "store": {"help": "the folder of an incrementally kept prepared table"},
    "updates": {"help": "a Parquet table of the update feed"},
    "arrivals": {"help": "the folder in which Parquet files arrive"},
    "model": {"help": "the location of the model"},
    "weights": {"help": "a Parquet table of named weights"},
    "output": {"help": "where to write the result"},
    "accepted": {"help": "where to write the sound rows"},
    "quarantine": {"help": "where to write the faulty rows"},
    "name": {
        "help": "the name of a query",
        "choices": sorted(get_named_queries()),
        "metavar": "name",
    },
    "data_dir": {"help": "a folder that holds each table as <name>.parquet"},
    "--format": {
        "help": "how to read the export",
        "choices": FORMATS,
        "default": "csv",
    },
    "--extra-columns": {
        "help": "keep columns beyond the known ones",
        "action": "store_true",
    },
    "--margin": {"help": "also write the raw margin", "action": "store_true"},
    "--stop-words": {
        "help": "a Parquet table of words, in place of Spark's English list"
    },
    "--steps": {"nargs": "+", "choices": workflow.STEPS, "default": workflow.STEPS},
    "--seed": {"type": int, "default": settings.SEED},
    "--reg-param": {
        "help": "the L1 penalty",
        "type": float,
        "default": settings.TUNED_REG_PARAM,
    },
    "--vocab-size": {
        "help": "most terms to keep",
        "type": int,
        "default": settings.VOCAB_SIZE,
    },
    "--reg-params": {"nargs": "+", "type": float, "default": settings.GRID_REG_PARAMS},
    "--vocab-sizes": {"nargs": "+", "type": int, "default": settings.GRID_VOCAB_SIZES},
    "--files-per-batch": {"type": int, "default": FileStreamSource.files_per_batch},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--output": {
        "help": "write the whole result here as Parquet, in place of showing it"
    },
    "--top": {
        "help": "how many frequent values to list per column",
        "type": int,
        "default": 20,
    },
    "--show": {"help": "how many rows to show", "type": int, "default": 20},
}
_GRID_OPTIONS = ("--stop-words", "--reg-params", "--vocab-sizes")
_TRIGGER_OPTIONS = ("--files-per-batch", "--interval")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("profile", "export", "--format", "--top")
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show an export's nulls, number ranges and frequent values, and what cleaning would do."""
    for title, df in profile.profile_export(
        spark, args.export, args.format, args.top
    ).items():
        print(title)
        df.show(len(schemas.RAW_COLUMNS) * args.top, truncate=40)


@_register_command("prepare", "export", "table", "--format", "--extra-columns")
def _prepare(spark: SparkSession, args: Namespace) -> prepare.PreparationReport:
    """Build the prepared table from an export of finished campaigns."""
    return prepare.run_preparation(
        spark, args.export, args.table, args.format, args.extra_columns
    )


@_register_command("train", "table", "model", *_GRID_OPTIONS, "--seed")
def _train(spark: SparkSession, args: Namespace) -> train.TrainingReport:
    """Fit a baseline, run a grid search, compare the results and save the tuned model."""
    stop_words = read_stop_words(spark, args.stop_words)
    return train.run_training(
        spark, args.table, args.model, stop_words, _build_grid(args), args.seed
    )


@_register_command(
    "run", "export", "table", "model", "--format", "--steps", *_GRID_OPTIONS
)
def _run(spark: SparkSession, args: Namespace) -> workflow.WorkflowReport:
    """Run preparation and training, resuming from the training step after an interruption."""
    stop_words = read_stop_words(spark, args.stop_words)
    return workflow.run_workflow(
        spark,
        args.export,
        args.table,
        args.model,
        stop_words,
        args.format,
        args.steps,
        _build_grid(args),
    )


@_register_command(
    "fit", "table", "model", "--stop-words", "--reg-param", "--vocab-size"
)
def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model with fixed hyperparameters on the full prepared table and save it."""
    stop_words = read_stop_words(spark, args.stop_words)
    train.run_final_fit(
        spark, args.table, args.model, stop_words, args.reg_param, args.vocab_size
    )


@_register_command(
    "fit-threshold",
    "export",
    "model",
    "--format",
    "--stop-words",
    "--reg-param",
    "--seed",
)
def _fit_threshold(spark: SparkSession, args: Namespace) -> dict:
    """Fit a model on an export and save it with the threshold tuned on the validation set."""
    stop_words = read_stop_words(spark, args.stop_words)
    result = threshold.run_threshold_training(
        spark,
        args.export,
        args.model,
        stop_words,
        args.format,
        args.reg_param,
        args.seed,
    )
    return {"threshold": result.threshold, "quality": asdict(result.test_quality())}


@_register_command("retrain", "table", "model", "--stop-words", "--reg-param")
def _retrain(spark: SparkSession, args: Namespace) -> retrain.RetrainingReport:
    """Retrain the model and promote it if it outperforms the deployed model."""
    stop_words = read_stop_words(spark, args.stop_words)
    return retrain.run_retraining(
        spark, args.table, args.model, stop_words, args.reg_param
    )


@_register_command("import-weights", "weights", "model")
def _import_weights(spark: SparkSession, args: Namespace) -> None:
    """Deploy a table of named weights as the model."""
    storage.save_weights(storage.read_weights(spark, args.weights), args.model)


@_register_command("export-weights", "table", "output", "--stop-words", "--reg-param")
def _export_weights(spark: SparkSession, args: Namespace) -> None:
    """Fit to convergence and write the model as a table of named weights."""
    stop_words = read_stop_words(spark, args.stop_words)
    score.run_weights_export(spark, args.table, args.output, stop_words, args.reg_param)


@_register_command("export-portable", "model", "output")
def _export_portable(spark: SparkSession, args: Namespace) -> dict[str, str]:
    """Export a saved model as built-in Spark ML stages that load without this library."""
    return {"folder": score.run_portable_export(spark, args.model, args.output)}


@_register_command("evaluate", "table", "model", "--stop-words")
def _evaluate(spark: SparkSession, args: Namespace) -> score.EvaluationReport:
    """Evaluate a saved model or a weights table on a prepared table."""
    stop_words = read_stop_words(spark, args.stop_words)
    return score.run_evaluation(spark, args.table, args.model, stop_words)


@_register_command(
    "score", "export", "model", "output", "--format", "--stop-words", "--margin"
)
def _score(spark: SparkSession, args: Namespace) -> score.ScoringReport:
    """Score an export of pending campaigns with a saved model or a weights table."""
    stop_words = read_stop_words(spark, args.stop_words)
    return score.run_scoring(
        spark,
        args.export,
        args.model,
        args.output,
        stop_words,
        args.format,
        args.margin,
    )


@_register_command("prepare-pending", "export", "output", "--format")
def _prepare_pending(spark: SparkSession, args: Namespace) -> None:
    """Prepare an export of campaigns that have no outcome yet."""
    prepare.run_pending_preparation(spark, args.export, args.output, args.format)


@_register_command("validate", "export", "accepted", "quarantine", "--format")
def _validate(spark: SparkSession, args: Namespace) -> validate.ValidationReport:
    """Split an export into valid rows and quarantined rows with rejection reasons."""
    return validate.run_validation(
        spark, args.export, args.accepted, args.quarantine, args.format
    )


@_register_command("realign", "export", "output")
def _realign(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Realign shifted column values in a Parquet export."""
    return validate.run_realignment(spark, args.export, args.output)


@_register_command("load", "export", "store", "--format")
def _load(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Incrementally load new export files into a prepared store."""
    return {
        "n_files": PreparedStore(spark, args.store).load_new_files(
            args.export, args.format
        )
    }


@_register_command("merge", "updates", "store")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new campaigns, corrections and withdrawals into a prepared store."""
    PreparedStore(spark, args.store).merge_updates(
        read_table(spark, args.updates, schemas.UPDATES)
    )


@_register_command("publish", "store", "table")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the current snapshot of a prepared store as a plain Parquet table."""
    overwrite_table(read_prepared(spark, args.store), args.table, inputs=[args.store])


@_register_command("stream-prepare", "arrivals", "output", *_TRIGGER_OPTIONS)
def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Prepare a stream of finished campaigns."""
    campaigns.prepare_campaign_stream(spark, _build_stream_source(args), args.output)


@_register_command(
    "stream-score", "arrivals", "model", "output", "--stop-words", *_TRIGGER_OPTIONS
)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of pending campaigns."""
    model = score.load_weights(
        spark, args.model, read_stop_words(spark, args.stop_words)
    )
    campaigns.score_campaign_stream(
        spark, _build_stream_source(args), args.output, *model
    )


@_register_command("stream-states", "arrivals", "output", *_TRIGGER_OPTIONS)
def _stream_states(spark: SparkSession, args: Namespace) -> None:
    """Upsert each campaign's latest state from the update feed."""
    campaigns.upsert_campaign_states(spark, _build_stream_source(args), args.output)


@_register_command("stream-quality", "arrivals", "output", *_TRIGGER_OPTIONS)
def _stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Count data quality violations in the update feed per day."""
    monitors.monitor_data_quality(spark, _build_stream_source(args), args.output)


@_register_command("stream-confusion", "arrivals", "output", *_TRIGGER_OPTIONS)
def _stream_confusion(spark: SparkSession, args: Namespace) -> None:
    """Track each model's daily confusion matrix and F1 from the score log."""
    monitors.monitor_model_quality(spark, _build_stream_source(args), args.output)


@_register_command(
    "stream-terms", "arrivals", "output", "--stop-words", *_TRIGGER_OPTIONS
)
def _stream_terms(spark: SparkSession, args: Namespace) -> None:
    """Maintain running term counts over a stream of prepared campaigns."""
    stop_words = read_stop_words(spark, args.stop_words)
    terms.count_arriving_terms(
        spark, _build_stream_source(args), args.output, stop_words
    )


@_register_command("query", "name", "data_dir", "--output", "--show")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and show or write the result."""
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        overwrite_table(result_df, args.output, inputs=[args.data_dir])
    else:
        result_df.show(args.show)


def _build_grid(args: Namespace) -> HyperparameterGrid:
    return HyperparameterGrid(args.reg_params, args.vocab_sizes)


def _build_stream_source(args: Namespace) -> FileStreamSource:
    return FileStreamSource(args.arrivals, args.files_per_batch, args.interval)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fundcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any, as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fundcast").setLevel(logging.INFO)
    report = args.run(build_session(f"fundcast {args.command}"), args)
    if report is not None:
        print(json.dumps(asdict(report) if is_dataclass(report) else report, indent=2))
