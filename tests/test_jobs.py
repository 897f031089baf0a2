"""Tests for batch job reports, outputs, overwrite behavior and input validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fundcast import schemas
from fundcast.jobs import workflow
from fundcast.jobs.maintain import PreparedStore, read_prepared
from fundcast.jobs.prepare import run_preparation
from fundcast.jobs.retrain import run_retraining
from fundcast.jobs.score import ScoringReport, run_evaluation, run_scoring
from fundcast.jobs.train import run_training
from fundcast.jobs.validate import run_validation
from fundcast.ml import classifier, storage
from fundcast.ml.tuning import HyperparameterGrid
from fundcast.operators.splits import hash_holdout
from fundcast.session import build_session
from fundcast.sources import workspace
from fundcast.sources.exports import HEADER
from fundcast.sources.tables import SchemaError
from tests.comparing import assert_same_rows
from tests.samples import (
    WEIGHTS,
    learnable,
    line,
    prepared,
    raw,
    write_export,
    write_table,
)


def test_preparation_reports_null_counts_and_overwrites_output(spark, tmp_path):
    output = str(tmp_path / "prepared")
    run_preparation(
        spark, write_export(tmp_path / "old.csv", [line(project_id="old")]), output
    )
    records = [
        line(),
        line(goal="n/a", final_status="0"),
        line(name="", final_status="2"),
    ]
    report = run_preparation(spark, write_export(tmp_path / "new.csv", records), output)

    assert (report.n_raw, report.n_prepared, report.n_successful) == (3, 2, 1)
    assert report.nulls == dict.fromkeys(schemas.RAW_COLUMNS, 0) | {
        "goal": 1,
        "name": 1,
    }
    assert_same_rows(
        read_prepared(spark, output), [prepared(), prepared(goal=-1, final_status=0)]
    )


@pytest.mark.parametrize(
    "header, complaint",
    [
        (HEADER.replace("goal,", ""), "lacks the columns goal"),
        (f"{HEADER},Goal", "goal twice"),
    ],
    ids=["missing", "repeated"],
)
def test_invalid_header_fails_jobs_before_writing(spark, tmp_path, header, complaint):
    exports, output, accepted = (
        str(tmp_path / name) for name in ("exports", "table", "accepted")
    )
    write_export(tmp_path / "exports/sound.csv", [line()])
    run_preparation(spark, exports, output)
    write_export(tmp_path / "exports/faulty.csv", [], header)
    paths_before = sorted(tmp_path.rglob("*"))
    for job in (
        lambda: run_preparation(spark, exports, output),
        lambda: run_validation(spark, exports, accepted, output),
        lambda: PreparedStore(spark, str(tmp_path / "store")).load_new_files(exports),
    ):
        with pytest.raises(SchemaError, match=f"faulty.csv .*{complaint}"):
            job()
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_extra_columns_pass_through_unless_they_conflict_with_derived_columns(
    spark, tmp_path
):
    output = str(tmp_path / "prepared")
    export = write_export(
        tmp_path / "a.csv", [f" Web 7.0,{line()}"], f"sales.channel,{HEADER}"
    )
    run_preparation(spark, export, output, extra_columns=True)
    conflicting_export = write_export(tmp_path / "b.csv", [], f"{HEADER},text")
    with pytest.raises(SchemaError, match="makes itself: text"):
        run_preparation(spark, conflicting_export, output, extra_columns=True)
    assert_same_rows(spark.read.parquet(output), [prepared(channel=" Web 7.0")])


def test_retrained_model_is_promoted_only_if_better(spark, tmp_path):
    table_path = write_table(tmp_path / "t", schemas.PREPARED, learnable(600))
    model_path = str(tmp_path / "m")
    weights_path = write_table(tmp_path / "weights", schemas.MODEL_WEIGHTS, WEIGHTS)
    storage.save_weights(storage.read_weights(spark, weights_path), model_path)
    test_rows = hash_holdout(read_prepared(spark, table_path))[1].collect()

    first_run = run_retraining(spark, table_path, model_path, ["the"])
    assert (
        first_run.promoted
        and first_run.retrained.quality.f1 > first_run.stored.quality.f1
    )
    assert first_run.stored.n_skipped == sum(
        row.currency2 != "USD" for row in test_rows
    )
    assert first_run.retrained.n_skipped == sum(
        row.country2 is None for row in test_rows
    )
    assert (
        first_run.retrained.quality.n_test
        == len(test_rows) - first_run.stored.n_skipped
    )

    second_run = run_retraining(spark, table_path, model_path, ["the"])
    assert second_run.stored == second_run.retrained and not second_run.promoted
    assert len(list(tmp_path.glob("m/*"))) == 2


def test_preparation_uses_existing_session_config(spark, tmp_path, configure):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    assert build_session(settings={"spark.executor.memory": "2g"}) is spark
    run_preparation(
        spark, write_export(tmp_path / "e.csv", [line()]), str(tmp_path / "prepared")
    )
    assert list(tmp_path.glob("prepared/*.gz.parquet"))


def test_partially_written_table_is_rejected_until_job_reruns(spark, tmp_path):
    export = write_export(tmp_path / "export.csv", [line()])
    output = tmp_path / "prepared"
    write_table(output / "part-0.parquet", schemas.PREPARED, [prepared()])
    (output / "_temporary").mkdir()
    with pytest.raises(RuntimeError, match="half-written"):
        read_prepared(spark, str(output))

    run_preparation(spark, export, str(output))
    assert_same_rows(read_prepared(spark, str(output)), [prepared()])


@pytest.mark.parametrize(
    "output", ["exports", "exports/inner", "notes", "notes/plan.txt", "streamed", "."]
)
def test_jobs_do_not_overwrite_input_or_unrelated_files(spark, tmp_path, output):
    write_export(tmp_path / "exports/export.csv", [line()])
    write_export(tmp_path / "notes/plan.txt", [])
    (tmp_path / "streamed/_progress").mkdir(parents=True)
    paths_before = sorted(tmp_path.rglob("*"))
    source = str(tmp_path / "exports")
    target = str(tmp_path / output)

    with pytest.raises((ValueError, FileExistsError)):
        run_preparation(spark, source, target)
    with pytest.raises((ValueError, FileExistsError)):
        run_training(spark, source, target, stop_words=[])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_validation_routes_each_row_to_exactly_one_table(spark, tmp_path):
    records = [line(), line(), line(goal="x"), line(goal="x", country="")]
    accepted = str(tmp_path / "accepted")
    quarantine = str(tmp_path / "quarantine")
    report = run_validation(
        spark, write_export(tmp_path / "e.csv", records), accepted, quarantine
    )

    assert (report.n_accepted, report.n_quarantined) == (2, 2)
    error_counts = {
        reason: n_rows for reason, n_rows in report.rows_per_reason.items() if n_rows
    }
    assert error_counts == {"bad_goal": 2, "bad_country": 1}
    assert_same_rows(spark.read.parquet(accepted), [raw(), raw()])
    assert_same_rows(
        spark.read.parquet(quarantine),
        [
            raw(goal="x", reasons="bad_goal"),
            raw(goal="x", country=None, reasons="bad_goal,bad_country"),
        ],
    )


def test_scoring_and_evaluation_with_weights_report_skipped_rows(spark, tmp_path):
    weights = write_table(tmp_path / "weights", schemas.MODEL_WEIGHTS, WEIGHTS)
    pending = write_table(
        tmp_path / "pending", schemas.PENDING, [raw(), raw(), raw(country="FR")]
    )
    report = run_scoring(
        spark, pending, weights, str(tmp_path / "out"), file_format="parquet"
    )
    assert report == ScoringReport(n_scored=2, n_skipped=1)

    labeled = write_table(
        tmp_path / "known", schemas.PREPARED, [prepared(), prepared(country2=None)]
    )
    evaluation = run_evaluation(spark, labeled, weights)
    assert (evaluation.n_skipped, evaluation.quality.tp, evaluation.quality.auc) == (
        1,
        1,
        None,
    )


def test_training_does_not_leak_duplicates_into_test_set(spark, tmp_path):
    duplicates = [row for row in learnable(30) for _ in range(20)]
    table_path = write_table(tmp_path / "t", schemas.PREPARED, duplicates)
    model_path = str(tmp_path / "model")
    report = run_training(
        spark, table_path, model_path, ["the"], HyperparameterGrid([0.01], [3])
    )

    assert report.n_train < len(duplicates)
    assert report.baseline.quality.n_test == report.tuned.quality.n_test == 0
    saved_model = storage.load_model(spark, model_path)
    assert classifier.model_settings(saved_model) == (0.01, 3)
    assert len(classifier.feature_stage(saved_model).getTerms()) == 3
    assert classifier.feature_stage(saved_model).getStopWords() == ["the"]


def test_workflow_reruns_preparation_only_if_export_changed(spark, tmp_path, stop_at):
    paths = [str(tmp_path / name) for name in ("exports", "table", "model")]

    def run_until_training_and_list_files() -> set[Path]:
        stop_at(workflow, "run_training")
        with pytest.raises(InterruptedError):
            workflow.run_workflow(spark, *paths, stop_words=[])
        return set(tmp_path.glob("table/*.parquet"))

    write_export(tmp_path / "exports/1.csv", [line()])
    initial_files = run_until_training_and_list_files()
    assert run_until_training_and_list_files() == initial_files

    write_export(tmp_path / "exports/2.csv", [line()])
    assert run_until_training_and_list_files().isdisjoint(initial_files)
    report = workflow.run_workflow(spark, *paths, stop_words=[], steps=["prepare"])
    assert (report.preparation.n_prepared, report.training) == (2, None)


def test_scratch_table_uses_checkpoint_dir_and_is_cleaned_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(InterruptedError), workspace.scratch_table(
        spark.range(3)
    ) as scratch_df:
        assert scratch_df.count() == 3
        assert list(checkpoint_dir.glob("fundcast/scratch-*"))
        raise InterruptedError
    assert not list(checkpoint_dir.glob("fundcast/scratch-*"))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
