"""End-to-end CLI tests, from CSV exports to predictions."""

import json

import pytest

from fundcast import cli, schemas
from tests.samples import learnable, line, raw, write_export, write_table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_exports_to_predictions(spark, run, tmp_path):
    records = [
        line(
            project_id=row["project_id"],
            name=row["text"],
            final_status=str(row["final_status"]),
        )
        for row in learnable(400)
    ]
    export = write_export(tmp_path / "export.csv", records)
    table, model, predictions = (
        tmp_path / name for name in ("table", "model", "predictions")
    )

    grid = ["--reg-params", 1.0, 0.01, "--vocab-sizes", 20000]
    report = json.loads(run("run", export, table, model, *grid))
    assert report["preparation"]["n_prepared"] == 400
    assert report["training"]["tuned"]["reg_param"] == 0.01

    assert json.loads(run("load", export, tmp_path / "store")) == {"n_files": 1}
    run("fit", tmp_path / "store", model, "--vocab-size", 10)
    run("publish", tmp_path / "store", table)
    assert len(list(max(model.iterdir()).glob("stages/*"))) == 2
    assert json.loads(run("evaluate", table, model))["quality"]["auc"] > 0.7

    to_score = [
        raw(project_id=name, name=f"{name} {name}") for name in ("album", "truck")
    ]
    fields = [
        [row[name] for name in schemas.PENDING.names]
        for row in [*to_score, raw(country="FR")]
    ]
    header = ",".join(schemas.PENDING.names)
    pending = write_export(
        tmp_path / "pending.csv", list(map(",".join, fields)), header
    )
    report = json.loads(run("score", pending, model, predictions, "--margin"))
    assert report == {"n_scored": 2, "n_skipped": 1}
    predicted = sorted(spark.read.parquet(str(predictions)).collect())
    assert [(row.prediction, row.margin > 0) for row in predicted] == [
        (1, True),
        (0, False),
    ]


def test_stream_scoring_uses_saved_tuned_threshold(spark, run, tmp_path):
    training_rows = [
        raw(
            project_id=row["project_id"],
            name=row["text"],
            final_status=str(row["final_status"]),
        )
        for row in learnable(300)
    ]
    export = write_export(
        tmp_path / "export.csv", [line(**row) for row in training_rows]
    )
    threshold = json.loads(run("fit-threshold", export, tmp_path / "model"))[
        "threshold"
    ]

    write_table(tmp_path / "arrivals/1.parquet", schemas.PENDING, training_rows)
    run("stream-score", tmp_path / "arrivals", tmp_path / "model", tmp_path / "scores")
    scores = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert all(row.prediction == (row.probability > threshold) for row in scores)
    assert any(row.prediction != (row.probability > 0.3) for row in scores)


def test_profile_prints_frequent_values(run, tmp_path):
    output = run(
        "profile", write_export(tmp_path / "export.csv", [line(currency="dollars")])
    )
    assert "frequent values" in output and "dollars" in output


def test_named_query_prints_or_writes_result(spark, run, odd_dir, tmp_path):
    assert "n_dropped" in run("query", "cleaning_audit", odd_dir)
    run("query", "cast_campaigns", odd_dir, "--output", tmp_path / "typed")
    assert spark.read.parquet(str(tmp_path / "typed")).count() == 18


def test_unknown_query_fails_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
