"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import itertools
import os
from datetime import date

import pytest

from fundcast import schemas
from fundcast.ml.weights import MAX_BROADCAST_BYTES, score_with_weights
from fundcast.operators.preparation import prepare_pending
from fundcast.operators.terms import fit_idf_vocabulary
from fundcast.sources.files import Location
from fundcast.streaming import campaigns, monitors, terms
from fundcast.streaming.arrivals import FileStreamSource, replay
from tests.comparing import assert_same_rows
from tests.samples import WEIGHTS, prepared, raw, score, table, update, write_table


@pytest.fixture
def arrivals(tmp_path) -> FileStreamSource:
    return FileStreamSource(str(tmp_path / "arrivals"), files_per_batch=1)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path):
    file_ids = itertools.count()

    def write_input_file(schema, *rows: dict) -> str:
        return write_table(
            tmp_path / f"arrivals/{next(file_ids)}.parquet", schema, rows
        )

    return write_input_file


def test_replaying_uncommitted_batch_does_not_duplicate_output(
    spark, tmp_path, arrivals, output, deliver
):
    deliver(schemas.RAW, raw(), raw(), raw(final_status=None))
    campaigns.prepare_campaign_stream(spark, arrivals, output)
    for commit_file in tmp_path.glob("output/_progress/commits/*"):
        commit_file.unlink()

    backdated_file = deliver(schemas.RAW, raw(goal="7"))
    os.utime(backdated_file, (1e9, 1e9))
    result_df = campaigns.prepare_campaign_stream(spark, arrivals, output)
    assert_same_rows(result_df, [prepared(), prepared(), prepared(goal=7)])


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_streaming_scores_match_batch_scores_after_restart(
    spark, tmp_path, arrivals, output, deliver, max_bytes
):
    rows = [raw(), raw(country="FR"), raw()]
    weights_df = table(spark, schemas.MODEL_WEIGHTS, WEIGHTS)
    for micro_batch in (rows[:2], rows[2:]):
        for commit_file in tmp_path.glob("output/_progress/commits/*"):
            commit_file.unlink()
        deliver(schemas.PENDING, *micro_batch)
        result_df = campaigns.score_campaign_stream(
            spark, arrivals, output, weights_df, ["a"], 0.3, max_bytes
        )

    batch_df = score_with_weights(
        prepare_pending(table(spark, schemas.PENDING, rows)), weights_df, ["a"]
    )
    assert_same_rows(result_df, batch_df.select(*result_df.columns))


def test_late_update_does_not_overwrite_newer_state(spark, arrivals, output, deliver):
    deliver(schemas.UPDATES, update(2, 9000, goal=None))
    campaigns.upsert_campaign_states(spark, arrivals, output)
    deliver(
        schemas.UPDATES, update(3, 1), update(1, 9000), update(4, 1, project_id="late")
    )
    states_df = campaigns.upsert_campaign_states(spark, arrivals, output)
    assert_same_rows(
        states_df.select("project_id", "update_id", "goal"),
        [("pj1", 2, None), ("late", 4, 5000)],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_updates_are_counted_once_across_restart(
    spark, arrivals, output, deliver, stop_at, committed
):
    first_update = update(1, 1, goal="n/a")
    second_update = update(2, 30, final_status=None)
    deliver(schemas.UPDATES, *[first_update] * 100)
    stop_at(Location, "write_text", after=committed)
    with pytest.raises(Exception, match="stopped on purpose"):
        monitors.monitor_data_quality(spark, arrivals, output)

    deliver(schemas.UPDATES, first_update, second_update, update(3, 2))
    assert_same_rows(
        monitors.monitor_data_quality(spark, arrivals, output),
        [(date(2024, 1, 1), 2, 0, 0, 1, 0, 2), (date(2024, 1, 2), 1, 0, 0, 0, 0, 0)],
    )


def test_late_scores_are_aggregated_by_event_date(spark, arrivals, output, deliver):
    deliver(schemas.SCORES, score(1, 0.9, 1), score(24 * 366, 0.9, 0))
    monitors.monitor_model_quality(spark, arrivals, output)
    deliver(schemas.SCORES, score(1, 0.9, 1), score(2, 0.3, 0))
    assert_same_rows(
        monitors.monitor_model_quality(spark, arrivals, output),
        [
            (1, date(2024, 1, 1), 1, 0, 0, 1, 1.0),
            (1, date(2025, 1, 1), 0, 1, 0, 0, 0.0),
        ],
    )


def test_rare_term_counts_accumulate_across_batches(spark, arrivals, output, deliver):
    rows = [prepared(text=text) for text in ("old old old new", "", "The new new new")]
    processed_file = deliver(schemas.PREPARED, *rows[:2])
    terms.count_arriving_terms(spark, arrivals, output, ["the"])
    os.remove(processed_file)

    deliver(schemas.PREPARED, rows[2])
    vocabulary = terms.count_arriving_terms(spark, arrivals, output, ["the"])
    assert_same_rows(
        vocabulary, fit_idf_vocabulary(table(spark, schemas.PREPARED, rows), ["the"])
    )
    assert terms.get_current_vocabulary(spark, output, size=1).first()[:4] == (
        "new",
        0,
        4,
        2,
    )


def test_replay_splits_table_into_micro_batches(spark, tmp_path, output):
    stored_df = spark.read.parquet(
        write_table(tmp_path / "stored", schemas.RAW, [raw()] * 10)
    )
    with replay(stored_df, n_batches=3) as source:
        assert campaigns.prepare_campaign_stream(spark, source, output).count() == 10
    assert len(list(tmp_path.glob("output/_progress/commits/[0-9]"))) == 3
