"""Tests that files and updates are applied to tables exactly once, even if a job is interrupted."""

import pytest
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs import maintain
from fundcast.jobs.maintain import PreparedStore, read_prepared
from fundcast.sources import commits
from fundcast.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.samples import line, prepared, table, update, write_export


@pytest.fixture
def store(spark, tmp_path) -> PreparedStore:
    return PreparedStore(spark, str(tmp_path / "store"))


def test_loads_each_file_once_regardless_of_filename(store, tmp_path):
    landing_dir = tmp_path / "landing"
    write_export(
        landing_dir / "first [1].csv", [line(), line(), line(final_status="2")]
    )
    write_export(landing_dir / "may/100% é {b}.csv", [line(final_status="0")])
    write_export(landing_dir / "only header.csv", [])
    assert store.load_new_files(str(landing_dir), files_per_commit=2) == 3
    assert store.load_new_files(str(landing_dir)) == 0

    write_export(landing_dir / "first 1.csv", [line()])
    assert store.load_new_files(str(landing_dir)) == 1
    assert_same_rows(store.read(), [prepared()] * 3 + [prepared(final_status=0)])
    counts_df = store.file_report().drop("source_file")
    assert_same_rows(counts_df, [(3, 2, 2), (1, 1, 0), (0, 0, 0), (1, 1, 1)])


@pytest.mark.parametrize("committed", [False, True])
def test_retry_after_interruption_loads_file_exactly_once(
    store, tmp_path, stop_at, committed
):
    export_path = write_export(tmp_path / "export.csv", [line()])
    stop_at(commits, "mark", after=committed)
    with pytest.raises(InterruptedError):
        store.load_new_files(export_path)
    assert store.read().count() == committed

    store.load_new_files(export_path)
    assert_same_rows(store.read(), [prepared()])


def test_merge_ignores_stale_and_duplicate_updates(spark, store, tmp_path, stop_at):
    records = [
        line(project_id=key) for key in ("fixed", "fixed", "withdrawn", "", "", "kept")
    ]
    store.load_new_files(write_export(tmp_path / "export.csv", records))
    newer_updates = [
        update(5, 2, project_id="fixed", goal=None),
        update(6, 2, project_id="withdrawn", final_status="2"),
        update(7, 2, project_id=None),
    ]
    older_updates = [
        update(4, 2, project_id="fixed", goal="1"),
        update(8, 1, project_id="withdrawn"),
        update(9, 1, project_id="new"),
    ]

    stop_at(commits, "mark")
    with pytest.raises(InterruptedError):
        store.merge_updates(table(spark, schemas.UPDATES, newer_updates))
    assert store.read().count() == len(records)

    for batch in (newer_updates, older_updates, older_updates):
        store.merge_updates(table(spark, schemas.UPDATES, batch))
    default_rows = [prepared(project_id=key) for key in (None, None, "kept", "new")]
    current_df = read_prepared(spark, str(tmp_path / "store"))
    assert_same_rows(current_df, [prepared(project_id="fixed", goal=-1), *default_rows])


def test_merge_rewrites_only_affected_buckets(spark, store, tmp_path):
    records = [line(project_id=key) for key in ("", *map(str, range(40)))]
    store.load_new_files(write_export(tmp_path / "export.csv", records))
    files_before = set(store.read().inputFiles())
    store.merge_updates(
        table(spark, schemas.UPDATES, [update(1, 1, project_id="7", goal="1")])
    )
    assert (
        len(files_before) > 5
        and len(files_before - set(store.read().inputFiles())) == 1
    )
    assert_same_rows(store.read().select("goal"), [(1,), *[(5000,)] * 40])


def test_load_compacts_full_buckets_without_restoring_deleted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintain, "MAX_BUCKET_FOLDERS", 2)
    store = PreparedStore(spark, str(tmp_path / "store"), n_buckets=1)
    withdrawal = update(1, 1, project_id="withdrawn", final_status="2")
    store.merge_updates(table(spark, schemas.UPDATES, [withdrawal]))
    for i in range(3):
        records = [line(), line(project_id="withdrawn")]
        store.load_new_files(write_export(tmp_path / f"{i}.csv", records))
        assert len(store.read().inputFiles()) <= 2
    assert_same_rows(store.read(), [prepared()] * 3)
    assert store.loaded_files().count() == 3


def test_versioned_table_commits_each_version_once_and_auto_compacts(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    totals = VersionedTable(
        spark, str(tmp_path), spark.range(0).schema, sum_ids, max_deltas=2
    )
    for version in range(4):
        assert totals.add(spark.range(10**version, 10**version + 1), version)
        assert not totals.add(spark.range(5), version)
    with pytest.raises(ValueError, match="is at version 3"):
        totals.add(spark.range(5), 0)

    assert_same_rows(totals.read(), [(1111,)])
    assert_same_rows(totals.read_uncombined(), [(111,), (1000,)])
