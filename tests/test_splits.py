"""Tests for sampling and train/validation/test splits."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.operators import splits
from fundcast.operators.preparation import prepare_finished
from fundcast.plans.splits import (
    exact_stratified_split,
    stratified_sample,
    train_validation_split,
)
from fundcast.sources.exports import read_export
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.samples import (
    EDGE_CASE_PREPARED,
    learnable,
    line,
    prepared,
    write_data_folder,
    write_export,
    write_table,
)

# A third of the rows are duplicates of a single record.
ROWS = [*EDGE_CASE_PREPARED, *learnable(2000), *[prepared(project_id="busy")] * 1000]
ID_LABEL_SCHEMA = "project_id string, final_status int"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("splits"), campaigns_prepared=ROWS)


def hash_to_unit_interval(project_id: str | None) -> float:
    return (
        int(hashlib.md5(f"1492:{project_id or ''}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


def is_within_sampling_tolerance(n_sampled: int, n_rows: int, fraction: float) -> bool:
    return (
        abs(n_sampled - fraction * n_rows)
        <= 5 * math.sqrt(fraction * (1 - fraction) * n_rows) + 1
    )


def test_stratified_sample_selects_rows_independently(spark, data_dir):
    sample = stratified_sample(spark, data_dir).collect()
    assert Counter(map(tuple, sample)) <= Counter(tuple(row.values()) for row in ROWS)
    for column, value in [
        ("final_status", 0),
        ("final_status", 1),
        ("project_id", "busy"),
    ]:
        n_sampled, n_rows = (
            sum(row[column] == value for row in rows) for rows in (sample, ROWS)
        )
        assert is_within_sampling_tolerance(n_sampled, n_rows, 0.9)
    assert_same_rows(stratified_sample(spark, data_dir), sample)


def test_hash_splits_and_folds_are_reproducible_outside_spark(spark):
    ids = [None, "", " pj1", "PJ1", "é灯", *(f"pj{i}" for i in range(100))]
    df = create_small_dataframe(
        spark, [(project_id, 1) for project_id in ids], ID_LABEL_SCHEMA
    ).repartition(7)
    assert_same_rows(
        splits.assign_hash_folds(splits.hash_split(df), 5),
        [
            (
                key,
                1,
                "train" if hash_to_unit_interval(key) < 0.9 else "test",
                int(5 * hash_to_unit_interval(key)),
            )
            for key in ids
        ],
    )


@pytest.mark.parametrize(
    "split", [splits.random_split, splits.hash_split, splits.exact_split]
)
def test_class_without_fraction_is_assigned_to_test_split(spark, tmp_path, split):
    create_small_dataframe(
        spark, [("a", 1), ("b", 0), ("c", None)], ID_LABEL_SCHEMA
    ).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    expected = [("a", 1, "train"), ("b", 0, "test"), ("c", None, "test")]
    assert_same_rows(split(df, {1: 1.0}), expected)


def test_validation_split_uses_only_training_rows(spark, data_dir):
    rows = train_validation_split(spark, data_dir).collect()
    split_counts = Counter(row.side for row in rows)
    assert split_counts.total() == len(ROWS)
    assert all(
        (row.side == "test") == (hash_to_unit_interval(row.project_id) >= 0.9)
        for row in rows
    )
    assert is_within_sampling_tolerance(
        split_counts["fit"], split_counts["fit"] + split_counts["validation"], 0.7
    )


def test_sampling_is_independent_across_duplicates_and_same_seed_splits(
    spark, tmp_path
):
    df = spark.read.parquet(
        write_table(tmp_path / "t", schemas.PREPARED, [prepared()] * 20_000)
    )
    split_df = splits.split_fit_validation(splits.random_split(df))
    split_counts = dict(split_df.groupBy("side").count().collect())
    assert is_within_sampling_tolerance(split_counts["test"], 20_000, 0.1)
    assert is_within_sampling_tolerance(split_counts["fit"], 20_000, 0.9 * 0.7)


def test_random_split_is_independent_of_scan_partitioning_and_filters(
    spark, tmp_path, configure
):
    df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "'x' project_id", "1 final_status"
    )
    df.write.option("parquet.block.size", 1024).parquet(str(tmp_path / "t"))

    def read_and_split():
        return splits.split_fit_validation(
            splits.random_split(spark.read.parquet(str(tmp_path / "t")))
        )

    expected = [row for row in read_and_split().collect() if row.id >= 1500]
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    assert_same_rows(read_and_split().filter("id >= 1500"), expected)


def test_random_split_differs_per_file_and_is_stable_across_rewrites(spark, tmp_path):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id", "'x' project_id", "1 final_status"
    )

    def write_and_assign_splits(path: str) -> list[str]:
        df.write.parquet(path)
        return [
            row.side
            for row in sorted(splits.random_split(spark.read.parquet(path)).collect())
        ]

    assignments = write_and_assign_splits(str(tmp_path / "first"))
    assert assignments[:200] != assignments[200:]
    assert write_and_assign_splits(str(tmp_path / "second")) == assignments


def test_exact_split_preserves_rows_and_meets_class_quotas(spark, data_dir):
    rows = exact_stratified_split(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row["project_id"], row["final_status"]) for row in ROWS
    )
    class_counts = Counter(row["final_status"] for row in ROWS)
    train_counts = Counter(row.final_status for row in rows if row.side == "train")
    assert train_counts == {
        label: (9 * n_rows + 5) // 10 for label, n_rows in class_counts.items()
    }
    assert is_within_sampling_tolerance(rows.count(("busy", 1, "train")), 1000, 0.9)


def test_exact_split_depends_on_seed_not_partitioning(spark):
    class_counts = {0: 1, 1: 5, 2: 15, 3: 200}
    rows = [
        (f"pj{n % 50}", label)
        for label, size in class_counts.items()
        for n in range(size)
    ]
    df = create_small_dataframe(spark, rows, ID_LABEL_SCHEMA)
    fractions = dict.fromkeys(class_counts, 0.9)

    split_rows = splits.exact_split(df, fractions).collect()
    assert Counter(row[1] for row in split_rows if row.side == "train") == {
        0: 1,
        1: 5,
        2: 14,
        3: 180,
    }
    assert_same_rows(splits.exact_split(df.repartition(5), fractions), split_rows)
    assert Counter(splits.exact_split(df, fractions, seed=1).collect()) != Counter(
        split_rows
    )


def test_exact_split_handles_duplicates_exceeding_per_task_limit(spark):
    duplicates_df = spark.range(250_001).select(
        F.lit("busy").alias("id"), F.lit(0).alias("final_status")
    )
    split_counts_df = splits.exact_split(duplicates_df).groupBy("side").count()
    assert_same_rows(split_counts_df, [("train", 225_001), ("test", 25_000)])


def test_csv_random_split_is_stable_and_samples_duplicates_independently(
    spark, tmp_path
):
    df = prepare_finished(
        read_export(spark, write_export(tmp_path / "e.csv", [line()] * 2000))
    )
    split_df = splits.split_fit_validation(splits.random_split(df))
    split_counts = Counter(row.side for row in split_df.collect())
    assert split_counts == pytest.approx(
        {"fit": 1260, "validation": 540, "test": 200}, abs=80
    )
    assert {
        name: splits.filter_split(split_df, name).count() for name in split_counts
    } == split_counts
