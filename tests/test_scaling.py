"""Tests for the physical plan properties required to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs.maintain import PreparedStore
from fundcast.operators.preparation import prepare_finished
from fundcast.plans import get_named_queries
from fundcast.sources.catalog import load
from tests.comparing import assert_same_rows
from tests.samples import raw, table, update

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_preparation_is_single_stage_and_prunes_leakage_columns(
    spark, odd_dir, plan_of
):
    plan = plan_of(prepare_finished(load(spark, odd_dir, "campaigns_raw")))
    assert count_shuffles(plan) == 0
    assert not re.search(
        "Python|backers_count|state_changed_at|disable_communication", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "tokenize_text",
        "tfidf_weights",
        "assemble_features",
        "one_hot_categories",
        "explain_pending_predictions",
        "train_validation_split",
    ],
)
def test_encoding_and_scoring_avoid_shuffles_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["null_profile", "weighted_f1", "new_or_changed_rows", "build_vocabulary"]
)
def test_partial_aggregation_precedes_single_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*Aggregate.*partial_", plan)


def test_value_counts_applies_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["value_counts"](spark, odd_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["confusion_matrix"](spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*In\(final_status.*LessThanOrEqual\(probability", plan
    )
    assert (
        "ReadSchema: struct<model_id:bigint,probability:double,final_status:int>"
        in plan
    )


def test_store_splits_skewed_key_and_reads_without_shuffle(
    spark, tmp_path, configure, plan_of
):
    project_id = F.when(F.col("id") % 3 == 0, "busy").otherwise(
        F.col("id").cast("string")
    )
    columns = {name: F.lit(value) for name, value in raw().items()}
    columns |= {
        "project_id": project_id,
        "description": F.sha2(F.col("id").cast("string"), 512),
    }
    spark.range(9000, numPartitions=8).withColumns(columns).write.parquet(
        str(tmp_path / "export")
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        }
    )
    store = PreparedStore(spark, str(tmp_path / "store"), n_buckets=1)
    store.load_new_files(str(tmp_path / "export"), "parquet")
    store.merge_updates(table(spark, schemas.UPDATES, [update(1, 1, project_id="1")]))

    current_df = store.read()
    assert len(current_df.collect()) == 9000
    assert count_shuffles(plan_of(current_df)) == 0
    assert (
        current_df.filter("project_id = 'busy'")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize(
    "name",
    ["exact_stratified_split", "category_indexes", "roc_curve", "evaluation_report"],
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = result_df.collect()

    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for rdd_id in jsc.getPersistentRDDs():
        jsc.env().blockManager().removeRdd(rdd_id)
    assert_same_rows(result_df, expected)
