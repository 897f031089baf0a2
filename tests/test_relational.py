"""Tests for the generic relational operators."""

import math

from pyspark.sql import functions as F

from fundcast.operators.relational import (
    except_distinct,
    get_first_per_key,
    get_last_per_key,
    get_top_n_per_group,
    get_top_n,
)
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows


def test_except_distinct_matches_subtract(spark):
    schema = "a string, b string, x double"
    common = [("known", None, math.nan), (None, None, None)]
    left_only = [("", None, 1.0), (None, "", 1.0), ("a,b", "c", 1.0), ("a", "b,c", 1.0)]
    left_df = create_small_dataframe(
        spark, [*common, *left_only, *left_only, ("zero", "", -0.0)], schema
    )
    right_df = create_small_dataframe(
        spark, [*common, *common, ("zero", "", 0.0), ("other", "", 2.0)], schema
    )

    difference_df = except_distinct(left_df, right_df.select("x", "b", "a"))
    assert_same_rows(difference_df, left_only)
    assert_same_rows(difference_df, left_df.subtract(right_df))


def test_first_and_last_per_key_preserve_nulls(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "no key"),
    ]
    df = create_small_dataframe(
        spark, versions, "key string, day int, number int, value string"
    )
    assert_same_rows(get_last_per_key(df, ["key"], ["day", "number"]), versions[2:])
    assert_same_rows(
        get_first_per_key(df, ["key"], ["day", "number"]), [versions[0], versions[3]]
    )


def test_top_n_per_group_ranks_groups_independently(spark):
    df = spark.range(7).select((F.col("id") > 0).alias("positive"), "id")
    top_df = get_top_n_per_group(df, ["positive"], [F.desc("id")], limit=2)
    assert_same_rows(top_df, [(False, 0, 1), (True, 6, 1), (True, 5, 2)])


def test_top_n_with_multistage_merge_matches_global_sort(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2500"})
    df = spark.range(20_000, numPartitions=4).withColumn(
        "tens", F.floor(F.col("id") / 10)
    )
    top_df = get_top_n(df, [F.desc("tens"), "id"], limit=2505)
    expected = sorted(range(20_000), key=lambda n: (-(n // 10), n))[:2505]
    assert [row.id for row in top_df.collect()] == expected
