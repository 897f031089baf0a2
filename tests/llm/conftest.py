import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from fundcast.llm import staging


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Use three shuffle partitions to cover partition boundaries with few Python tasks."""
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def spread_out(configure) -> None:
    """Disable auto-broadcast and partition coalescing so tiny tables behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def shuffled_bytes(configure, spread_out, monkeypatch) -> Callable[..., int]:
    """Return a function that sums shuffle bytes for a result and all of the test's scratch tables.

    ``holding`` restricts the total to shuffles that contain a column of that type.
    """
    configure({"spark.sql.adaptive.enabled": "false"})
    shuffles, original_stored = [], staging.stored

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            n_bytes = node.metrics().apply("dataSize").value()
            shuffles.append((node.schema().catalogString(), n_bytes))
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))

    def record_shuffles(df: DataFrame) -> DataFrame:
        df.collect()
        visit(df._jdf.queryExecution().executedPlan())
        return df

    def sum_shuffle_bytes(result_df: DataFrame, holding: str = "") -> int:
        record_shuffles(result_df)
        return sum(n_bytes for schema, n_bytes in shuffles if holding in schema)

    monkeypatch.setattr(
        staging, "stored", lambda df, path: original_stored(record_shuffles(df), path)
    )
    return sum_shuffle_bytes


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
