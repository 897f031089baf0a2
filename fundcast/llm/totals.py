"""Distributed corpus-wide sums that avoid single-task bottlenecks."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.staging import Materializer, with_deterministic_order


def with_exclusive_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    materialize: Materializer,
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over the preceding rows in the group.

    Groups are range-partitioned, so they can be arbitrarily large. One window sums within each
    range and another sums the range totals, of which a group has at most one per partition.
    """
    df = with_deterministic_order(df, materialize)
    keyed = df.withColumns({**values, "tie": F.monotonically_increasing_id()})
    range_key = F.struct(*by, F.spark_partition_id().alias("part"))
    partitioned = materialize(
        keyed.repartitionByRange(*by, *order_by, "tie").withColumn("piece", range_key)
    )

    def exclusive_sum(name: str, window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    group_window = Window.partitionBy(*(f"piece.{name}" for name in by)).orderBy(
        "piece.part"
    )
    range_window = Window.partitionBy("piece").orderBy(*order_by, "tie")
    totals = partitioned.groupBy("piece").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = F.struct(
        *(exclusive_sum(name, group_window).alias(name) for name in values)
    )
    return partitioned.join(
        totals.select("piece", offsets.alias("offsets")), "piece"
    ).select(
        *df.columns,
        *(
            (F.col("offsets")[name] + exclusive_sum(name, range_window)).alias(name)
            for name in values
        ),
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches. Only the final array is collected to the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]):
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "amount": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result
