"""Window-style operations that avoid processing a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelkin.functions.scalars import nested_literal
from reelkin.scaling.sizing import get_shuffle_partitions
from reelkin.scaling.skew import KeySplit
from reelkin.sources.scratch import checkpoint, checkpoint_and_clean_shuffles


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total column for each named integer expression.

    Rows are range-partitioned by ``order``, which must have no ties. Each partition is summed
    independently and offset by the total of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }
    partition_ids = range(max(subtotals, default=0))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, amount in amounts.items():
        partition_sums = (
            subtotals[i][name] if i in subtotals else 0 for i in partition_ids
        )
        offsets = nested_literal(
            list(accumulate(partition_sums, initial=0)), "array<bigint>"
        )
        running_totals[name] = get(offsets, col("_range")) + F.sum(amount).over(window)
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return repartitioned.withColumns(running_totals).drop("_range")


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order``, which must have no ties.

    Rows are numbered within sorted range partitions and then offset, which takes one shuffle and
    no window. The result is a plain scan of a checkpoint.
    """
    partitioned = checkpoint_and_clean_shuffles(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 0)
    next_row_number = 1
    for partition_id, min_id, n_rows in stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += n_rows
    offset = get(nested_literal(offsets, "array<bigint>"), col("_range"))
    return partitioned.withColumn(output_col, col(output_col) + offset).drop("_range")


def with_lead(
    df: DataFrame, key: str, order: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value`` within each key, or null for the key's last row.

    Both ``order`` and ``value`` must be unique within a key.
    """

    def lead_by_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col, lead(value).over(Window.partitionBy(key).orderBy(*order))
        )

    def lead_by_self_join(subset: DataFrame) -> DataFrame:
        numbered = with_row_numbers(subset, [key, *order], "_position")
        next_rows = numbered.select(
            key, (col("_position") - 1).alias("_position"), col(value).alias(output_col)
        )
        return numbered.join(next_rows, [key, "_position"], "left").drop("_position")

    return KeySplit.measure(df, [key], [value]).branch(
        df, lead_by_window, lead_by_self_join
    )
