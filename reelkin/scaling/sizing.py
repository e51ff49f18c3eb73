"""Size checks that guard broadcasts and collects."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from reelkin.scaling.limits import Limits
from reelkin.sources.scratch import checkpoint

_WORD_BYTES = 8

# Task cap for stages that expand their input, as a multiple of the session's default task count.
_MAX_TASK_MULTIPLE = 16

# A task with more than this multiple of pairs_per_task would spill.
_MAX_PAIR_OVERLOAD = 3


def collect_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Compute a global aggregate and return it as a Python value."""
    return df.agg(agg_expr).collect()[0][0]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType):
        size = word_size + octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size = word_size * (1 + array_size(value))
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    else:
        return word_size
    return coalesce(size, word_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the broadcast limit.

    The size estimate is uncompressed and includes string and array contents.
    """
    n_bytes = (
        collect_scalar(df, F.sum(_estimate_bytes(struct(*df.columns), df.schema))) or 0
    )
    return n_bytes <= Limits.of(df.sparkSession).broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within the broadcast limit.

    Use this on the smaller side of a join whose other side may have hot keys. Broadcasting avoids
    shuffling the other side. A larger table goes through a plain shuffle, which lets adaptive
    query execution split the other side's skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(checkpoint(df))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join a large table to ``keys_df`` on all columns of ``keys_df``.

    If the keys are too large to broadcast, a bitmap of their hashes is broadcast instead. Its size
    is bounded by the broadcast limit, and it filters out most unmatched rows before the shuffle.
    """
    join_keys = keys_df.columns
    keys_df = checkpoint(
        keys_df.to(df.select(*join_keys).schema.toNullable()).distinct()
    )
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), join_keys, "left_semi")
    return prefilter_by_bitmap(df, keys_df).join(keys_df, join_keys, "left_semi")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of :func:`semi_join` using a hash bitmap, without shuffling ``df``."""
    join_keys = keys_df.columns
    keys_df = keys_df.to(df.select(*join_keys).schema.toNullable())
    n_words = max(1, Limits.of(df.sparkSession).broadcast_bytes // (4 * _WORD_BYTES))
    word_index = pmod(shiftright(xxhash64(*join_keys), 6), lit(n_words))
    bit_index = pmod(xxhash64(*join_keys), lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (col("_word") == word_index) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def collect_model(df: DataFrame, label: str) -> list[Row]:
    """Collect model rows, such as genres or centroids, raising if they exceed ``model_rows``."""
    limit = Limits.of(df.sparkSession).model_rows
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} {label}; raise spark.reelkin.model_rows to allow it"
        )
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, total_work: float, per_task: int) -> int:
    """Estimate the task count for a stage whose work is not proportional to its input size."""
    parallelism = spark.sparkContext.defaultParallelism
    max_tasks = _MAX_TASK_MULTIPLE * max(parallelism, get_shuffle_partitions(spark))
    return min(max_tasks, max(parallelism, math.ceil(total_work / per_task)))


def estimate_pair_task_count(spark: SparkSession, n_pairs: float) -> int:
    """Estimate the task count for a pairwise stage, uncapped because pairs are held in memory."""
    per_task = Limits.of(spark).pairs_per_task
    min_tasks = math.ceil(n_pairs / (_MAX_PAIR_OVERLOAD * per_task))
    return max(min_tasks, estimate_task_count(spark, n_pairs, per_task))
