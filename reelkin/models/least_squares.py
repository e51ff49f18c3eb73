"""Ridge regression with distributed aggregation of the normal equations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    posexplode,
    sort_array,
    struct,
)

from reelkin.functions.arrow import from_matrix, to_matrix

Batches = Iterator[pa.RecordBatch]

# Maximum number of elements in a matrix that is summed over a table and collected to the driver.
MAX_MATRIX_VALUES = 4096 * 4096

_EQUATIONS_SCHEMA = "key bigint, n bigint, moments array<double>"


def _sum_partial_equations(equations: DataFrame) -> DataFrame:
    """Sum the partial equations of each key element-wise."""
    ordered_values = sort_array(collect_list(struct("position", "value")))["value"]
    return (
        equations.select("key", "n", posexplode("moments").alias("position", "value"))
        .groupBy("key", "position")
        .agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
        .groupBy("key")
        .agg(F.max("n").alias("n"), ordered_values.alias("moments"))
    )


def sum_outer_products(
    df: DataFrame, left_column: str, right_column: str
) -> np.ndarray | None:
    """Return ``L.T @ R`` for two columns of fixed-length vectors, or None for empty input."""

    def sum_partition(batches: Batches) -> Batches:
        total = 0.0
        for batch in filter(len, batches):
            left_matrix = to_matrix(batch["left"])
            right_matrix = to_matrix(batch["right"])
            if left_matrix.shape[1] * right_matrix.shape[1] > MAX_MATRIX_VALUES:
                raise ValueError("The vectors are too wide for a dense linear model")
            total = total + left_matrix.T @ right_matrix
        if isinstance(total, np.ndarray):
            row_indices = np.arange(len(total))
            yield pa.record_batch(
                {
                    "key": row_indices,
                    "n": 0 * row_indices,
                    "moments": from_matrix(total),
                }
            )

    pairs = df.select(col(left_column).alias("left"), col(right_column).alias("right"))
    matrix_rows = sorted(
        _sum_partial_equations(
            pairs.mapInArrow(sum_partition, _EQUATIONS_SCHEMA)
        ).collect()
    )
    return np.array([row.moments for row in matrix_rows]) if matrix_rows else None


def fit_linear_map(examples: DataFrame, regularisation: float) -> np.ndarray | None:
    """Return the W that minimises ``sum(|W @ inputs - targets|^2) + regularisation * |W|^2``."""
    concatenated = examples.withColumn("both", concat("inputs", "targets"))
    moments = sum_outer_products(concatenated, "inputs", "both")
    if moments is None:
        return None
    n_features = len(moments)
    return np.linalg.solve(
        moments[:, :n_features] + regularisation * np.eye(n_features),
        moments[:, n_features:],
    ).T
