"""Helpers for building small test inputs and Spark sessions."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelkin.scaling.limits import SETTING_PREFIX
from reelkin.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def make_timestamp(**offset: float) -> datetime:
    """Return 2025-01-01 UTC plus an offset, e.g. ``make_timestamp(days=2, minutes=30)``."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def to_arrow(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table for a DDL schema or input table name, padding short rows with nulls."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples using :func:`to_arrow`."""
    return spark.createDataFrame(to_arrow(schema, rows))


def make_session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Create a session on the same SparkContext with the given library limits overridden."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(SETTING_PREFIX + name, str(value))
    return session


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
