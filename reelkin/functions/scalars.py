"""Expressions on numbers, timestamps and literals."""

import json
import math
import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    from_json,
    lit,
    pmod,
    rint,
    transform,
    unix_micros,
)

from reelkin.defaults import SCORE_DECIMALS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested Python value, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def round_half_up(value: Column | str, places: int = SCORE_DECIMALS) -> Column:
    """Round to ``places`` decimal places, with ties rounded away from zero.

    Scores are rounded before comparison so floating-point summation error cannot affect rankings.
    Spark's built-in rounding uses ``BigDecimal``, which would dominate the cost of ranking many
    pairs.
    """
    scale = 10.0**places
    return rint(as_column(value) * scale * (1 + sys.float_info.epsilon)) / scale + 0.0


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``seconds`` from the epoch."""
    micros = unix_micros(timestamp)
    width = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))
