"""Parse the ``raw_line`` column of archive files into typed columns.

Each parser preserves all input rows and columns, and adds a ``status`` and the parsed values,
which are null unless the status is 'ok'. The parsers support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, get, trim, when

from reelkin.defaults import FEATURE_DIM, SEPARATOR
from reelkin.functions.fields import ID, NUMBER, DelimitedLine
from reelkin.functions.vectors import zero_pad

STATUS_OK = "ok"

# Optional columns that identify the source of a line.
LINEAGE_COLUMNS = ["line_id", "file_name"]


class MalformedLineError(ValueError):
    """Raised when a strict read encounters a line that does not match the file format."""


def parse_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse ``user::movie::rating``, ignoring later fields.

    A rejected line is 'blank', 'short', has a 'bad_id' or has a 'bad_rating'.
    """
    line = DelimitedLine(col("raw_line"), separator)
    status = (
        when(line.starts_with(ID, ID, NUMBER), STATUS_OK)
        .when(line.text.isNull() | (trim(line.text) == ""), "blank")
        .when(~line.has_fields(3), "short")
        .when(~line.starts_with(ID, ID), "bad_id")
        .otherwise("bad_rating")
    )
    return _with_parsed_values(
        lines,
        status,
        user_id=line.leading_value(1).cast("bigint"),
        movie_id=line.leading_value(2).cast("bigint"),
        rating=line.leading_value(3).cast("double"),
    )


def parse_movie_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse ``movie::title::genres``, where the genres field is optional.

    Rejected lines have status 'short' or 'bad_id'.
    """
    line = DelimitedLine(col("raw_line"), separator)
    return _with_parsed_values(
        lines,
        when(~line.has_fields(2), "short")
        .when(~line.starts_with(ID), "bad_id")
        .otherwise(STATUS_OK),
        movie_id=line.leading_value(1).cast("bigint"),
        title=get(line.pieces(), 1),
        genres=get(line.pieces(), 2),
    )


def parse_feature_lines(
    lines: DataFrame, feature_dim: int = FEATURE_DIM, separator: str = SEPARATOR
) -> DataFrame:
    """Parse ``movie::title::value::...`` into ``features``, zero-padded to ``feature_dim``.

    Rejected lines have status 'short', 'bad_id', 'too_long' or 'bad_value'.
    """
    line = DelimitedLine(col("raw_line"), separator)
    status = (
        when(~line.has_fields(2), "short")
        .when(~line.starts_with(ID), "bad_id")
        .when(line.has_fields(feature_dim + 3), "too_long")
        .when(~line.continues_with(NUMBER, after=2), "bad_value")
        .otherwise(STATUS_OK)
    )
    values = array_remove(F.slice(line.pieces(), 3, feature_dim), "").cast(
        "array<double>"
    )
    movie_id = line.leading_value(1).cast("bigint")
    return _with_parsed_values(
        lines, status, movie_id=movie_id, features=zero_pad(values, feature_dim)
    )


def _with_parsed_values(
    lines: DataFrame, status: Column, **values: Column
) -> DataFrame:
    parsed_columns = {
        name: when(col("status") == STATUS_OK, value) for name, value in values.items()
    }
    return lines.withColumn("status", status).withColumns(parsed_columns)


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the lineage columns and parsed values of valid lines."""
    return parsed.filter(col("status") == STATUS_OK).drop("status", "raw_line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lineage columns, rejection ``reason`` and raw text of malformed lines."""
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in parsed.columns]
    rejected = parsed.filter(col("status") != STATUS_OK)
    return rejected.select(*lineage_columns, col("status").alias("reason"), "raw_line")


def fail_on_rejects(rejected: DataFrame) -> None:
    """Raise :class:`MalformedLineError` for the first rejected line, if any."""
    for line in rejected.orderBy("line_id").take(1):
        raise MalformedLineError(f"Malformed line: {line.asDict()}")
