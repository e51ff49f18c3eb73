"""Lossless dictionary encoding and bit packing for lists of cells.

Most cells have one of a few values, such as a single rating of 4. Such a cell is packed into one
integer code: the movie id followed by the index of its values in a dictionary of common values. A
list is stored as three arrays, each in descending movie id order. ``low`` and ``high`` hold the
32-bit halves of the codes, with trailing zeros omitted from ``high``. ``whole`` holds the raw cells
that cannot be encoded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    greatest,
    isnull,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from reelkin.scaling.limits import Limits
from reelkin.scaling.skew import sample_for_key_sizes

ARRAY_COLUMNS = ["low", "high", "whole"]

_PLACE_BITS = 5
_HALF_BITS = 32


@dataclass(frozen=True)
class Packing:
    """A dictionary of common cell values. Its contents affect only the packed size, not results.

    Attributes:
        common: A literal array of dictionary entries for each value column.
        id_type: The data type of ``movie_id``.
    """

    common: Mapping[str, Column]
    id_type: DataType

    @classmethod
    def of(cls, cells: DataFrame, basket_key: Sequence[str]) -> "Packing":
        """Build the dictionary from the most frequent values in a sample, in one cheap pass."""
        key_cols = [*basket_key, "movie_id"]
        sample, _ = sample_for_key_sizes(
            cells, key_cols, Limits.of(cells.sparkSession).chunk_rows
        )
        values, dictionary = sample.drop(*key_cols), {}
        if value_cols := values.columns:
            counts = (
                values.dropna().groupBy(*value_cols).agg(count("*").alias("_n_cells"))
            )
            top_rows = counts.orderBy(desc("_n_cells"), *value_cols).take(
                2**_PLACE_BITS
            )
            for field in values.schema:
                top_values = lit([row[field.name] for row in top_rows])
                dictionary[field.name] = top_values.cast(ArrayType(field.dataType))
        return cls(dictionary, cells.schema["movie_id"].dataType)

    def lists(
        self, cells: DataFrame, group_cols: Sequence[str], n_partitions: int
    ) -> DataFrame:
        """Pack each group into :data:`ARRAY_COLUMNS`, with its ``codes`` and ``highest`` movie id."""
        cell = struct(col("movie_id").alias("movie"), *self.common)
        agg_exprs = (
            sort_array(collect_list(c), asc=False).alias(c) for c in ("codes", "whole")
        )
        # Codes with a non-zero high half sort first, unless some are below the 32-bit minimum.
        has_large_negative = _high_half(array_min("codes")) != 0
        long_codes = F.filter("codes", lambda code: _high_half(code) != 0)
        codes_with_high = when(has_large_negative, col("codes")).otherwise(long_codes)
        max_id = greatest(_decode_movie_id(get("codes", 0)), get("whole", 0)["movie"])
        return (
            cells.withColumn("codes", self._code())
            .select(*group_cols, "codes", when(isnull("codes"), cell).alias("whole"))
            .repartition(n_partitions, *group_cols)
            .groupBy(*group_cols)
            .agg(*agg_exprs)
            .withColumn("low", transform("codes", _low_half))
            .withColumns(
                {"high": transform(codes_with_high, _high_half), "highest": max_id}
            )
        )

    def unpack(
        self, side: str, low: Column, high: Column, raw_cell: Column
    ) -> list[Column]:
        """Decode a :func:`zip_entries` element into movie and value columns for side 'a' or 'b'."""
        code = shiftleft(coalesce(high, lit(0)).cast("bigint"), _HALF_BITS).bitwiseXOR(
            low
        )
        index = low.bitwiseAND(2**_PLACE_BITS - 1)
        decoded = {"movie": _decode_movie_id(code).cast(self.id_type)}
        decoded |= {name: get(values, index) for name, values in self.common.items()}
        return [
            when(low.isNull(), raw_cell[name]).otherwise(value).alias(f"{name}_{side}")
            for name, value in decoded.items()
        ]

    def _code(self) -> Column:
        """Encode a cell; null if its values are not in the dictionary or its id would overflow."""
        shifted_id = shiftleft(col("movie_id").cast("bigint"), _PLACE_BITS)
        position = lit(1)
        if self.common:
            dictionary = arrays_zip(
                *(values.alias(name) for name, values in self.common.items())
            )
            position = array_position(dictionary, struct(*self.common))
        is_encodable = (position > 0) & (
            _decode_movie_id(shifted_id) == col("movie_id")
        )
        return when(is_encodable, shifted_id.bitwiseOR(position - 1))


def zip_entries() -> Column:
    """Zip the :data:`ARRAY_COLUMNS` into one array of structs, with encoded cells first."""
    padded = concat(array_repeat(lit(None), size("low")), "whole")
    raw_cells = when(size("whole") > 0, padded).otherwise(col("whole"))
    return arrays_zip("low", "high", raw_cells.alias("whole"))


def sorts_after(movie_id: Column, other_id: Column) -> Column:
    """Return whether ``movie_id`` sorts after ``other_id``, with nulls first."""
    return coalesce(movie_id > other_id, movie_id.isNotNull())


def cells_after(movie_id: Column, position: Column | None = None) -> list[Column]:
    """Slice the :data:`ARRAY_COLUMNS` to the cells whose id sorts after ``movie_id``.

    If the movie is in the list, passing its ``position`` in :func:`zip_entries` avoids a search.
    """
    n_encoded = size(
        F.filter("codes", lambda code: sorts_after(_decode_movie_id(code), movie_id))
    )
    n_raw = size(F.filter("whole", lambda cell: sorts_after(cell["movie"], movie_id)))
    if position is not None:
        is_encoded = position < size("low")
        n_encoded = when(is_encoded, position).otherwise(n_encoded)
        n_raw = when(is_encoded, n_raw).otherwise(position - size("low"))
    lengths = zip(ARRAY_COLUMNS, (n_encoded, n_encoded, n_raw), strict=True)
    return [F.slice(name, 1, length).alias(name) for name, length in lengths]


def _decode_movie_id(code: Column) -> Column:
    return shiftright(code, _PLACE_BITS)


def _low_half(code: Column) -> Column:
    return shiftright(shiftleft(code, _HALF_BITS), _HALF_BITS).cast("int")


def _high_half(code: Column) -> Column:
    """Return the upper 32 bits of a code XOR its sign-extended low half; 0 if it fits in an int."""
    return shiftright(code.bitwiseXOR(_low_half(code)), _HALF_BITS).cast("int")
