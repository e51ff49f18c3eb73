"""Global and per-group top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from reelkin.defaults import TOP_K
from reelkin.functions.scalars import round_half_up


def ranking_order(
    score: Column | str, *tie_breakers: Column | str
) -> list[Column | str]:
    """Return the standard sort order: rounded score descending, nulls last, then tie-breakers."""
    return [round_half_up(score).desc_nulls_last(), *tie_breakers]


def top_k(df: DataFrame, score: str, tie_breaker: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows by :func:`ranking_order`, with a 1-based rank in ``place``.

    Each partition keeps only its local top ``k``, which avoids a global sort.
    """
    entry = struct(
        isnull(score), -round_half_up(score), tie_breaker, struct("*").alias("row")
    )
    return (
        df.orderBy(*ranking_order(score, tie_breaker))
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .select((col("position") + 1).alias("place"), "entry.row.*")
    )


def top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    other_columns = (column for column in df.columns if column != group_key)
    return df.select(group_key, rank.alias("place"), *other_columns).filter(
        col("place") <= k
    )


def collect_ranked_arrays(
    ranked: DataFrame, entities: DataFrame, key: str, **array_sources: str
) -> DataFrame:
    """Collect each entity's top-k rows into arrays ordered by ``place``, empty if it has none.

    ``array_sources`` maps each output array column to its source column in ``ranked``.
    """
    entries = sort_array(collect_list(struct("place", *array_sources.values())))
    ranked_lists = ranked.groupBy(key).agg(entries.alias("entries"))
    array_columns = {
        name: coalesce(col("entries")[source], array())
        for name, source in array_sources.items()
    }
    return (
        entities.join(ranked_lists, key, "left")
        .withColumns(array_columns)
        .drop("entries")
    )
