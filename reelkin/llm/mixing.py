"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents with the same value in every dimension form a cell. Iterative proportional fitting, also
called raking, scales the cells' sampling rates one dimension at a time until every marginal matches
its target. Of all mixtures with those marginals, the result is closest to the corpus distribution.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from reelkin.functions.scalars import nested_literal
from reelkin.llm import encoding
from reelkin.llm.documents import KEY_COLUMNS, keyed_texts
from reelkin.llm.files import Batches
from reelkin.llm.texts import (
    TokenizedTexts,
    text_chunks,
    text_slices,
    use_small_batches,
)
from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import (
    materialize_lookup,
    broadcast_if_small,
    collect_scalar,
)
from reelkin.sources.scratch import write_scratch_table, checkpoint_with_stats
from reelkin.sources.tables import create_small_table

# Target shares for one dimension. In a mapping, the None key covers null and all unlisted values.
# In a table of ``value`` and ``share``, null is a regular value, and unlisted values get 0.
Shares = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Shares]

DEFAULT_EXPONENTS = {"topic": 0.8, "lang": 0.8, "source": 0.5}

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000

# If the targets are infeasible, stop once an iteration reallocates at most this share of tokens.
_STALL_TOLERANCE = 1e-11

# Caps cell weights, which would otherwise grow without bound when targets are infeasible.
_WEIGHT_RANGE = 1e12

_CONTENT_WORD_LETTERS = 5


@dataclass(frozen=True)
class Calibration:
    """The result of raking.

    Attributes:
        targets: The requested shares.
        rates: One row per cell, with ``value_0``, ``value_1``, etc. in target order, and ``rate``,
            the expected number of copies of each document in the cell.
        gap: The largest L1 error between any dimension's marginals and its targets, as a fraction
            of the token budget.
    """

    targets: Targets
    rates: DataFrame
    gap: float


def _assign_topics(texts: pa.Array, n_topics: int) -> np.ndarray:
    words = TokenizedTexts(texts, with_digits=False)
    buckets = words.owners * n_topics + (words.hashes() % n_topics).astype(np.int64)
    buckets = buckets[words.ends - words.starts >= _CONTENT_WORD_LETTERS]
    return (
        np.bincount(buckets, minlength=len(texts) * n_topics)
        .reshape(-1, n_topics)
        .argmax(axis=1)
    )


def profile_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    n_topics: int = 8,
    topic_column: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, key, ``source``, ``lang``, ``n_tokens`` and ``topic``.

    The topic is read from ``topic_column``, preserving nulls. If no column is given, words are
    hashed into ``n_topics`` buckets and each text is assigned the bucket containing the most of its
    longer words. Ties go to the lowest bucket, so null and empty texts get topic 0. Null and empty
    texts have no tokens.
    """
    use_small_batches(documents.sparkSession)
    tokenizer = encoding.BroadcastTokenizer(documents.sparkSession, vocabulary)

    def profile_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, encoding.CHUNK_BYTES):
            texts, metadata = chunk["text"], chunk.drop_columns("text")
            if topic_column is None:
                topics = np.hstack(
                    [
                        _assign_topics(texts[span], n_topics)
                        for span in text_slices(texts)
                    ]
                )
                metadata = metadata.drop_columns("topic").append_column(
                    "topic", pa.array(topics, "int32")
                )
            yield metadata.append_column(
                "n_tokens", pa.array(tokenizer.encoder().encode(texts)[1])
            )

    topic = lit(None).cast("int") if topic_column is None else documents[topic_column]
    texts = keyed_texts(documents, "source", "lang", topic.alias("topic"))
    schema = texts.drop("text").withColumn("n_tokens", lit(None).cast("bigint")).schema
    return texts.mapInArrow(profile_batches, schema)


def _token_total() -> Column:
    return F.sum(greatest(col("n_tokens"), lit(0))).cast("double").alias("tokens")


def tempered_shares(df: DataFrame, column: str, exponent: float) -> DataFrame:
    """Compute a ``share`` per ``value``, proportional to its total ``n_tokens`` raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution, and 0 makes it uniform. Every value with a
    positive token count gets its own target, including null.
    """
    totals = df.groupBy(col(column).cast("string").alias("value")).agg(_token_total())
    weight = F.pow("tokens", exponent).alias("weight")
    weights = write_scratch_table(totals.filter("tokens > 0").select("value", weight))
    total_weight = collect_scalar(weights, F.sum("weight")) or 1.0
    return weights.select("value", (col("weight") / total_weight).alias("share"))


def _cell_columns(df: DataFrame, targets: Targets) -> dict[str, Column]:
    """Build each dimension's value expression, keyed by its column name in the cell table."""
    cell_columns = {}
    for dimension, (column, shares) in enumerate(targets.items()):
        value = df[column].cast("string")
        if not isinstance(shares, DataFrame):
            listed_values = nested_literal(
                [name for name in shares if name is not None], "array<string>"
            )
            value = when(array_contains(listed_values, value), value)
        cell_columns[f"value_{dimension}"] = value
    return cell_columns


def _share_table(spark: SparkSession, shares: Shares) -> DataFrame:
    """Validate the shares and aggregate them to one row per ``value``."""
    if not isinstance(shares, DataFrame):
        records = [
            {"value": value, "share": float(share)} for value, share in shares.items()
        ]
        shares = create_small_table(spark, records, "value string, share double")
    if not shares.filter("share < 0").isEmpty():
        raise ValueError("Give no negative share")
    by_value = shares.groupBy(col("value").cast("string").alias("value"))
    return by_value.agg(F.sum("share").cast("double").alias("share"))


def _cell_table(df: DataFrame, targets: Targets, token_budget: float) -> DataFrame:
    """Aggregate ``tokens`` per cell and join the target token count for each dimension value."""
    values = [value.alias(name) for name, value in _cell_columns(df, targets).items()]
    cells = totals = write_scratch_table(
        df.groupBy(*values).agg(_token_total()).filter("tokens > 0")
    )
    for dimension, shares in enumerate(targets.values()):
        join_condition = col("value").eqNullSafe(col(f"value_{dimension}"))
        observed_values = totals.select(f"value_{dimension}").distinct()
        target_shares = _share_table(df.sparkSession, shares)
        matched_shares = materialize_lookup(
            target_shares.join(observed_values, join_condition, "semi")
        )
        scale = token_budget / (collect_scalar(matched_shares, F.sum("share")) or 1.0)
        target_tokens = (coalesce("share", lit(0.0)) * scale).alias(
            f"wanted_{dimension}"
        )
        cells = cells.join(matched_shares, join_condition, "left").select(
            *cells.columns, target_tokens
        )
    return write_scratch_table(cells)


def rake(
    cells: np.ndarray,
    tokens: np.ndarray,
    target_marginals: list[np.ndarray],
    max_rate: float,
) -> tuple[np.ndarray, float]:
    """Fit per-cell sampling rates, capped at ``max_rate``, to each dimension's target token totals.

    Returns:
        The rates, and the largest L1 error between any dimension's marginals and its targets.
    """

    def compute_marginal(dimension: int) -> np.ndarray:
        expected_tokens = tokens * np.minimum(weights, max_rate)
        return np.bincount(
            cells[:, dimension], expected_tokens, len(target_marginals[dimension])
        )

    budget = target_marginals[0].sum()
    weights = np.full(len(tokens), budget / tokens.sum())
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights
        for dimension, target in enumerate(target_marginals):
            marginal = compute_marginal(dimension)
            factors = np.divide(
                target, marginal, out=np.zeros_like(target), where=marginal > 0
            )
            weights = np.minimum(
                weights * factors[cells[:, dimension]], max_rate * _WEIGHT_RANGE
            )
        gap = max(
            np.abs(compute_marginal(i) - target).sum()
            for i, target in enumerate(target_marginals)
        )
        # A weight decreasing towards max_rate counts as progress, though its capped rate is unchanged.
        adjusted_rates = np.minimum(
            weights / np.maximum(prev_weights / max_rate, 1.0), max_rate
        )
        token_delta = (
            tokens * np.abs(adjusted_rates - np.minimum(prev_weights, max_rate))
        ).sum()
        if gap <= _TOLERANCE * budget or token_delta <= _STALL_TOLERANCE * budget:
            break
    return np.minimum(weights, max_rate), gap


def _rake_on_driver(
    cells: DataFrame, values: list[str], max_rate: float
) -> tuple[DataFrame, float]:
    """Collect a small cell table to the driver and run :func:`rake` on it."""
    collected = cells.toArrow().sort_by([(name, "ascending") for name in values])
    dimension_codes, target_marginals = [], []
    for dimension, name in enumerate(values):
        codes = (
            collected[name]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        _, first_indices = np.unique(codes, return_index=True)
        dimension_codes.append(codes)
        target_marginals.append(
            collected[f"wanted_{dimension}"].to_numpy()[first_indices]
        )
    rates, gap = rake(
        np.column_stack(dimension_codes),
        collected["tokens"].to_numpy(),
        target_marginals,
        max_rate,
    )
    rate_table = collected.select(values).append_column("rate", pa.array(rates))
    return cells.sparkSession.createDataFrame(rate_table), gap


def _rake_distributed(
    cells: DataFrame, values: list[str], max_rate: float
) -> tuple[DataFrame, float]:
    """Run the :func:`rake` algorithm on a cell table of any size, without collecting it."""
    tokens = col("tokens")
    weight = col("weight")
    prev_weight = col("before")
    rate_cap = lit(float(max_rate))

    def compute_marginal(dimension: int) -> DataFrame:
        return cells.groupBy(col(values[dimension]).alias("value")).agg(
            F.max(f"wanted_{dimension}").alias("wanted"),
            F.sum(tokens * least(weight, rate_cap)).alias("reached"),
        )

    factor = coalesce(try_divide("wanted", "reached"), lit(0.0)).alias("factor")
    scaled_weight = least(weight * col("factor"), rate_cap * _WEIGHT_RANGE)
    l1_error = F.sum(F.abs(col("reached") - col("wanted"))).alias("miss")
    adjusted_rate = least(
        weight / greatest(try_divide(prev_weight, rate_cap), lit(1.0)), rate_cap
    )
    budget = collect_scalar(
        cells.select(values[0], "wanted_0").distinct(), F.sum("wanted_0")
    )
    cells = cells.withColumn(
        "weight", lit(budget / collect_scalar(cells, F.sum(tokens)))
    )
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", weight)
        for dimension, name in enumerate(values):
            factors = materialize_lookup(
                compute_marginal(dimension).select("value", factor)
            )
            joined = cells.join(factors, col(name).eqNullSafe(col("value")), "left")
            cells = joined.withColumn("weight", scaled_weight).drop("value", "factor")
        cells = checkpoint_with_stats(cells)
        errors = (
            compute_marginal(dimension).agg(l1_error)
            for dimension in range(len(values))
        )
        gap = collect_scalar(reduce(DataFrame.union, errors), F.max("miss"))
        token_delta = collect_scalar(
            cells, F.sum(tokens * F.abs(adjusted_rate - least(prev_weight, rate_cap)))
        )
        if gap <= _TOLERANCE * budget or token_delta <= _STALL_TOLERANCE * budget:
            break
    return cells.select(*values, least(weight, rate_cap).alias("rate")), gap


def calibrate(
    df: DataFrame, targets: Targets, token_budget: float, max_copies: float = 1.0
) -> Calibration:
    """Find the sampling rates that yield ``token_budget`` tokens in the target shares.

    Spark sums ``n_tokens`` per cell over all rows, treating null and negative counts as 0. Up to
    ``spark.reelkin.model_rows`` cells are raked on the driver; larger tables use distributed joins,
    with the same result. Shares are renormalized over the values that have tokens. If the targets
    are infeasible within ``max_copies``, a warning is issued and the last dimension fits best.
    """
    if not targets:
        raise ValueError("Give at least one dimension")
    cells = _cell_table(df, targets, token_budget)
    values = list(_cell_columns(df, targets))
    n_cells = cells.count()
    if not n_cells or token_budget <= 0:
        return Calibration(targets, cells.select(*values, lit(0.0).alias("rate")), 0.0)
    fits_on_driver = n_cells <= Limits.of(df.sparkSession).model_rows
    rates, gap = (_rake_on_driver if fits_on_driver else _rake_distributed)(
        cells, values, max_copies
    )
    if gap > 1e-3 * token_budget:
        message = f"The corpus misses a target mixture by {gap / token_budget:.1%} of the budget"
        warnings.warn(message, stacklevel=2)
    return Calibration(targets, write_scratch_table(rates), gap / token_budget)


def sample_mixture(
    df: DataFrame, calibration: Calibration, seed: int = 42
) -> DataFrame:
    """Add each row's calibrated ``rate`` and sampled ``n_copies``.

    The input must have the dimension columns and document key from :func:`profile_documents`. A
    rate of 0.3 gives one copy with that probability, and 2.3 gives two or three. Sampling hashes
    the seed and key, so it is deterministic across retries, reruns and duplicate rows. A cell
    without tokens has rate 0. Existing ``rate`` and ``n_copies`` columns are overwritten.
    """
    df = df.drop("rate", "n_copies")
    rates = broadcast_if_small(calibration.rates)
    cell_columns = _cell_columns(df, calibration.targets)
    join_conditions = [
        value.eqNullSafe(rates[name]) for name, value in cell_columns.items()
    ]
    rate = coalesce(rates["rate"], lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), *KEY_COLUMNS), 16) / 2.0**48
    return df.join(rates, join_conditions, "left").select(
        df["*"], rate.alias("rate"), floor(rate + uniform_draw).alias("n_copies")
    )


def balanced_mixture(
    documents: DataFrame,
    exponents: Mapping[str, float] | None = None,
    token_share: float = 0.5,
    vocabulary: str | None = None,
    seed: int = 42,
    topic_column: str | None = None,
) -> DataFrame:
    """Sample ``token_share`` of the tokens without replacement, downweighting dominant values.

    Each dimension's targets come from :func:`tempered_shares`, using :data:`DEFAULT_EXPONENTS` by
    default. A null source, language or topic is treated as a regular value. If a value has fewer
    tokens than its target, the sample may fall short of the budget, with a warning.

    Returns:
        Every row, with the columns from :func:`profile_documents` and :func:`sample_mixture`.
    """
    profiles = write_scratch_table(
        profile_documents(documents, vocabulary, topic_column=topic_column)
    )
    column_exponents = (exponents or DEFAULT_EXPONENTS).items()
    targets = {
        column: tempered_shares(profiles, column, exponent)
        for column, exponent in column_exponents
    }
    budget = token_share * (collect_scalar(profiles, _token_total()) or 0)
    return sample_mixture(profiles, calibrate(profiles, targets, budget), seed)
