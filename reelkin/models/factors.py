"""Matrix factorisation of user-movie ratings by alternating least squares (ALS)."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelkin.defaults import FACTOR_ITERATIONS, TOP_K, RANK, REGULARISATION, SEED
from reelkin.functions.vectors import dot
from reelkin.models.blocks import (
    BLOCK_PARTS_SCHEMA,
    MESSAGES_SCHEMA,
    VECTORS_SCHEMA,
    Block,
    HalfStep,
    OffsetStep,
    process_blocks,
    messages_for,
    read_results,
)
from reelkin.operators.ratings import (
    CELL_KEY,
    filter_finite_ratings,
    get_distinct_interactions,
    aggregate_rating_cells,
    union_users_and_movies,
)
from reelkin.scaling.concurrency import CONCURRENT_JOBS, Result, run_concurrently
from reelkin.scaling.limits import Limits
from reelkin.scaling.ordering import with_row_numbers
from reelkin.scaling.sizing import (
    materialize_lookup,
    broadcast_if_small,
    collect_model,
    collect_scalar,
)
from reelkin.search.index import VectorIndex
from reelkin.sources.runs import Run
from reelkin.sources.scratch import (
    ManagedCheckpoint,
    checkpoint,
    unpersist_and_clean_shuffles,
    temporary_checkpoints,
    temporary_table,
)

SIDES = ("user", "movie")

# Below this many ratings per block, task startup overhead dominates.
_MIN_RATINGS_PER_BLOCK = 100_000

# At this many cells per block, a key's summed normal equations are far smaller than their vectors.
_CELLS_PER_SUM = 64

# Pre-aggregation pays off sooner for a movie, as its block rarely reuses its raters' vectors.
_CELLS_PER_MOVIE_SUM = 24

# Shuffle files accumulate between checkpoints, so only small matrices use this full interval.
_ITERATIONS_PER_CHECKPOINT = 5

# Cap the number of waves, since each one scans the other side's entire outbox.
_MAX_WAVES = 8

# Each batch of groups scans all ratings, so its capacity is at least this fraction of them.
_BATCH_SHARE = 1 / 8


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    Attributes:
        rank: The number of latent factors.
        iterations: The number of ALS iterations, each of which solves both sides.
        regularisation: The ridge penalty per rating.
        seed: The random seed for reproducible initialisation.
        confidence: If set, enables implicit feedback with this extra weight for a rating of 1.
    """

    rank: int = RANK
    iterations: int = FACTOR_ITERATIONS
    regularisation: float = REGULARISATION
    seed: int = SEED
    confidence: float | None = None

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError("Rank, iterations and regularisation must be positive")


class FitResult(NamedTuple):
    """A fitted ALS model and its training error.

    Attributes:
        factors: One row per group, ``side`` and ``entity_id``, with ``n_ratings`` and ``features``.
        train_rmse: The training RMSE, or None for empty input or implicit feedback.
    """

    factors: DataFrame
    train_rmse: float | None


class RatingMatrix:
    """Finite ratings, partitioned into blocks once and reused across fits in a ``with`` block.

    Ids are encoded as dense codes, assigned in order of rating count to balance the blocks. Blocks
    are cached, so iterations shuffle only vectors, and a lost block is rebuilt from a checkpoint.
    Ratings of hot users and movies are split across tasks; see :mod:`reelkin.models.blocks`. The
    block count and the choice of hot keys affect results only through floating-point rounding.

    Each checkpoint stores every movie vector once, after which the shuffle files and the previous
    checkpoint are deleted, so disk usage does not grow with the number of iterations. When blocks
    outnumber cores, they are solved in waves, with only one wave's messages on disk at a time.
    If there are few enough movies, several user blocks share a task and its movie vectors.
    Block files are deleted on exit from the context manager; fitted vectors remain available.

    Rows that differ in the ``group`` columns share no vectors, so one explicit fit yields a separate
    model per group. With ``offsets_only``, no vectors are shuffled and the blocks are larger.
    """

    def __init__(
        self, ratings: DataFrame, group: Sequence[str] = (), offsets_only: bool = False
    ) -> None:
        self._spark = ratings.sparkSession
        self._group = list(group)
        finite_ratings = filter_finite_ratings(ratings).select(
            *CELL_KEY, *group, "rating"
        )
        with temporary_table(self._spark, finite_ratings) as staged_ratings:
            self._lay_out(staged_ratings, offsets_only)
            cells_checkpoint = ManagedCheckpoint(
                self._encode(aggregate_rating_cells(staged_ratings, *group))
            )
        with cells_checkpoint as encoded_cells:
            partition_jobs = (
                partial(self._place, encoded_cells, *sides)
                for sides in (SIDES, SIDES[::-1])
            )
            self._placed = self._run_placing(*partition_jobs)
        self.blocks = {
            side: self._by_set(side, block_checkpoint.rows).sortWithinPartitions(
                "block_set"
            )
            for side, block_checkpoint in zip(SIDES, self._placed, strict=True)
        }

    def _lay_out(self, ratings: DataFrame, offsets_only: bool) -> None:
        """Assign a code to each user and movie, and plan the blocks, block sets and waves."""
        limits = Limits.of(self._spark)
        rating_count = count("*").alias("n_ratings")
        rating_counts = union_users_and_movies(
            *(ratings.groupBy(*self._group, key).agg(rating_count) for key in CELL_KEY)
        )
        sort_order = ["side", desc("n_ratings"), *self._group, "entity_id"]
        sum_of_squares = F.sum(col("rating") * col("rating")).alias("squares")
        entities, (self.n_ratings, self._squares) = run_concurrently(
            self._spark,
            lambda: with_row_numbers(rating_counts, sort_order, "code"),
            ratings.agg(rating_count, sum_of_squares).fillna(0).first,
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        target_parallelism = min(
            n_cores, math.ceil(self.n_ratings / _MIN_RATINGS_PER_BLOCK)
        )
        # In the worst case, every rating in a block needs a different vector.
        max_vectors = math.inf if offsets_only else limits.vectors_per_block
        block_capacity = min(limits.ratings_per_block, max_vectors)
        min_blocks = max(
            1, target_parallelism, math.ceil(self.n_ratings / block_capacity)
        )
        blocks_per_set = min(
            limits.ratings_per_block // block_capacity, math.ceil(min_blocks / n_cores)
        )
        if blocks_per_set > 1:
            blocks_per_set = min(
                blocks_per_set, _max_blocks_per_task(entities, min_blocks, max_vectors)
            )
        self._n_blocks = math.ceil(min_blocks / blocks_per_set) * blocks_per_set
        self._n_sets = {
            "user": self._n_blocks // blocks_per_set,
            "movie": self._n_blocks,
        }
        self._in_waves = self._n_blocks > n_cores and not offsets_only
        self._waves = {
            side: _waves(n_sets, n_cores) for side, n_sets in self._n_sets.items()
        }
        iteration_budget = limits.ratings_per_block // max(1, self.n_ratings)
        self._iterations_on_disk = min(
            max(1, iteration_budget), _ITERATIONS_PER_CHECKPOINT
        )
        sign = when(self._is_hot(limits, block_capacity), -1).otherwise(1)
        self._entities = entities.withColumn("code", sign * col("code"))

    def _run_placing(
        self, *jobs: Callable[[], ManagedCheckpoint]
    ) -> list[ManagedCheckpoint]:
        """Run partitioning jobs sequentially if each saturates the cores, else concurrently."""
        if self._in_waves:
            return [job() for job in jobs]
        return run_concurrently(self._spark, *jobs)

    def __enter__(self) -> Self:
        # The planner relies on a cache's partitioning only after the cache is materialised.
        run_concurrently(
            self._spark, *(blocks.persist().count for blocks in self.blocks.values())
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        for blocks, block_checkpoint in zip(
            self.blocks.values(), self._placed, strict=True
        ):
            unpersist_and_clean_shuffles(blocks)
            block_checkpoint.remove()

    def _is_hot(self, limits: Limits, block_capacity: int) -> Column:
        """Flag keys above the hot-key threshold, plus as many most-rated movies as fit in a task."""
        n_ratings = col("n_ratings")
        n_sets = self._n_sets["user"]
        fits_in_task = (col("side") == "movie") & (
            col("code") <= block_capacity // _CELLS_PER_MOVIE_SUM
        )
        reduces_shuffle = lit(n_sets > 1) & (n_ratings > _CELLS_PER_MOVIE_SUM * n_sets)
        return (n_ratings > self._hot_size(limits)) | (fits_in_task & reduces_shuffle)

    def _hot_size(self, limits: Limits) -> int:
        """Return the rating count above which a key's equations are pre-aggregated per block.

        Pre-aggregation splits a key that is too large for one task, provided it has several cells
        per block. It also reduces shuffle volume for any key with many cells per block.
        """
        skew_threshold = max(limits.hot_key_rows, 4 * self._n_blocks)
        return (
            min(skew_threshold, _CELLS_PER_SUM * self._n_blocks)
            if self._n_blocks > 1
            else skew_threshold
        )

    def _encode(self, cells: DataFrame) -> DataFrame:
        for side, key in zip(SIDES, CELL_KEY, strict=True):
            codes = side_vectors(self._entities, side).withColumnRenamed("code", side)
            cells = cells.join(
                broadcast_if_small(codes.drop("n_ratings")), [*self._group, key]
            )
        return cells.select(*SIDES, "n", "total")

    def _place(
        self, encoded_cells: DataFrame, side: str, other_side: str
    ) -> ManagedCheckpoint:
        n_sets = self._n_sets[other_side]

        def build_block_parts(table: pa.Table) -> pa.Table:
            return Block.of(table, n_sets).to_parts(table["block"][0].as_py())

        cells = encoded_cells.select(
            col(side).alias("key"), col(other_side).alias("other"), "n", "total"
        )
        side_entities = self._entities.filter(col("side") == side)
        keys = side_entities.select("code", "n_ratings", xxhash64("entity_id")).toDF(
            "key", "n", "lot"
        )
        partitioned = (
            cells.filter((col("key") > 0) | (col("other") < 0))
            .unionByName(keys, allowMissingColumns=True)
            .select("*", self._home("key"))
            .repartitionById(self._n_blocks, "block")
        )
        return ManagedCheckpoint(
            partitioned.groupBy("block").applyInArrow(
                build_block_parts, BLOCK_PARTS_SCHEMA
            )
        )

    def _home(self, code_column: str) -> Column:
        return pmod(code_column, lit(self._n_blocks)).cast("int").alias("block")

    def _by_set(self, side: str, df: DataFrame) -> DataFrame:
        labelled = df.withColumn("block_set", col("block") % self._n_sets[side])
        return labelled.repartitionById(self._n_sets[side], "block_set")

    def fit(
        self,
        settings: FactorSettings = FactorSettings(),
        movie_vectors: DataFrame | None = None,
    ) -> FitResult:
        """Initialise user vectors randomly, then alternately solve for movies and users.

        If ``movie_vectors`` is given, warm-start from it and solve for users first. It must cover
        every movie in the matrix.
        """
        return self._as_fit(self._solve(settings, movie_vectors), settings)

    def fit_for_storing(self, settings: FactorSettings) -> FitResult:
        """Like :meth:`fit`, but optimised for a model that will be read in full.

        Vectors are joined to their ids one wave at a time to avoid shuffling them all at once.
        Only small models defer that join, and its shuffle files, until they are read.
        """
        checkpoints = self._solve(settings)
        result = self._as_fit(checkpoints, settings)
        if not self._in_waves and self._iterations_on_disk > 1:
            return result
        vectors_with_ids = (
            checkpoints[side].convert(partial(self._named, side, settings.rank))
            for side in SIDES
        )
        return result._replace(factors=self._stacked(*vectors_with_ids))

    @contextmanager
    def temporary_fit(self, settings: FactorSettings) -> Iterator[FitResult]:
        """Like :meth:`fit`, but delete the fitted vectors when the context exits."""
        checkpoints = self._solve(settings)
        with checkpoints["user"], checkpoints["movie"]:
            yield self._as_fit(checkpoints, settings)

    def solve_users(
        self, movie_vectors: DataFrame, rank: int, regularisation: float
    ) -> DataFrame:
        """Solve for user vectors given fixed vectors, which must cover the matrix's movies."""
        step = HalfStep(self._n_blocks, rank, regularisation, confidence=None)
        checkpoints = self._alternate(step, 1, SEED, movie_vectors)
        return side_vectors(self._factors(checkpoints, rank), "user")

    def fit_offsets(self, mean: float, iterations: int, damping: float) -> DataFrame:
        """Fit each entity's ``offset`` from the mean, alternating movies and users from zero."""
        step = OffsetStep(self._n_blocks, 1, damping, confidence=None, mean=mean)
        factors = self._factors(
            self._alternate(step, 2 * iterations, SEED, None), step.rank
        )
        return factors.withColumn("offset", col("features")[0]).drop("features")

    def run_fits(self, *jobs: Callable[[], Result]) -> list[Result]:
        """Run training jobs concurrently if their disk usage is low, otherwise sequentially."""
        if self._iterations_on_disk >= CONCURRENT_JOBS:
            return run_concurrently(self._spark, *jobs)
        return [job() for job in jobs]

    def _solve(
        self, settings: FactorSettings, movie_vectors: DataFrame | None = None
    ) -> dict[str, ManagedCheckpoint]:
        step = HalfStep(
            self._n_blocks, settings.rank, settings.regularisation, settings.confidence
        )
        return self._alternate(
            step, 2 * settings.iterations, settings.seed, movie_vectors
        )

    def _alternate(
        self, step: HalfStep, n_steps: int, seed: int, movie_vectors: DataFrame | None
    ) -> dict[str, ManagedCheckpoint]:
        """Run the ALS half-steps and return each side's final checkpoint, in the order solved."""
        if self._in_waves:
            return self._alternate_in_waves(step, n_steps, seed, movie_vectors)
        sides = SIDES if movie_vectors is None else SIDES[::-1]
        checkpoints = {}
        last_step = n_steps if self.n_ratings else 1
        for step_index in range(last_step + 1):
            side = sides[step_index % 2]
            checkpoint_due = (
                step_index > 0 and (step_index + 1) // 2 % self._iterations_on_disk == 0
            )
            step = replace(
                step,
                keeps=step_index >= last_step - 1
                or (side == "movie" and checkpoint_due),
            )
            if step_index > 0:
                messages = self.half_step(side, step, messages)
            else:
                messages = self._first_messages(step, seed, movie_vectors)
            if step.keeps:
                previous_checkpoint = checkpoints.pop(side, None)
                checkpoints[side] = ManagedCheckpoint(messages)
                if previous_checkpoint:
                    previous_checkpoint.remove()
                messages = self._deliver(side, checkpoints[side].rows, step.forward)
        return checkpoints

    def _alternate_in_waves(
        self, step: HalfStep, n_steps: int, seed: int, movie_vectors: DataFrame | None
    ) -> dict[str, ManagedCheckpoint]:
        """Run the ALS half-steps, checkpointing each outbox for the next step to read in waves.

        The last outbox already holds its side's final vectors, so they are not stored again.
        """
        sides = SIDES if movie_vectors is None else SIDES[::-1]
        step = replace(step, defers=True)

        def run_half_step(step_index: int, messages: DataFrame) -> ManagedCheckpoint:
            side = sides[step_index % 2]
            current_step = replace(step, keeps=step_index == n_steps)
            return ManagedCheckpoint(
                *(
                    self._wave(side, current_step, messages, wave)
                    for wave in self._waves[side]
                )
            )

        outbox = ManagedCheckpoint(self._first_messages(step, seed, movie_vectors))
        for step_index in range(1, n_steps):
            with outbox as messages:
                outbox = run_half_step(step_index, messages)
        return {
            sides[(n_steps - 1) % 2]: outbox,
            sides[n_steps % 2]: run_half_step(n_steps, outbox.rows),
        }

    def _wave(
        self, side: str, step: HalfStep, outbox: DataFrame, wave: range
    ) -> DataFrame:
        """Run a half-step for one wave of a side's blocks."""
        make_messages = partial(messages_for, wave=wave, rank=step.rank)
        # Coalesce, since a wave leaves the partitions of all other blocks empty.
        messages = outbox.coalesce(len(wave)).mapInArrow(make_messages, MESSAGES_SCHEMA)
        return self._deliver(side, messages, step.run, wave)

    def _first_messages(
        self, step: HalfStep, seed: int, movie_vectors: DataFrame | None
    ) -> DataFrame:
        if movie_vectors is None:
            return self.start("user", step, seed)
        return self._deliver("movie", self._addressed(movie_vectors), step.resume)

    def _as_fit(
        self, checkpoints: dict[str, ManagedCheckpoint], settings: FactorSettings
    ) -> FitResult:
        factors = self._factors(checkpoints, settings.rank)
        if settings.confidence is not None or not self.n_ratings:
            return FitResult(factors, None)
        *_, last_checkpoint = checkpoints.values()
        squared_error = self._squares - collect_scalar(
            _read_vectors(last_checkpoint.rows, settings.rank), F.sum("explained")
        )
        return FitResult(factors, math.sqrt(max(0.0, squared_error) / self.n_ratings))

    def _factors(
        self, checkpoints: dict[str, ManagedCheckpoint], rank: int
    ) -> DataFrame:
        return self._stacked(
            *(self._named(side, rank, checkpoints[side].rows) for side in SIDES)
        )

    def _named(self, side: str, rank: int, messages: DataFrame) -> DataFrame:
        vectors_with_ids = side_vectors(self._entities, side).join(
            _read_vectors(messages, rank), "code"
        )
        return vectors_with_ids.drop("code", "explained")

    def _stacked(self, users: DataFrame, movies: DataFrame) -> DataFrame:
        factors = union_users_and_movies(users, movies)
        return factors.select(
            *self._group, "side", "entity_id", "n_ratings", "features"
        )

    def start(self, side: str, step: HalfStep, seed: int) -> DataFrame:
        """Randomly initialise a side's vectors and return its blocks' outgoing messages."""
        blocks = self.blocks[side].groupBy("block_set")
        init_block = partial(step.start, seed=seed)
        return blocks.applyInArrow(
            lambda parts: process_blocks(parts, init_block), MESSAGES_SCHEMA
        )

    def half_step(self, side: str, step: HalfStep, messages: DataFrame) -> DataFrame:
        """Solve one side from the incoming ``messages`` and return its outgoing messages."""
        return self._deliver(side, messages, step.run)

    def _addressed(self, movie_vectors: DataFrame) -> DataFrame:
        """Return the ``block``, ``code`` and ``features`` of each movie in the matrix."""
        codes = side_vectors(self._entities, "movie")
        encoded_vectors = codes.join(movie_vectors, [*self._group, "movie_id"])
        return encoded_vectors.select(
            self._home("code"), "code", col("features").cast("array<double>")
        )

    def _deliver(
        self,
        side: str,
        df: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        wave: range | None = None,
    ) -> DataFrame:
        """Route rows by ``block``, apply ``handler`` per block and return the outgoing messages."""

        def process_block_set(parts: pa.Table, inbox: pa.Table) -> pa.Table:
            return process_blocks(parts, lambda block: handler(block, inbox))

        inboxes = self._by_set(side, df).groupBy("block_set")
        # toDF assigns new attribute ids, as the blocks may appear several times in one plan.
        blocks = self.blocks[side].toDF(*self.blocks[side].columns)
        if wave is not None:
            blocks = blocks.filter(col("block_set") % wave.step == wave.start)
        return (
            blocks.groupBy("block_set")
            .cogroup(inboxes)
            .applyInArrow(process_block_set, MESSAGES_SCHEMA)
        )


def _max_blocks_per_task(entities: DataFrame, n_blocks: int, max_vectors: int) -> int:
    """Return how many user blocks fit in a task that can receive or solve ``max_vectors``."""
    counts = dict(entities.groupBy("side").count().collect())
    if counts["movie"] > max_vectors:
        return 1
    return max(1, max_vectors * n_blocks // counts["user"])


def _waves(n_sets: int, n_cores: int) -> list[range]:
    n_waves = min(math.ceil(n_sets / n_cores), _MAX_WAVES)
    return [range(start, n_sets, n_waves) for start in range(n_waves)]


def _read_vectors(messages: DataFrame, rank: int) -> DataFrame:
    return messages.mapInArrow(partial(read_results, rank=rank), VECTORS_SCHEMA)


def fit_factors(
    ratings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    group: Sequence[str] = (),
) -> DataFrame:
    """Fit one model, or one per group, on all finite ratings without centring or deduplication."""
    with RatingMatrix(ratings, group) as matrix:
        return matrix.fit_for_storing(settings).factors


def group_batches(ratings: DataFrame, group: str) -> list[list[int]]:
    """Split the ids in the ``group`` column into one or more batches to fit sequentially.

    Groups share a batch as long as they fit in one wave. The largest come first, so the fits that
    need the most disk finish before most of the models are stored.
    """
    spark = ratings.sparkSession
    counts = filter_finite_ratings(ratings).groupBy(group).count()
    limits = Limits.of(spark)
    group_sizes = dict(collect_model(counts, "groups"))
    block_capacity = min(limits.ratings_per_block, limits.vectors_per_block)
    wave_capacity = spark.sparkContext.defaultParallelism * block_capacity
    batch_capacity = max(wave_capacity, _BATCH_SHARE * sum(group_sizes.values()))
    batches, batch_size = [[]], 0
    for group_id in sorted(
        group_sizes, key=lambda group_id: (-group_sizes[group_id], group_id)
    ):
        if batch_size and batch_size + group_sizes[group_id] > batch_capacity:
            batches.append([])
            batch_size = 0
        batches[-1].append(group_id)
        batch_size += group_sizes[group_id]
    return batches


def fit_as_stage(run: Run, ratings: DataFrame, settings: FactorSettings) -> FitResult:
    """Like :func:`fit_factors`, but save the model as the run's ``factors`` stage with its RMSE."""

    @cache
    def fit_model() -> FitResult:
        with RatingMatrix(ratings) as matrix:
            return matrix.fit_for_storing(settings)

    with temporary_checkpoints():
        train_rmse = run.figure("train_rmse", lambda: fit_model().train_rmse)
        return FitResult(run.table("factors", lambda: fit_model().factors), train_rmse)


def fit_implicit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings(confidence=10.0)
) -> DataFrame:
    """Fit implicit ALS on distinct user-movie pairs, ignoring scores; counts are in ``n_cells``."""
    if settings.confidence is None:
        raise ValueError("Implicit feedback needs a confidence")
    with ManagedCheckpoint(ratings.select(*CELL_KEY).distinct()) as interactions:
        matrix = RatingMatrix(interactions.withColumn("rating", lit(1.0)))
    with matrix:
        return matrix.fit_for_storing(settings).factors.withColumnRenamed(
            "n_ratings", "n_cells"
        )


def side_vectors(factors: DataFrame, side: str) -> DataFrame:
    """Return a factor table's 'user' or 'movie' rows, keyed by ``user_id`` or ``movie_id``."""
    side_factors = factors.filter(col("side") == side).drop("side")
    return side_factors.withColumnRenamed("entity_id", f"{side}_id")


def with_predictions(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``predicted``, the dot product of user and movie vectors; null if either is missing."""
    joined = df
    for side, key in zip(SIDES, CELL_KEY, strict=True):
        vectors = side_vectors(factors, side).select(key, col("features").alias(side))
        joined = joined.join(broadcast_if_small(vectors), key, "left")
    return joined.select(*df.columns, dot(*SIDES).alias("predicted"))


def recommend_unseen(
    factors: DataFrame, ratings: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's exact top ``k`` unrated movies by predicted rating."""
    users = side_vectors(factors, "user").select("user_id", "features")
    movies = side_vectors(factors, "movie").select("movie_id", "features")
    index = VectorIndex.for_exact_search(movies.toDF("match_id", "vector"))
    seen = get_distinct_interactions(ratings).toDF("query_id", "match_id")
    matches = index.search(
        users.toDF("query_id", "vector"), k, places=None, barred=seen
    )
    return matches.toDF("user_id", "place", "movie_id", "score")


def fold_in_users(
    ratings: DataFrame, movie_vectors: DataFrame, regularisation: float = REGULARISATION
) -> DataFrame:
    """Compute each user's vector from their ratings, holding the movie vectors fixed."""
    matrix, checkpointed_vectors, rank = _build_rating_matrix(ratings, movie_vectors)
    with matrix:
        users = matrix.solve_users(checkpointed_vectors, rank, regularisation)
    return users.withColumn("user_id", col("user_id").cast("bigint"))


def _build_rating_matrix(
    ratings: DataFrame, movie_vectors: DataFrame
) -> tuple[RatingMatrix, DataFrame, int]:
    """Return the rating matrix of movies with vectors, the checkpointed vectors and the rank."""
    checkpointed_vectors = checkpoint(movie_vectors.select("movie_id", "features"))
    movie_ids = materialize_lookup(checkpointed_vectors.select("movie_id"))
    rank = collect_scalar(checkpointed_vectors, F.max(array_size("features"))) or RANK
    return (
        RatingMatrix(ratings.join(movie_ids, "movie_id", "left_semi")),
        checkpointed_vectors,
        rank,
    )


def fine_tune_movie_vectors(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    iterations: int = 5,
    regularisation: float = REGULARISATION,
) -> DataFrame:
    """Warm-start ALS from the given movie vectors, leaving those of unrated movies unchanged."""
    matrix, checkpointed_vectors, rank = _build_rating_matrix(ratings, movie_vectors)
    with matrix:
        result = matrix.fit(
            FactorSettings(rank, iterations, regularisation), checkpointed_vectors
        )
    tuned_vectors = checkpoint(side_vectors(result.factors, "movie"))
    original_vectors = checkpointed_vectors.select(
        "movie_id", lit(0).alias("n_ratings"), "features"
    )
    return tuned_vectors.unionByName(
        original_vectors.join(tuned_vectors, "movie_id", "left_anti")
    )
