"""Aggregate statistics for all co-rated movie pairs, updated incrementally from rating events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from reelkin.functions.scalars import round_half_up
from reelkin.operators.changes import apply_rating_events
from reelkin.operators.pair_rows import PAIR_KEY, alias_for_side, canonicalize_pairs
from reelkin.operators.ratings import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    aggregate_rating_cells,
)
from reelkin.operators.similarity import (
    SUM_COLUMNS,
    compute_stats_for_pairs,
    with_pair_cosine,
    pair_stats,
    pair_terms,
)
from reelkin.scaling.sizing import materialize_lookup
from reelkin.scaling.skew import grid_join
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import SCHEMAS, create_empty_table
from reelkin.sources.versioned import VersionedTable

PAIR_SCHEMA = "movie_a bigint, movie_b bigint, n_common bigint, dot double, sq_a double, sq_b double"
CHANGE_SCHEMA = (
    "movie_a bigint, movie_b bigint, n_before bigint, n_common bigint, cosine double"
)

# A sum of squares that falls below this fraction of its previous value has lost too much
# precision to catastrophic cancellation and must be recomputed.
_ZERO_TOLERANCE = 1e-4


class PairTable:
    """Sums for co-rater cosine similarity over fixed base ratings and an append-only event log.

    Each version of the sums is labelled with the log version it reflects. An update applies all
    events logged since then, so replays are idempotent and an interrupted update loses no data.
    """

    def __init__(self, base_ratings_df: DataFrame, folder: str) -> None:
        self.spark = base_ratings_df.sparkSession
        self.base_ratings = base_ratings_df
        self.sums = VersionedTable(self.spark, f"{folder}/sums", PAIR_SCHEMA, PAIR_KEY)
        self.log = VersionedTable(
            self.spark, f"{folder}/events", SCHEMAS["rating_events"], ["event_id"]
        )

    def load(self) -> None:
        """Compute and store the sums for the base ratings unless already initialized."""
        if not self.sums.version_number():
            self.sums.publish(pair_stats(self.base_ratings), label="0")

    def read(self) -> DataFrame:
        """Return every co-rated pair with its sums and cosine similarity."""
        return with_pair_cosine(self.sums.read())

    def apply(self, events_df: DataFrame) -> DataFrame:
        """Apply rating events and return pairs whose co-rater count or rounded cosine changed."""
        self._log(events_df)
        applied_version = int(self.sums.live_versions()[-1].label)
        log_version = self.log.version_number()
        if applied_version == log_version:
            return create_empty_table(self.spark, CHANGE_SCHEMA)
        updated_df = self._updated_sums(
            self.log.read(as_of=applied_version), self.log.read()
        )
        is_empty = col("n_common") == 0
        self.sums.merge(
            updated_df.filter(~is_empty),
            updated_df.filter(is_empty),
            label=str(log_version),
        )
        cosine_unchanged = round_half_up("cosine").eqNullSafe(
            round_half_up("cosine_before")
        )
        return (
            with_pair_cosine(updated_df)
            .filter((col("n_common") != col("n_before")) | ~cosine_unchanged)
            .select(*PAIR_KEY, "n_before", "n_common", "cosine")
        )

    def _log(self, events_df: DataFrame) -> None:
        existing_df = self.log.read_matching(events_df.select("event_id"))
        new_events_df = checkpoint(
            events_df.distinct().join(existing_df, "event_id", "left_anti")
        )
        if not new_events_df.isEmpty():
            self.log.merge(new_events_df)

    def _updated_sums(
        self, old_events_df: DataFrame, all_events_df: DataFrame
    ) -> DataFrame:
        """Return updated sums for the affected pairs, with their previous count and cosine."""
        deltas_df = checkpoint(
            _compute_pair_deltas(
                self._cells_before_and_after(old_events_df, all_events_df)
            )
        )
        existing_df = with_pair_cosine(
            self.sums.read_matching(deltas_df.select(*PAIR_KEY))
        )
        existing_df = existing_df.select(
            *PAIR_KEY, struct(*SUM_COLUMNS, "cosine").alias("old")
        )
        new_sums = {
            name: coalesce(f"old.{name}", lit(0)) + col(name) for name in SUM_COLUMNS
        }
        has_co_raters = new_sums["n_common"] > 0
        lost_precision_a, lost_precision_b = (
            new_sums[s] < _ZERO_TOLERANCE * col(f"old.{s}") for s in ("sq_a", "sq_b")
        )
        updated_df = checkpoint(
            deltas_df.join(existing_df, PAIR_KEY, "left").select(
                *PAIR_KEY,
                coalesce("old.n_common", lit(0)).alias("n_before"),
                col("old.cosine").alias("cosine_before"),
                *(
                    when(has_co_raters, new_sums[name]).otherwise(0).alias(name)
                    for name in SUM_COLUMNS
                ),
                coalesce(
                    has_co_raters & (lost_precision_a | lost_precision_b), lit(False)
                ).alias("cancelled"),
            )
        )
        imprecise_df = updated_df.filter("cancelled")
        if imprecise_df.isEmpty():
            return updated_df
        exact_sums_df = compute_stats_for_pairs(
            apply_rating_events(self.base_ratings, all_events_df), imprecise_df
        )
        recomputed_df = checkpoint(
            imprecise_df.drop(*SUM_COLUMNS).join(exact_sums_df, PAIR_KEY)
        )
        return updated_df.filter(~col("cancelled")).unionByName(recomputed_df)

    def _cells_before_and_after(
        self, old_events_df: DataFrame, all_events_df: DataFrame
    ) -> DataFrame:
        """Return ``old_*`` and ``new_*`` values for all rating cells of users with new events."""
        new_events_df = all_events_df.join(old_events_df, "event_id", "left_anti")
        affected_users_df = materialize_lookup(
            new_events_df.select("user_id").distinct()
        )
        base_df = self.base_ratings.join(affected_users_df, "user_id", "left_semi")

        def build_cells(prefix: str, events_df: DataFrame) -> DataFrame:
            ratings_df = apply_rating_events(
                base_df, events_df.join(affected_users_df, "user_id", "left_semi")
            )
            return aggregate_rating_cells(ratings_df).toDF(
                *CELL_KEY, *(prefix + name for name in CELL_VALUE_COLUMNS)
            )

        joined_df = build_cells("old_", old_events_df).join(
            build_cells("new_", all_events_df), CELL_KEY, "full"
        )
        return checkpoint(joined_df.fillna(0))


def _compute_pair_deltas(cells_df: DataFrame) -> DataFrame:
    """Compute the delta of each sum, generating only pairs with at least one changed cell."""
    old_values, new_values = (
        array(*(p + name for name in CELL_VALUE_COLUMNS)) for p in ("old_", "new_")
    )
    cells_df = cells_df.withColumn("changed", old_values != new_values)
    # When both cells changed, the join emits the pair twice. Keep one to avoid double counting.
    dedup_condition = ~col("changed_b") | (col("movie_a") < col("movie_b"))
    pairs_df = grid_join(
        alias_for_side(cells_df.filter("changed"), "a"),
        alias_for_side(cells_df, "b"),
        ["user_id"],
        *PAIR_KEY,
    )
    old_terms = pair_terms("old_")
    new_terms = pair_terms("new_")
    delta_exprs = (
        F.sum(new_terms[name] - old_terms[name]).alias(name) for name in SUM_COLUMNS
    )
    return (
        canonicalize_pairs(pairs_df.filter(dedup_condition))
        .groupBy(*PAIR_KEY)
        .agg(*delta_exprs)
    )
