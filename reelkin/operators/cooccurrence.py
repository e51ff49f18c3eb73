"""Statistics per movie pair over the users who rated both movies.

Pair generation is quadratic in the length of a user's history, so a few heavy raters who cover the
whole catalog can cost more than all other users. When only pairs with a minimum support or from a
given list are needed, those users' cells are looked up per pair instead of being expanded into all
pairs. Both strategies produce the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, greatest, lit

from reelkin.operators.pair_rows import (
    LINK_KEY,
    PAIR_KEY,
    alias_for_side,
    attach_to_both,
    to_bidirectional_links,
    canonicalize_pairs,
)
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.stripes import Stripes
from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import (
    materialize_lookup,
    broadcast_if_small,
    fits_broadcast,
    semi_join,
    collect_scalar,
)
from reelkin.scaling.skew import grid_join
from reelkin.sources.scratch import checkpoint

# An aggregate function, such as ``F.sum`` or ``F.min``, and the per-user term it aggregates. In the
# term, a value column ``x`` of the cells is available as ``x_a`` and ``x_b``.
Statistic = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class CoRatings:
    """Computes statistics per movie pair from rating cells.

    Every result has the ``within`` columns, ``movie_a`` < ``movie_b`` and the statistics.

    Attributes:
        cells: One row per ``user_id``, ``within`` value and ``movie_id``, with value columns.
        statistics: The statistics to compute, keyed by output column name.
        within: Grouping columns; cells are paired only within the same group.
    """

    cells: DataFrame
    statistics: Mapping[str, Statistic]
    within: Sequence[str] = ()

    def all_pairs(self) -> DataFrame:
        """Return statistics for every pair with at least one co-rater."""
        return self._pair_up(Stripes.of(self.cells, self._basket))

    def all_pairs_both_ways(self) -> DataFrame:
        """Like :meth:`all_pairs` in both directions; a non-skewed ``movie_a`` stays in one task."""
        return self._pair_up(
            replace(Stripes.of(self.cells, self._basket), both_ways=True)
        )

    def supported_pairs(self, min_common: int) -> DataFrame:
        """Return pairs whose ``n_common``, the sum of ``n_a * n_b``, is at least ``min_common``."""
        stripes = Stripes.of(self.cells, self._basket)
        baskets = stripes.baskets
        is_supported = col("n_common") >= min_common

        def should_defer(n_pairs: float) -> bool:
            return self._lookups_pay(n_pairs, n_lookups=baskets.n_pairs - n_pairs)

        if min_common > 1 and should_defer(baskets.n_hot_pairs):
            hot_cells = checkpoint(baskets.hot_rows(self.cells))
            deferred, n_pairs_saved = self._set_aside(hot_cells, min_common - 1)
            if should_defer(n_pairs_saved):
                return self._pair_up_without(deferred, hot_cells, min_common).filter(
                    is_supported
                )
        return self._pair_up(stripes).filter(is_supported)

    def listed_pairs(self, pairs: DataFrame, min_common: int = 1) -> DataFrame:
        """Return statistics for the given pairs (``movie_a`` < ``movie_b``) that have a co-rater.

        A ``min_common`` above 1 applies the same support threshold as :meth:`supported_pairs`.
        """
        is_supported = col("n_common") >= min_common if min_common > 1 else lit(True)
        pairs = checkpoint(pairs.select(*PAIR_KEY).distinct())
        movie_ids = pairs.select(explode(array(*PAIR_KEY)).alias("movie_id"))
        cells = semi_join(self.cells, movie_ids)
        stripes = Stripes.of(cells, self._basket)
        baskets = stripes.baskets
        n_lookups = baskets.n_hot_keys * pairs.count() if baskets.n_hot_keys else 0
        if not self._lookups_pay(baskets.n_hot_pairs, n_lookups):
            if min_common > 1 and not fits_broadcast(pairs):
                # Packed stripes are far smaller than partial sums, and few pairs reach min_common.
                return (
                    self._pair_up(stripes)
                    .filter(is_supported)
                    .join(pairs, PAIR_KEY, "left_semi")
                )
            return self._pair_up_listed(stripes, pairs).filter(is_supported)
        hot_cells = materialize_lookup(baskets.hot_rows(cells))
        hot_stats = self._aggregate(self._look_up(pairs, hot_cells, hot_cells))
        regular_stats = self._pair_up_listed(
            Stripes.of(baskets.ordinary_rows(cells), self._basket), pairs
        )
        return self._combine(regular_stats, hot_stats).filter(is_supported)

    @property
    def _basket(self) -> list[str]:
        return ["user_id", *self.within]

    def _lookups_pay(self, n_pairs_saved: float, n_lookups: float) -> bool:
        return (
            n_pairs_saved
            > Limits.of(self.cells.sparkSession).pairs_per_lookup * n_lookups
        )

    def _aggregates(self) -> list[Column]:
        return [
            agg_fn(term).alias(name) for name, (agg_fn, term) in self.statistics.items()
        ]

    def _aggregate(self, co_ratings: DataFrame) -> DataFrame:
        return co_ratings.groupBy(*self.within, *PAIR_KEY).agg(*self._aggregates())

    def _combine(self, left: DataFrame, right: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(col(name)).alias(name)
            for name, (agg_fn, _) in self.statistics.items()
        )
        return left.unionByName(right).groupBy(*self.within, *PAIR_KEY).agg(*agg_exprs)

    def _pair_up(self, stripes: Stripes) -> DataFrame:
        return stripes.aggregate(self._aggregates(), by=self.within)

    def _pair_up_listed(self, stripes: Stripes, pairs: DataFrame) -> DataFrame:
        if fits_broadcast(pairs):
            return self._aggregate(stripes.co_occurrences_of(pairs))
        return self._aggregate(stripes.co_occurrences_around(pairs)).join(
            pairs, PAIR_KEY, "left_semi"
        )

    def _look_up(
        self, pairs: DataFrame, cells_a: DataFrame, cells_b: DataFrame
    ) -> DataFrame:
        """Return the pairs' co-ratings, joining side a to ``cells_a`` and side b to ``cells_b``."""
        cells_a = alias_for_side(cells_a, "a", self._basket)
        cells_b = alias_for_side(cells_b, "b", self._basket)
        with_side_a = pairs.join(cells_a, pairs.drop("movie_b").columns)
        return with_side_a.join(cells_b, [*self._basket, "movie_b"])

    def _set_aside(
        self, hot_cells: DataFrame, max_per_movie: int
    ) -> tuple[DataFrame, float]:
        """Select the single-rating cells of each movie's heaviest raters for deferred lookup.

        Returns those cells and the number of pairs saved by excluding them from pair generation.
        """
        single_cells = hot_cells.filter(col("n") == 1)
        with_size = single_cells.join(
            materialize_lookup(single_cells.groupBy(*self._basket).count()),
            self._basket,
        )
        order = [desc("count"), *self._basket]
        deferred = checkpoint(
            top_k_per_group(with_size, "movie_id", order, max_per_movie)
        )
        basket_size = F.max("count")
        n_deferred = count("*")
        pairs_saved = (n_deferred * (basket_size - (n_deferred + 1) / 2)).alias(
            "spared"
        )
        n_pairs_saved = collect_scalar(
            deferred.groupBy(*self._basket).agg(pairs_saved), F.sum("spared")
        )
        return deferred.select(*hot_cells.columns), n_pairs_saved or 0.0

    def _pair_up_without(
        self, deferred: DataFrame, hot_cells: DataFrame, min_common: int
    ) -> DataFrame:
        """Return a superset of the supported pairs, adding the ``deferred`` cells by lookup.

        Requires fewer than ``min_common`` deferred cells per movie. All movies rank raters in the
        same order, so a pair's omitted co-raters all lie in the longer of its two deferred lists.
        Every supported pair is therefore still generated, and its omitted co-ratings are looked up.
        """
        basket_key = self._basket
        cell_key = [*self._basket, "movie_id"]
        single_cells = hot_cells.filter(col("n") == 1)
        repeated_cells = hot_cells.filter(col("n") > 1)
        lookup = broadcast_if_small(deferred)

        # A repeated rating can contribute any amount of support, so its pairs are never skipped.
        sides = alias_for_side(deferred, "a", basket_key), alias_for_side(
            repeated_cells, "b", basket_key
        )
        partial_stats = self._combine(
            self._pair_up(
                Stripes.of(self.cells.join(lookup, cell_key, "left_anti"), basket_key)
            ),
            self._aggregate(
                canonicalize_pairs(grid_join(*sides, basket_key, *PAIR_KEY))
            ),
        )
        max_omitted_support = greatest("count_a", "count_b", lit(0))
        candidates = checkpoint(
            attach_to_both(partial_stats, deferred.groupBy("movie_id").count(), "left")
            .filter(col("n_common") + max_omitted_support >= min_common)
            .select(*partial_stats.columns)
        )

        links = to_bidirectional_links(candidates.select(*self.within, *PAIR_KEY))
        links = links.withColumnsRenamed(dict(zip(LINK_KEY, PAIR_KEY, strict=True)))
        flagged = single_cells.join(
            lookup.select(*cell_key, lit(True).alias("aside")), cell_key, "left"
        )
        # A co-rating deferred for both movies matches in both directions, so count it only once.
        should_count = col("aside_b").isNull() | (col("movie_a") < col("movie_b"))
        omitted = self._look_up(links, lookup, materialize_lookup(flagged)).filter(
            should_count
        )
        return self._combine(candidates, self._aggregate(canonicalize_pairs(omitted)))
