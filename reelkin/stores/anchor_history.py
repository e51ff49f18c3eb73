"""Monthly history of similarities to a single anchor movie."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelkin.operators.anchor import compute_monthly_anchor_history
from reelkin.sources.tables import create_small_table
from reelkin.sources.versioned import VersionedTable

HISTORY_SCHEMA = (
    "movie_id bigint, month_start date, n_new bigint, n_common bigint, cosine double"
)


class AnchorHistory:
    """A similarity history table, partitioned by ``month_start``, with per-month backfills."""

    def __init__(self, spark: SparkSession, folder: str, anchor: int) -> None:
        self.anchor = anchor
        path = f"{folder}/anchor-{anchor}"
        partition_cols = ["month_start"]
        self.table = VersionedTable(
            spark, path, HISTORY_SCHEMA, key=partition_cols, partition_by=partition_cols
        )

    def backfill(self, ratings_df: DataFrame, months: Sequence[date] = ()) -> None:
        """Recompute and replace the months containing the given dates, or all months by default."""
        if not months:
            self.table.publish(self._history(ratings_df))
            return
        month_starts = sorted({month.replace(day=1) for month in months})
        year_offset, next_month_index = divmod(month_starts[-1].month, 12)
        end_exclusive = datetime(
            month_starts[-1].year + year_offset, next_month_index + 1, 1, tzinfo=UTC
        )
        history_df = self._history(
            ratings_df.filter(col("rated_at") < lit(end_exclusive))
        )
        keys_to_replace = [{"month_start": start} for start in month_starts]
        self.table.merge(
            history_df.filter(col("month_start").isin(month_starts)),
            remove=create_small_table(
                self.table.spark, keys_to_replace, "month_start date"
            ),
        )

    def read(self) -> DataFrame:
        """Return the history for all stored months."""
        return self.table.read()

    def _history(self, ratings_df: DataFrame) -> DataFrame:
        return compute_monthly_anchor_history(ratings_df, self.anchor).hint(
            "rebalance", "month_start"
        )
