"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkin.defaults import SEPARATOR
from reelkin.operators.parsing import (
    get_accepted_lines,
    parse_rating_lines,
    get_rejected_lines,
)
from reelkin.sources.scratch import create_scratch_folder
from reelkin.streaming.base import with_trigger


class RatingIngest:
    """Appends valid lines to ``ratings`` and malformed lines to ``quarantine``.

    Both use Spark's file sink, whose metadata log guarantees exactly-once output across restarts.
    """

    def __init__(
        self, lines_df: DataFrame, folder: str | None = None, separator: str = SEPARATOR
    ) -> None:
        self.spark = lines_df.sparkSession
        self.folder = folder or create_scratch_folder(self.spark, "stream")
        parsed_df = parse_rating_lines(lines_df, separator)
        self._outputs = {
            "ratings": get_accepted_lines(parsed_df),
            "quarantine": get_rejected_lines(parsed_df),
        }

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start one streaming query per output table in the background."""
        return [
            with_trigger(df.writeStream, every).start(
                f"{self.folder}/{table_name}",
                format="parquet",
                checkpointLocation=f"{self.folder}/checkpoint/{table_name}",
            )
            for table_name, df in self._outputs.items()
        ]

    def run(self, every: str | None = None) -> DataFrame:
        """Run until both queries terminate and return the accepted ratings.

        If either query fails, both are stopped and the error is propagated.
        """
        queries = self.start(every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self, table_name: str = "ratings") -> DataFrame:
        """Read the committed rows from the 'ratings' or 'quarantine' table."""
        return self.spark.read.schema(self._outputs[table_name].schema).parquet(
            f"{self.folder}/{table_name}"
        )
