"""Streaming jobs that consume the catalog change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.models.genre_centres import GenreCentres
from reelkin.operators.changes import get_latest_catalog_changes
from reelkin.streaming.base import StreamJob

ASSIGNMENT_SCHEMA = (
    "movie_id bigint, change_id bigint, cluster_id bigint, sq_dist double"
)


class ClusterAssignments(StreamJob):
    """Assigns inserted or updated movies to the nearest fixed centroid and drops deleted movies.

    The state store holds each movie's latest change, so a batch writes only the movies it contains.
    """

    def __init__(
        self, spark: SparkSession, centres: GenreCentres, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder, centres=centres)
        self.centres = centres
        self.assignments = self._table("assignments", ASSIGNMENT_SCHEMA, ["movie_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_catalog_changes(stream_df.drop("title"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        assignments_df = self.centres.assign(batch_df.filter(~col("is_removal")))
        self.assignments.merge(
            assignments_df, remove=batch_df.filter("is_removal"), label=label
        )

    def read(self) -> DataFrame:
        return self.assignments.read()
