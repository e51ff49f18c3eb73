"""Queries that profile and reconcile the input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import audits
from reelkin.operators.ratings import count_users
from reelkin.sources.tables import read_table, read_tables


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users in the ratings table."""
    return count_users(read_table(spark, data_dir, "ratings"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the users, movies and co-rating pairs that an all-pairs run will process."""
    return audits.profile_rating_matrix(read_table(spark, data_dir, "ratings"))


def rater_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by co-rating pair count and flag those with constant ratings."""
    return audits.rank_raters(read_table(spark, data_dir, "ratings"))


def movie_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every movie in any table for gaps that prevent scoring, clustering or title lookup."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "movie_vectors")
    return audits.audit_movie_coverage(*tables)
