"""Jobs that ingest archive files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelkin.operators.audits import audit_files
from reelkin.operators.catalog import merge_catalog_lines
from reelkin.operators.parsing import STATUS_OK, parse_rating_lines
from reelkin.sources.runs import Run
from reelkin.sources.text_files import ArchiveLoader, FileFormat, read_lines


def ingest_ratings(
    spark: SparkSession,
    ratings: str,
    output: str | None = None,
    file_format: FileFormat = FileFormat(),
) -> DataFrame:
    """Load rating files into a table, quarantine malformed lines and return each line's status."""
    run = Run(spark, output, "ingest_ratings", file_format=file_format)
    loader = ArchiveLoader(run, file_format)
    return _summarise_ingest(loader.ratings(ratings), loader.quarantine("ratings"))


def ingest_movies(
    spark: SparkSession,
    movies: str,
    output: str | None = None,
    file_format: FileFormat = FileFormat(),
) -> DataFrame:
    """Load a catalog file into a table with one title and one genre list per movie."""
    run = Run(spark, output, "ingest_movies", file_format=file_format)
    lines = ArchiveLoader(run, file_format).movies(movies)
    return run.table("catalog", lambda: merge_catalog_lines(lines))


def ingest_features(
    spark: SparkSession,
    features: str,
    output: str | None = None,
    width: int | None = None,
    file_format: FileFormat = FileFormat(),
) -> DataFrame:
    """Load a feature file into fixed-width vectors and return each line's status."""
    run = Run(spark, output, "ingest_features", width=width, file_format=file_format)
    loader = ArchiveLoader(run, file_format)
    return _summarise_ingest(
        loader.features(features, width), loader.quarantine("features")
    )


def audit_ratings(
    spark: SparkSession,
    ratings: str,
    output: str | None = None,
    file_format: FileFormat = FileFormat(),
) -> DataFrame:
    """Count the malformed, duplicate and out-of-range lines in each rating file."""
    run = Run(spark, output, "audit_ratings", file_format=file_format)
    run.pin_input("ratings", ratings)
    parsed = parse_rating_lines(
        read_lines(spark, ratings, file_format), file_format.separator
    )
    return run.table("audit", lambda: audit_files(parsed))


def _summarise_ingest(accepted: DataFrame, quarantine: DataFrame) -> DataFrame:
    value_columns = accepted.drop("line_id", "file_name").columns
    valid_rows = accepted.select(
        "line_id", lit(STATUS_OK).alias("status"), *value_columns
    )
    invalid_rows = quarantine.select("line_id", col("reason").alias("status"))
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True)
