"""End-to-end tests for jobs on text files and for the CLI."""

import re
import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from reelkin import cli
from reelkin.models.factors import FactorSettings
from reelkin.plans import archive_sql
from reelkin.sources.runs import Run, read_stage
from tests import odd_tables
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side

FAST_SETTINGS = FactorSettings(iterations=5)
QUERIES = cli.discover_commands(cli.QUERY_MODULES)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Write the edge-case ratings, movies and features to text files and return their paths."""
    tables, paths = odd_tables.build(), []
    for kind in ("rating", "movie", "feature"):
        lines = (row[-1] or "" for row in sorted(tables[f"{kind}_lines"]))
        path = tmp_path_factory.mktemp("archive") / f"{kind}s.dat"
        path.write_text(
            "\n".join(line for line in lines if "\n" not in line), encoding="utf-8"
        )
        paths.append(str(path))
    return paths


def load_valid_rows(data_dir, query):
    rows = as_tuples(run_sql(data_dir, query))
    return [row[2:] for row in rows if row[1] == "ok"]


def assert_nearest_neighbours(spark, actual, output_dir, data_dir):
    factors = (
        read_stage(spark, output_dir, "factors").filter("side = 'movie'").collect()
    )
    vectors = {row.entity_id: np.array(row.features) for row in factors}
    normalised = {
        movie: y / np.linalg.norm(y) for movie, y in vectors.items() if y.any()
    }
    nearest = sorted(
        normalised,
        key=lambda movie: (-(normalised[movie] @ normalised[2]).round(6), movie),
    )[:10]
    titles = dict(
        row[:2] for row in as_tuples(run_sql(data_dir, archive_sql.INGEST_MOVIE_LINES))
    )
    expected = [
        (
            rank,
            movie,
            titles.get(movie),
            normalised[movie] @ normalised[2],
            vectors[movie].tolist(),
        )
        for rank, movie in enumerate(nearest, start=1)
    ]
    assert nearest[0] == 2
    assert_rows_equal(actual.select(actual.columns[:5]), expected)


def load_genre_flags(data_dir):
    lines = as_tuples(run_sql(data_dir, archive_sql.BUILD_GENRE_FEATURE_FILE))
    flags = np.array(
        [out_line.split("::")[2:] for _, _, out_line in lines], dtype=float
    )
    return tuple(movie for _, movie, _ in lines), flags


def test_run_resumes_only_with_same_settings(spark, tmp_path):
    Run(spark, str(tmp_path), "job", model=FAST_SETTINGS).table(
        "stage", lambda: spark.range(3)
    )
    resumed = Run(spark, str(tmp_path), "job", model=FAST_SETTINGS).table(
        "stage", pytest.fail
    )
    assert resumed.count() == 3
    with pytest.raises(ValueError, match="holds another run"):
        Run(spark, str(tmp_path), "job", model=FactorSettings())


def test_metric_is_not_recomputed_on_resume(spark, tmp_path):
    assert Run(spark, str(tmp_path), "job").figure("error", lambda: 0.25) == 0.25
    assert Run(spark, str(tmp_path), "job").figure("error", pytest.fail) == 0.25


def test_run_does_not_resume_when_input_changes(spark, tmp_path):
    def read_ratings():
        return Run(spark, str(tmp_path / "output"), "job").read_input(
            str(tmp_path), "ratings"
        )

    odd_tables.append_table_file(tmp_path, "ratings", [(1, 2, 3.0)])
    assert read_ratings().count() == read_ratings().count() == 1
    odd_tables.append_table_file(tmp_path, "ratings", [(1, 3, 3.0)])
    with pytest.raises(ValueError, match="holds another run"):
        read_ratings()


def test_cli_writes_result_of_query_without_stage_tables(spark, odd_data, tmp_path):
    arguments = (
        f"query nearest_by_vector --data-dir {odd_data} --anchor 17 --k 3 --output"
    )
    cli.run_command(
        spark, cli.build_parser().parse_args([*arguments.split(), f"{tmp_path}/list"])
    )
    output_rows = spark.read.parquet(f"{tmp_path}/list").orderBy("place").collect()
    assert (len(output_rows), output_rows[0].movie_id) == (3, 17)


def test_cli_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    command = (
        "job similar_by_factors --ratings r --movies m --rank 8 --no-include-anchor"
    )
    job = parse(command.split())
    assert (job.rank, job.regularisation, job.include_anchor, job.strict) == (
        8,
        0.01,
        False,
        False,
    )
    query = parse(
        "query backfill_anchor_similarity --data-dir d --months 2024-02-01".split()
    )
    assert query.months == [date(2024, 2, 1)]


def test_readme_lists_every_job_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    commands = cli.discover_commands([*cli.JOB_MODULES, *cli.QUERY_MODULES])
    assert commands.keys() <= set(re.findall(r"`(\w+)`", readme))
