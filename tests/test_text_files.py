"""Tests for reading and writing archive files."""

import gzip

import pytest
from reelkin.sources.tables import write_table
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.side_by_side

RATING_COLUMNS = ["user_id", "movie_id", "rating"]


@pytest.fixture(scope="module")
def text_file(tmp_path_factory):
    def write(*lines, encoding="utf-8"):
        path = tmp_path_factory.mktemp("text") / "input.dat"
        path.write_text("\n".join(lines) + "\n", encoding=encoding)
        return str(path)

    return write


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_write_table_round_trips_and_rejects_overwrite(table, tmp_path, file_format):
    rows = [(1, "A, B", 0.25), (2, None, None)]
    path = str(tmp_path / "result")
    scores = table("movie_id bigint, title string, cosine double", rows)
    assert_rows_equal(write_table(scores, path, file_format), rows)
    with pytest.raises(FileExistsError):
        write_table(scores, path, file_format)
