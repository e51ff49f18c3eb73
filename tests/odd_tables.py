"""A small synthetic test dataset with hot keys and a wide range of data quality issues."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_timestamp, to_arrow

MOVIES = [2, 17, 231, -4, 2**33 + 1, 0, -(2**63), 2**63 - 1, *range(1000, 1075)]
USERS = [7, -3, 2**40 + 5, 0, -(2**63), 2**63 - 1, *range(100, 160)]
GENRES = ["Heist", "heist", " Heist", "Spy", "Fable", "Satire", "Étude", "Étude", "🎞"]
GENRES += ['"\\', "null"]
TITLES = [
    None,
    "",
    " Padded ",
    'The "Quoted" Tale',
    "100% Pure, Part: Two",
    "Café",
    "Ｚ",
    "🎞",
]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0, 3.3, -0.0]

# Synthetic lines, deliberately malformed for the tests.
MALFORMED_RATING_LINES = [
    None,
    "",
    "   ",
    "::::",
    "1::2",
    "1::2::::",
    "1::2::::9",
    "1,2,3",
    "user::movie::rating",
    "1.0::2::3",
    "1::2::NaN",
    "1::2::3.",
    "1::2::1e1",
    "1::2::3:",
    "1:::2::3",
    "1::2::3\n",
    "١::2::3",
    "1234567890123456789::2::3",
]
EDGE_CASE_RATING_LINES = [
    " +7 :: 0231 :: 4.50 ",
    "7::2::-1::::",
    "7::2::3:::",
    "7::17::99::x::y",
]
EDGE_CASE_MOVIE_LINES = [
    None,
    "",
    "9",
    "9::",
    "x::T::A",
    "9::::Spy",
    " 9 ::A::B::C",
    "9:::",
    "9::T",
]
EDGE_CASE_FEATURE_LINES = [
    None,
    "5",
    "x::T::1",
    "5::T",
    "5::T::1::0::",
    "5::T::::1",
    "5::T::NA",
    "5::T:: 0.25 ::+1",
    "5::T" + "::1" * 19,
]


def build() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    movies = _make_movies(rng)
    ratings = _make_ratings(rng)
    return {
        "ratings": ratings,
        "movies": movies,
        "movie_vectors": _make_vectors(rng),
        "genre_centroids": _make_centroids(),
        "rating_events": _make_events(rng, ratings),
        "catalog_changes": _make_catalog_changes(rng),
        "anchor_requests": _make_requests(rng),
        "rating_lines": _make_rating_lines(rng, ratings),
        "movie_lines": _assign_line_ids(
            rng, EDGE_CASE_MOVIE_LINES + [_format_line(row) for row in movies]
        ),
        "feature_lines": _assign_line_ids(
            rng, EDGE_CASE_FEATURE_LINES + _make_genre_flag_lines(rng)
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as one Parquet file and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append a part file to a table stored as a directory of Parquet files."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(to_arrow(name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def _sample_skewed_id(rng: random.Random, hot_id: int, ids: list) -> int:
    return hot_id if rng.random() < 1 / 3 else rng.choice(ids)


def _sample_rating(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_RATINGS) if rng.random() < 0.08 else rng.randint(1, 10) / 2
    )


def _sample_genres(rng: random.Random) -> str | None:
    tokens = rng.choices([*GENRES, ""], k=rng.randint(0, 4))
    return rng.choice([None, "Heist|Spy", "Heist|Spy", *["|".join(tokens)] * 5])


def _sample_timestamp(rng: random.Random):
    """Sample a timestamp on a 15-minute grid, so ties and gaps of exactly 30 or 60 minutes are common.

    Some timestamps fall on either side of the Unix epoch.
    """
    return make_timestamp(
        days=rng.choice([-20089, -400, 0, 0, 0, 1]), minutes=15 * rng.randint(-20, 20)
    )


def _make_ratings(rng: random.Random) -> list[tuple]:
    def sample_rated_at():
        return rng.choice(
            [None, *[make_timestamp(days=-731 + 73 * rng.randint(-5, 5))] * 15]
        )

    weighted_movies = MOVIES[:25] * 4 + MOVIES[:-5]
    keys = (
        (_sample_skewed_id(rng, 7, USERS), _sample_skewed_id(rng, 17, weighted_movies))
        for _ in range(2400)
    )
    rows = [(*key, _sample_rating(rng), sample_rated_at()) for key in keys]
    rows += [(900, movie, 5.0, sample_rated_at()) for movie in MOVIES[:12]]
    rows += [(user, 5000, 0.0, sample_rated_at()) for user in USERS[:8]]
    rows += [
        (user, movie, 4.0, sample_rated_at())
        for user in range(200, 212)
        for movie in (6000, 6001)
    ]
    rows += [
        (user, movie, 3.0, sample_rated_at())
        for user in range(300, 312)
        for movie in (6001, 6002)
    ]
    rows += [(901, 5001, None, None), (902, 5002, 4.0, None)]
    return rows + rng.sample(rows, 60)


def _make_movies(rng: random.Random) -> list[tuple]:
    ids = MOVIES[:8] + MOVIES[12:] + rng.choices(MOVIES[:8], k=12)
    rows = [
        (movie, rng.choice([*TITLES, f"Tale {movie}"]), _sample_genres(rng))
        for movie in ids
    ]
    return rows + rows[:3]


def _make_vectors(rng: random.Random) -> list[tuple]:
    ids = [*MOVIES[:-2], *range(40, 70)]
    vectors = {movie: [rng.gauss(0, 1) for _ in range(20)] for movie in ids}
    vectors |= {
        movie: [x * (1 + movie % 2) for x in vectors[2]] for movie in range(1040, 1056)
    }
    invalid_vectors = [None, [], [1.0], [1.0] * 21, [0.0] * 20]
    invalid_vectors += [[value, *[1.0] * 19] for value in (None, math.nan, math.inf)]
    return list((vectors | dict(enumerate(invalid_vectors, start=1015))).items())


def _make_centroids() -> list[tuple]:
    return [
        (5, "Heist", 0.7),
        (5, "Spy", 0.3),
        (2**35, "Fable", 0.7),
        (2**35, "Satire", 0.3),
        (0, "heist", 0.5),
        (0, "Étude", 0.6),
        (9, "Unused", 1.0),
    ]


def _make_events(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(5000), 500):
        user = _sample_skewed_id(rng, 7, [*USERS[:25], 950])
        movie = _sample_skewed_id(rng, 231, [*MOVIES[:30], 7000])
        event_time = _sample_timestamp(rng)
        if rng.random() < 0.15:
            user, movie, _, rated_at = rng.choice(ratings)
            event_time = rated_at or event_time
        rows.append(
            (
                event_id,
                user,
                movie,
                _sample_rating(rng),
                rng.random() < 0.2,
                event_time,
                _sample_timestamp(rng),
            )
        )
    rows += rng.sample(rows, 60)
    return rng.sample(rows, len(rows))


def _make_catalog_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(500), 70):
        movie = _sample_skewed_id(rng, 1001, [*MOVIES[:30], 8000, 8001, 8002])
        genres = rng.choice(
            [_sample_genres(rng), _sample_genres(rng), f"New {change_id % 4}||Spy"]
        )
        changed_at = make_timestamp(days=rng.randint(0, 2))
        rows.append(
            (
                change_id,
                movie,
                rng.choice(TITLES),
                genres,
                rng.random() < 0.3,
                changed_at,
            )
        )
    return rows + rng.sample(rows, 10)


def _make_requests(rng: random.Random) -> list[tuple]:
    users = [*USERS[:25], 999, None, None, None]
    return [
        (
            request_id,
            _sample_skewed_id(rng, 7, users),
            _sample_skewed_id(rng, 231, [*MOVIES, 9999]),
            _sample_timestamp(rng),
        )
        for request_id in range(200)
    ]


def _format_line(fields: tuple) -> str:
    return "::".join("" if field is None else str(field) for field in fields)


def _assign_line_ids(rng: random.Random, lines: list) -> list[tuple]:
    return list(zip(rng.sample(range(3 * len(lines)), len(lines)), lines, strict=True))


def _make_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    lines = (
        MALFORMED_RATING_LINES
        + EDGE_CASE_RATING_LINES
        + [_format_line(row[:3]) for row in ratings[:900]]
    )
    files = ["a.dat", "A.dat", "b.dat"]
    rows = [
        (line_id, rng.choice(files), line)
        for line_id, line in _assign_line_ids(rng, lines)
    ]
    return [*rows, (10**6, "broken.dat", "1,2,3")]


def _make_genre_flag_lines(rng: random.Random) -> list[str]:
    ids = MOVIES[:-10] + MOVIES[:6]
    return [
        _format_line((movie, '"Tale"', *rng.choices([0, 0, 1], k=18))) for movie in ids
    ]
