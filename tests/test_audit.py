"""Every rule of the data audit counts its own made-up offence."""

from __future__ import annotations

from reelspark.operators.audit import audit_dataset


def test_one_violation_per_rule(spark):
    ratings = [(1, m, 4.5, 9) for m in range(1, 21)]  # a user with twenty movies breaks no rule
    ratings += [(1, 1, 0.5, 10), (1, 2, 3.3, None), (1, 77, 5.0, 9), (2, 1, 1.0, 9), (None, 1, 1.0, 9), (None, 1, 1.0, 9)]
    movies = [(m, f"Film {m} (19{m + 10})", "Drama") for m in range(1, 21)] + [(30, "Only tagged (2000", "x"), (31, None, "x"), (32, "Unused (2001)", None)]
    tags = [(1, 30, "a", 1), (1, 31, "a", 1), (1, 78, "b", 1), (1, 78, "b", 1)]
    links = [(m, "01", 1) for m in [*range(1, 21), 30, 32]]
    got = audit_dataset(
        spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, ts long"),
        spark.createDataFrame(movies, "movie_id long, title string, genres string"),
        spark.createDataFrame(tags, "user_id long, movie_id long, tag string, ts long"),
        spark.createDataFrame(links, "movie_id long, imdb_id string, tmdb_id long"),
    ).collect()
    assert len(got) == 9
    assert {r.rule: r.violations for r in got} == {
        "ratings_null": 3, "ratings_scale": 1, "ratings_repeated": 2, "ratings_unknown_movie": 1, "tags_unknown_movie": 2,
        "users_under_20": 1, "movies_unused": 1, "movies_without_link": 1, "movies_without_year": 2,
    }


def test_empty_tables(spark):
    tables = ("user_id long, movie_id long, rating double, ts long", "movie_id long, title string, genres string",
              "user_id long, movie_id long, tag string, ts long", "movie_id long, imdb_id string, tmdb_id long")
    got = audit_dataset(*[spark.createDataFrame([], t) for t in tables]).collect()
    assert len(got) == 9 and not any(r.violations for r in got)
