"""Operator options: year mode, left-joined tagged pairs, token genre
matching, the genre picker order, optional catalog, CSV staging, excluding
already rated movies and the model grid search."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelspark.operators import lookup, prepare, recommend
from reelspark.sources import csv, staging, tables


def test_year_modes(spark):
    df = spark.createDataFrame([(1, "Twice (1990) (1991)"), (2, "Lead (1950) remake")], "movie_id long, title string")
    df = df.withColumn("genres", F.lit(None).cast("string"))
    end = {r.movie_id: r.year for r in prepare.build_catalog(df).collect()}
    first = {r.movie_id: r.year for r in prepare.build_catalog(df, year_at="first").collect()}
    assert end == {1: 1991, 2: None} and first == {1: 1990, 2: 1950}


def test_tagged_left_keeps_untagged_pairs(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 0), (1, 11, 3.0, 0)], "user_id long, movie_id long, rating double, ts long")
    tags = spark.createDataFrame([(1, 10, "fun", 0)], "user_id long, movie_id long, tag string, ts long")
    movies = spark.createDataFrame([(10, "A (2000)", "Drama"), (11, "B (2001)", "Comedy")], "movie_id long, title string, genres string")
    inner = prepare.build_tagged(ratings, tags, movies).collect()
    left = {r.movie_id: r.tags for r in prepare.build_tagged(ratings, tags, movies, how="left").collect()}
    assert [r.movie_id for r in inner] == [10] and left == {10: ["fun"], 11: None}


def test_token_genre_match(spark):
    df = spark.createDataFrame([(1, "Drama|Crime"), (2, "Docudrama"), (3, None), (4, " Drama ")], "movie_id long, genres string")
    sub = sorted(r.movie_id for r in prepare.filter_genres(df, "Drama").collect())
    tok = sorted(r.movie_id for r in prepare.filter_genres(df, "Drama", match="token").collect())
    both = sorted(r.movie_id for r in prepare.filter_genres(df, "Drama,none", match="token").collect())
    assert sub == [1, 4] and tok == [1, 4] and both == [1, 3, 4]
    assert sorted(r.movie_id for r in prepare.filter_genres(df, "drama", match="token").collect()) == []


def test_genre_picker_display_order(spark):
    df = spark.createDataFrame([(1, "drama|Drama|(no genres listed)"), (2, "Action,comedy"), (3, "No Genre Listed")],
                               "movie_id long, genres string")
    got = [r.genre for r in lookup.list_genres(df, display=True).orderBy("rank").collect()]
    assert got == ["Action", "comedy", "Drama", "(no genres listed)", "No Genre Listed"]


def test_optional_catalog_and_csv_staging(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert csv.read_movies_csv(spark, os.path.join(d, "nope.csv"), optional=True).count() == 0
    src = os.path.join(d, "src")
    os.makedirs(src)
    files = {
        "ratings.csv": "userId,movieId,rating,timestamp\n1,10,4.0,100\n,10,3.0,1\n",
        "movies.csv": 'movieId,title,genres\n10,"A, B (2000)",Drama\n',
        "tags.csv": "userId,movieId,tag,timestamp\n1,10,fun,5\n",
        "links.csv": "movieId,imdbId,tmdbId\n10,0000010,\n",
    }
    for name, text in files.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    counts = {r.table: r.rows for r in staging.stage_csv_dataset(spark, src, os.path.join(d, "dst")).collect()}
    assert counts == {"ratings": 1, "movies": 1, "tags": 1, "links": 1}
    links = spark.read.parquet(os.path.join(d, "dst", "links")).collect()
    assert links[0].imdb_id == "0000010"


def test_exclude_seen_and_grid_search(spark, sf_small):
    ratings = prepare.valid_ratings(tables.ratings(spark, sf_small))
    parts = prepare.split_ratings(ratings)
    train, val = parts.where("part = 'train'"), parts.where("part = 'validation'")
    grid, best = recommend.tune_als(train, val, ((4, 0.1), (6, 0.1)), max_iter=3)
    rows = grid.collect()
    assert len(rows) == 2 and sum(r.is_best for r in rows) == 1
    assert best == min(((r["rank"], r["reg"], r["val_rmse"]) for r in rows), key=lambda x: x[2])[:2]
    fm = recommend.train_als(train, rank=4, reg=0.1, max_iter=3)
    users = train.select("user_id").distinct().limit(10)
    seen = train.select("user_id", "movie_id")
    recs = recommend.recommend_for_users(fm, users, 5, seen=seen)
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    n_movies = train.select("movie_id").distinct().count()
    per_user = recs.groupBy("user_id").count().collect()
    seen_n = {r.user_id: r["count"] for r in seen.distinct().groupBy("user_id").count().collect()}
    assert all(r["count"] == min(5, n_movies - seen_n[r.user_id]) for r in per_user)


def test_random_split_and_sample_options(spark, sf_small):
    r = tables.ratings(spark, sf_small)
    n = prepare.valid_ratings(r).count()
    parts = {row.part: row["count"] for row in prepare.split_ratings(r, method="random").groupBy("part").count().collect()}
    assert sum(parts.values()) == n and 0.7 < parts["train"] / n < 0.9
    s = prepare.sample_ratings(r, 0.5, method="random").count()
    assert 0.35 * n < s < 0.65 * n
