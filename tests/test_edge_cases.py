"""Edge cases of the preparation, lookup and analytics operators on small
rows built by each test (titles, genres, ids, ratings, vectors, years)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.functions.genres import genres_match, parse_genre_terms
from reelspark.operators import analytics, lookup, prepare, recommend


def test_titles_year_and_clean_title(spark):
    rows = [
        (1, "Heat (1995)", "Action"),
        (2, "Heat (1995) ", "Action"),            # trailing space: no year
        (3, "Twice (1990) (1991)", None),           # two years: the last one ends it
        (4, "Range (1990-1992)", None),             # a range is not a year
        (5, "X(1999)", None),                       # year without the space before it
        (6, None, None),
        (7, "No year here", "Drama"),
        (8, "Words (2001) after", "Drama"),
    ]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    got = {r.movie_id: (r.year, r.clean_title) for r in prepare.build_catalog(df).collect()}
    assert got[1] == (1995, "Heat")
    assert got[2] == (None, "")
    assert got[3] == (1991, "Twice (1990)")
    assert got[4] == (None, "")
    assert got[5] == (1999, "")
    assert got[6] == (None, None)
    assert got[7] == (None, "")
    assert got[8] == (None, "")


def test_explode_genres_trims_and_dedups(spark):
    df = spark.createDataFrame(
        [(1, " Drama | drama |Drama||"), (2, None), (3, "  "), (4, "Drama,Comedy"), (5, "(no genres listed)")],
        "movie_id long, genres string",
    )
    got = sorted(tuple(r) for r in prepare.explode_genres(df).collect())
    assert got == [(1, "Drama"), (1, "drama"), (4, "Drama,Comedy"), (5, "(no genres listed)")]


def test_genre_filter_terms_and_aliases(spark):
    df = spark.createDataFrame(
        [(1, "Drama"), (2, "drama"), (3, None), (4, "  "), (5, "(No Genres Listed)"), (6, "Sci-Fi|Action")],
        "movie_id long, genres string",
    )
    pick = lambda g: sorted(r.movie_id for r in prepare.filter_genres(df, g).collect())
    assert pick("drama") == [2]
    assert pick("NONE") == [3, 4, 5]
    assert pick("Sci-Fi, drama,,none") == [2, 3, 4, 5, 6]
    assert pick(",,") == [1, 2, 3, 4, 5, 6]  # only commas: no terms, no filter
    assert parse_genre_terms(" a , ,b") == ["a", "b"]
    assert genres_match("genres", []) is None


def test_year_bounds_and_title_search(spark):
    df = spark.createDataFrame(
        [(1, "Lost (1990)", 1990), (2, "LOST (1999)", 1999), (3, None, None), (4, "Lost  (1995)", 1995)],
        "movie_id long, title string, year int",
    )
    assert sorted(r.movie_id for r in prepare.filter_years(df, 1990, 1999).collect()) == [1, 2, 4]
    assert sorted(r.movie_id for r in prepare.filter_years(df, None, 3000).collect()) == [1, 2, 4]
    assert sorted(r.movie_id for r in prepare.filter_years(df).collect()) == [1, 2, 3, 4]
    assert sorted(r.movie_id for r in prepare.search_titles(df, "lost (19").collect()) == [1, 2]
    assert sorted(r.movie_id for r in prepare.search_titles(df, "(").collect()) == [1, 2, 4]
    assert sorted(r.movie_id for r in prepare.search_titles(df, "").collect()) == [1, 2, 3, 4]


def test_dense_index_large_ids_and_ties(spark):
    big = 2**31 + 5
    rows = [(1, big, 4.0), (2, big, 3.0), (3, 7, 5.0), (4, 7, 1.0), (5, 3, 2.0), (6, 9, 2.0), (7, None, 2.0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    got = {r.movie_id: (r.n, r.idx) for r in prepare.id_index(df, "movie_id", "idx").collect()}
    assert got == {7: (2, 0), big: (2, 1), 3: (1, 2), 9: (1, 3)}


def test_dense_index_is_gapless_over_many_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 997).alias("user_id"), (F.col("id") % 1234).alias("movie_id"), F.lit(3.0).alias("rating")
    ).repartition(13)
    idx = prepare.id_index(df, "movie_id", "idx")
    rows = idx.orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(1234))
    ns = [r.n for r in rows]
    assert ns == sorted(ns, reverse=True)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 50).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"),
        F.lit(0).cast("long").alias("ts"),
    )
    a = {(r.user_id, r.movie_id, r.part) for r in prepare.split_ratings(df).collect()}
    b = {(r.user_id, r.movie_id, r.part) for r in prepare.split_ratings(df.repartition(7)).collect()}
    assert a == b
    share = sum(p == "train" for _, _, p in a) / len(a)
    assert 0.75 < share < 0.85


def test_normalize_factors_zero_equal_opposite_scaled(spark):
    rows = [(1, [0.0, 0.0, 0.0]), (2, [1.0, 2.0, 2.0]), (3, [-1.0, -2.0, -2.0]), (4, [40.0, 80.0, 80.0])]
    df = spark.createDataFrame(rows, "movie_id long, features array<float>")
    got = {r.movie_id: r.unit for r in recommend.normalize_factors(df).collect()}
    assert got[1] == [0.0, 0.0, 0.0]
    assert np.allclose(got[2], [1 / 3, 2 / 3, 2 / 3])
    assert np.allclose(got[3], -np.array(got[2]))
    assert np.allclose(got[4], got[2])


def _brute_similar(vectors: dict[int, list[float]], targets, n):
    unit = {}
    for k, v in vectors.items():
        a = np.asarray(v, dtype=np.float64)
        norm = np.linalg.norm(a)
        unit[k] = a / norm if norm > 0 else a * 0
    out = {}
    for t in targets:
        if t not in unit:
            continue
        scores = sorted(((-round(float(unit[t] @ unit[m]), 9), m) for m in unit if m != t))
        out[t] = [(m, -s) for s, m in scores[:n]]
    return out


def test_similar_items_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {int(i): rng.normal(size=4).round(2).tolist() for i in range(1, 60)}
    vectors[100] = [0.0, 0.0, 0.0, 0.0]       # zero vector scores 0 against all
    vectors[101] = list(vectors[1])            # equal to movie 1
    vectors[102] = [-x for x in vectors[1]]    # opposite of movie 1
    df = spark.createDataFrame(list(vectors.items()), "movie_id long, features array<float>")
    targets = spark.createDataFrame([(1,), (100,), (5,), (999,)], "movie_id long")
    got = recommend.similar_items(df, targets, 10, block_rows=16, decimals=9).collect()
    by_target: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.target_id, r.rank)):
        by_target.setdefault(r.target_id, []).append((r.movie_id, r.score))
    f32 = {k: np.asarray(v, dtype=np.float32).astype(np.float64).tolist() for k, v in vectors.items()}
    want = _brute_similar(f32, [1, 100, 5, 999], 10)
    assert set(by_target) == set(want)
    for t in want:
        assert [m for m, _ in by_target[t]] == [m for m, _ in want[t]]
        assert np.allclose([s for _, s in by_target[t]], [s for _, s in want[t]], atol=1e-9)
    assert by_target[1][0][0] == 101 and math.isclose(by_target[1][0][1], 1.0, abs_tol=1e-9)


def test_top_products_broadcast_no_vectors(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(300)], "movie_id long, vector array<double>")
    found = recommend.top_products(df.withColumnRenamed("movie_id", "query_id"), df, 3, block_rows=50)
    assert len(found.collect()) == 900
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_products_leave_out_seen_pairs_copies_and_zero_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(400, 4)))
    vectors[:60], vectors[60:90] = vectors[0], 0
    asked = np.r_[vectors[:5], np.zeros((1, 4)), rng.normal(size=(20, 4))]
    seen = {(q, int(m)) for q in range(0, len(asked), 2) for m in rng.integers(0, 400, 90)}
    rows = lambda matrix: [(i, v.tolist()) for i, v in enumerate(matrix)]
    got = recommend.top_products(
        spark.createDataFrame(rows(asked), "query_id long, vector array<double>"),
        spark.createDataFrame(rows(vectors), "movie_id long, vector array<double>"),
        7, block_rows=9, decimals=6, seen=spark.createDataFrame(sorted(seen), "query_id long, movie_id long"),
    ).collect()
    scores = np.round(asked @ vectors.T, 6)
    for q in range(len(asked)):
        free = [m for m in range(400) if (q, m) not in seen]
        want = sorted(free, key=lambda m: (-scores[q, m], m))[:7]
        assert [r["movie_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_top_products_meet_short_vectors_only_where_they_matter(spark, monkeypatch):
    met, plain = spark.sparkContext.accumulator(0), recommend._cell_top_n

    def counted(*args):
        run = plain(*args)

        def search(queries, movies):
            met.add(queries.num_rows * movies.num_rows)
            return run(queries, movies)

        return search

    monkeypatch.setattr(recommend, "_cell_top_n", counted)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 4)) * np.r_[np.full(200, 9.0), np.full(2800, 0.5)][:, None]
    vectors[50:60] = vectors[2500:2510] = vectors[0]
    asked = np.r_[np.abs(rng.normal(size=(60, 4))), np.zeros((1, 4))]
    seen = {(3, m) for m in range(200)} | {(4, 0), (4, 2501)}  # user 3 has seen every long vector
    rows = lambda matrix: [(i, v.tolist()) for i, v in enumerate(matrix)]
    scores = np.round(asked @ vectors.T, 6)
    queries = spark.createDataFrame(rows(asked), "query_id long, vector array<double>")
    movies = spark.createDataFrame(rows(vectors), "movie_id long, vector array<double>")
    for pairs in (set(), seen):
        met.value = 0
        left_out = spark.createDataFrame(sorted(pairs), "query_id long, movie_id long") if pairs else None
        found = recommend.top_products(queries, movies, 7, decimals=6, seen=left_out, first_rows=150)
        lists: dict[int, list[int]] = {}
        for r in sorted(found.collect(), key=lambda r: r["rank"]):
            lists.setdefault(r["query_id"], []).append(r["movie_id"])
        for q in range(len(asked)):
            assert lists[q] == sorted((m for m in range(3000) if (q, m) not in pairs), key=lambda m: (-scores[q, m], m))[:7]
        assert met.value < len(asked) * 3000 / 4
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_similar_items_n_larger_than_catalog(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "movie_id long, features array<float>")
    got = recommend.similar_items(df, spark.createDataFrame([(1,)], "movie_id long"), 10).collect()
    assert sorted((r.rank, r.movie_id) for r in got) == [(1, 3), (2, 2)]


def test_rolling_needs_full_frame(spark):
    by_year = spark.createDataFrame([(1990, 1.0), (1991, 2.0), (1995, 3.0), (2000, 4.0)], "year int, avg_rating double")
    assert all(r.rolling is None for r in analytics.rolling_rating(by_year).collect())
    by_year = spark.createDataFrame([(y, float(i)) for i, y in enumerate([1990, 1991, 1995, 2000, 2001, 2010])],
                                    "year int, avg_rating double")
    got = [r.rolling for r in analytics.rolling_rating(by_year).collect()]
    assert got[:2] == [None, None] and got[-2:] == [None, None]
    assert got[2:4] == [2.0, 3.0]


def test_box_stats_and_histogram_edges(spark):
    empty = spark.createDataFrame([], "rating double")
    r = analytics.box_stats(empty).collect()[0]
    assert r.n == 0 and r.q1 is None and r.outliers is None
    vals = spark.createDataFrame([(x,) for x in [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 100.0]], "rating double")
    r = analytics.box_stats(vals).collect()[0]
    v = np.array([1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 100.0])
    q1, q3 = np.percentile(v, 25), np.percentile(v, 75)
    assert (r.q1, r.median, r.q3) == (q1, np.percentile(v, 50), q3)
    assert r.outliers == int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
    assert r.upper_whisker == 4.0
    const = spark.createDataFrame([(2000,), (2000,)], "year int")
    h = analytics.histogram(const, "year", 40).collect()
    assert len(h) == 40 and sum(b.n for b in h) == 2 and h[0].bin_lo == 1999.5 and h[-1].bin_hi == 2000.5
    assert analytics.histogram(spark.createDataFrame([], "year int"), "year").count() == 0


def test_list_users_digits_first(spark):
    topn = spark.createDataFrame([("10",), ("9",), ("u1",), ("0012",), ("12",), (None,), ("abc",)], "user_id string")
    got = [r.user_id for r in lookup.list_users(topn, 200).orderBy("rank").collect()]
    assert got == ["9", "10", "0012", "12", "abc", "u1"]
    assert lookup.list_users(topn, -1).count() == 0


def test_poster_paths(spark):
    movies = spark.createDataFrame([(i,) for i in range(1, 9)], "movie_id long")
    posters = spark.createDataFrame(
        [
            (1, "/a.jpg"),
            (2, "https://img.example.test/t/p/w92/b.jpg"),
            (3, "https://other.example/c.jpg"),
            (4, "d.jpg"),
            (5, "N/A"),
            (6, None),
            (7, "https://img.example.test/t/p/w92/"),
        ],
        "movie_id long, poster string",
    )
    got = {r.movie_id: r.url for r in lookup.poster_urls(movies, posters, "B/", "w999").collect()}
    assert got == {1: "B/w342/a.jpg", 2: "B/w342/b.jpg"}


def test_fallback_uses_popular_list_when_filtered_empty(spark):
    topn = spark.createDataFrame(
        [(1, 10, 5.0, "Comedy", 1990), (1, 11, 4.0, "Drama", 1990), (2, 11, 4.0, "Drama", 1990)],
        "user_id long, movie_id long, score double, genres string, year int",
    )
    pop = spark.createDataFrame(
        [(10, 5, "Comedy", 1990), (12, 9, "Comedy", 2000), (13, 9, "Comedy", 2001), (14, 99, "Drama", 1990)],
        "movie_id long, pop_score long, genres string, year int",
    )
    req = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    got = sorted(tuple(r) for r in recommend.recommend_with_fallback(req, topn, pop, 2, "Comedy", 1985, 2015).collect())
    assert got == [
        (1, 1, 10, 5.0, "personal"),
        (2, 1, 12, 9.0, "popular"), (2, 2, 13, 9.0, "popular"),
        (3, 1, 12, 9.0, "popular"), (3, 2, 13, 9.0, "popular"),
    ]
