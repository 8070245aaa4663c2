"""Lists for users that the stored factors have never seen, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.operators import fold_in
from reelspark.sources import tables


def expected(ratings, factors, n=10, penalty=0.1):
    """user -> [(movie_id, score)] by a plain solve for each user."""
    vectors = {r.movie_id: np.array(r.features, float) for r in factors}
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids])
    rows: dict = {}
    for r in ratings:
        if None not in (r.user_id, r.movie_id, r.rating) and r.movie_id in vectors:
            rows.setdefault(r.user_id, []).append((vectors[r.movie_id], r.rating))
    out = {}
    for user, own in rows.items():
        v, y = np.array([x for x, _ in own]), np.array([x for _, x in own])
        u = np.linalg.solve(v.T @ v + penalty * len(y) * np.eye(v.shape[1]), v.T @ y)
        score = np.round(matrix @ u, 6)
        out[user] = [(ids[k], score[k]) for k in np.lexsort((ids, -score))[:n]]
    return out


def lists(df):
    out: dict = {}
    for r in df.orderBy("user_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.user_id, [])) + 1
        out[r.user_id].append((r.movie_id, r.score))
    return out


def same_lists(got, want):
    assert got.keys() == want.keys()
    for user, true in want.items():
        assert [s for _, s in got[user]] == pytest.approx([s for _, s in true], abs=2e-6)
        # Rounding may swap neighbours whose scores differ in the last digit only.
        cut = true[-1][1] + 3e-6
        assert {m for m, s in got[user] if s > cut} == {m for m, s in true if s > cut}


def test_busy_user_whose_rows_span_batches(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(500)]
    factors = spark.createDataFrame(vectors, "movie_id long, features array<float>")
    rows = [(1, int(m), float(r)) for m, r in zip(rng.integers(0, 500, 3000), rng.integers(1, 11, 3000) / 2)]
    rows += [(u, u, 4.0) for u in range(2, 12)] + [(3, 3, 4.0), (None, 1, 1.0), (5, None, 1.0), (6, 1, None), (7, 9999, 1.0), (99, 9999, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        got = lists(fold_in.recommend_new_users(ratings, factors))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    same_lists(got, expected(ratings.collect(), factors.collect()))
    assert 99 not in got


def test_one_users_ratings_change_no_other_list(spark, sf_small):
    factors, ratings = tables.factors(spark, sf_small), tables.ratings(spark, sf_small)
    busy = ratings.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    all_lists = lists(fold_in.recommend_new_users(ratings, factors))
    others = lists(fold_in.recommend_new_users(ratings.where(F.col("user_id") != busy), factors))
    assert others == {u: x for u, x in all_lists.items() if u != busy}


def test_no_users(spark, sf_small):
    assert fold_in.recommend_new_users(tables.ratings(spark, sf_small).limit(0), tables.factors(spark, sf_small)).count() == 0


def counting(rows):
    """The rating that counts for each user and movie."""
    best = {}
    for user, movie, rating, ts in rows:
        if None not in (user, movie, rating):
            found = (float("-inf") if ts is None else ts, rating)
            best[user, movie] = max(best.get((user, movie), found), found)
    return [(u, m, r) for (u, m), (_, r) in best.items()]
