"""New movies, reasons and diverse lists, against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

from reelspark.operators import fold_in, list_quality
from reelspark.sources import tables


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def vectors(spark, data):
    return {r.movie_id: np.array(r.features, float) for r in tables.factors(spark, data).collect()}


@pytest.fixture(scope="module")
def users(spark, data):
    return {r.user_id: np.array(r.vector) for r in fold_in.fold_in_users(tables.ratings(spark, data), tables.factors(spark, data)).collect()}


def cosine(a, b):
    size = np.linalg.norm(a) * np.linalg.norm(b)
    return round(float(a @ b / size), 9) if size else 0.0


def by_user(df):
    out: dict = {}
    for r in df.orderBy("user_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.user_id, [])) + 1
        out[r.user_id].append(r)
    return out


def plan(capsys, df):
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_reasons_are_scored_before_they_are_sorted(spark, capsys):
    factors = spark.createDataFrame([(m, [1.0, float(m)]) for m in range(5)], "movie_id long, features array<float>")
    lists, liked = (spark.createDataFrame([(1, 1, m)], "user_id long, rank int, movie_id long") for m in (2, 3))
    found = list_quality.explain_lists(lists, liked.drop("rank"), factors)
    assert [(r.liked_id, r.similarity) for r in found.collect()] == [(3, round(7 / 50**0.5, 9))]
    steps = [x for x in plan(capsys, found) if "Aggregate" in x]
    assert steps and not any("features" in x or "lambda" in x for x in steps)


def test_vectors_travel_as_stored(spark, capsys):
    factors = spark.createDataFrame([(m, [1.0, float(m)]) for m in range(5)], "movie_id long, features array<float>")
    ratings = spark.createDataFrame([(1, 2, 4.0), (1, 3, 5.0)], "user_id long, movie_id long, rating double")
    users = fold_in.fold_in_users(ratings, factors)
    assert len(users.first().vector) == 2
    assert not any("cast(features" in x for x in plan(capsys, users))
