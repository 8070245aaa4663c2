"""Model-backed operators: invariants that hold whatever the fitted values,
and brute-force checks of itemsets and rules."""

from __future__ import annotations

import itertools
import math

import numpy as np

from reelspark.operators import recommend
from reelspark.sources import tables


def _ratings(spark, sf_small):
    return tables.ratings(spark, sf_small)


def test_train_on_empty_ratings_fails(spark):
    import pytest

    empty = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError):
        recommend.train_als(empty)


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(set(b)), k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}, n


def test_ids_outside_int_range_round_trip(spark):
    big, neg = 2**31 + 5, -3
    rows = [(u, m, float(1 + (u + i) % 5)) for u in (1, 2, 3, 2**40) for i, m in enumerate((7, big, neg, 9))]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    fm = recommend.train_als(df, rank=2, reg=0.1, max_iter=3, seed=1)
    assert {r.movie_id for r in fm.item_factors().collect()} == {7, big, neg, 9}
    assert {r.user_id for r in fm.user_factors().collect()} == {1, 2, 3, 2**40}
    pred = recommend.predict(fm, df.select("user_id", "movie_id", "rating")).collect()
    assert len(pred) == len(rows) and all(math.isfinite(r.prediction) for r in pred)
    unseen = spark.createDataFrame([(1, 2**33), (99, 7)], "user_id long, movie_id long")
    assert recommend.predict(fm, unseen).count() == 0
    recs = recommend.recommend_for_users(fm, spark.createDataFrame([(2**40,), (5,)], "user_id long"), 4).collect()
    assert {r.user_id for r in recs} == {2**40} and {r.movie_id for r in recs} == {7, big, neg, 9}
