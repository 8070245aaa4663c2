"""Jobs without an exact reference: the laws their results must satisfy,
checked on the sf0.01 tables (model fits, sketches and clusters)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.plans import dashboard, exploration, models
from reelspark.sources import tables


@pytest.fixture(scope="module")
def valid_count(spark, sf_mid):
    r = tables.ratings(spark, sf_mid)
    return r.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL").count()


def test_approx_summary_within_two_percent(spark, sf_mid):
    approx = dashboard.approx_dataset_summary(spark, sf_mid).first()
    exact = dashboard.dataset_summary(spark, sf_mid).first()
    assert approx.total_movies == exact.total_movies and approx.total_ratings == exact.total_ratings
    assert math.isclose(approx.avg_rating, exact.avg_rating)
    for col in ("unique_users", "rated_movies"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col]


def test_approx_quantiles_rank_bound(spark, sf_mid):
    r = tables.ratings(spark, sf_mid)
    vals = np.sort(np.array([x.rating for x in r.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL")
                             .select("rating").collect()]))
    n = len(vals)
    got = {row.p: row.value for row in dashboard.approx_rating_quantiles(spark, sf_mid).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for p, v in got.items():
        lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
        assert lo < hi  # a value of the input
        assert lo <= (p + 0.001) * n and hi >= (p - 0.001) * n  # some tie position lies in the band


def test_train_evaluate_laws(spark, sf_mid, valid_count):
    r = models.train_evaluate_model(spark, sf_mid).first()
    assert 0.15 * valid_count <= r.n_test <= 0.25 * valid_count
    assert r.n_scored <= r.n_test and r.mae <= r.rmse
    parts = models._split80(tables.ratings(spark, sf_mid))
    mean = parts.where("part = 'train'").agg(F.avg("rating")).first()[0]
    base = parts.where("part <> 'train'").agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert r.rmse < base


def test_similar_movies_from_model_are_cosines(spark, sf_mid):
    out = models.model_similar_movies(spark, sf_mid)
    rows = out.collect()
    assert rows and all(-1 - 1e-9 <= x.score <= 1 + 1e-9 for x in rows)
    by_t = {}
    for x in rows:
        by_t.setdefault(x.target_id, []).append((x.rank, x.score, x.movie_id))
    for t, lst in by_t.items():
        lst.sort()
        assert [r for r, _, _ in lst] == list(range(1, len(lst) + 1))
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))
        assert all(m != t for _, _, m in lst)


def test_cluster_laws(spark, sf_mid):
    rows = exploration.cluster_ratings(spark, sf_mid).collect()
    centres = {(r.cluster, r.center_rating, r.center_year) for r in rows}
    assert 1 <= len({c[0] for c in centres}) <= 5 and len(centres) == len({c[0] for c in centres})
    table = sorted(centres)
    for r in rows:
        d = [(r.rating - cr) ** 2 + (r.year - cy) ** 2 for _, cr, cy in table]
        assert d[[c[0] for c in table].index(r.cluster)] <= min(d) + 1e-9


def test_regress_movies_beats_constant(spark, sf_mid):
    r = exploration.regress_movies(spark, sf_mid).first()
    assert r.n_test > 0 and r.rmse < r.baseline_rmse


def test_recommend_for_users_laws(spark, sf_mid):
    rows = models.recommend_for_users(spark, sf_mid).collect()
    by_u = {}
    for x in rows:
        by_u.setdefault(x.user_id, []).append((x.rank, x.score, x.movie_id))
    assert by_u
    for lst in by_u.values():
        lst.sort()
        assert [r for r, _, _ in lst] == list(range(1, len(lst) + 1))
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))
        assert len({m for _, _, m in lst}) == len(lst)


def test_implicit_model_reads_ratings_once(spark, sf_small, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ratings = tables.ratings(spark, sf_small)
    monkeypatch.setattr(models.tables, "ratings", lambda *_: ratings.mapInArrow(counted, ratings.schema))
    assert models.implicit_feedback_model(spark, sf_small).first().users_scored > 0
    assert read.value == ratings.count()


def test_classify_movies(spark, sf_mid):
    r = exploration.classify_movies(spark, sf_mid).first()
    assert r.n_train + r.n_test == exploration.movie_features(spark, sf_mid).count()
    assert 0.7 < r.n_train / (r.n_train + r.n_test) < 0.9
    m = r.majority_share
    assert r.n_test >= 50
    assert r.accuracy >= m - 2 / math.sqrt(r.n_test)
    assert r.weighted_f1 > 2 * m * m / (1 + m)  # what naming the commonest label alone reaches
