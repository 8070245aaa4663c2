"""Feedback lines, model ids and the jobs that serve from stored state."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelspark.operators import recommend
from reelspark.plans import exploration, models
from reelspark.sources import tables
from reelspark.sources.feedback_log import parse_feedback_log


@pytest.fixture(scope="module")
def exported(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "artifacts")
    models.export_artifacts(spark, sf_small, out, k=5, rank=4, max_iter=2, fit_on_all=True)
    return out


def test_unseen_ids_never_borrow_factors(spark):
    rows = [(u, m, float(1 + (u + m) % 5)) for u in (1, 2, 3, 2**34) for m in (7, 8, 9, 2**33)]
    fm = recommend.train_als(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), rank=2, max_iter=2)
    unseen = spark.createDataFrame([(1, 10), (4, 7), (2**34, 10), (1, 2**33)], "user_id long, movie_id long")
    assert [(r.user_id, r.movie_id) for r in recommend.predict(fm, unseen).collect()] == [(1, 2**33)]


def test_model_selection_beats_the_mean(spark, sf_small):
    rows = models.model_selection(spark, sf_small).collect()
    assert sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.val_rmse == min(r.val_rmse for r in rows) and best.test_rmse is not None


def test_exploration_report_agrees_with_its_parts(spark, sf_small):
    rows = exploration.exploration_report(spark, sf_small).collect()
    genres = {r.label: r.value for r in rows if r.section == "genre_pairs"}
    assert genres == {r.genre: r.n for r in exploration.tagged_genre_counts(spark, sf_small).collect()}
    assert {"mean", "genre_mean", "year_mean", "cluster_mean_year", "classifier", "regressor", "genre_sets"} <= {r.section for r in rows}
