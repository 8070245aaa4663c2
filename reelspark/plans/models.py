"""Factor-model jobs: train and evaluate, score pairs, per-user and
similar-movie lookups, implicit feedback, artifact export and check, and
the full model-selection run."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import evaluate, lookup, prepare, recommend
from reelspark.session import cut_lineage, input_key, output_root
from reelspark.sources import artifacts, tables

TRAIN_CUT = 800  # buckets below this (of 1000) train the model: about 80%
MODEL = dict(rank=20, reg=0.1, max_iter=15, nonnegative=True, seed=42)
GRID = recommend.GRID


def _split80(ratings: DataFrame) -> DataFrame:
    return prepare.split_ratings(ratings, cuts=(TRAIN_CUT, TRAIN_CUT), salt="model42")


def _fit(spark: SparkSession, data_dir: str):
    parts = _split80(tables.ratings(spark, data_dir))
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") != "train")
    return recommend.train_als(train, **MODEL), train, test


def train_evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the explicit model on ~80% of valid ratings; RMSE and MAE on the rest."""
    fm, _, test = _fit(spark, data_dir)
    scored = recommend.predict(fm, test.select("user_id", "movie_id", "rating"))
    m = evaluate.regression_metrics(scored, "rating", "prediction")
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return m.select(n_test.alias("n_test"), F.col("n").alias("n_scored"), "rmse", "mae")


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the split's test pairs with a model fitted on its train part."""
    parts = prepare.split_ratings(tables.ratings(spark, data_dir))
    fm = recommend.train_als(parts.where(F.col("part") == "train"), **MODEL)
    pairs = parts.where(F.col("part") == "test").select("user_id", "movie_id", "rating")
    return recommend.predict(fm, pairs).select("user_id", "movie_id", "rating", "prediction")


def recommend_for_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-10 movies for every tagging user the model knows; writes the result table."""
    fm, _, _ = _fit(spark, data_dir)
    users = tables.tags(spark, data_dir).select("user_id")
    recs = recommend.recommend_for_users(fm, users, 10, tables.movies(spark, data_dir).select("movie_id", "title", "genres"))
    out = out_dir or posixpath.join(output_root(spark), "user_recommendations", input_key(data_dir))
    recs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def model_similar_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most cosine-similar movies by the fitted model's factors for every tagged movie; writes the result."""
    fm, _, _ = _fit(spark, data_dir)
    targets = tables.tags(spark, data_dir).select("movie_id")
    sims = recommend.similar_items(fm.item_factors(), targets, 10, tables.movies(spark, data_dir))
    out = out_dir or posixpath.join(output_root(spark), "model_similar", input_key(data_dir))
    sims.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def implicit_feedback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-preference model judged by precision and recall at 10 on held-out rows.

    Ratings are confidences (Spark's default confidence scale); factors are
    unconstrained.  A user's lists leave out the movies they rated in
    training: held-out pairs never repeat a training pair, so those could
    never be hits.  The split is kept for the fit, the lists and the evaluation.
    """
    parts = _split80(tables.ratings(spark, data_dir)).select("user_id", "movie_id", "rating", "part").persist()
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") != "train")
    fm = recommend.train_als(train, rank=20, reg=0.1, max_iter=15, nonnegative=False, implicit=True, seed=42)
    lists = recommend.recommend_for_users(fm, test.select("user_id"), 10, seen=train.select("user_id", "movie_id"))
    relevant = test.where(F.col("rating") >= 4.0).select("user_id", "movie_id")
    m = cut_lineage(evaluate.precision_recall_at_k(cut_lineage(lists), relevant, 10))
    parts.unpersist()
    return m.select(F.col("users").alias("users_scored"), F.col("precision_at_k").alias("precision_at_10"),
                    F.col("recall_at_k").alias("recall_at_10"))


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explicit model, the implicit model and the most-rated list, judged on each user's latest fifth of ratings.

    Everyone with a held-out movie rated 4 or more gets ten movies that they
    had not rated before.
    """
    parts = cut_lineage(prepare.split_latest(tables.ratings(spark, data_dir).dropna()))
    train = parts.where("not held_out").drop("held_out")
    relevant = cut_lineage(parts.where("held_out and rating >= 4.0").select("user_id", "movie_id").distinct())
    implicit = MODEL | dict(nonnegative=False, implicit=True)
    lists = {"most_rated": recommend.most_rated_unseen(train, relevant, 10)}
    for name, settings in (("explicit", MODEL), ("implicit", implicit)):
        fm = recommend.train_als(train, **settings)
        lists[name] = recommend.recommend_for_users(fm, relevant, 10, seen=train.select("user_id", "movie_id"))
    reports = [evaluate.ranking_report(cut_lineage(found), relevant, train, 10).withColumn("recommender", F.lit(name)) for name, found in lists.items()]
    every = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return every.select(
        "recommender", "users", F.col("precision_at_k").alias("precision_at_10"), F.col("recall_at_k").alias("recall_at_10"),
        F.col("ndcg_at_k").alias("ndcg_at_10"), "coverage", "novelty",
    )


def export_artifacts(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 100,
                     mode: str = "overwrite", fit_on_all: bool = False, **settings) -> DataFrame:
    """Train a model and write catalog, user top-``k``, popularity and item factors.

    ``settings`` are those of ``recommend.train_als`` (rank, reg, max_iter,
    implicit, ...) and replace the defaults of the explicit model.  It is fitted
    on about 80% of the ratings, or with ``fit_on_all`` on all of them.
    Returns the stored user_topn artifact.
    """
    out_dir = out_dir or posixpath.join(output_root(spark), "artifacts", input_key(data_dir))
    ratings = tables.ratings(spark, data_dir)
    train = ratings if fit_on_all else _split80(ratings).where(F.col("part") == "train")
    fm = recommend.train_als(train, **(MODEL | settings))
    catalog = prepare.build_catalog(tables.movies(spark, data_dir)).select("movie_id", "title", "genres", "year")
    topn = recommend.recommend_all(fm, k, catalog)
    pop = recommend.popularity(ratings, catalog)
    factors = fm.item_factors().select("movie_id", F.col("features").cast("array<float>").alias("features"))
    artifacts.write_artifacts(
        {"catalog": catalog, "user_topn": topn, "popularity": pop, "item_factors": factors}, out_dir, mode
    )
    return artifacts.read_artifact(spark, out_dir, "user_topn").select(
        "user_id", "movie_id", "rank", "score", "title", "genres", "year"
    )


def verify_artifacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read each exported artifact back and count its rows.

    Exports them first when there are none; if only some are there, the others
    are reported as missing.
    """
    out_dir = out_dir or posixpath.join(output_root(spark), "artifacts", input_key(data_dir))
    if not any(artifacts.path_exists(spark, posixpath.join(out_dir, a)) for a in artifacts.ARTIFACTS):
        export_artifacts(spark, data_dir, out_dir)
    return artifacts.verify_artifacts(spark, out_dir)


def export_chosen_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the artifacts of a small implicit-preference model fitted on all ratings."""
    out_dir = out_dir or posixpath.join(output_root(spark), "implicit_artifacts", input_key(data_dir))
    return export_artifacts(spark, data_dir, out_dir, fit_on_all=True, rank=10, reg=0.1, max_iter=5, implicit=True)


def artifact_similar_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most similar movies by the exported item factors for every tagged movie.

    Exports the artifacts first when they are not there yet; no model is fitted otherwise.
    """
    out_dir = out_dir or posixpath.join(output_root(spark), "artifacts", input_key(data_dir))
    if not artifacts.path_exists(spark, posixpath.join(out_dir, "item_factors")):
        export_artifacts(spark, data_dir, out_dir)
    targets = tables.tags(spark, data_dir).select("movie_id")
    similar = recommend.similar_items(artifacts.read_artifact(spark, out_dir, "item_factors"), targets, 10, decimals=9)
    catalog = artifacts.read_artifact(spark, out_dir, "catalog").select("movie_id", "title", "genres", "year")
    return similar.join(catalog, "movie_id", "left").select("target_id", "rank", "movie_id", "score", "title", "genres", "year")


def model_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recommender run: active filter, three-way split, grid search, refit, evaluation, export.

    Returns one row per grid point.  Side results (ranking metrics, the
    cold-start shortlist, artifacts and their row counts) are written under
    ``out_dir``; existing artifacts are kept.
    """
    out_dir = out_dir or posixpath.join(output_root(spark), "model_selection", input_key(data_dir))
    raw = tables.ratings(spark, data_dir).dropna()
    active = prepare.filter_active(raw, 20, 20)
    parts = prepare.split_ratings(active).persist()
    train = parts.where(F.col("part") == "train")
    val = parts.where(F.col("part") == "validation")
    test = parts.where(F.col("part") == "test")
    grid, best = recommend.tune_als(train, val, GRID, max_iter=10, nonnegative=False, seed=42)
    final, test_rmse = recommend.refit_best(parts.where(F.col("part") != "test"), test, best[0], best[1])
    lists = recommend.recommend_for_users(final, test.select("user_id"), 10)
    relevant = test.where(F.col("rating") >= 4.0).select("user_id", "movie_id")
    evaluate.precision_recall_at_k(lists, relevant, 10).write.mode("overwrite").parquet(
        posixpath.join(out_dir, "ranking_metrics"))
    catalog = prepare.build_catalog(tables.movies(spark, data_dir)).select("movie_id", "title", "genres", "year")
    recommend.popular_shortlist(active, tables.movies(spark, data_dir), 100, 3.5, 100).write.mode("overwrite").parquet(
        posixpath.join(out_dir, "cold_start"))
    art = posixpath.join(out_dir, "artifacts")
    artifacts.write_artifacts({
        "catalog": catalog,
        "user_topn": recommend.recommend_all(final, 100, catalog),
        "popularity": recommend.popularity(active, catalog),
        "item_factors": final.item_factors(),
    }, art, mode="ignore")
    artifacts.verify_artifacts(spark, art).write.mode("overwrite").parquet(posixpath.join(out_dir, "artifact_counts"))
    parts.unpersist()
    rows = grid.collect()
    out = [(r["rank"], r["reg"], r["val_rmse"], r["is_best"], test_rmse if r["is_best"] else None) for r in rows]
    return spark.createDataFrame(out, "rank int, reg double, val_rmse double, is_best boolean, test_rmse double")


def user_lists_from_artifact(spark: SparkSession, artifact_dir: str, n: int = 10, genres: str | None = None,
                             year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """Serve stored top lists from an exported ``user_topn`` artifact."""
    topn = artifacts.read_artifact(spark, artifact_dir, "user_topn")
    return lookup.user_top_n(topn, n, genres, year_from, year_to)


# Reference row counts of the exported artifacts: the model is fitted on
# the pairs whose 'model42' bucket is below 800.
VERIFY_ARTIFACTS_SQL = """
WITH valid AS (SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
fit AS (SELECT * FROM valid
        WHERE ('0x' || substr(md5(concat_ws(':', 'model42', user_id, movie_id)), 1, 8))::BIGINT % 1000 < 800),
m AS (SELECT count(DISTINCT movie_id) AS n FROM fit),
u AS (SELECT count(DISTINCT user_id) AS n FROM fit)
SELECT 'catalog' AS artifact, (SELECT count(*) FROM movies) AS rows, true AS present
UNION ALL SELECT 'user_topn', u.n * least(100, m.n), true FROM u, m
UNION ALL SELECT 'popularity', (SELECT count(DISTINCT movie_id) FROM valid), true
UNION ALL SELECT 'item_factors', m.n, true FROM m"""


def artifact_user_top_n(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve each user's top ten Drama movies from 1980 on from the exported user_topn artifact.

    Exports the artifacts first when they are not there yet.
    """
    out_dir = out_dir or posixpath.join(output_root(spark), "artifacts", input_key(data_dir))
    if not artifacts.path_exists(spark, posixpath.join(out_dir, "user_topn")):
        export_artifacts(spark, data_dir, out_dir)
    return user_lists_from_artifact(spark, out_dir, 10, "Drama", 1980, None)
