"""Vectors for movies that a trained factor model has never seen.

A new movie has no ratings to learn from, but its genres and year say what
known movies with such genres and years are like: their stored vectors are
regressed on genres and year, and the regression is applied to the new movie.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.prepare import explode_genres


def describe_movies(catalog: DataFrame) -> DataFrame:
    """``movie_id, feature, value``: what is known of each movie with a year.

    The features are the number 1, the decades since 2000, and a 1 for every
    genre.  Genre features begin with ``genre:``, so no genre name can stand
    for another feature.
    """
    dated = catalog.where(F.col("year").isNotNull())
    fixed = F.array(
        F.struct(F.lit("one").alias("feature"), F.lit(1.0).alias("value")),
        F.struct(F.lit("decades").alias("feature"), ((F.col("year") - 2000) / 10.0).alias("value")),
    )
    genres = explode_genres(dated).select("movie_id", F.concat(F.lit("genre:"), "genre").alias("feature"), F.lit(1.0).alias("value"))
    return dated.select("movie_id", F.inline(fixed)).unionByName(genres)


def fit_descriptions(described: DataFrame, factors: DataFrame, regularization: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Feature names and their weights, which best turn descriptions into stored vectors.

    Minimises the squared distance over all described movies with a vector plus
    ``regularization`` times the squared weights.  Spark sums the products; the
    sums are as many as pairs of features that some movie has, so the genre
    vocabulary bounds them.
    """
    known = described.join(factors.select("movie_id", F.col("features").cast("array<double>").alias("vector")), "movie_id")
    other = described.select("movie_id", F.col("feature").alias("other"), F.col("value").alias("other_value"))
    products = known.join(other, "movie_id").groupBy("feature", "other").agg(F.sum(F.col("value") * F.col("other_value")).alias("s")).collect()
    targets = known.select("feature", "value", F.posexplode("vector").alias("k", "x")).groupBy("feature", "k").agg(F.sum(F.col("value") * F.col("x")).alias("s")).collect()
    names = sorted({r.feature for r in targets})
    at = {name: i for i, name in enumerate(names)}
    left, right = np.zeros((len(names), len(names))), np.zeros((len(names), 1 + max((r.k for r in targets), default=0)))
    for r in products:
        left[at[r.feature], at[r.other]] = r.s
    for r in targets:
        right[at[r.feature], r.k] = r.s
    return names, np.linalg.solve(left + regularization * np.eye(len(names)), right)


def estimate_vectors(catalog: DataFrame, factors: DataFrame, regularization: float = 0.1) -> DataFrame:
    """``movie_id, vector`` of every movie with a year that ``factors`` lacks.

    A genre that no known movie has says nothing about a new one.
    """
    described = describe_movies(catalog)
    names, weights = fit_descriptions(described, factors, regularization)
    at = {name: i for i, name in enumerate(names)}

    def run(batches):
        for movies in batches:
            vectors = []
            for features, values in zip(movies["features"], movies["values"]):
                known = [(at[f], v) for f, v in zip(features, values) if f in at]
                vectors.append(sum(v * weights[i] for i, v in known) if known else np.zeros(weights.shape[1]))
            yield pd.DataFrame({"movie_id": movies["movie_id"], "vector": vectors})

    new = described.join(factors.select("movie_id"), "movie_id", "left_anti")
    # Sorted, so that the sum does not depend on the order in which rows arrive.
    pairs = F.array_sort(F.collect_list(F.struct("feature", "value")))
    rows = new.groupBy("movie_id").agg(pairs.alias("p")).select("movie_id", F.col("p.feature").alias("features"), F.col("p.value").alias("values"))
    return rows.mapInPandas(run, "movie_id long, vector array<double>")
