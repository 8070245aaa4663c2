"""Vectors and lists for users that a trained factor model has never seen.

A new user's vector is the ridge regression of their ratings on the stored
movie vectors.  It needs only sums over the user's movies, so the model is
neither retrained nor changed, and one user's ratings touch nobody else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.prepare import valid_ratings
from reelspark.operators.recommend import top_products
from reelspark.session import cut_lineage


def _solve_users(regularization: float):
    """Solve each user's regression from rows that come ordered by user."""
    schema = pa.schema([("user_id", pa.int64()), ("vector", pa.list_(pa.float64()))])

    def solved(users: list, sums: list) -> pa.RecordBatch:
        products, targets, counts = (np.array(x) for x in zip(*sums))
        penalty = regularization * counts[:, None, None] * np.eye(products.shape[1])
        vectors = np.linalg.solve(products + penalty, targets[:, :, None])[:, :, 0]
        return pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), pa.array(list(vectors), schema.types[1])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user = total = None  # the last user's sums, to which the next batch may add
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n, rating = (batch[c].to_numpy() for c in ("user_id", "n", "rating"))
            vectors = batch["features"].flatten().to_numpy().astype(float).reshape(len(ids), -1)
            edges = np.flatnonzero(np.diff(ids)) + 1
            users, sums = [], []
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                v = vectors[start:end]
                part = [(v * n[start:end, None]).T @ v, rating[start:end] @ v, n[start:end].sum()]
                if ids[start] == user:
                    total = [a + b for a, b in zip(total, part)]
                    continue
                if user is not None:
                    users.append(user)
                    sums.append(total)
                user, total = int(ids[start]), part
            if users:
                yield solved(users, sums)
        if user is not None:
            yield solved([user], [total])

    return run


def fold_in_users(ratings: DataFrame, factors: DataFrame, regularization: float = 0.1) -> DataFrame:
    """``user_id, vector`` of every user with a usable rating.

    The vector u minimises the sum of (rating - u.v)^2 over the user's n
    ratings of movies with a vector v, plus ``regularization * n * |u|^2``, in
    double precision.  Repeated ratings count.  Ratings are first summed per
    user and movie, so even a user with a large share of all rows brings no
    more rows than there are movies.
    """
    pairs = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("rating").alias("rating")
    )
    # Vectors travel as stored, often in single precision, and widen in the tasks.
    rows = pairs.join(factors.select("movie_id", "features"), "movie_id").select("user_id", "n", "rating", "features")
    return rows.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(
        _solve_users(regularization), "user_id long, vector array<double>"
    )


def recommend_new_users(ratings: DataFrame, factors: DataFrame, n: int = 10, catalog: DataFrame | None = None,
                        regularization: float = 0.1, decimals: int | None = 6) -> DataFrame:
    """The ``n`` best movies of every user in ``ratings``, none of whom the model needs to know.

    Scores are products of the user's and the movies' vectors, rounded to
    ``decimals`` before ranking; ties go to the smaller movie id.  Movies that
    the user rated compete too.
    """
    users = cut_lineage(fold_in_users(ratings, factors, regularization)).withColumnRenamed("user_id", "query_id")
    movies = factors.select("movie_id", F.col("features").cast("array<double>").alias("vector"))
    out = top_products(users, movies, n, decimals=decimals).withColumnRenamed("query_id", "user_id")
    if catalog is None:
        return out
    return out.join(catalog.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "score", "title", "genres"
    )
