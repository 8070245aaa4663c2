"""Reasons for recommendations, and lists without near-alikes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.vectors import dot, l2_norm
from reelspark.session import cut_lineage


def liked_movies(ratings: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Distinct ``user_id, movie_id`` that any rating puts at ``min_rating`` or more."""
    good = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & (F.col("rating") >= min_rating)
    return ratings.where(good).select("user_id", "movie_id").distinct()


def explain_lists(lists: DataFrame, liked: DataFrame, factors: DataFrame, decimals: int = 9) -> DataFrame:
    """``lists`` (user_id, rank, movie_id) with ``liked_id`` and ``similarity``: because you liked ...

    The reason is the user's liked movie, other than the recommended one, whose
    vector is most similar by cosine; ties go to the smaller id.  Both are null
    if the user liked no other movie that has a vector.  A listed movie meets
    only its own user's liked movies, and only the best one leaves a task.
    Vectors travel as stored, with their lengths.
    """
    vectors = factors.select("movie_id", "features", l2_norm("features").alias("length"))
    asked = lists.select("user_id", "movie_id").distinct().join(vectors, "movie_id")
    reasons = liked.join(vectors, "movie_id").select(
        "user_id", F.col("movie_id").alias("liked_id"), F.col("features").alias("liked_features"), F.col("length").alias("liked_length")
    )
    pairs = asked.join(reasons, "user_id").where("liked_id != movie_id")
    either_zero = (F.col("length") == 0) | (F.col("liked_length") == 0)
    cosine = F.when(either_zero, 0.0).otherwise(dot("features", "liked_features") / F.col("length") / F.col("liked_length"))
    similarity = F.round(cosine, decimals)
    # Out of a generator, so that the aggregate sorts numbers and not pairs of vectors.
    scored = pairs.select("user_id", "movie_id", F.inline(F.array(F.struct(similarity.alias("similarity"), (-F.col("liked_id")).alias("less")))))
    best = scored.groupBy("user_id", "movie_id").agg(F.max(F.struct("similarity", "less")).alias("best"))
    found = best.select("user_id", "movie_id", (-F.col("best.less")).alias("liked_id"), F.col("best.similarity").alias("similarity"))
    return lists.join(found, ["user_id", "movie_id"], "left")


def _take_apart(n: int, depth: int, max_similarity: float, decimals: int):
    """Go down each list and pass over movies that are too similar to one taken before."""

    def run(lists: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in lists:
            out = []
            for user, order in zip(batch["user_id"], batch["entries"]):
                taken = []
                for place, entry in enumerate(order, 1):
                    vector = np.asarray(entry["features"], float)
                    unit = vector / (np.linalg.norm(vector) or 1.0)
                    if len(taken) < n and all(round(float(unit @ u), decimals) <= max_similarity for *_, u in taken):
                        taken.append((place, entry["movie_id"], entry["score"], unit))
                done = len(taken) == n or len(order) < depth
                out += [(user, rank, movie, place, score, done) for rank, (place, movie, score, _) in enumerate(taken, 1)]
            yield pd.DataFrame(out, columns=["user_id", "rank", "movie_id", "place", "score", "done"])

    return run


def diverse_lists(users: DataFrame, top: Callable[[DataFrame, int], DataFrame], factors: DataFrame, n: int = 10, max_similarity: float = 0.5, depth: int = 50, decimals: int = 9) -> DataFrame:
    """``user_id, rank, movie_id, place, score``: the best ``n`` movies of which no two are too similar.

    ``top(users, k)`` gives the first k of each user's order over all movies
    (user_id, rank, movie_id, score).  Most lists fill up early, so the order is
    read to a ``depth`` first; only users whose list is not full yet are read
    four times deeper, until every list is full or its order has ended.
    """
    vectors = factors.select("movie_id", "features")
    schema = "user_id long, rank int, movie_id long, place int, score double, done boolean"
    parts = []
    while True:
        entry = F.struct("rank", "movie_id", "score", "features")
        orders = top(users, depth).join(vectors, "movie_id").groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        taken = cut_lineage(orders.mapInPandas(_take_apart(n, depth, max_similarity, decimals), schema))
        parts.append(taken.where("done").drop("done"))
        short = taken.where("not done").select("user_id").distinct()
        if short.isEmpty():
            break
        users, depth = cut_lineage(users.join(short, "user_id", "left_semi")), depth * 4
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
