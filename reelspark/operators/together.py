"""Movies that the same users like."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.lookup import top_per_key
from reelspark.operators.prepare import dense_index
from reelspark.session import cut_lineage

PAIR_COLUMNS = ("target_id", "movie_id", "n_both", "likes", "target_likes")
MOST_AT_ONCE = 2**22  # listed movies that are counted in one step


def _cell_partners(n: int | None, blocks: int, decimals: int):
    """For each target movie of a cell's block, how many of its users like each other movie.

    ``n`` keeps only the best partners by rounded score, ties by id.  A target's
    counts come from the lists of the users who like it.
    """

    def run(key: tuple, movies: pa.Table, users: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * len(PAIR_COLUMNS)]
        if movies.num_rows and users.num_rows:
            found += partners(key[0].as_py() % blocks, movies, users["places"].combine_chunks())
        return pa.table(dict(zip(PAIR_COLUMNS, map(np.concatenate, zip(*found)))))

    def partners(block: int, movies: pa.Table, lists: pa.ListArray):
        by_place = np.argsort(movies["place"].to_numpy())
        ids, likes = movies["movie_id"].to_numpy()[by_place], movies["likes"].to_numpy()[by_place]
        places, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths

        def listed(rows: np.ndarray) -> np.ndarray:
            sizes = lengths[rows]
            return places[np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

        def counted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            total = int(lengths[rows].sum())
            if total < len(ids):
                return np.unique(listed(rows), return_counts=True)
            both = sum(np.bincount(listed(part), minlength=len(ids)) for part in np.array_split(rows, total // MOST_AT_ONCE + 1))
            return np.flatnonzero(both), both[both > 0]

        own = np.flatnonzero(places % blocks == block)
        own = own[np.argsort(places[own], kind="stable")]
        targets, first = np.unique(places[own], return_index=True)
        for target, rows in zip(targets, np.split(np.searchsorted(starts, own, "right") - 1, first[1:])):
            place, both = counted(rows)
            place, both = place[place != target], both[place != target]
            if n is not None and len(place) > n:
                score = both / np.sqrt(likes[place] * float(likes[target]))
                score = np.floor((score + 2.0**-52) * 10.0**decimals + 0.5)  # halves go up, as in the final score
                high = np.flatnonzero(score >= np.partition(score, -n)[-n])
                high = high[np.lexsort((ids[place[high]], -score[high]))[:n]]
                place, both = place[high], both[high]
            yield np.full(len(place), ids[target]), ids[place], both, likes[place], np.full(len(place), likes[target])

    return run


def liked_together(liked: DataFrame, n: int = 10, min_likes: int = 20, split: int = 2**26, decimals: int = 9) -> DataFrame:
    """``target_id, rank, movie_id, n_both, score``: for each movie, the ``n`` liked most by the same users.

    ``liked`` has distinct ``user_id, movie_id``.  The score is the number of
    users who like both, over the geometric mean of the users who like each;
    ties go to the smaller id.  Movies with fewer than ``min_likes`` users take
    no part and go before any pairing.

    Target movies are dealt into blocks.  Each block gets the whole list of
    every user who likes one of its movies, so pairs are counted where they
    arise and only the best leave a task.  With more than ``split`` likes, users
    are dealt into slices as well, and the slices' counts are added up.
    """
    likes = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes")).where((F.col("likes") >= min_likes) & F.col("movie_id").isNotNull())
    movies = cut_lineage(dense_index(likes, [F.desc("likes"), F.asc("movie_id")], "place").select("movie_id", "likes", "place"))
    users = liked.where(F.col("user_id").isNotNull()).join(movies.select("movie_id", "place"), "movie_id")
    users = cut_lineage(users.groupBy("user_id").agg(F.collect_list("place").alias("places")))
    size = F.size("places").cast("double")
    n_likes, n_pairs = users.agg(F.coalesce(F.sum(size), F.lit(0.0)), F.coalesce(F.sum(size * size), F.lit(0.0))).first()
    slices = math.ceil(n_likes / split) or 1
    blocks = max(1, min(2 * liked.sparkSession.sparkContext.defaultParallelism, int(n_likes) // 2**14))
    if slices > 1:  # all counts leave the tasks, so there must be few in each
        blocks = max(blocks, math.ceil(n_pairs / slices / 2**24))
    cells = blocks * slices
    own_blocks = F.array_distinct(F.transform("places", lambda place: place % blocks))
    dealt = users.select("places", F.pmod(F.xxhash64("user_id"), F.lit(slices)).alias("slice"), F.explode(own_blocks).alias("block"))
    dealt = dealt.select("places", (F.col("slice") * blocks + F.col("block")).cast("int").alias("cell"))
    known = movies.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    # A fixed number of partitions, so that small cells aren't gathered in one task.
    left, right = (df.repartition(2 * cells, "cell").groupBy("cell") for df in (known, dealt))
    pairs = left.cogroup(right).applyInArrow(_cell_partners(n if slices == 1 else None, blocks, decimals), ", ".join(f"{c} long" for c in PAIR_COLUMNS))
    if slices > 1:
        pairs = pairs.groupBy("target_id", "movie_id", "likes", "target_likes").agg(F.sum("n_both").alias("n_both"))
    score = F.round(F.col("n_both") / F.sqrt(F.col("likes") * F.col("target_likes")), decimals)
    pairs = pairs.select("target_id", "movie_id", "n_both", score.alias("score"))
    return top_per_key(pairs, "target_id", [F.desc("score"), F.asc("movie_id")], n).select("target_id", "rank", "movie_id", "n_both", "score")
