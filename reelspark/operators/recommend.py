"""Recommendation: factor-model training and scoring, top-N lists, similar
movies, popularity lists and the cold-start fallback.

Ids may be any 64-bit value while the factor model takes 32-bit ids: ids in
that range are used as they are and the few others are mapped (``IdMap``).  Top-N for
many users and similar movies use a blocked matrix product in which each pair
of blocks is one task and only per-block top-N rows leave it (``top_products``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.vectors import dot, l2_norm, unit_vector
from reelspark.operators.analytics import ranked
from reelspark.operators.lookup import top_per_key
from reelspark.operators.prepare import dense_index, filter_genres, filter_years, valid_ratings
from reelspark.session import cut_lineage


INT_LIMIT = 2**31
SMALL_MAP_ROWS = 100_000  # out-of-range id maps up to this size are built locally and broadcast


@dataclass
class IdMap:
    """Int ids for the factor model, which only takes 32-bit ids.

    Ids in [0, 2^31) stand for themselves, so the usual case needs no table
    and no join.  Ids outside that range (``extra``: key, idx) are numbered
    densely above the largest in-range id.  ``small`` records that the
    extra table was counted and is small enough to broadcast.  ``top`` is the
    largest in-range id of the training rows: ids above it are unknown, as
    their numbers may stand for an out-of-range id.
    """

    key: str
    idx: str
    extra: DataFrame
    small: bool
    top: int

    def _extra(self) -> DataFrame:
        return F.broadcast(self.extra) if self.small else self.extra

    def encode(self, df: DataFrame) -> DataFrame:
        """Adds ``idx``; rows whose id is unknown to the map get a null idx."""
        k = F.col(self.key)
        direct = F.when((k >= 0) & (k <= self.top), k.cast("int"))
        mapped = df.join(self._extra().withColumnRenamed(self.idx, "_mapped"), self.key, "left")
        return mapped.withColumn(self.idx, F.coalesce(F.col("_mapped"), direct)).drop("_mapped")

    def decode(self, df: DataFrame) -> DataFrame:
        """Adds the original id ``key`` for the int ``idx`` and drops ``idx``."""
        back = self._extra().withColumnRenamed(self.key, "_orig")
        joined = df.join(back, self.idx, "left")
        return joined.withColumn(self.key, F.coalesce(F.col("_orig"), F.col(self.idx).cast("bigint"))).drop(
            "_orig", self.idx
        )


def id_map(ratings: DataFrame, key: str, idx: str) -> IdMap:
    """Int ids for the distinct ``key`` values of ``ratings``.

    One aggregation finds the largest in-range id and counts the others;
    only the out-of-range ids (usually a handful) are numbered, with the
    distributed dense index.
    """
    ids = ratings.select(key).where(F.col(key).isNotNull()).distinct()
    k = F.col(key)
    fits = (k >= 0) & (k < INT_LIMIT)
    top, n_out = ids.agg(F.max(F.when(fits, k)), F.count_if(~fits)).first()
    offset = 0 if top is None else int(top) + 1
    spark = ratings.sparkSession
    empty = spark.createDataFrame([], f"{key} bigint, {idx} int")
    if not n_out:
        return IdMap(key, idx, empty, True, offset - 1)
    if offset + n_out >= INT_LIMIT:
        raise ValueError(f"{key} values do not fit the model's 32-bit id space")
    if n_out <= SMALL_MAP_ROWS:
        # Counted above: a bounded handful of ids, numbered on the driver.
        out = sorted(r[0] for r in ids.where(~fits).collect())
        extra = spark.createDataFrame([(v, offset + i) for i, v in enumerate(out)], f"{key} bigint, {idx} int")
        return IdMap(key, idx, extra, True, offset - 1)
    extra = dense_index(ids.where(~fits), [k.asc()], "_n").select(
        key, (F.col("_n") + F.lit(offset)).cast("int").alias(idx)
    )
    return IdMap(key, idx, extra, False, offset - 1)


@dataclass
class FactorModel:
    """A fitted factor model with the id maps that translate its int ids."""

    model: ALSModel
    users: IdMap  # user_id <-> uidx
    movies: IdMap  # movie_id <-> midx

    def user_factors(self) -> DataFrame:
        f = self.model.userFactors.select(F.col("id").alias("uidx"), F.col("features").alias("uf"))
        return self.users.decode(f).select("user_id", "uf")

    def item_factors(self) -> DataFrame:
        f = self.model.itemFactors.select(F.col("id").alias("midx"), F.col("features").alias("features"))
        return self.movies.decode(f).select("movie_id", "features")


def train_als(ratings: DataFrame, rank: int = 20, reg: float = 0.1, max_iter: int = 15,
              nonnegative: bool = True, implicit: bool = False, seed: int = 42,
              num_blocks: int | None = None, id_maps: tuple[IdMap, IdMap] | None = None) -> FactorModel:
    """Fit an ALS factor model on ``(user_id, movie_id, rating)`` rows.

    Empty input is an error.  ALS takes 32-bit ids; ids already in that range
    are used directly and the rest are mapped (see ``IdMap``), so no global
    renumbering of users or movies is needed.  ``id_maps`` reuses maps built
    by ``id_maps_of`` for the same rows, as a grid search does.  The training
    rows are persisted for the maps and the fit and released afterwards; ALS
    reads their encoded form once and keeps blocks of its own.
    """
    rows = valid_ratings(ratings).select("user_id", "movie_id", "rating").persist()
    if rows.isEmpty():
        rows.unpersist()
        raise ValueError("cannot train a factor model on an empty rating table")
    users, movies = id_maps if id_maps is not None else id_maps_of(rows)
    train = movies.encode(users.encode(rows)).select("uidx", "midx", F.col("rating").cast("float").alias("rating"))
    als = ALS(
        rank=rank, regParam=reg, maxIter=max_iter, nonnegative=nonnegative, implicitPrefs=implicit,
        seed=seed, userCol="uidx", itemCol="midx", ratingCol="rating", coldStartStrategy="drop",
    )
    # Enough blocks to keep every core busy; Spark's default is 10.
    blocks = num_blocks or max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    model = als.fit(train)
    rows.unpersist()
    return FactorModel(model, users, movies)


def id_maps_of(ratings: DataFrame) -> tuple[IdMap, IdMap]:
    """User and movie id maps of the valid ratings."""
    rows = valid_ratings(ratings)
    return id_map(rows, "user_id", "uidx"), id_map(rows, "movie_id", "midx")


def predict(fm: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score ``(user_id, movie_id, ...)`` pairs; pairs with an unseen side are dropped."""
    idx = fm.movies.encode(fm.users.encode(pairs)).where(F.col("uidx").isNotNull() & F.col("midx").isNotNull())
    scored = fm.model.transform(idx)
    return scored.withColumn("prediction", F.col("prediction").cast("double")).drop("uidx", "midx")


def _top_lists(fm: FactorModel, users: DataFrame | None, n: int, seen: DataFrame | None) -> DataFrame:
    """user_id, rank, movie_id, score: the ``n`` best movies, without those in ``seen``, of all users or the given ones that the model knows."""
    asked = fm.user_factors() if users is None else fm.user_factors().join(users.select("user_id").distinct(), "user_id", "left_semi")
    queries = asked.select(F.col("user_id").alias("query_id"), F.col("uf").cast("array<double>").alias("vector"))
    movies = fm.item_factors().select("movie_id", F.col("features").cast("array<double>").alias("vector"))
    if seen is not None:
        seen = seen.select(F.col("user_id").alias("query_id"), "movie_id")
    return top_products(queries, movies, n, seen=seen).withColumnRenamed("query_id", "user_id")


def recommend_for_users(fm: FactorModel, users: DataFrame, n: int = 10, catalog: DataFrame | None = None,
                        seen: DataFrame | None = None) -> DataFrame:
    """Top ``n`` movies for the requested users the model knows.

    Unknown users give no rows.  Already rated movies are kept unless
    ``seen`` (user_id, movie_id) is given: those pairs take no part.
    """
    out = _top_lists(fm, users, n, seen)
    return _with_meta(out, catalog).select("user_id", "rank", "movie_id", "score", *_meta_cols(catalog))


def recommend_all(fm: FactorModel, k: int = 100, catalog: DataFrame | None = None,
                  seen: DataFrame | None = None) -> DataFrame:
    """Top ``k`` for every trained user, ranked by score then movie id
    (``seen`` removes already rated movies, as in ``recommend_for_users``)."""
    out = _top_lists(fm, None, k, seen)
    return _with_meta(out, catalog).select("user_id", "movie_id", "rank", "score", *_meta_cols(catalog))


GRID = ((10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1), (50, 0.01))


def tune_als(train: DataFrame, validation: DataFrame, grid=GRID, max_iter: int = 10,
             nonnegative: bool = False, seed: int = 42) -> tuple[DataFrame, tuple[int, float]]:
    """Fit one model per (rank, reg) and score it on the validation rows.

    Returns one row per grid point (rank, reg, val_rmse, is_best) and the best
    point: the lowest validation RMSE, the earliest point on ties.  Both
    splits are persisted for the fits and released afterwards.
    """
    from reelspark.operators.evaluate import regression_metrics

    train, validation = train.persist(), validation.persist()
    rows, best = [], None
    try:
        maps = id_maps_of(train)
        for rank, reg in grid:
            fm = train_als(train, rank=rank, reg=reg, max_iter=max_iter, nonnegative=nonnegative, seed=seed,
                           id_maps=maps)
            rmse = regression_metrics(predict(fm, validation), "rating", "prediction").first()["rmse"]
            rows.append((int(rank), float(reg), rmse))
            if rmse is not None and (best is None or rmse < best[2]):
                best = (int(rank), float(reg), rmse)
    finally:
        train.unpersist()
        validation.unpersist()
    if best is None:
        raise ValueError("no grid point could be scored on the validation rows")
    table = train.sparkSession.createDataFrame(
        [(r, g, v, (r, g) == best[:2]) for r, g, v in rows],
        "rank int, reg double, val_rmse double, is_best boolean",
    )
    return table, best[:2]


def refit_best(train_val: DataFrame, test: DataFrame, rank: int, reg: float, max_iter: int = 10,
               nonnegative: bool = False, seed: int = 42) -> tuple[FactorModel, float | None]:
    """Refit the chosen point on training plus validation; RMSE on the test rows."""
    from reelspark.operators.evaluate import regression_metrics

    fm = train_als(train_val, rank=rank, reg=reg, max_iter=max_iter, nonnegative=nonnegative, seed=seed)
    rmse = regression_metrics(predict(fm, test), "rating", "prediction").first()["rmse"]
    return fm, rmse


def _meta_cols(catalog: DataFrame | None) -> list[str]:
    if catalog is None:
        return []
    return [c for c in ("title", "genres", "year") if c in catalog.columns]


def _with_meta(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    if catalog is None:
        return df
    return df.join(catalog.select("movie_id", *_meta_cols(catalog)), "movie_id", "left")


def normalize_factors(factors: DataFrame) -> DataFrame:
    """``movie_id, unit``: each vector scaled to unit length (zeros stay zeros)."""
    return factors.select("movie_id", unit_vector("features").alias("unit"))


PAIR_SCHEMA = "query_id long, movie_id long, score double"
FILTER_ERROR = 1e-5  # far above the rounding error of single-precision products of vectors up to length 1


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors as the rows of a matrix; a null component becomes not a number."""
    parts = [part.flatten().to_numpy(zero_copy_only=False) for part in vectors.chunks]
    return np.concatenate(parts).astype(np.float64).reshape(rows, -1)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Positions that leave each distinct vector the ``most`` smallest of its ids."""
    whole = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    kind = np.unique(whole, return_inverse=True)[1]
    order = np.lexsort((ids, kind))
    starts = np.flatnonzero(np.r_[True, np.diff(kind[order]) != 0])
    copy = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[copy < most]


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores of each row, ties by id, in order of rows."""
    order = np.lexsort((ids, -scores, rows))
    starts = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < n]


def _cell_top_n(n: int, decimals: int | None, others_only: bool, some_rows: int = 256, some_movies: int = 4096):
    """The ``n`` best movies of one cell for each of its queries.

    Movies go by falling length, so a part whose longest vector can't reach a
    query's n-th best score ends the search.  Single-precision products only
    pick the pairs that may still enter; those are scored in double precision.
    Queries may bring a ``floor``: no lower score can enter their lists.
    """

    def run(queries: pa.Table, movies: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and movies.num_rows:
            found += search(queries, movies)
        return pa.table(dict(zip(("query_id", "movie_id", "score"), map(np.concatenate, zip(*found)))))

    def search(queries: pa.Table, movies: pa.Table):
        m_ids, m = movies["movie_id"].to_numpy(), _matrix(movies["vector"], movies.num_rows)
        q_ids, q = queries["query_id"].to_numpy(), _matrix(queries["asked"], queries.num_rows)
        usable = np.isfinite(m).all(axis=1)
        m_ids, m = m_ids[usable], m[usable]
        if not len(m_ids):
            return
        seen = queries["seen"].combine_chunks() if "seen" in queries.column_names else None
        if seen is None:  # else any number of copies may be among the seen ones
            kept = _first_copies(m_ids, m, n + others_only)
            m_ids, m = m_ids[kept], m[kept]
        lengths = np.linalg.norm(m, axis=1)
        order = np.lexsort((m_ids, -lengths))
        m_ids, m, lengths = m_ids[order], m[order], lengths[order]
        longest = lengths[0] or 1.0
        lengths, small = lengths / longest, (m / longest).astype(np.float32).T
        by_id = np.argsort(m_ids, kind="stable")
        sorted_ids = m_ids[by_id]
        q_lengths = np.linalg.norm(q, axis=1)
        floors = queries["floor"].to_numpy() if "floor" in queries.column_names else np.full(len(q), -np.inf)
        good = np.flatnonzero(np.isfinite(q_lengths))
        for start in range(0, len(good), some_rows):
            at = good[start:start + some_rows]
            barred_rows, barred_ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            if others_only:
                barred_rows, barred_ids = [np.arange(len(at))], [q_ids[at]]
            if seen is not None:
                lists = seen.take(pa.array(at))
                barred_rows.append(np.repeat(np.arange(len(at)), lists.value_lengths().fill_null(0).to_numpy()))
                barred_ids.append(lists.flatten().to_numpy())
            rows, ids = np.concatenate(barred_rows), np.concatenate(barred_ids)
            place = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
            known = sorted_ids[place] == ids
            barred = np.unique(rows[known] * len(m_ids) + by_id[place[known]])
            r, c, s = best_of(q[at], q_lengths[at], floors[at], m, lengths, small, longest, m_ids, barred)
            yield q_ids[at][r], m_ids[c], s

    def best_of(q, q_lengths, floors, m, lengths, small, longest, m_ids, barred):
        unit = (q / np.where(q_lengths == 0, 1.0, q_lengths)[:, None]).astype(np.float32)
        scale = q_lengths * longest
        slack = FILTER_ERROR + (0.0 if decimals is None else 10.0 ** -decimals) / np.where(scale == 0, 1.0, scale)
        bar = floors / np.where(scale == 0, 1.0, scale) - slack  # what a product of the scaled vectors must reach to enter a list
        r, c, s = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        zero = np.flatnonzero(q_lengths == 0)
        if len(zero):  # all movies tie at zero: the smallest ids win
            few = np.argsort(m_ids, kind="stable")[:n + int(np.bincount(barred // len(m_ids)).max(initial=0))]
            r, c = np.repeat(zero, len(few)), np.tile(few, len(zero))
            free = ~np.isin(r * len(m_ids) + c, barred)
            r, c = r[free], c[free]
            s = np.zeros(len(r))
            bar[zero] = np.inf
        begin, end, parts = 0, max(some_movies, 4 * n), []
        merge_at = end
        while begin < len(m_ids):
            live = np.flatnonzero(bar <= lengths[begin] + FILTER_ERROR)
            if not len(live):
                break
            end = min(end, len(m_ids))
            near = unit[live] @ small[:, begin:end]
            if begin == 0 and end > n:
                open_to = near.copy()
                b_rows, b_cols = np.divmod(barred, len(m_ids))
                where = np.searchsorted(live, b_rows)
                inside = (b_cols < end) & np.isin(b_rows, live)
                open_to[where[inside], b_cols[inside]] = -np.inf
                bar[live] = np.maximum(bar[live], np.partition(open_to, end - n, axis=1)[:, end - n] - slack[live])
            level = bar[live].astype(np.float32)
            some = np.flatnonzero(near.max(axis=1) >= level)
            rows, cols = np.nonzero(near[some] >= level[some, None])
            rows, cols = live[some[rows]], cols + begin
            free = ~np.isin(rows * len(m_ids) + cols, barred)
            rows, cols = rows[free], cols[free]
            score = np.einsum("ij,ij->i", q[rows], m[cols])
            parts.append((rows, cols, score if decimals is None else np.round(score, decimals)))
            if end >= merge_at or end == len(m_ids):
                r, c, s = map(np.concatenate, zip((r, c, s), *parts))
                kept = _best(r, m_ids[c], s, n)
                r, c, s, parts, merge_at = r[kept], c[kept], s[kept], [], 2 * end
                last = np.flatnonzero(np.diff(np.r_[r, -1]))
                full = last[np.bincount(r, minlength=len(q))[r[last]] == n]
                full = full[q_lengths[r[full]] > 0]
                bar[r[full]] = np.maximum(bar[r[full]], s[full] / scale[r[full]] - slack[r[full]])
            begin, end = end, end + some_movies
        if parts:
            r, c, s = map(np.concatenate, zip((r, c, s), *parts))
        kept = _best(r, m_ids[c], s, n)
        kept = kept[np.isfinite(s[kept])]
        return r[kept], c[kept], s[kept]

    return run


def _grid(n_queries: int, n_movies: int, n: int, cores: int, block_rows: int) -> tuple[int, int]:
    """Blocks of queries and of movies: enough cells for the cores, each of bounded size, and few copied rows.

    Queries are copied for each block of movies and bring ``n`` rows each time;
    movies are copied for each block of queries.
    """
    least_q, least_m = math.ceil(n_queries / block_rows) or 1, math.ceil(n_movies / (4 * block_rows)) or 1
    cells = min(4 * cores, math.ceil(n_queries * n_movies / 2**22)) or 1
    m_blocks = max(least_m, min(round(math.sqrt(cells * n_movies / ((1 + n / 8) * max(1, n_queries)))), cells))
    return max(least_q, math.ceil(cells / m_blocks)), m_blocks


def _search(queries: DataFrame, movies: DataFrame, n: int, blocks: tuple[int, int], decimals: int | None, others_only: bool) -> DataFrame:
    """query_id, movie_id, score: the ``n`` best movies of each query in each block of movies."""
    q_blocks, m_blocks = blocks

    def cells(df: DataFrame, key: str, own: int, other: int, cell: Column) -> DataFrame:
        placed = df.withColumn("own", F.pmod(F.xxhash64(key), F.lit(own))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
        # A fixed number of partitions, so that small cells aren't gathered in one task.
        return placed.withColumn("cell", cell.cast("int")).drop("own", "other").repartition(2 * q_blocks * m_blocks, "cell").groupBy("cell")

    left = cells(queries, "query_id", q_blocks, m_blocks, F.col("own") * m_blocks + F.col("other"))
    right = cells(movies.select(F.col("movie_id").alias("movie_id"), F.col("vector").alias("vector")), "movie_id", m_blocks, q_blocks, F.col("other") * m_blocks + F.col("own"))
    return left.cogroup(right).applyInArrow(_cell_top_n(n, decimals, others_only), PAIR_SCHEMA)


def top_products(queries: DataFrame, movies: DataFrame, n: int = 10, block_rows: int = 2**17, decimals: int | None = None,
                 others_only: bool = False, seen: DataFrame | None = None, first_rows: int = 2**15) -> DataFrame:
    """The ``n`` movies whose vectors have the largest products with each query's vector.

    ``queries``: query_id, vector; ``movies``: movie_id, vector; ``seen``:
    query_id, movie_id of pairs to leave out.  Queries are hashed into blocks
    of about ``block_rows`` rows at most and movies into blocks of four times
    that.  Each pair of blocks is a cell that one task searches in bounded
    memory, and only the top ``n`` per query leave it; a final top ``n`` per
    query merges the cells.  ``decimals`` rounds scores before ranking so that
    ties are decided by movie id; ``others_only`` leaves out the movie whose id
    is the query's.  Returns query_id, rank, movie_id, score.

    A product is at most the product of both lengths.  So with many movies,
    all queries meet the longest ones first (``first_rows``, or one in 32),
    and only those whose lists a shorter movie could still enter meet the rest.
    """
    queries = queries.where(F.col("vector").isNotNull())
    movies = movies.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    n_queries, n_movies, cores = queries.count(), movies.count(), queries.sparkSession.sparkContext.defaultParallelism
    queries = queries.select("query_id", F.col("vector").alias("asked"))
    if seen is not None:
        lists = seen.where(F.col("movie_id").isNotNull()).groupBy("query_id").agg(F.collect_set("movie_id").alias("seen"))
        queries = queries.join(lists, "query_id", "left")
    first, cut = max(first_rows, n_movies // 32), None
    if n_movies > 2 * first:
        length = l2_norm("vector")
        cut, longest = movies.agg(F.percentile_approx(length, 1 - first / n_movies, 100_000), F.max(length)).first()
    if cut is None or cut == longest:  # few movies, or none longer than the others
        found = _search(queries, movies, n, _grid(n_queries, n_movies, n, cores, block_rows), decimals, others_only)
    else:
        q_blocks = max(math.ceil(n_queries / block_rows), min(4 * cores, math.ceil(n_queries * first / 2**22))) or 1
        # Both uses below read all columns of this one shuffle, so that the search before it runs once.
        found = _search(queries, movies.where(length > cut), n, (q_blocks, 1), decimals, others_only).repartition("query_id")
        full = found.groupBy("query_id").agg(F.count("movie_id").alias("found"), F.min("score").alias("floor")).where(F.col("found") >= n)
        reach = l2_norm("asked") * cut * (1 + 1e-9) + (0.0 if decimals is None else 10.0 ** -decimals)
        still_open = queries.join(full.drop("found"), "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        still_open = still_open.where(F.col("floor") <= reach)
        rest = _search(still_open, movies.where(length <= cut), n, _grid(n_queries, n_movies, n, cores, block_rows), decimals, others_only)
        found = found.unionByName(rest)
    out = top_per_key(found, "query_id", [F.col("score").desc(), F.col("movie_id").asc()], n)
    return out.select("query_id", "rank", "movie_id", "score")


def similar_items(factors: DataFrame, targets: DataFrame, n: int = 10, catalog: DataFrame | None = None,
                  block_rows: int = 2**17, decimals: int | None = None) -> DataFrame:
    """Exact cosine top ``n`` per target, never the target itself.

    ``factors``: movie_id, features; ``targets``: movie_id (only targets with
    a vector are scored).  Vectors are normalised once and multiplied in
    blocks (`top_products`).  A zero vector scores 0 against everything.
    """
    unit = normalize_factors(factors).withColumnRenamed("unit", "vector")
    tgt = unit.join(targets.select("movie_id").distinct(), "movie_id", "left_semi").withColumnRenamed("movie_id", "query_id")
    out = top_products(tgt, unit, n, block_rows, decimals, others_only=True).withColumnRenamed("query_id", "target_id")
    if catalog is not None:
        out = out.join(catalog.select("movie_id", "title", "genres"), "movie_id", "left")
        return out.select("target_id", "rank", "movie_id", "score", "title", "genres")
    return out


def popularity(ratings: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """``pop_score`` = valid ratings per movie, with left-joined metadata."""
    pop = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("pop_score"))
    if catalog is None:
        return pop
    return pop.join(catalog.select("movie_id", "title", "genres", "year"), "movie_id", "left").select(
        "movie_id", "pop_score", "title", "genres", "year"
    )


def most_rated_unseen(ratings: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, movie_id``: the ``n`` most-rated movies that each user hasn't rated; ties go to the smaller id.

    Movies are numbered by popularity.  A user with s rated movies finds the
    list among the first n + s numbers, so no user is paired with all movies.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    order = cut_lineage(dense_index(counts, [F.desc("n"), F.asc("movie_id")], "place").select("movie_id", "place"))
    rated = ratings.select("user_id", "movie_id").join(order, "movie_id").groupBy("user_id").agg(F.collect_set("place").alias("rated"))
    asked = users.select("user_id").distinct().join(rated, "user_id", "left").withColumn("rated", F.coalesce("rated", F.array().cast("array<int>")))
    first = F.sequence(F.lit(0), F.size("rated") + n - 1)
    places = asked.select("user_id", F.posexplode(F.slice(F.array_except(first, "rated"), 1, n)).alias("rank", "place"))
    return places.join(order, "place").select("user_id", (F.col("rank") + 1).alias("rank"), "movie_id")


def popular_shortlist(active: DataFrame, movies: DataFrame, min_count: int = 100, min_avg: float = 3.5,
                      n: int = 100) -> DataFrame:
    """Most-rated well-liked catalog movies among active ratings (cold start)."""
    stats = active.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    kept = stats.where((F.col("n") >= min_count) & (F.col("avg_rating") >= min_avg)).join(
        movies.select("movie_id", "title", "genres"), "movie_id"
    )
    return ranked(kept, [F.col("n").desc(), F.col("movie_id").asc()], n).select(
        "rank", "movie_id", "n", "avg_rating", "title", "genres"
    )


def weighted_popularity(ratings: DataFrame, movies: DataFrame, min_count: int = 50) -> DataFrame:
    """Score = count x mean among movies with at least ``min_count`` ratings."""
    stats = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    ).where(F.col("n") >= min_count)
    scored = stats.withColumn("score", F.col("n") * F.col("avg_rating"))
    scored = scored.join(movies.select("movie_id", "title"), "movie_id", "left")
    # Every kept movie is ranked: number them with the distributed dense
    # index rather than one ordered window.
    out = dense_index(scored, [F.col("score").desc(), F.col("movie_id").asc()], "_i")
    return out.select(
        (F.col("_i") + 1).cast("int").alias("rank"), "movie_id", "n", "avg_rating", "score", "title"
    )


def recommend_with_fallback(requests: DataFrame, user_topn: DataFrame, popular: DataFrame, n: int = 20,
                            genres: str | None = None, year_from: int | None = None,
                            year_to: int | None = None) -> DataFrame:
    """Personal filtered list, or the filtered popular list when none remains.

    The popular fallback is the same ``n`` rows for every such user, so it is
    built once as a bounded array (a scalar subquery) and exploded per user;
    no join pairs users with the catalog.  Short lists are not topped up.
    """
    users = requests.select("user_id").distinct()
    personal = filter_years(filter_genres(user_topn, genres), year_from, year_to)
    personal = personal.join(users, "user_id", "left_semi")
    personal = top_per_key(personal, "user_id", [F.col("score").desc(), F.col("movie_id").asc()], n).select(
        "user_id", "rank", "movie_id", F.col("score").cast("double").alias("score"), F.lit("personal").alias("source")
    )
    pop = filter_years(filter_genres(popular, genres), year_from, year_to)
    pop_top = ranked(pop, [F.col("pop_score").desc(), F.col("movie_id").asc()], n)
    pop_list = pop_top.agg(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id", F.col("pop_score").cast("double").alias("score"))))
    ).scalar()
    fallback_users = users.join(personal.select("user_id").distinct(), "user_id", "left_anti")
    fallback = fallback_users.select("user_id", F.inline(pop_list)).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score", F.lit("popular").alias("source")
    )
    return personal.unionByName(fallback)


def diff_vs_popular(lists: DataFrame, popular_ids: DataFrame) -> DataFrame:
    """Per user: list length and list movies not in the popular list.

    ``popular_ids`` is a short list (top-N) and is broadcast.
    """
    marked = lists.join(F.broadcast(popular_ids.select("movie_id").distinct().withColumn("_pop", F.lit(1))), "movie_id", "left")
    return marked.groupBy("user_id").agg(
        F.count_if(F.col("_pop").isNull()).cast("bigint").alias("n_diff"),
        F.count(F.lit(1)).alias("n_total"),
    )


def score_pairs(user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Double-precision dot product of the factors of given (user, movie) pairs."""
    return (
        pairs.join(user_factors, "user_id").join(item_factors, "movie_id")
        .withColumn("prediction", dot("uf", "features"))
        .drop("uf", "features")
    )
