"""Queries over the exported artifacts: per-user lists, popular and browse
pages, id lookups, user / genre / year pickers and poster addresses.

Each takes tables of requests (users, id lists) rather than one id at a
time, so a whole batch of lookups is one distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.genres import genre_pieces
from reelspark.operators.analytics import ranked
from reelspark.operators.prepare import filter_genres, filter_years, search_titles

POSTER_SIZES = ("w185", "w342", "w500", "original")
DEFAULT_POSTER_SIZE = "w342"


def top_per_key(df: DataFrame, key: str, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order``, numbered 1..n.

    Filtering on ``row_number`` lets Spark insert a partial per-key limit
    before the shuffle, so a hot key ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def user_top_n(user_topn: DataFrame, n: int = 10, genres: str | None = None,
               year_from: int | None = None, year_to: int | None = None,
               users: DataFrame | None = None) -> DataFrame:
    """Each user's stored list filtered by genre and years, cut to ``n``.

    A user may get fewer than ``n`` rows or none; with ``users`` only those
    users are served (unknown users give no rows).
    """
    rows = user_topn if users is None else user_topn.join(users.select("user_id").distinct(), "user_id", "left_semi")
    rows = filter_years(filter_genres(rows, genres), year_from, year_to)
    out = top_per_key(rows, "user_id", [F.col("score").desc(), F.col("movie_id").asc()], n)
    return out.select("user_id", "rank", "movie_id", "score", "title", "genres", "year")


def popular_items(popularity: DataFrame, n: int = 10, genres: str | None = None,
                  drop_incomplete: bool = False) -> DataFrame:
    """Top ``n`` by pop_score, ties by movie id.

    ``drop_incomplete`` drops rows without title, genres or year, as a
    grouping over those columns would.
    """
    rows = filter_genres(popularity, genres)
    if drop_incomplete:
        rows = rows.dropna(subset=["title", "genres", "year"])
    out = ranked(rows, [F.col("pop_score").desc(), F.col("movie_id").asc()], n)
    return out.select("rank", "movie_id", "pop_score", "title", "genres", "year")


def browse(catalog: DataFrame, popularity: DataFrame, n: int = 50, genres: str | None = None,
           year_from: int | None = None, year_to: int | None = None, q: str | None = None) -> DataFrame:
    """Filtered catalog, most popular first, unrated movies last, cut to ``n``."""
    rows = filter_years(filter_genres(catalog, genres), year_from, year_to)
    if q:
        rows = search_titles(rows, q)
    pop = popularity.select("movie_id", "pop_score")
    rows = rows.join(pop, "movie_id", "left")
    order = [F.col("pop_score").desc_nulls_last(), F.col("movie_id").asc()]
    return ranked(rows, order, n).select("rank", "movie_id", "title", "genres", "year", "pop_score")


def items_by_ids(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up requested ids in request order; repeats kept, unknown ids empty.

    ``requests`` has ``request_id``, ``position`` and ``movie_id``.
    """
    meta = catalog.select("movie_id", "title", "genres", "year")
    return requests.join(meta, "movie_id", "left").select(
        "request_id", "position", "movie_id", "title", "genres", "year"
    )


def request_lists(rows: DataFrame, request_col: str, order: list, split_by=None) -> DataFrame:
    """Number each request's rows 1..n in ``order`` (a request per ``request_col``).

    ``split_by`` is an optional column that is non-decreasing in ``order``
    (for example the day of a leading time key, nulls first).  A request's
    rows are then numbered within each (request, part) group and shifted by
    the row counts of the request's earlier parts, so a request with a huge
    number of rows is spread over many tasks instead of one.
    """
    if split_by is None:
        w = Window.partitionBy(request_col).orderBy(*order)
        return rows.select(
            F.col(request_col).alias("request_id"),
            F.row_number().over(w).cast("int").alias("position"),
            "movie_id",
        )
    parted = rows.withColumn("_part", split_by)
    sizes = parted.groupBy(request_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(request_col).orderBy(F.col("_part").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per (request, part): a request's window holds one row per part.
    offsets = sizes.select(request_col, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(request_col, "_part").orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(within))
    shifts = offsets.select(F.col(request_col).alias("request_id"), F.col("_part").alias("_of"), "_off")
    same = numbered[request_col].eqNullSafe(shifts["request_id"]) & numbered["_part"].eqNullSafe(shifts["_of"])
    return numbered.join(shifts, same).select(
        "request_id",
        (F.col("_off") + F.col("_local")).cast("int").alias("position"),
        "movie_id",
    )


def list_users(user_topn: DataFrame, limit: int = 200) -> DataFrame:
    """Distinct users: all-digit ids first by value, then the rest as text."""
    users = user_topn.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("string").alias("user_id")).distinct()
    digits = F.col("user_id").rlike("^[0-9]+$")
    # Numeric order of digit strings of any length: drop leading zeros, then
    # shorter is smaller and equal lengths compare as text.
    value = F.regexp_replace("user_id", "^0+", "")
    order = [
        F.when(digits, 0).otherwise(1).asc(),
        F.when(digits, F.length(value)).asc(),
        F.when(digits, value).asc(),
        F.col("user_id").asc(),
    ]
    return ranked(users, order, max(limit, 0)).select("rank", "user_id")


def list_genres(movies: DataFrame, separators: str = "|,", display: bool = False) -> DataFrame:
    """Sorted distinct genre names (split on '|' and ',', trimmed).

    With ``display`` the list is the genre picker's: names that differ only
    in case appear once (the first in code-point order), sorted
    case-insensitively, with any "no genre" name last.  The vocabulary is
    small, so one ordered window numbers it.
    """
    names = movies.where(F.col("genres").isNotNull()).select(
        F.explode(genre_pieces("genres", separators)).alias("genre")
    ).distinct()
    if not display:
        w = Window.orderBy("genre")
        return names.select(F.row_number().over(w).cast("int").alias("rank"), "genre")
    shown = names.groupBy(F.lower("genre").alias("_key")).agg(F.min("genre").alias("genre"))
    none_last = F.col("_key").contains("no genre").cast("int")
    w = Window.orderBy(none_last, F.col("_key"), F.col("genre"))
    return shown.select(F.row_number().over(w).cast("int").alias("rank"), "genre")


def year_range(catalog: DataFrame) -> DataFrame:
    """Earliest and latest year and the sorted distinct years (empty if none)."""
    return catalog.where(F.col("year").isNotNull()).agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )


def poster_path(poster):
    """The stored poster's image path, or null when it is unusable.

    A full URL containing '/t/p/' keeps only what follows its size segment;
    a bare path starting with '/' is used as is; anything else is unusable.
    """
    p = F.col(poster) if isinstance(poster, str) else poster
    tail = F.regexp_extract(p, r"(?s)^.*?/t/p/[^/]*/(.*)$", 1)
    from_url = F.when(tail != F.lit(""), F.concat(F.lit("/"), tail))
    return F.when(p.startswith("http") & p.contains("/t/p/"), from_url).when(p.startswith("/"), p)


def poster_urls(movies: DataFrame, posters: DataFrame, base_url: str, size: str = DEFAULT_POSTER_SIZE,
                keep_missing: bool = False) -> DataFrame:
    """``movie_id, url`` for catalog movies with a usable stored poster.

    ``size`` outside the known sizes falls back to w342.  With
    ``keep_missing`` every movie is returned, with a null url if unusable.
    """
    size = size if size in POSTER_SIZES else DEFAULT_POSTER_SIZE
    path = poster_path("poster")
    url = F.concat(F.lit(base_url), F.lit(size), path)
    joined = movies.select("movie_id").join(posters, "movie_id", "left" if keep_missing else "inner")
    out = joined.select("movie_id", url.alias("url"))
    return out if keep_missing else out.where(F.col("url").isNotNull())
