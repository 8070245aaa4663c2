"""The analytics dashboard over all ratings: headline figures, rating
distribution, genre and year counts, most-rated movies, most active users
and monthly activity.  Every figure uses all rows, never a prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.operators import analytics, prepare
from reelspark.plans import catalog
from reelspark.sources import tables


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size, rating rows, distinct users and rated movies, mean rating."""
    return analytics.dataset_summary(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM movies) AS total_movies, count(*) AS total_ratings,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT movie_id) AS rated_movies,
       avg(rating) AS avg_rating
FROM movie_ratings"""


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with sketch-based distinct counts (within 2%)."""
    return analytics.dataset_summary(tables.ratings(spark, data_dir), tables.movies(spark, data_dir), approximate=True)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles over all valid rating rows."""
    r = tables.ratings(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return analytics.approx_quantiles(r, "rating", (0.25, 0.5, 0.75), 10000)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, ascending."""
    return analytics.rating_distribution(tables.ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-rated movies, then by mean, with a readable title."""
    return analytics.most_rated_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir), 20)


MOST_RATED_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, count(rating) AS n, avg(rating) AS avg_rating
  FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
t AS (SELECT * FROM s ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
       t.movie_id, coalesce(nullif(m.title, ''), 'Movie ' || CAST(t.movie_id AS VARCHAR)) AS title,
       t.n, t.avg_rating
FROM t LEFT JOIN movies m USING (movie_id) ORDER BY rank"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with the most rating rows."""
    return analytics.most_active_users(tables.ratings(spark, data_dir), 20)


MOST_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n FROM (
  SELECT user_id, count(*) AS n FROM movie_ratings WHERE user_id IS NOT NULL GROUP BY user_id
  ORDER BY n DESC, user_id LIMIT 20)"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC month for the latest 24 months with data, oldest first."""
    return analytics.monthly_activity(tables.ratings(spark, data_dir), 24)


MONTHLY_ACTIVITY_SQL = """
SELECT month, n FROM (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month, count(*) AS n
  FROM movie_ratings WHERE ts IS NOT NULL GROUP BY month ORDER BY month DESC LIMIT 24)
ORDER BY month"""


def rating_rollup(ratings: DataFrame) -> DataFrame:
    """One pass over the ratings grouped four ways at once (GROUPING SETS):
    per rating value, per movie, per user, per UTC month, and overall.

    Columns: the four keys, ``gid`` (which grouping), ``rows`` (all rows),
    ``rated`` (non-null ratings) and ``total`` (their sum).  The result has
    one row per distinct value of each key, far smaller than the ratings.
    The time key is the integer UTC day; ``by_month`` turns those rows into
    months.
    """
    keyed = ratings.select("rating", "movie_id", "user_id", F.floor(F.col("ts") / F.lit(86400)).alias("month"))
    sets = [["rating"], ["movie_id"], ["user_id"], ["month"], []]
    return keyed.groupingSets(sets, "rating", "movie_id", "user_id", "month").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )


# grouping_id bits follow the column order rating, movie_id, user_id, month:
# a set's id has a 1 for every column not in it.
_BY_RATING, _BY_MOVIE, _BY_USER, _BY_MONTH, _OVERALL = 0b0111, 0b1011, 0b1101, 0b1110, 0b1111


def dashboard_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard as one long table: section, position, label, value.

    Sections: summary, rating_distribution, genres, years, most_rated,
    most_active and monthly.  The ratings are read once: a GROUPING SETS
    aggregate (see ``rating_rollup``) is materialised and every rating
    section is derived from it; the catalog sections read the catalog.
    """
    from reelspark.session import cut_lineage

    ratings = tables.ratings(spark, data_dir)
    movies = tables.movies(spark, data_dir)
    catalog = prepare.build_catalog(movies)
    roll = cut_lineage(rating_rollup(ratings))

    def part(gid: int, key: str) -> DataFrame:
        return roll.where((F.col("gid") == gid) & F.col(key).isNotNull())

    def rows(section: str, df: DataFrame, pos, label, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            pos.cast("int").alias("position"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        )

    overall = roll.where(F.col("gid") == _OVERALL)
    n_users = part(_BY_USER, "user_id").agg(F.count(F.lit(1))).scalar()
    n_movies = part(_BY_MOVIE, "movie_id").agg(F.count(F.lit(1))).scalar()
    total_movies = movies.agg(F.count(F.lit(1))).scalar()
    metrics = [
        ("total_movies", total_movies), ("total_ratings", F.col("rows")), ("unique_users", n_users),
        ("rated_movies", n_movies), ("avg_rating", F.col("total") / F.col("rated")),
    ]
    summary = overall.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("p"), F.lit(k).alias("k"), v.cast("double").alias("v"))
        for i, (k, v) in enumerate(metrics)
    ])))
    dist = part(_BY_RATING, "rating")
    per_movie = part(_BY_MOVIE, "movie_id").select(
        "movie_id", F.col("rated").alias("n"), (F.col("total") / F.col("rated")).alias("avg_rating")
    )
    most_rated = analytics.ranked(
        per_movie, [F.col("n").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()], 20
    )
    title = F.coalesce(F.nullif(F.col("title"), F.lit("")), F.concat(F.lit("Movie "), F.col("movie_id").cast("string")))
    most_rated = most_rated.join(movies.select("movie_id", "title"), "movie_id", "left").select("rank", title.alias("title"), "n")
    per_user = part(_BY_USER, "user_id").select("user_id", F.col("rows").alias("n"))
    most_active = analytics.ranked(per_user, [F.col("n").desc(), F.col("user_id").asc()], 20)
    from reelspark.functions.time import epoch_day_month

    by_month = part(_BY_MONTH, "month").groupBy(
        epoch_day_month(F.col("month") * F.lit(86400)).alias("month")
    ).agg(F.sum("rows").alias("rows"))
    monthly = by_month.orderBy(F.col("month").desc()).limit(24)
    parts = [
        rows("summary", summary, F.col("p"), F.col("k"), F.col("v")),
        rows("rating_distribution", dist, F.row_number().over(Window.orderBy("rating")), F.col("rating"), F.col("rows")),
        rows("genres", analytics.catalog_genre_counts(movies, 15), F.col("rank"), F.col("genre"), F.col("n")),
        rows("years", analytics.movies_by_year(catalog), F.col("year") - 1899, F.col("year"), F.col("n")),
        rows("most_rated", most_rated, F.col("rank"), F.col("title"), F.col("n")),
        rows("most_active", most_active, F.col("rank"), F.col("user_id"), F.col("n")),
        rows("monthly", monthly, F.row_number().over(Window.orderBy("month")), F.col("month"), F.col("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DASHBOARD_ANALYTICS_SQL = f"""
SELECT 'summary' AS section, CAST(p AS INTEGER) AS position, k AS label, CAST(v AS DOUBLE) AS value FROM (
  SELECT unnest([1, 2, 3, 4, 5]) AS p,
         unnest(['total_movies', 'total_ratings', 'unique_users', 'rated_movies', 'avg_rating']) AS k,
         unnest([CAST(total_movies AS DOUBLE), total_ratings, unique_users, rated_movies, avg_rating]) AS v
  FROM ({DATASET_SUMMARY_SQL}))
UNION ALL
SELECT 'rating_distribution', CAST(row_number() OVER (ORDER BY rating) AS INTEGER), CAST(rating AS VARCHAR),
       CAST(n AS DOUBLE) FROM ({RATING_DISTRIBUTION_SQL})
UNION ALL
SELECT 'genres', rank, genre, CAST(n AS DOUBLE) FROM ({catalog.CATALOG_GENRE_COUNTS_SQL})
UNION ALL
SELECT 'years', CAST(year - 1899 AS INTEGER), CAST(year AS VARCHAR), CAST(n AS DOUBLE) FROM ({catalog.MOVIES_BY_YEAR_SQL})
UNION ALL
SELECT 'most_rated', rank, title, CAST(n AS DOUBLE) FROM ({MOST_RATED_MOVIES_SQL})
UNION ALL
SELECT 'most_active', rank, CAST(user_id AS VARCHAR), CAST(n AS DOUBLE) FROM ({MOST_ACTIVE_USERS_SQL})
UNION ALL
SELECT 'monthly', CAST(row_number() OVER (ORDER BY month) AS INTEGER), month, CAST(n AS DOUBLE) FROM ({MONTHLY_ACTIVITY_SQL})"""
