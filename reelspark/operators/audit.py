"""Check a rating data set against the rules that its documentation states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.titles import first_year
from reelspark.session import cut_lineage

SCALE = [half / 2 for half in range(1, 11)]  # 0.5, 1.0, ... 5.0


def _rating_totals(ratings: DataFrame) -> DataFrame:
    """Per user, per movie and in all: rows, faulty rows and distinct pairs, from one pass over the ratings.

    ``level`` is 1 for a user's row, 2 for a movie's and 3 for the total.
    """
    null = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull() | F.col("ts").isNull()
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(null).alias("nulls"), F.count_if(~F.col("rating").isin(SCALE)).alias("off_scale")
    )
    whole = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    users, movies = F.col("user_id"), F.col("movie_id")
    return pairs.groupingSets([[users], [movies], []], users, movies).agg(
        F.grouping_id().alias("level"),
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("off_scale").alias("off_scale"),
        F.count_if(whole).alias("pairs"),
        F.sum(F.when(whole, F.col("rows")).otherwise(0)).alias("pair_rows"),
    )


def _rules(totals: DataFrame, rules: dict) -> DataFrame:
    """One row per rule from a one-row table of sums; nothing to sum is no violation."""
    row = totals.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in rules.items()])
    return row.select(F.explode(F.create_map(*[x for name in rules for x in (F.lit(name), F.col(name))])).alias("rule", "violations"))


def audit_dataset(ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame, min_movies: int = 20) -> DataFrame:
    """``rule, violations`` of each documented rule; every rule looks at every row.

    - ratings_null: ratings with any null column
    - ratings_scale: ratings that are not a half step from 0.5 to 5
    - ratings_repeated: ratings beyond the first of a user and movie
    - ratings_unknown_movie, tags_unknown_movie: rows whose movie is not in the catalog
    - users_under_20: users who rated fewer than ``min_movies`` movies
    - movies_unused: catalog movies without a rating or tag
    - movies_without_link, movies_without_year: catalog movies without an
      external id, or without a year in the title

    The ratings are read once.  What remains are per-user and per-movie rows,
    and the movie rules meet in a single aggregate over those.
    """
    rated = cut_lineage(_rating_totals(ratings))
    row_rules = _rules(rated.where("level != 2"), {
        "ratings_null": F.when(F.col("level") == 3, F.col("nulls")),
        "ratings_scale": F.when(F.col("level") == 3, F.col("off_scale")),
        "ratings_repeated": F.when(F.col("level") == 3, F.col("pair_rows") - F.col("pairs")),
        "users_under_20": F.when((F.col("level") == 1) & F.col("user_id").isNotNull() & (F.col("pairs") < min_movies), 1),
    })

    def counted(df: DataFrame, column: str, value=F.lit(1)) -> DataFrame:
        return df.groupBy("movie_id").agg(F.sum(value).alias(column))

    known = F.col("movie_id").isNotNull()
    no_year = F.coalesce(first_year("title").isNull(), F.lit(True)).cast("int")
    parts = [
        rated.where((F.col("level") == 2) & known).select("movie_id", F.col("rows").alias("ratings")),
        counted(tags.where(known), "tags"),
        counted(links.where(known), "links"),
        counted(movies, "movies"),
        counted(movies, "no_year", no_year),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    uses = union.groupBy("movie_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ratings", "tags", "links", "movies", "no_year")])
    absent = F.col("movies") == 0
    movie_rules = _rules(uses, {
        "ratings_unknown_movie": F.when(absent, F.col("ratings")),
        "tags_unknown_movie": F.when(absent, F.col("tags")),
        "movies_unused": F.when((F.col("ratings") == 0) & (F.col("tags") == 0), F.col("movies")),
        "movies_without_link": F.when(F.col("links") == 0, F.col("movies")),
        "movies_without_year": F.col("no_year"),
    })
    return row_rules.unionByName(movie_rules)
