"""Raw CSV files of the rating data set (headed, double-quoted fields).

Schemas are declared as text and cast with ``try_cast``, so an unparseable
field becomes null instead of failing the job; ``escape='"'`` reads doubled
quotes inside quoted fields correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_ratings_csv(spark: SparkSession, path: str, require_ts: bool = False) -> DataFrame:
    """user_id, movie_id, rating, ts (epoch seconds); rows without user,
    movie or rating dropped (and without ts when ``require_ts``)."""
    raw = _read(spark, path, schemas.RATINGS_CSV)
    out = raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("ts"),
    )
    out = out.dropna(subset=["user_id", "movie_id", "rating"])
    return out.dropna(subset=["ts"]) if require_ts else out


def read_movies_csv(spark: SparkSession, path: str | None, optional: bool = False) -> DataFrame:
    """movie_id, title, genres.  With ``optional`` a missing file gives an empty table."""
    if optional:
        from reelspark.sources.artifacts import path_exists

        if path is None or not path_exists(spark, path):
            return spark.createDataFrame([], "movie_id bigint, title string, genres string")
    raw = _read(spark, path, schemas.MOVIES_CSV)
    return raw.select(F.col("movieId").try_cast("bigint").alias("movie_id"), "title", "genres")


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = _read(spark, path, schemas.TAGS_CSV)
    return raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        "tag",
        F.col("timestamp").try_cast("bigint").alias("ts"),
    )


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """External ids; imdb_id stays text so leading zeros survive."""
    raw = _read(spark, path, schemas.LINKS_CSV)
    return raw.select(
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("imdbId").alias("imdb_id"),
        F.col("tmdbId").try_cast("bigint").alias("tmdb_id"),
    )


def read_csv_dataset(spark: SparkSession, src_dir: str) -> dict[str, DataFrame]:
    """The four raw files ``ratings.csv``, ``movies.csv``, ``tags.csv`` and ``links.csv``."""
    import posixpath

    return {
        "ratings": read_ratings_csv(spark, posixpath.join(src_dir, "ratings.csv")),
        "movies": read_movies_csv(spark, posixpath.join(src_dir, "movies.csv")),
        "tags": read_tags_csv(spark, posixpath.join(src_dir, "tags.csv")),
        "links": read_links_csv(spark, posixpath.join(src_dir, "links.csv")),
    }
