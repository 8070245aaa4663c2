"""Declared schemas of the input tables and of the artifacts jobs write.

Every reader declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

POSTER_PATHS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("poster", T.StringType()),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIE_TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

FEEDBACK_LOG = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "movies": MOVIES,
    "movie_links": MOVIE_LINKS,
    "poster_paths": POSTER_PATHS,
    "movie_factors": MOVIE_FACTORS,
    "movie_ratings": MOVIE_RATINGS,
    "movie_tags": MOVIE_TAGS,
    "feedback_log": FEEDBACK_LOG,
}

# Raw CSV files as published with the rating data set (camelCase headers).
RATINGS_CSV = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
MOVIES_CSV = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
TAGS_CSV = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
LINKS_CSV = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("imdbId", T.StringType()),
    T.StructField("tmdbId", T.StringType()),
])

# Typed feedback events.
FEEDBACK_EVENTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("action", T.StringType()),
])
