"""Catalog and rating preparation jobs: typed ratings, the serving catalog,
genre rows and filters, title search, pickers, posters, id indexes, splits
and samples, and staging the raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import analytics, lookup, prepare
from reelspark.plans.sql_common import CATALOG_CTE, TRIM, VALID_CTE
from reelspark.session import input_key, output_root
from reelspark.sources import staging, tables

POSTER_BASE = "https://img.example.test/t/p/"


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating table: null user, movie or rating dropped, ts as a UTC timestamp."""
    return prepare.clean_ratings(tables.ratings(spark, data_dir))


CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(ts) AS ts FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""


def build_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive the serving catalog (year, clean title), replace the stored copy and return it."""
    out = out_dir or posixpath.join(output_root(spark), "catalog", input_key(data_dir))
    prepare.build_catalog(tables.movies(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


BUILD_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (movie, genre) from the pipe-separated genre text."""
    return prepare.explode_genres(tables.movies(spark, data_dir))


EXPLODE_GENRES_SQL = f"""
SELECT DISTINCT movie_id, g AS genre FROM (
  SELECT movie_id, regexp_replace(p, {TRIM}) AS g
  FROM movies, unnest(string_split(genres, '|')) AS u(p) WHERE genres IS NOT NULL)
WHERE g <> ''"""


def filter_by_genres(spark: SparkSession, data_dir: str, genres: str = "Sci-Fi, drama,,none") -> DataFrame:
    """Catalog movies matching any comma-separated genre term (aliases select no-genre movies)."""
    return prepare.filter_genres(prepare.build_catalog(tables.movies(spark, data_dir)), genres)


FILTER_BY_GENRES_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM catalog
WHERE contains(coalesce(genres, ''), 'Sci-Fi') OR contains(coalesce(genres, ''), 'drama')
   OR genres IS NULL OR regexp_replace(genres, {TRIM}) = '' OR contains(lower(genres), '(no genres listed)')"""


def filter_by_years(spark: SparkSession, data_dir: str, year_from: int = 1990, year_to: int = 1999) -> DataFrame:
    """Catalog movies released within inclusive year bounds."""
    return prepare.filter_years(prepare.build_catalog(tables.movies(spark, data_dir)), year_from, year_to)


FILTER_BY_YEARS_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM catalog WHERE coalesce(year, 0) >= 1990 AND coalesce(year, 9999) <= 1999"""


def search_titles(spark: SparkSession, data_dir: str, q: str = "lost (19") -> DataFrame:
    """Catalog movies whose title contains the search text, ignoring case."""
    return prepare.search_titles(prepare.build_catalog(tables.movies(spark, data_dir)), q)


SEARCH_TITLES_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM catalog WHERE contains(lower(coalesce(title, '')), lower('lost (19'))"""


def list_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted genre vocabulary for the genre picker."""
    return lookup.list_genres(tables.movies(spark, data_dir))


LIST_GENRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS rank, genre FROM (
  SELECT DISTINCT regexp_replace(p, {TRIM}) AS genre
  FROM movies, unnest(regexp_split_to_array(genres, '[|,]')) AS u(p) WHERE genres IS NOT NULL)
WHERE genre <> ''"""


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest release year and the sorted years present."""
    return lookup.year_range(prepare.build_catalog(tables.movies(spark, data_dir)))


YEAR_RANGE_SQL = f"""
WITH {CATALOG_CTE}
SELECT min(year) AS min_year, max(year) AS max_year,
       coalesce(list_sort(list_distinct(list(year))), []::INTEGER[]) AS years
FROM catalog WHERE year IS NOT NULL"""


def movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per release year between 1900 and 2030."""
    return analytics.movies_by_year(prepare.build_catalog(tables.movies(spark, data_dir)))


MOVIES_BY_YEAR_SQL = f"""
WITH {CATALOG_CTE}
SELECT year, count(*) AS n FROM catalog WHERE year BETWEEN 1900 AND 2030 GROUP BY year ORDER BY year"""


def catalog_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen genres with the most catalog movies, placeholder excluded."""
    return analytics.catalog_genre_counts(tables.movies(spark, data_dir), 15)


CATALOG_GENRE_COUNTS_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT movie_id, regexp_replace(p, {TRIM}) AS genre
  FROM movies, unnest(string_split(genres, '|')) AS u(p) WHERE genres IS NOT NULL),
counts AS (
  SELECT genre, count(*) AS n FROM pieces
  WHERE genre <> '' AND genre <> '(no genres listed)' GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank, genre, n
FROM counts ORDER BY n DESC, genre LIMIT 15"""


def poster_urls(spark: SparkSession, data_dir: str, size: str = "w500") -> DataFrame:
    """Poster addresses for catalog movies with a usable stored path."""
    return lookup.poster_urls(tables.movies(spark, data_dir), tables.posters(spark, data_dir), POSTER_BASE, size)


POSTER_URLS_SQL = """
WITH p AS (
  SELECT m.movie_id, pp.poster,
         regexp_extract(pp.poster, '(?s)^.*?/t/p/[^/]*/(.*)$', 1) AS tail
  FROM movies m JOIN poster_paths pp USING (movie_id)),
paths AS (
  SELECT movie_id,
         CASE WHEN starts_with(poster, 'http') AND contains(poster, '/t/p/')
              THEN CASE WHEN tail <> '' THEN '/' || tail END
              WHEN starts_with(poster, '/') THEN poster END AS path
  FROM p)
SELECT movie_id, 'https://img.example.test/t/p/w500' || path AS url FROM paths WHERE path IS NOT NULL"""


def movies_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each tagger's tagged movie ids in tag order, repeats kept."""
    tags = tables.tags(spark, data_dir)
    order = [F.col("ts").asc_nulls_first(), F.col("movie_id").asc_nulls_first(), F.col("tag").asc_nulls_first()]
    # Hour of the leading time key: heavy taggers are numbered hour by hour.
    hour = F.floor(F.col("ts") / F.lit(3600))
    requests = lookup.request_lists(tags, "user_id", order, split_by=hour)
    return lookup.items_by_ids(prepare.build_catalog(tables.movies(spark, data_dir)), requests)


MOVIES_BY_IDS_SQL = f"""
WITH {CATALOG_CTE},
req AS (
  SELECT user_id AS request_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id NULLS FIRST, tag NULLS FIRST) AS INTEGER) AS position,
         movie_id
  FROM movie_tags)
SELECT r.request_id, r.position, r.movie_id, c.title, c.genres, c.year
FROM req r LEFT JOIN catalog c USING (movie_id)"""


def movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense movie indexes by descending rating frequency."""
    return prepare.id_index(tables.ratings(spark, data_dir), "movie_id", "idx")


MOVIE_INDEX_SQL = f"""
WITH {VALID_CTE}
SELECT movie_id, n, CAST(row_number() OVER (ORDER BY n DESC, movie_id) - 1 AS INTEGER) AS idx
FROM (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id)"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 80.1 / 9.9 / 10 train / validation / test split by pair hash."""
    return prepare.split_ratings(tables.ratings(spark, data_dir))


_BUCKET = "CAST(('0x' || substr(md5(concat_ws(':', '{salt}', user_id, movie_id)), 1, 8))::BIGINT % 1000 AS INTEGER)"

SPLIT_RATINGS_SQL = f"""
WITH {VALID_CTE}, b AS (SELECT *, {_BUCKET.format(salt=42)} AS bucket FROM valid)
SELECT user_id, movie_id, rating, ts, bucket,
       CASE WHEN bucket < 801 THEN 'train' WHEN bucket < 900 THEN 'validation' ELSE 'test' END AS part
FROM b"""


def sample_ratings(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Deterministic 5% Bernoulli sample of ratings by salted pair hash."""
    return prepare.sample_ratings(tables.ratings(spark, data_dir), fraction)


SAMPLE_RATINGS_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, movie_id, rating, ts FROM valid WHERE {_BUCKET.format(salt=7)} < 50"""


def filter_active(spark: SparkSession, data_dir: str, min_user: int = 20, min_movie: int = 20) -> DataFrame:
    """Ratings whose user and movie both have at least 20 valid ratings."""
    valid = prepare.valid_ratings(tables.ratings(spark, data_dir))
    return prepare.filter_active(valid, min_user, min_movie).select("user_id", "movie_id", "rating", "ts")


FILTER_ACTIVE_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, movie_id, rating, ts FROM valid
WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 20)
  AND movie_id IN (SELECT movie_id FROM valid GROUP BY movie_id HAVING count(*) >= 20)"""


def stage_dataset(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Land ratings, movies, tags and links as typed tables and count the rows written."""
    dst = dst or posixpath.join(output_root(spark), "staged", input_key(data_dir))
    names = {"ratings": "movie_ratings", "movies": "movies", "tags": "movie_tags", "links": "movie_links"}
    sources = {k: tables.table_path(data_dir, v) for k, v in names.items()}
    readers = {k: (lambda s, p, _n=v: s.read.schema(tables.schemas.TABLES[_n]).parquet(p)) for k, v in names.items()}
    return staging.stage_dataset(spark, sources, readers, dst)


STAGE_DATASET_SQL = """
SELECT 'ratings' AS "table", count(*) AS rows FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
UNION ALL SELECT 'movies', count(*) FROM movies WHERE movie_id IS NOT NULL
UNION ALL SELECT 'tags', count(*) FROM movie_tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL SELECT 'links', count(*) FROM movie_links WHERE movie_id IS NOT NULL"""
