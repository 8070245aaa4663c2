"""The data set's own rules, checked before anything is trained on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators import audit
from reelspark.sources import tables


def audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often ratings, catalog, tags and external ids break each documented rule."""
    read = (tables.ratings, tables.movies, tables.tags, tables.links)
    return audit.audit_dataset(*[table(spark, data_dir) for table in read])


AUDIT_DATASET_SQL = r"""
WITH r AS (SELECT * FROM movie_ratings)
SELECT 'ratings_null' AS rule, count(*) AS violations FROM r WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
UNION ALL SELECT 'ratings_scale', count(*) FROM r WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'ratings_repeated', (SELECT count(*) FROM r WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM r WHERE user_id IS NOT NULL AND movie_id IS NOT NULL))
UNION ALL SELECT 'ratings_unknown_movie', count(*) FROM r WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'tags_unknown_movie', count(*) FROM movie_tags WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'users_under_20', count(*) FROM (
  SELECT user_id FROM r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT movie_id) < 20)
UNION ALL SELECT 'movies_unused', count(*) FROM movies m
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.movie_id = m.movie_id) AND NOT EXISTS (SELECT 1 FROM movie_tags t WHERE t.movie_id = m.movie_id)
UNION ALL SELECT 'movies_without_link', count(*) FROM movies m WHERE NOT EXISTS (SELECT 1 FROM movie_links l WHERE l.movie_id = m.movie_id)
UNION ALL SELECT 'movies_without_year', count(*) FROM movies WHERE title IS NULL OR NOT regexp_matches(title, '\([0-9]{4}\)')"""
