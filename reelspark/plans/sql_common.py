"""Shared DuckDB fragments for the reference queries of the jobs."""

# Title patterns: a (YYYY) ending the title; text + one white-space + (YYYY)
# ending the title; the first (YYYY) anywhere.
YEAR_END = r"\(([0-9]{4})\)\z"
CLEAN = r"(?s)^(.*)\s\([0-9]{4}\)\z"
FIRST_YEAR = r"\(([0-9]{4})\)"
TRIM = r"'^\s+|\s+$', '', 'g'"

CATALOG_CTE = f"""catalog AS (
  SELECT movie_id, title, genres,
         CASE WHEN regexp_matches(title, '{YEAR_END}')
              THEN CAST(regexp_extract(title, '{YEAR_END}', 1) AS INTEGER) END AS year,
         regexp_extract(title, '{CLEAN}', 1) AS clean_title
  FROM movies)"""

VALID_CTE = """valid AS (
  SELECT * FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)"""

TAGGED_CTE = f"""tagged AS (
  SELECT r.user_id, r.movie_id, r.rating,
         string_split(m.genres, '|') AS genres,
         CASE WHEN regexp_matches(m.title, '{FIRST_YEAR}')
              THEN CAST(regexp_extract(m.title, '{FIRST_YEAR}', 1) AS INTEGER) END AS year,
         m.clean_title, t.tags
  FROM (SELECT user_id, movie_id, min(rating) AS rating FROM movie_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
        GROUP BY user_id, movie_id) r
  JOIN (SELECT user_id, movie_id, list_sort(list_distinct(list(tag))) AS tags FROM movie_tags
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        GROUP BY user_id, movie_id) t USING (user_id, movie_id)
  JOIN (SELECT movie_id, title, genres, regexp_extract(title, '{CLEAN}', 1) AS clean_title
        FROM movies) m USING (movie_id)
  WHERE m.clean_title IS NOT NULL AND regexp_replace(m.clean_title, {TRIM}) <> '')"""

FEATURES_CTE = """per_movie AS (
  SELECT movie_id, min(year) AS year, avg(rating) AS avg_rating, count(*) AS n_ratings,
         min(array_to_string(genres, '|')) AS genres_key
  FROM tagged WHERE year IS NOT NULL AND genres IS NOT NULL GROUP BY movie_id),
keys AS (
  SELECT genres_key, CAST(row_number() OVER (ORDER BY count(*) DESC, genres_key) - 1 AS INTEGER) AS genre_index
  FROM per_movie GROUP BY genres_key),
features AS (
  SELECT p.movie_id, p.year, p.avg_rating, p.n_ratings, p.genres_key, k.genre_index
  FROM per_movie p JOIN keys k USING (genres_key))"""
