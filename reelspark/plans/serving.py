"""Serving jobs: popularity artifact and lists, browse pages, cold-start
shortlist, weighted popularity, unit factors and similar movies."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import list_quality, lookup, pages, prepare, recommend, together
from reelspark.plans.catalog import POSTER_BASE
from reelspark.plans.sql_common import CATALOG_CTE, TRIM, VALID_CTE
from reelspark.session import input_key, output_root
from reelspark.sources import tables


def _popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = prepare.build_catalog(tables.movies(spark, data_dir))
    return recommend.popularity(tables.ratings(spark, data_dir), catalog)


def movie_popularity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The popularity artifact (valid ratings per movie with metadata); replaces the stored copy."""
    out = out_dir or posixpath.join(output_root(spark), "popularity", input_key(data_dir))
    _popularity(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


MOVIE_POPULARITY_SQL = f"""
WITH {CATALOG_CTE}, {VALID_CTE}
SELECT p.movie_id, p.pop_score, c.title, c.genres, c.year
FROM (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id) p
LEFT JOIN catalog c USING (movie_id)"""


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular movies by valid rating count."""
    return lookup.popular_items(_popularity(spark, data_dir), 10)


POPULAR_MOVIES_SQL = f"""
WITH {CATALOG_CTE}, {VALID_CTE},
p AS (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id ORDER BY pop_score DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY p.pop_score DESC, p.movie_id) AS INTEGER) AS rank,
       p.movie_id, p.pop_score, c.title, c.genres, c.year
FROM p LEFT JOIN catalog c USING (movie_id) ORDER BY rank"""


BROWSE_GENRES = "Horror,(no genres listed)"


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse page: Horror or no-genre movies of 1970-2005, most popular first."""
    catalog = prepare.build_catalog(tables.movies(spark, data_dir))
    pop = recommend.popularity(tables.ratings(spark, data_dir))
    return lookup.browse(catalog, pop, 50, BROWSE_GENRES, 1970, 2005)


_BROWSE_CTE = f"""{CATALOG_CTE}, {VALID_CTE},
f AS (SELECT * FROM catalog
      WHERE (contains(coalesce(genres, ''), 'Horror') OR genres IS NULL
             OR regexp_replace(genres, {TRIM}) = '' OR contains(lower(genres), '(no genres listed)'))
        AND coalesce(year, 0) >= 1970 AND coalesce(year, 9999) <= 2005),
b AS (SELECT f.movie_id, f.title, f.genres, f.year, p.pop_score
      FROM f LEFT JOIN (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id) p USING (movie_id)
      ORDER BY p.pop_score DESC NULLS LAST, f.movie_id LIMIT 50),
browse AS (SELECT CAST(row_number() OVER (ORDER BY pop_score DESC NULLS LAST, movie_id) AS INTEGER) AS rank, *
           FROM b)"""

BROWSE_CATALOG_SQL = f"WITH {_BROWSE_CTE} SELECT rank, movie_id, title, genres, year, pop_score FROM browse ORDER BY rank"


def browse_with_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The browse page with each row's poster address (null when unusable)."""
    page = browse_catalog(spark, data_dir)
    urls = lookup.poster_urls(tables.movies(spark, data_dir), tables.posters(spark, data_dir), POSTER_BASE, "w342")
    return page.join(urls, "movie_id", "left").select(
        "rank", "movie_id", "title", "genres", "year", "pop_score", "url"
    ).orderBy("rank")


BROWSE_WITH_POSTERS_SQL = f"""
WITH {_BROWSE_CTE},
p AS (SELECT movie_id, poster, regexp_extract(poster, '(?s)^.*?/t/p/[^/]*/(.*)$', 1) AS tail FROM poster_paths),
u AS (SELECT movie_id,
             'https://img.example.test/t/p/w342' ||
             CASE WHEN starts_with(poster, 'http') AND contains(poster, '/t/p/')
                  THEN CASE WHEN tail <> '' THEN '/' || tail END
                  WHEN starts_with(poster, '/') THEN poster END AS url
      FROM p)
SELECT b.rank, b.movie_id, b.title, b.genres, b.year, b.pop_score, u.url
FROM browse b LEFT JOIN u USING (movie_id) ORDER BY rank"""


def popular_shortlist(spark: SparkSession, data_dir: str, min_count: int = 100, min_avg: float = 3.5) -> DataFrame:
    """Cold-start shortlist from active ratings: count >= 100 and mean >= 3.5."""
    valid = prepare.valid_ratings(tables.ratings(spark, data_dir))
    active = prepare.filter_active(valid, 20, 20).where(F.col("ts").isNotNull())
    return recommend.popular_shortlist(active, tables.movies(spark, data_dir), min_count, min_avg, 100)


POPULAR_SHORTLIST_SQL = f"""
WITH {VALID_CTE},
a AS (SELECT * FROM valid
      WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 20)
        AND movie_id IN (SELECT movie_id FROM valid GROUP BY movie_id HAVING count(*) >= 20)
        AND ts IS NOT NULL),
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM a GROUP BY movie_id
      HAVING count(*) >= 100 AND avg(rating) >= 3.5),
k AS (SELECT s.*, m.title, m.genres FROM s JOIN movies m USING (movie_id) ORDER BY n DESC, movie_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n, avg_rating, title, genres
FROM k ORDER BY rank"""


def weighted_popularity(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Movies with at least 50 ratings ranked by count times mean."""
    return recommend.weighted_popularity(tables.ratings(spark, data_dir), tables.movies(spark, data_dir), min_count)


WEIGHTED_POPULARITY_SQL = f"""
WITH {VALID_CTE},
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, count(*) * avg(rating) AS score
      FROM valid GROUP BY movie_id HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
       s.movie_id, s.n, s.avg_rating, s.score, m.title
FROM s LEFT JOIN movies m USING (movie_id)"""


def normalize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length item factor vectors (zero vectors stay zero)."""
    return recommend.normalize_factors(tables.factors(spark, data_dir))


NORMALIZE_FACTORS_SQL = """
WITH n AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS f,
                  sqrt(list_sum(list_transform(CAST(features AS DOUBLE[]), lambda x: x * x))) AS norm
           FROM movie_factors)
SELECT movie_id, CASE WHEN norm = 0 THEN list_transform(f, lambda x: x * 0.0)
                      ELSE list_transform(f, lambda x: x / norm) END AS unit
FROM n"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most cosine-similar stored factor vectors for every tagged movie."""
    factors = tables.factors(spark, data_dir)
    targets = tables.tags(spark, data_dir).select("movie_id")
    return recommend.similar_items(factors, targets, 10, tables.movies(spark, data_dir), decimals=9)


SIMILAR_MOVIES_SQL = """
WITH n AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS f,
                  sqrt(list_sum(list_transform(CAST(features AS DOUBLE[]), lambda x: x * x))) AS norm
           FROM movie_factors),
u AS (SELECT movie_id, CASE WHEN norm = 0 THEN list_transform(f, lambda x: x * 0.0)
                            ELSE list_transform(f, lambda x: x / norm) END AS unit FROM n),
t AS (SELECT * FROM u WHERE movie_id IN (SELECT movie_id FROM movie_tags)),
s AS (SELECT t.movie_id AS target_id, u.movie_id,
             round(list_dot_product(t.unit, u.unit), 9) AS score
      FROM t JOIN u ON t.movie_id <> u.movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM s)
SELECT r.target_id, r.rank, r.movie_id, r.score, m.title, m.genres
FROM r LEFT JOIN movies m USING (movie_id) WHERE r.rank <= 10"""


def popular_movies_in_genres(spark: SparkSession, data_dir: str, genres: str = "Comedy,(no genres listed)") -> DataFrame:
    """The ten most popular movies matching genre terms (no-genre aliases select movies without genres)."""
    return lookup.popular_items(_popularity(spark, data_dir), 10, genres)


POPULAR_MOVIES_IN_GENRES_SQL = f"""
WITH {CATALOG_CTE}, {VALID_CTE},
p AS (SELECT p.movie_id, p.pop_score, c.title, c.genres, c.year
      FROM (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id) p LEFT JOIN catalog c USING (movie_id)),
f AS (SELECT * FROM p WHERE contains(coalesce(genres, ''), 'Comedy') OR genres IS NULL
        OR regexp_replace(genres, {TRIM}) = '' OR contains(lower(genres), '(no genres listed)')
      ORDER BY pop_score DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY pop_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, pop_score, title, genres, year FROM f ORDER BY rank"""


def browse_search(spark: SparkSession, data_dir: str, q: str = "the", year_from: int = 1980) -> DataFrame:
    """Browse page for a title search: titles containing the text (any case) from 1980 on, most popular first."""
    catalog = prepare.build_catalog(tables.movies(spark, data_dir))
    pop = recommend.popularity(tables.ratings(spark, data_dir))
    return lookup.browse(catalog, pop, 50, None, year_from, None, q)


BROWSE_SEARCH_SQL = f"""
WITH {CATALOG_CTE}, {VALID_CTE},
f AS (SELECT * FROM catalog WHERE contains(lower(coalesce(title, '')), 'the') AND coalesce(year, 0) >= 1980),
b AS (SELECT f.movie_id, f.title, f.genres, f.year, p.pop_score
      FROM f LEFT JOIN (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id) p USING (movie_id)
      ORDER BY p.pop_score DESC NULLS LAST, f.movie_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY pop_score DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
       movie_id, title, genres, year, pop_score FROM b ORDER BY rank"""


def genre_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The browse page of every genre in the genre picker: its 200 most popular movies."""
    movies = tables.movies(spark, data_dir)
    popularity = recommend.popularity(tables.ratings(spark, data_dir))
    return pages.genre_pages(prepare.build_catalog(movies), popularity, lookup.list_genres(movies), 200)


GENRE_PAGES_SQL = f"""
WITH {CATALOG_CTE}, {VALID_CTE},
g AS (SELECT DISTINCT regexp_replace(p, {TRIM}) AS genre
      FROM movies, unnest(regexp_split_to_array(genres, '[|,]')) AS u(p) WHERE genres IS NOT NULL),
p AS (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id),
s AS (SELECT g.genre, c.movie_id, c.title, c.genres, c.year, p.pop_score,
             CAST(row_number() OVER (PARTITION BY g.genre ORDER BY p.pop_score DESC NULLS LAST, c.movie_id) AS INTEGER) AS rank
      FROM g JOIN catalog c ON CASE WHEN lower(g.genre) IN ('no genre listed', 'none', '_none_', '(genres not listed)', 'genres not listed', '(no genres listed)')
        THEN c.genres IS NULL OR regexp_replace(c.genres, {TRIM}) = '' OR contains(lower(c.genres), '(no genres listed)')
        ELSE contains(coalesce(c.genres, ''), g.genre) END
      LEFT JOIN p ON p.movie_id = c.movie_id
      WHERE g.genre <> '')
SELECT genre, rank, movie_id, title, genres, year, pop_score FROM s WHERE rank <= 200"""


def liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who liked this also liked: ten movies for each movie that at least 20 users like."""
    found = together.liked_together(list_quality.liked_movies(tables.ratings(spark, data_dir)), 10, 20)
    titles = tables.movies(spark, data_dir).select("movie_id", "title", "genres")
    return found.join(titles, "movie_id", "left").select("target_id", "rank", "movie_id", "n_both", "score", "title", "genres")


LIKED_TOGETHER_SQL = """
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings
               WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating >= 4.0),
likes AS (SELECT movie_id, count(*) AS likes FROM liked GROUP BY movie_id HAVING count(*) >= 20),
both_liked AS (SELECT a.movie_id AS target_id, b.movie_id, count(*) AS n_both
               FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT t.target_id, t.movie_id, t.n_both, round(t.n_both / sqrt(x.likes * y.likes), 9) AS score
           FROM both_liked t JOIN likes x ON x.movie_id = t.target_id JOIN likes y ON y.movie_id = t.movie_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM scored)
SELECT target_id, rank, r.movie_id, n_both, score, title, genres
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE rank <= 10"""
