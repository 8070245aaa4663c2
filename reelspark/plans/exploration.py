"""Exploration jobs over rated-and-tagged pairs: genre, tag, year and rating
statistics, per-movie features and labels, genre baskets, itemsets and
rules, clusters and forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import analytics, mining, prepare
from reelspark.plans.sql_common import FEATURES_CTE, TAGGED_CTE
from reelspark.sources import tables


def tagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.build_tagged(
        tables.ratings(spark, data_dir), tables.tags(spark, data_dir), tables.movies(spark, data_dir)
    )


def build_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rated-and-tagged pair with rating, genres, year, clean title and tags."""
    return tagged_pairs(spark, data_dir)


BUILD_TAGGED_SQL = f"WITH {TAGGED_CTE} SELECT * FROM tagged"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of rating and year over tagged pairs."""
    return analytics.describe_numeric(tagged_pairs(spark, data_dir), ("rating", "year"))


DESCRIBE_NUMERIC_SQL = f"""
WITH {TAGGED_CTE}
SELECT 'rating' AS column_name, count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       CAST(min(rating) AS DOUBLE) AS min, CAST(max(rating) AS DOUBLE) AS max FROM tagged
UNION ALL
SELECT 'year', count(year), avg(year), stddev_samp(year), CAST(min(year) AS DOUBLE), CAST(max(year) AS DOUBLE)
FROM tagged"""


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of the tagged ratings."""
    return analytics.box_stats(tagged_pairs(spark, data_dir), "rating")


RATING_BOX_STATS_SQL = f"""
WITH {TAGGED_CTE},
v AS (SELECT rating AS v FROM tagged WHERE rating IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v)
SELECT q.n, q.q1, q.median, q.q3,
       (SELECT min(v) FROM v WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CASE WHEN q.n > 0 THEN (SELECT count(*) FROM v WHERE v < q.q1 - 1.5 * (q.q3 - q.q1)
                                                  OR v > q.q3 + 1.5 * (q.q3 - q.q1)) END AS outliers
FROM q"""


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of release year over tagged pairs."""
    return analytics.histogram(tagged_pairs(spark, data_dir), "year", 40)


YEAR_HISTOGRAM_SQL = f"""
WITH {TAGGED_CTE},
v AS (SELECT CAST(year AS DOUBLE) AS v FROM tagged WHERE year IS NOT NULL),
r0 AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0 WHERE lo IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 40.0 AS width FROM r),
c AS (SELECT CAST(least(floor((v - w.lo) / w.width), 39) AS INTEGER) AS bin, count(*) AS n
      FROM v, w GROUP BY bin)
SELECT CAST(b.range AS INTEGER) AS bin, w.lo + b.range * w.width AS bin_lo,
       w.lo + (b.range + 1) * w.width AS bin_hi, coalesce(c.n, 0) AS n
FROM range(40) b CROSS JOIN w LEFT JOIN c ON c.bin = b.range ORDER BY bin"""


def tagged_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genres on the most tagged pairs, placeholder included."""
    return analytics.tagged_genre_counts(tagged_pairs(spark, data_dir), 10)


TAGGED_GENRE_COUNTS_SQL = f"""
WITH {TAGGED_CTE},
c AS (SELECT g AS genre, count(*) AS n FROM tagged, unnest(genres) AS u(g) GROUP BY g)
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank, genre, n
FROM c ORDER BY n DESC, genre LIMIT 10"""


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clean titles with the most tagged pairs (remakes merged)."""
    return analytics.most_rated_titles(tagged_pairs(spark, data_dir), 10)


MOST_RATED_TITLES_SQL = f"""
WITH {TAGGED_CTE},
c AS (SELECT clean_title, count(*) AS n FROM tagged GROUP BY clean_title)
SELECT CAST(row_number() OVER (ORDER BY n DESC, clean_title) AS INTEGER) AS rank, clean_title, n
FROM c ORDER BY n DESC, clean_title LIMIT 10"""


def top_rated_movies(spark: SparkSession, data_dir: str, more_than: int = 500) -> DataFrame:
    """Highest mean-rated movies among those with more than 500 tagged pairs."""
    return analytics.top_rated_movies(tagged_pairs(spark, data_dir), more_than, 10)


TOP_RATED_MOVIES_SQL = f"""
WITH {TAGGED_CTE},
c AS (SELECT movie_id, clean_title, count(*) AS n, avg(rating) AS avg_rating
      FROM tagged GROUP BY movie_id, clean_title HAVING count(*) > 500)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, clean_title, n, avg_rating
FROM c ORDER BY avg_rating DESC, movie_id LIMIT 10"""


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged pairs carrying each tag, every tag kept."""
    return analytics.tag_frequencies(tagged_pairs(spark, data_dir))


TAG_FREQUENCIES_SQL = f"""
WITH {TAGGED_CTE}
SELECT t AS tag, count(*) AS n FROM tagged, unnest(tags) AS u(t) GROUP BY t"""


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and pairs per genre with the median of genre means."""
    return analytics.genre_ratings(tagged_pairs(spark, data_dir))


GENRE_RATINGS_SQL = f"""
WITH {TAGGED_CTE},
g AS (SELECT x AS genre, count(*) AS n, avg(rating) AS avg_rating
      FROM tagged, unnest(genres) AS u(x) GROUP BY x)
SELECT genre, n, avg_rating, (SELECT quantile_cont(avg_rating, 0.5) FROM g) AS median_of_means FROM g"""


def genre_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per decade for the ten most common genres."""
    return analytics.genre_trend(tagged_pairs(spark, data_dir), 10)


GENRE_DECADE_TREND_SQL = f"""
WITH {TAGGED_CTE},
o AS (SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, g AS genre
      FROM tagged, unnest(genres) AS u(g)),
top AS (SELECT genre FROM o GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10)
SELECT decade, genre, count(*) AS n FROM o
WHERE decade IS NOT NULL AND genre IN (SELECT genre FROM top)
GROUP BY decade, genre ORDER BY decade, genre"""


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of tagged pairs per release year."""
    return analytics.rating_by_year(tagged_pairs(spark, data_dir))


RATING_BY_YEAR_SQL = f"""
WITH {TAGGED_CTE}
SELECT year, count(*) AS n, avg(rating) AS avg_rating FROM tagged WHERE year IS NOT NULL
GROUP BY year ORDER BY year"""


def rolling_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred five-row moving mean of the yearly mean rating."""
    return analytics.rolling_rating(analytics.rating_by_year(tagged_pairs(spark, data_dir)), 5)


ROLLING_RATING_BY_YEAR_SQL = f"""
WITH {TAGGED_CTE},
y AS (SELECT year, avg(rating) AS avg_rating FROM tagged WHERE year IS NOT NULL GROUP BY year)
SELECT year, avg_rating,
       CASE WHEN count(*) OVER w = 5 THEN avg(avg_rating) OVER w END AS rolling
FROM y WINDOW w AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) ORDER BY year"""


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie year, mean rating, pair count, genre key and genre index."""
    return prepare.movie_features(tagged_pairs(spark, data_dir))


MOVIE_FEATURES_SQL = f"WITH {TAGGED_CTE}, {FEATURES_CTE} SELECT * FROM features"


def rating_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / middle / high label of each movie's mean rating."""
    return prepare.label_rating_class(prepare.movie_features(tagged_pairs(spark, data_dir)))


RATING_CLASS_LABELS_SQL = f"""
WITH {TAGGED_CTE}, {FEATURES_CTE}
SELECT movie_id, avg_rating,
       CAST(CASE WHEN avg_rating > 4.0 THEN 2 WHEN avg_rating > 3.0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM features"""


def genre_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted basket of distinct genres per tagged movie."""
    return prepare.genre_baskets(tagged_pairs(spark, data_dir))


GENRE_BASKETS_SQL = f"""
WITH {TAGGED_CTE}
SELECT movie_id, coalesce(list_sort(list_distinct(flatten(list(genres)))), []::VARCHAR[]) AS genres
FROM tagged GROUP BY movie_id"""


def frequent_genre_sets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Genre sets present in at least 1% of the genre baskets."""
    return mining.frequent_itemsets(prepare.genre_baskets(tagged_pairs(spark, data_dir)), min_support)


def top_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent genre sets with their labels."""
    sets = mining.frequent_itemsets(prepare.genre_baskets(tagged_pairs(spark, data_dir)), 0.01)
    return mining.top_itemsets(sets, 10)


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent genre rules with confidence >= 0.1."""
    return mining.association_rules(prepare.genre_baskets(tagged_pairs(spark, data_dir)), 0.01, 0.1)


def rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rule confidence per (antecedent label, consequent)."""
    rules = mining.association_rules(prepare.genre_baskets(tagged_pairs(spark, data_dir)), 0.01, 0.1)
    return mining.rule_matrix(rules)


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means clusters of (rating, year), fitted on a 5% sample, all pairs assigned."""
    return mining.cluster_ratings(tagged_pairs(spark, data_dir), k=5, fraction=0.05, seed=1)


def classify_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest rating class per movie, with held-out quality."""
    feats = prepare.movie_features(tagged_pairs(spark, data_dir))
    labelled = feats.join(prepare.label_rating_class(feats).select("movie_id", "label"), "movie_id")
    return mining.classify_items(labelled, trees=60, depth=12)


def regress_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest mean rating per movie against a constant baseline."""
    return mining.regress_items(prepare.movie_features(tagged_pairs(spark, data_dir)), trees=20, depth=5)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run as one long table: section, label, value.

    Builds the tagged pairs once (persisted), then the genre, tag, year and
    rating statistics, clusters, forests and genre rules on top of them.
    """
    tagged = tagged_pairs(spark, data_dir).persist()
    try:
        parts = []

        def add(section: str, df: DataFrame, label, value) -> None:
            parts.append(df.select(F.lit(section).alias("section"), label.cast("string").alias("label"),
                                   value.cast("double").alias("value")))

        desc = analytics.describe_numeric(tagged)
        add("mean", desc, F.col("column_name"), F.col("mean"))
        add("genre_pairs", analytics.tagged_genre_counts(tagged, 10), F.col("genre"), F.col("n"))
        add("title_pairs", analytics.most_rated_titles(tagged, 10), F.col("clean_title"), F.col("n"))
        add("tag_pairs", analytics.tag_frequencies(tagged, 20), F.col("tag"), F.col("n"))
        add("genre_mean", analytics.genre_ratings(tagged), F.col("genre"), F.col("avg_rating"))
        add("year_mean", analytics.rating_by_year(tagged), F.col("year"), F.col("avg_rating"))
        clusters = mining.cluster_summary(mining.cluster_ratings(tagged, 5, 0.05, 1))
        add("cluster_mean_year", clusters, F.col("cluster"), F.col("avg_year"))
        feats = prepare.movie_features(tagged)
        labelled = feats.join(prepare.label_rating_class(feats).select("movie_id", "label"), "movie_id")
        cls = mining.classify_items(labelled, 60, 12)
        add("classifier", cls, F.lit("accuracy"), F.col("accuracy"))
        reg = mining.regress_items(feats, 20, 5)
        add("regressor", reg, F.lit("rmse"), F.col("rmse"))
        sets = mining.top_itemsets(mining.frequent_itemsets(prepare.genre_baskets(tagged), 0.01), 10)
        add("genre_sets", sets, F.col("label"), F.col("freq"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        rows = out.collect()
        return spark.createDataFrame(rows, out.schema)
    finally:
        tagged.unpersist()


# Reference for itemsets: enumerate every non-empty subset of each basket
# (bit masks over the sorted basket) and keep those in >= ceil(1% of N) baskets.
_ITEMSETS_CTE = f"""{TAGGED_CTE},
baskets AS (SELECT movie_id, coalesce(list_sort(list_distinct(flatten(list(genres)))), []::VARCHAR[]) AS g
            FROM tagged GROUP BY movie_id),
total AS (SELECT count(*) AS n FROM baskets),
subsets AS (SELECT list_filter(g, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
            FROM baskets, range(1, CAST(pow(2, len(g)) AS BIGINT)) AS r(m) WHERE len(g) > 0),
itemsets AS (SELECT items, count(*) AS freq FROM subsets GROUP BY items
             HAVING count(*) >= ceil(0.01 * (SELECT n FROM total))),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> c) AS antecedent, c AS consequent,
         s.freq / a.freq AS confidence,
         (s.freq / a.freq) / (one.freq / (SELECT n FROM total)) AS lift,
         s.freq / (SELECT n FROM total) AS support
  FROM itemsets s, unnest(s.items) AS u(c)
  JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> c)
  JOIN itemsets one ON one.items = [c]
  WHERE len(s.items) >= 2 AND s.freq / a.freq >= 0.1)"""

FREQUENT_GENRE_SETS_SQL = f"WITH {_ITEMSETS_CTE} SELECT items, freq FROM itemsets"

TOP_GENRE_SETS_SQL = f"""
WITH {_ITEMSETS_CTE},
l AS (SELECT array_to_string(items, ', ') AS label, items, freq FROM itemsets ORDER BY freq DESC, label LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, label) AS INTEGER) AS rank, label, items, freq FROM l"""

GENRE_ASSOCIATION_RULES_SQL = f"WITH {_ITEMSETS_CTE} SELECT antecedent, consequent, confidence, lift, support FROM rules"

RULE_MATRIX_SQL = f"""
WITH {_ITEMSETS_CTE}
SELECT array_to_string(antecedent, ', ') AS antecedent_label, consequent, avg(confidence) AS confidence,
       count(*) AS n_rules
FROM rules GROUP BY 1, 2"""
