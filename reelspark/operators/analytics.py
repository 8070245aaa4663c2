"""Descriptive analytics: the dashboard figures over all ratings and the
exploration statistics over rated-and-tagged pairs.

Global figures are one aggregation (partial aggregates per task, one small
final merge).  Top-k lists use ``orderBy().limit()``, which Spark runs as a
per-task top-k followed by a merge of k rows per task.  Scalars needed by a
later step (a minimum, a quartile) are lazy scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.genres import genre_pieces
from reelspark.functions.time import epoch_day_month


def ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Sort, keep the first ``n`` rows and number them 1..n.

    The rows are first cut by a distributed top-k, so the window that numbers
    them sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(max(int(n), 0))
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def dataset_summary(ratings: DataFrame, movies: DataFrame, approximate: bool = False, lg_k: int = 16) -> DataFrame:
    """Catalog size, rating count, distinct users and rated movies, mean rating.

    With ``approximate`` the two distinct counts come from HyperLogLog
    sketches (``hll_sketch_agg`` with 2^lg_k buckets, relative error about
    1.04 / 2^(lg_k/2), 0.4% at the default) so the figures refresh cheaply at
    scale: each task keeps one compact sketch per column and sketches merge.
    The other three figures stay exact.
    """
    if approximate:
        users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
        rated = F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", lg_k))
    else:
        users = F.count_distinct("user_id")
        rated = F.count_distinct("movie_id")
    stats = ratings.agg(
        F.count(F.lit(1)).alias("total_ratings"),
        users.cast("bigint").alias("unique_users"),
        rated.cast("bigint").alias("rated_movies"),
        F.avg("rating").alias("avg_rating"),
    )
    total_movies = movies.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        total_movies.cast("bigint").alias("total_movies"),
        "total_ratings",
        "unique_users",
        "rated_movies",
        "avg_rating",
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per non-null rating value, ascending."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("rating")
    )


def catalog_genre_counts(movies: DataFrame, n: int = 15) -> DataFrame:
    """Movies per genre (trimmed pieces, placeholder dropped), top ``n``."""
    genres = movies.where(F.col("genres").isNotNull()).select(
        F.explode(genre_pieces("genres", "|")).alias("genre")
    )
    counts = genres.where(F.col("genre") != "(no genres listed)").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n")
    )
    return ranked(counts, [F.col("n").desc(), F.col("genre").asc()], n).select("rank", "genre", "n")


def movies_by_year(catalog: DataFrame, lo: int = 1900, hi: int = 2030) -> DataFrame:
    """Catalog movies per release year within inclusive bounds."""
    return (
        catalog.where(F.col("year").between(lo, hi))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """Top movies by rating count, then mean; a missing title reads 'Movie <id>'.

    Ratings are aggregated and cut to ``n`` before the catalog join, so the
    join touches ``n`` rows.
    """
    stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("n"), F.avg("rating").alias("avg_rating"))
    )
    order = [F.col("n").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()]
    top = ranked(stats, order, n)
    title = F.coalesce(
        F.nullif(F.col("title"), F.lit("")), F.concat(F.lit("Movie "), F.col("movie_id").cast("string"))
    )
    return (
        top.join(movies.select("movie_id", "title"), "movie_id", "left")
        .select("rank", "movie_id", title.alias("title"), "n", "avg_rating")
        .orderBy("rank")
    )


def most_active_users(ratings: DataFrame, n: int = 20) -> DataFrame:
    """Top users by rating rows."""
    counts = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.col("n").desc(), F.col("user_id").asc()], n).select("rank", "user_id", "n")


def monthly_activity(ratings: DataFrame, last: int = 24) -> DataFrame:
    """Ratings per UTC month for the latest ``last`` months that have data.

    Rows are first counted per integer day (a cheap key); months are
    formatted only for the distinct days.
    """
    days = (
        ratings.where(F.col("ts").isNotNull())
        .groupBy(F.floor(F.col("ts") / F.lit(86400)).alias("_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    months = days.groupBy(epoch_day_month(F.col("_day") * F.lit(86400)).alias("month")).agg(F.sum("n").alias("n"))
    return months.orderBy(F.col("month").desc()).limit(last).orderBy("month")


def describe_numeric(tagged: DataFrame, cols: tuple[str, ...] = ("rating", "year")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    One pass computes every column's statistics; the result is unpivoted to
    one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = tagged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def box_stats(values: DataFrame, col: str = "rating") -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier count.

    One pass over the rows reduces them to a count per distinct value (a
    handful for ratings); quartiles (``percentile`` with frequencies), fences,
    whiskers and outliers are then computed on that small table with a
    window over all of its rows, so the input is read once.
    """
    x = F.col(col).cast("double")
    counts = values.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy()
    q = counts.select(
        "v", "c",
        F.percentile("v", F.lit(0.25), F.col("c")).over(whole).alias("q1"),
        F.percentile("v", F.lit(0.5), F.col("c")).over(whole).alias("median"),
        F.percentile("v", F.lit(0.75), F.col("c")).over(whole).alias("q3"),
    )
    lo_fence = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    n = F.coalesce(F.sum("c"), F.lit(0)).cast("bigint")
    return q.agg(
        n.alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < lo_fence) | (F.col("v") > hi_fence), F.col("c")).otherwise(0))
        .cast("bigint").alias("outliers"),
    )


def approx_quantiles(values: DataFrame, col: str = "rating", probs: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error 1/accuracy).

    Each value is a value of the input.  No rows when there are no values.
    """
    x = F.col(col).cast("double")
    sketch = values.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(x, list(probs), accuracy).alias("_q"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return sketch.where(F.col("_n") > 0).select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value")
    )


def histogram(values: DataFrame, col: str = "year", bins: int = 40) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin.

    Empty bins are included.  When min equals max the range is widened by
    half a unit on each side.  One pass reduces the rows to a count per
    distinct value (a bounded domain such as years); the range and the bins
    come from that small table, read by a window over all of its rows.
    """
    x = F.col(col).cast("double")
    counts = values.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy()
    lo0, hi0 = F.min("v").over(whole), F.max("v").over(whole)
    ranged = counts.select(
        "v", "c",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    per_bin = ranged.groupBy(b.alias("bin"), "lo", "w").agg(F.sum("c").alias("n"))
    # One row (lo, w) when there are values, none otherwise: the bin grid.
    grid = ranged.select("lo", "w").distinct().select(
        "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(per_bin.drop("lo", "w"), "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def tagged_genre_counts(tagged: DataFrame, n: int = 10) -> DataFrame:
    """Pairs per genre as stored (placeholder and '' included), top ``n``."""
    counts = tagged.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.col("n").desc(), F.col("genre").asc()], n).select("rank", "genre", "n")


def most_rated_titles(tagged: DataFrame, n: int = 10) -> DataFrame:
    """Pairs per clean title (remakes sharing a title merge), top ``n``."""
    counts = tagged.groupBy("clean_title").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.col("n").desc(), F.col("clean_title").asc()], n).select("rank", "clean_title", "n")


def top_rated_movies(tagged: DataFrame, more_than: int = 500, n: int = 10) -> DataFrame:
    """Highest mean rating among movies with strictly more than ``more_than`` pairs."""
    stats = (
        tagged.groupBy("movie_id", "clean_title")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n") > more_than)
    )
    order = [F.col("avg_rating").desc(), F.col("movie_id").asc()]
    return ranked(stats, order, n).select("rank", "movie_id", "clean_title", "n", "avg_rating")


def tag_frequencies(tagged: DataFrame, n: int | None = None, stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Pairs carrying each tag (exact text); optional stop words and cap."""
    tags = tagged.select(F.explode("tags").alias("tag"))
    if stopwords:
        tags = tags.where(~F.col("tag").isin(*stopwords))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    if n is not None:
        counts = counts.orderBy(F.col("n").desc(), F.col("tag").asc()).limit(n)
    return counts


def genre_ratings(tagged: DataFrame) -> DataFrame:
    """Mean rating and pairs per genre, with the median of the genre means."""
    per = (
        tagged.select(F.explode("genres").alias("genre"), "rating")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    )
    # One row per genre: the median over them is a window over a small table.
    med = F.median("avg_rating").over(Window.partitionBy())
    return per.select("genre", "n", "avg_rating", med.alias("median_of_means"))


def genre_trend(tagged: DataFrame, top: int = 10) -> DataFrame:
    """Pairs per (decade, genre) for the ``top`` genres overall.

    Occurrences are aggregated once per (decade, genre); the genre ranking
    sums that small table, counting null decades, which are then dropped.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    occ = tagged.select(decade.alias("decade"), F.explode("genres").alias("genre"))
    counts = occ.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("genre").agg(F.sum("n").alias("total"))
    best = totals.orderBy(F.col("total").desc(), F.col("genre").asc()).limit(top).select("genre")
    return (
        counts.where(F.col("decade").isNotNull())
        .join(F.broadcast(best), "genre", "left_semi")
        .select("decade", "genre", "n")
        .orderBy("decade", "genre")
    )


def rating_by_year(tagged: DataFrame) -> DataFrame:
    """Mean rating and pairs per release year, ascending."""
    return (
        tagged.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
        .orderBy("year")
    )


def rolling_rating(by_year: DataFrame, width: int = 5) -> DataFrame:
    """Centred moving mean over ``width`` yearly rows (gaps not filled).

    Null unless the full frame exists.  The input has one row per year, so
    an unpartitioned ordered window is small.
    """
    half = width // 2
    w = Window.orderBy("year").rowsBetween(-half, half)
    rows = by_year.where(F.col("year").isNotNull())
    return rows.select(
        "year",
        "avg_rating",
        F.when(F.count(F.lit(1)).over(w) == width, F.avg("avg_rating").over(w)).alias("rolling"),
    ).orderBy("year")
