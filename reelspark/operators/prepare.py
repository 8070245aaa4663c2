"""Preparation: typed ratings, the serving catalog, genre rows, activity
filter, rated-and-tagged pairs, dense id indexes, splits and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.genres import genre_pieces, genres_match, parse_genre_terms, split_genres_exact, strip_ws
from reelspark.functions.hashing import hash_bucket
from reelspark.functions.time import epoch_to_timestamp
from reelspark.functions.titles import clean_title, first_year, year_at_end
from reelspark.session import cut_lineage

SPLIT_SALT = 42
SAMPLE_SALT = 7


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with a user, a movie and a rating (repeats kept)."""
    return ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Typed rating table: null user, movie or rating dropped; ts as UTC timestamp.

    Off-scale ratings, odd times and repeated rows pass unchanged.
    """
    return valid_ratings(ratings).select(
        "user_id", "movie_id", "rating", epoch_to_timestamp("ts").alias("ts")
    )


def build_catalog(movies: DataFrame, year_at: str = "end") -> DataFrame:
    """Catalog with ``year`` and ``clean_title`` (the title before its year).

    ``year_at='end'`` takes a ``(YYYY)`` that ends the title exactly;
    ``year_at='first'`` takes the first ``(YYYY)`` anywhere in the title.
    """
    if year_at not in ("end", "first"):
        raise ValueError("year_at must be 'end' or 'first'")
    year = year_at_end("title") if year_at == "end" else first_year("title")
    return movies.select(
        "movie_id",
        "title",
        "genres",
        year.alias("year"),
        clean_title("title").alias("clean_title"),
    )


def explode_genres(movies: DataFrame, separators: str = "|", drop_placeholder: bool = False) -> DataFrame:
    """One row per (movie_id, genre): pieces trimmed, empty ones dropped, no repeats."""
    out = movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(genre_pieces("genres", separators)).alias("genre")
    )
    if drop_placeholder:
        out = out.where(F.col("genre") != F.lit("(no genres listed)"))
    return out


def filter_active(ratings: DataFrame, min_user: int = 20, min_movie: int = 20) -> DataFrame:
    """Rows whose user and movie each have enough rows, counted once up front.

    Counts come from the unfiltered input (one pass, not an iterated k-core).
    Both count tables are aggregated map-side before their shuffle and joined
    back with semi joins, so a hot movie never gathers its raw rows in one task
    for counting.
    """
    users = ratings.groupBy("user_id").count().where(F.col("count") >= min_user).select("user_id")
    movies = ratings.groupBy("movie_id").count().where(F.col("count") >= min_movie).select("movie_id")
    return ratings.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")


def build_tagged(ratings: DataFrame, tags: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """One row per (user, movie) pair that was both rated and tagged.

    Ratings and tags are each aggregated to one row per pair before the join
    (the smallest rating; the sorted distinct tags), then joined to catalog
    movies that have a non-blank clean title.  ``genres`` is the raw genre text
    split on '|' exactly; ``year`` is the first ``(YYYY)`` in the title.
    ``how='left'`` keeps rated pairs without tags (their ``tags`` is null).
    """
    rated = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(F.min("rating").alias("rating"))
    tagged = (
        tags.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    catalog = movies.select(
        "movie_id",
        split_genres_exact("genres").alias("genres"),
        first_year("title").alias("year"),
        clean_title("title").alias("clean_title"),
    ).where(F.col("clean_title").isNotNull() & (strip_ws(F.col("clean_title")) != F.lit("")))
    return (
        rated.join(tagged, ["user_id", "movie_id"], how)
        .join(catalog, "movie_id")
        .select("user_id", "movie_id", "rating", "genres", "year", "clean_title", "tags")
    )


def dense_index(keys: DataFrame, order: list[Column], index_col: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by ``order``; each row gets
    ``monotonically_increasing_id`` (partition index in the high bits).  The
    sorted table is checkpointed so both passes see the same partitions even
    after executor loss.  Per-partition row counts (one row per partition)
    give offsets, and each row's index is its partition offset plus its
    position in the partition.
    """
    ordered = cut_lineage(keys.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    part = F.shiftright("_mono", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: small and bounded, so broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(index_col, (F.col("_off") + local).cast("int"))
        .drop("_mono", "_part", "_off")
    )


def id_index(ratings: DataFrame, key: str = "movie_id", index_col: str = "idx") -> DataFrame:
    """Dense ids by descending frequency: ``key, n, idx`` (ties by id).

    Feeds the factor model, which needs int ids, and maps results back.
    """
    counts = valid_ratings(ratings).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return dense_index(counts, [F.col("n").desc(), F.col(key).asc()], index_col).select(key, "n", index_col)


def split_ratings(
    ratings: DataFrame, cuts: tuple[int, int] = (801, 900), salt: int | str = SPLIT_SALT,
    method: str = "hash", seed: int = 42,
) -> DataFrame:
    """Train / validation / test by an MD5 bucket (0..999) of the user-movie pair.

    ``part`` is 'train' below ``cuts[0]``, 'validation' below ``cuts[1]``,
    else 'test'.  All rows of a pair land in one part, on any partitioning.
    ``method='random'`` uses a seeded uniform draw per row instead (Spark's
    ``randomSplit`` semantics): cheaper to explain, but the rows it picks
    depend on the input's partitioning and a pair's rows may be split.
    """
    if method == "random":
        out = valid_ratings(ratings).withColumn("bucket", F.floor(F.rand(seed) * 1000).cast("int"))
    elif method == "hash":
        out = valid_ratings(ratings).withColumn("bucket", hash_bucket(salt, "user_id", "movie_id"))
    else:
        raise ValueError("method must be 'hash' or 'random'")
    part = (
        F.when(F.col("bucket") < cuts[0], "train")
        .when(F.col("bucket") < cuts[1], "validation")
        .otherwise("test")
    )
    return out.withColumn("part", part)


def split_latest(ratings: DataFrame, one_in: int = 5) -> DataFrame:
    """``held_out`` is true for the last ``floor(n / one_in)`` of a user's n rows by time, movie and rating.

    Rows per user and day tell on which day the last part begins; only rows of
    that day are sorted, so even a very busy user's rows are not put in order
    by one task.  Columns must not be null.
    """
    day = F.floor(F.col("ts") / 86400)
    days = ratings.groupBy("user_id", day.alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    of_user = Window.partitionBy("user_id")
    total, so_far = F.sum("_rows").over(of_user), F.sum("_rows").over(of_user.orderBy("_day"))
    days = days.select("user_id", "_day", (total - F.floor(total / one_in) - so_far + F.col("_rows")).alias("_kept"), "_rows")
    rows = ratings.withColumn("_day", day).join(days, ["user_id", "_day"])
    whole = (F.col("_kept") <= 0) | (F.col("_kept") >= F.col("_rows"))
    place = F.row_number().over(Window.partitionBy("user_id", "_day").orderBy("ts", "movie_id", "rating"))
    cut = rows.where(~whole).withColumn("held_out", place > F.col("_kept"))
    return rows.where(whole).withColumn("held_out", F.col("_kept") <= 0).unionByName(cut).drop("_day", "_kept", "_rows")


def sample_ratings(ratings: DataFrame, fraction: float = 0.05, salt: int | str = SAMPLE_SALT,
                   method: str = "hash", seed: int = 42) -> DataFrame:
    """Bernoulli sample by a salted MD5 bucket of the user-movie pair.

    ``method='random'`` uses Spark's seeded ``sample`` instead, whose rows
    depend on the input's partitioning.
    """
    if method == "random":
        return valid_ratings(ratings).sample(withReplacement=False, fraction=fraction, seed=seed)
    if method != "hash":
        raise ValueError("method must be 'hash' or 'random'")
    bucket = hash_bucket(salt, "user_id", "movie_id")
    return valid_ratings(ratings).where(bucket < F.lit(int(round(1000 * fraction))))


def sample_by_key(df: DataFrame, fraction: float, salt: int | str, *keys: str) -> DataFrame:
    """Rows whose salted key bucket falls below ``fraction`` (deterministic)."""
    return df.where(hash_bucket(salt, *keys) < F.lit(int(round(1000 * fraction))))


def movie_features(tagged: DataFrame) -> DataFrame:
    """Per movie with a year and genres: mean rating, pair count, genre key and index.

    ``genre_index`` numbers the distinct genre keys by how many movies carry
    them (descending, ties by key).  The key table holds at most one row per
    distinct genre combination of the catalog, so one ordered window is fine.
    """
    per_movie = (
        tagged.where(F.col("year").isNotNull() & F.col("genres").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.min("year").alias("year"),
            F.avg("rating").alias("avg_rating"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.min(F.array_join("genres", "|")).alias("genres_key"),
        )
    )
    keys = per_movie.groupBy("genres_key").agg(F.count(F.lit(1)).alias("_movies"))
    w = Window.orderBy(F.col("_movies").desc(), F.col("genres_key").asc())
    index = keys.select("genres_key", (F.row_number().over(w) - 1).cast("int").alias("genre_index"))
    return per_movie.join(index, "genres_key").select(
        "movie_id", "year", "avg_rating", "n_ratings", "genres_key", "genre_index"
    )


def rating_class(avg: str | Column, cuts: tuple[float, float] = (3.0, 4.0)) -> Column:
    """2 above ``cuts[1]``, 1 above ``cuts[0]``, else 0 (both bounds strict)."""
    a = F.col(avg) if isinstance(avg, str) else avg
    return F.when(a > cuts[1], 2).when(a > cuts[0], 1).otherwise(0).cast("int")


def label_rating_class(features: DataFrame, cuts: tuple[float, float] = (3.0, 4.0)) -> DataFrame:
    """movie_id, avg_rating and its low / middle / high ``label``."""
    return features.select("movie_id", "avg_rating", rating_class("avg_rating", cuts).alias("label"))


def genre_baskets(tagged: DataFrame) -> DataFrame:
    """One sorted, repeat-free basket of genres per tagged movie (null gives [])."""
    return tagged.groupBy("movie_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("genres")))).alias("genres")
    )


def filter_genres(catalog: DataFrame, genres: str | None, match: str = "substring") -> DataFrame:
    """Rows matching any comma-separated genre term.

    ``match='substring'`` tests each term as a case-sensitive substring of
    the genre text (see ``genres_match``); ``match='token'`` requires a whole
    genre name among the trimmed pipe-separated pieces.  "No genre" aliases
    select movies without genres in both modes.
    """
    terms = parse_genre_terms(genres)
    if match == "token":
        from reelspark.functions.genres import NO_GENRE_ALIASES

        aliases = {a.lower() for a in NO_GENRE_ALIASES}
        plain = [t for t in terms if t.lower() not in aliases]
        conds = []
        if plain:
            conds.append(F.arrays_overlap(genre_pieces("genres", "|"), F.array(*[F.lit(t) for t in plain])))
        if len(plain) < len(terms):
            conds.append(genres_match("genres", ["none"]))
        if not conds:
            return catalog
        cond = conds[0] if len(conds) == 1 else conds[0] | conds[1]
        return catalog.where(F.coalesce(cond, F.lit(False)))
    cond = genres_match("genres", terms)
    return catalog if cond is None else catalog.where(cond)


def filter_years(catalog: DataFrame, year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """Inclusive year bounds; a null year counts 0 below and 9999 above."""
    out = catalog
    if year_from is not None:
        out = out.where(F.coalesce(F.col("year"), F.lit(0)) >= F.lit(year_from))
    if year_to is not None:
        out = out.where(F.coalesce(F.col("year"), F.lit(9999)) <= F.lit(year_to))
    return out


def search_titles(catalog: DataFrame, q: str, regex: bool = False) -> DataFrame:
    """Case-insensitive title search; literal text unless ``regex``."""
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    needle = F.lower(F.lit(q))
    return catalog.where(title.rlike(q.lower()) if regex else title.contains(needle))
