"""Browse pages for many genres at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.genres import NO_GENRE_ALIASES, genres_match
from reelspark.operators.lookup import top_per_key

# Stands for "no genre" where genre texts and page names meet; no text holds it.
NO_GENRE = "\0"


def _without_genre(text: Column) -> Column:
    return genres_match(text, NO_GENRE_ALIASES[:1])


def genre_matches(texts: DataFrame, genres: DataFrame) -> DataFrame:
    """``text, genre`` for every genre whose page shows movies with that genre text.

    A page shows the texts that contain its name, or, if it is named by a "no
    genre" word, the texts without a genre.  Texts are cut into all pieces as
    long as some genre's name, and the pieces are joined with the names, so no
    text is compared with every genre.
    """
    lengths = genres.agg(F.collect_set(F.length("genre"))).scalar()
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)))
    sized = texts.select("text", F.explode(lengths).alias("n")).where(F.col("n") <= F.length("text"))
    pieces = sized.select("text", F.explode(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.col("n")))).alias("piece"))
    none = texts.where(_without_genre(F.col("text"))).select("text", F.lit(NO_GENRE).alias("piece"))
    is_none = F.lower("genre").isin([a.lower() for a in NO_GENRE_ALIASES])
    named = genres.select("genre", F.when(is_none, NO_GENRE).otherwise(F.col("genre")).alias("piece"))
    return pieces.unionByName(none).distinct().join(named, "piece").select("text", "genre")


def genre_pages(catalog: DataFrame, popularity: DataFrame, genres: DataFrame, n: int = 200) -> DataFrame:
    """``genre, rank`` and the movie: the ``n`` most popular movies of each of ``genres``.

    Each page equals browsing the catalog by that genre alone: unrated movies
    come last, ties go to the smaller movie id.  A movie can be on many pages.
    The genre rule is applied once per distinct genre text, not per movie.
    """
    text = F.coalesce("genres", F.lit(""))
    matches = genre_matches(catalog.select(text.alias("text")).distinct(), genres.select("genre").distinct())
    rated = catalog.join(popularity.select("movie_id", "pop_score"), "movie_id", "left")
    shown = rated.withColumn("text", text).join(matches, "text")
    order = [F.col("pop_score").desc_nulls_last(), F.col("movie_id").asc()]
    return top_per_key(shown, "genre", order, n).select("genre", "rank", "movie_id", "title", "genres", "year", "pop_score")
