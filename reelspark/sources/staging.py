"""Land the raw data set as typed tables in the cluster store.

All four inputs must exist before anything is written.  Each table is
written with a declared schema, replacing the earlier copy, and the rows
written are counted back from the store.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.time import epoch_to_timestamp
from reelspark.sources.artifacts import path_exists

STAGED = ("ratings", "movies", "tags", "links")


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four typed tables from raw ``ratings, movies, tags, links`` frames."""
    r, m, t, lk = raw["ratings"], raw["movies"], raw["tags"], raw["links"]
    return {
        "ratings": r.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"), epoch_to_timestamp("ts").alias("ts")),
        "movies": m.where(F.col("movie_id").isNotNull()).select("movie_id", "title", "genres"),
        "tags": t.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("user_id", "movie_id", "tag", epoch_to_timestamp("ts").alias("ts")),
        "links": lk.where(F.col("movie_id").isNotNull())
        .select("movie_id", F.col("imdb_id").cast("string").alias("imdb_id"), "tmdb_id"),
    }


def stage_dataset(spark: SparkSession, sources: dict[str, str], readers: dict[str, Callable[[SparkSession, str], DataFrame]],
                  dst: str) -> DataFrame:
    """Check the four inputs, write the typed tables under ``dst`` and count them.

    ``sources`` maps ratings / movies / tags / links to input paths and
    ``readers`` maps them to reader functions.  Fails before writing anything
    when an input is missing.
    """
    missing = [name for name in STAGED if name not in sources or not path_exists(spark, sources[name])]
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")
    raw = {name: readers[name](spark, sources[name]) for name in STAGED}
    tables = typed_tables(raw)
    counts = []
    for name in STAGED:
        path = posixpath.join(dst, name)
        tables[name].write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stage_csv_dataset(spark: SparkSession, src_dir: str, dst: str) -> DataFrame:
    """Stage the raw CSV files ``ratings.csv``, ``movies.csv``, ``tags.csv`` and
    ``links.csv`` of ``src_dir`` as typed Parquet tables under ``dst``."""
    from reelspark.sources import csv

    sources = {name: posixpath.join(src_dir, f"{name}.csv") for name in STAGED}
    readers = {
        "ratings": csv.read_ratings_csv,
        "movies": csv.read_movies_csv,
        "tags": csv.read_tags_csv,
        "links": csv.read_links_csv,
    }
    return stage_dataset(spark, sources, readers, dst)
