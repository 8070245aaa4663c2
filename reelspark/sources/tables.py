"""Read the rating data set's Parquet tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelspark import schemas


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the data set's tables (``movies``, ``movie_ratings``, ...).

    The declared schema is applied, so a file whose columns drift fails at
    read time instead of producing wrong types downstream.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_links")


def posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poster_paths")


def factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_factors")


def feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_log")
