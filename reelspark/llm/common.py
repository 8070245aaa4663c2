"""Helpers shared by the training-data operators: Arrow batch mapping, hash
folds, bounded hash samples and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import cut_lineage

__all__ = ["ARROW", "arrow_schema", "cut_lineage", "fold", "hash_share", "map_batches", "read_parquet", "utf8"]

ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a plain ``name type, ...`` list."""
    return pa.schema([(n, ARROW[t]) for n, t in (part.split() for part in ddl.split(", "))])


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[list]], ddl: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns one sequence per column of ``ddl``."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [pa.array(c, type=f.type) for c, f in zip(fn(batch), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return df.mapInArrow(run, ddl)


def read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def fold(id_column: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def hash_share(share: float, *columns: str) -> Column:
    """True for about ``share`` of the rows, however small, the same ones on every run."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(*columns) < F.lit(int(share * 2**64) - 2**63)
