"""Approximate nearest neighbours by Euclidean distance.

Distinct vectors are dealt into shards, and each shard is a proximity graph with
pruned edges.  A query searches every shard and keeps the nearest of all.
Copies of a vector share one place in a graph, which holds as many of their
smallest ids as a result can need, so a vector that makes up a third of the
table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm import proximity_graph

BATCH = 2000  # queries that a task holds at once


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """vec_id (long) and embedding (doubles) of the rows that can be compared.

    Rows with a null id take no part, nor do vectors that are null, all zero,
    hold a null or non-finite component, or have another length than
    ``length``, by default that of most vectors (of several, the smallest).
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    if length is None:
        usual = rows.groupBy(F.size(value).alias("n")).count().orderBy(F.desc("count"), "n").first()
        length = usual.n if usual else 0
    return rows.where(F.size(value) == length)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _build_shard(degree: int, beam: int):
    def run(rows: pa.Table) -> pa.Table:
        # The order decides the graph, so a shard built anew must not depend on how rows arrive.
        ids = rows["ids"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], rows["place"][i].as_py()))
        rows = rows.take(pa.array(order)).combine_chunks()
        graph = proximity_graph.build(_matrix(rows["embedding"].chunk(0)), degree, beam)
        index = {"shard": rows["shard"][0].as_py(), "vectors": graph.exact.tobytes(), "edges": graph.edges.tobytes(), "starts": graph.starts.tolist(), "ids": [ids[i] for i in order]}
        return pa.Table.from_pylist([index], INDEX)

    return run


INDEX = pa.schema([("shard", pa.int32()), ("vectors", pa.binary()), ("edges", pa.binary()), ("starts", pa.list_(pa.int64())), ("ids", pa.list_(pa.list_(pa.int64())))])


def build_index(vectors: DataFrame, n: int = 10, shard_rows: int = 10_000, degree: int = 32, beam: int = 64) -> DataFrame:
    """One row per shard of about ``shard_rows`` distinct vectors: the vectors, their edges and ids.

    Searches of the index can ask for up to ``n`` neighbours.  A search visits
    every shard, so larger tables want larger shards.  Write the result to a
    table or checkpoint it before searching: a search reads it more than once.
    """
    rows = usable_vectors(vectors)
    shards = max(1, -(-rows.count() // shard_rows))
    # A query leaves out its own id, so one id more than it asks for is enough.
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = rows.distinct().withColumn("n", smallest).where(F.col("n") <= n + 1)
    places = few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    place = F.xxhash64("embedding")
    dealt = places.select("embedding", "ids", place.alias("place"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("shard").applyInArrow(_build_shard(degree, beam), "shard int, vectors binary, edges binary, starts array<long>, ids array<array<long>>")


def _nearest(graph: proximity_graph.Graph, ids: list[list[int]], query_ids: list[int], queries: np.ndarray, n: int, beam: int) -> Iterator[tuple]:
    """(query, neighbour, distance) of the ``n`` nearest ids that a shard has for each query."""
    found = graph.search(queries, max(beam, n + 1))
    for query_id, query, rows in zip(query_ids, queries, found):
        rows = rows[rows >= 0]
        distance = np.sqrt(np.square(graph.exact[rows] - query).sum(axis=1))
        order = np.argsort(distance, kind="stable")[: n + 1]
        near = [(d, i) for d, row in zip(distance[order].tolist(), rows[order]) for i in ids[row] if i != query_id]
        for d, i in sorted(near)[:n]:
            yield query_id, i, d


def _search_shards(n: int, beam: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every shard's graph comes before its queries.
        shard = graph = ids = None
        for batch in batches:
            is_graph = batch["vectors"].is_valid().to_numpy(zero_copy_only=False)
            numbers = batch["shard"].to_numpy()
            edges = np.flatnonzero(is_graph | np.r_[True, numbers[1:] != numbers[:-1]])
            for at, end in zip(edges.tolist(), [*edges[1:].tolist(), batch.num_rows]):
                if is_graph[at]:
                    row = batch.slice(at, 1).to_pylist()[0]
                    shard, ids = row["shard"], row["ids"]
                    exact = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                    graph = proximity_graph.Graph(exact, np.frombuffer(row["edges"], np.int32).reshape(len(ids), -1), np.array(row["starts"]))
                    at += 1
                if at < end and numbers[at] == shard:
                    for start in range(at, end, BATCH):
                        part = batch.slice(start, min(BATCH, end - start))
                        hits = _nearest(graph, ids, part["query_id"].to_pylist(), _matrix(part["embedding"]), n, beam)
                        columns = list(zip(*hits)) or [(), (), ()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def search(index: DataFrame, queries: DataFrame, n: int = 10, beam: int = 128) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``n`` nearest vectors found.

    ``queries`` has vec_id and embedding; a query's own id is never its
    neighbour.  The score is the Euclidean distance in double precision; the
    smaller vec_id comes first among equals.  ``beam`` is how many vectors of
    a shard a search keeps in view: more find more true neighbours.  Queries
    that `usable_vectors` leaves out give no rows; repeated queries count once.
    """
    last, length = index.agg(F.max("shard"), F.max(F.octet_length("vectors") / F.size("ids") / 8)).first()
    shards = 0 if last is None else last + 1
    asked = usable_vectors(queries, int(length or 0)).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)) if shards else F.array().cast("array<int>"))
    both = index.unionByName(asked.select("query_id", "embedding", every_shard.alias("shard")), allowMissingColumns=True)
    dealt = both.repartition(max(1, shards), "shard").sortWithinPartitions("shard", F.col("vectors").isNull())
    hits = dealt.mapInArrow(_search_shards(n, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= n)
