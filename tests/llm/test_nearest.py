"""Nearest-neighbour search against brute force, on vectors that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest

from reelspark.llm import nearest, proximity_graph

SCHEMA = "vec_id long, embedding array<float>, query_id string, shard string"


def table(spark, rows):
    """Vectors with extra columns whose names the search uses inside."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)


def brute_force(rows, queries, n):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in queries:
        score = np.sqrt(np.square(vectors - np.array(v, np.float32)).sum(axis=1))
        order = [k for k in np.lexsort((ids, score)) if ids[k] != i][:n]
        out[i] = [(int(ids[k]), float(score[k])) for k in order]
    return out


def found(df):
    out: dict = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("shard_rows", [700, 5000])
def test_recall_against_brute_force(spark, shard_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 24))
    vectors[:700] = vectors[0] + 0.01 * rng.normal(size=(700, 24))  # a dense cluster of near copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = rows[::50]
    index = nearest.build_index(table(spark, rows), shard_rows=shard_rows).cache()
    got, true = found(nearest.search(index, table(spark, queries))), brute_force(rows, queries, 10)
    assert got.keys() == true.keys()
    assert np.mean([len(dict(got[q]).keys() & dict(true[q]).keys()) / 10 for q in true]) >= 0.95
    exact = {q: dict(brute_force(rows, [(q, vectors[q])], 1999)[q]) for q in list(true)[:5]}
    assert all(s == pytest.approx(exact[q][i], abs=1e-12) for q in exact for i, s in got[q])


def test_copies_ties_and_unusable_vectors(spark):
    same, other = [1.0, 0.0], [0.0, 2.0]
    rows = [(i, same) for i in range(40)] + [(3, same), (50, other), (51, [1.0, 1.0])]
    bad = [(60, None), (61, [0.0, 0.0]), (62, [1.0, None]), (63, [1.0, float("nan")]), (64, [float("inf"), 1.0]), (65, [1.0, 0.0, 0.0]), (66, []), (None, same)]
    index = nearest.build_index(table(spark, rows + bad), n=5).cache()
    got = found(nearest.search(index, table(spark, [(2, same), (2, same), (50, other), (99, [1.0, 0.1]), *bad]), n=5))
    assert got.keys() == {2, 50, 99}
    assert [i for i, _ in got[2]] == [0, 1, 3, 4, 5]
    assert [i for i, _ in got[50]] == [51, 0, 1, 2, 3]
    assert [i for i, _ in got[99]] == [0, 1, 2, 3, 4]


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 1.0]), (2, [2.0, 1.0]), (3, [9.0, 1.0])]
    index = nearest.build_index(table(spark, rows)).cache()
    assert [i for i, _ in found(nearest.search(index, table(spark, rows[:1])))[1]] == [2, 3]
    empty = nearest.build_index(table(spark, [])).cache()
    assert nearest.search(empty, table(spark, rows)).count() == 0


def test_graph_finds_every_row_with_a_wide_beam():
    vectors = np.random.default_rng(2).normal(size=(300, 3)) * 1e25 + 1e26
    graph = proximity_graph.build(vectors, degree=4, beam=8)
    assert (graph.edges >= 0).sum(axis=1).max() <= 4
    assert all(sorted(x) == list(range(300)) for x in graph.search(vectors[:20], 300).tolist())
