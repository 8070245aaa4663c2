"""Physical plans keep the properties that matter at scale: per-key top-k
cut before the shuffle, distributed global top-k, pruned columns and
pushed filters at the scan, and partial (map-side) aggregation."""

from __future__ import annotations

from reelspark.plans import dashboard, exploration


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_distributed_and_scan_is_pruned(spark, sf_small):
    df = dashboard.most_rated_movies(spark, sf_small)
    p = _plan(df)
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in p
    assert "PushedFilters: [IsNotNull(movie_id)]" in p


def test_pairs_are_aggregated_map_side(spark, sf_small):
    p = _plan(exploration.build_tagged(spark, sf_small))
    assert "partial_min(rating" in p and "partial_collect_set(tag" in p
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in p
