"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from datetime import datetime, timezone

from reelspark.operators import  recommend
from reelspark.sources import tables
from reelspark.sources.feedback_log import parse_feedback_log
from tests.oracle import close, rows_of

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _same(a, b):
    """Same rows; sums may differ in the last bits with the summation order."""
    (ca, ra), (cb, rb) = rows_of(a), rows_of(b)
    assert ca == cb and len(ra) == len(rb)
    assert all(close(x, y, 1e-9) for x, y in zip(ra, rb))


def test_similar_items_ignores_block_size(spark, sf_small):
    f = tables.factors(spark, sf_small)
    targets = tables.tags(spark, sf_small).select("movie_id")
    _same(recommend.similar_items(f, targets, 10, block_rows=7, decimals=9),
          recommend.similar_items(f.repartition(6), targets, 10, block_rows=4096, decimals=9))
