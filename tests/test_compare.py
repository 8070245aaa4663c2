"""Movies liked together, and the comparison of recommenders, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelspark.operators import prepare, together


@pytest.fixture(scope="module")
def rows():
    """Made-up ratings; user 0 has more than all others together, many on one day."""
    rng = np.random.default_rng(3)
    users = np.where(rng.random(3000) < 0.6, 0, rng.integers(1, 60, 3000))
    movies = np.minimum(rng.geometric(0.02, 3000), 150)
    times = rng.integers(0, 5, 3000) * 86400 + rng.integers(0, 50, 3000)
    return [(int(u), int(m), float(r), int(t)) for u, m, r, t in zip(users, movies, rng.integers(1, 11, 3000) / 2, times)]


@pytest.fixture(scope="module")
def ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").repartition(5)


@pytest.mark.parametrize("split", [7, 2000])
def test_liked_together(spark, rows, ratings, split):
    liked = defaultdict(set)
    for u, m, *_ in rows:
        liked[m].add(u)
    liked = {m: u for m, u in liked.items() if len(u) >= 5}
    want = {}
    for a in liked:
        scored = [(-round(len(liked[a] & liked[b]) / math.sqrt(len(liked[a]) * len(liked[b])), 9), b) for b in liked if b != a and liked[a] & liked[b]]
        want |= {(a, k): (b, -s) for k, (s, b) in enumerate(sorted(scored)[:4], 1)}
    got = together.liked_together(ratings.select("user_id", "movie_id").distinct(), 4, 5, split)
    assert {(r.target_id, r["rank"]): (r.movie_id, r.score) for r in got.collect()} == want


def test_only_the_best_pairs_are_shuffled(ratings, capsys):
    together.liked_together(ratings.select("user_id", "movie_id").distinct(), 4, 5).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(target_id" in plan
    assert not re.search(r"hashpartitioning\(target_id#\w+, movie_id", plan)


def latest(rows):
    own, train, test = defaultdict(list), [], []
    for u, m, r, t in rows:
        own[u].append((t, m, r))
    for u, mine in own.items():
        cut = len(mine) - len(mine) // 5
        train += [(u, m, r, t) for t, m, r in sorted(mine)[:cut]]
        test += [(u, m, r, t) for t, m, r in sorted(mine)[cut:]]
    return train, test


def test_latest_rows_are_held_out(rows, ratings):
    got = prepare.split_latest(ratings).collect()
    train, test = latest(rows)
    assert Counter(tuple(r)[:4] for r in got if not r.held_out) == Counter(as_columns(got, train))
    assert Counter(tuple(r)[:4] for r in got if r.held_out) == Counter(as_columns(got, test))


def as_columns(got, rows):
    place = {"user_id": 0, "movie_id": 1, "rating": 2, "ts": 3}
    return [tuple(row[place[c]] for c in got[0].__fields__[:4]) for row in rows]
