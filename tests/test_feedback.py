"""Feedback parsing, history, windows and trending on made-up log lines."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from reelspark.sources.feedback_log import parse_feedback_log

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Made-up log lines, including broken ones.
LINES = [
    ("2024-03-30.jsonl", '{"ts": "2024-03-30T10:00:00.123456", "userId": "1", "movieId": "10", "action": "list"}'),
    ("2024-03-30.jsonl", '  {"ts": "2024-03-31T00:00:00Z", "userId": "1", "movieId": 11, "action": "click"}  '),
    ("2024-03-31.jsonl", '{"ts": "2024-03-31T12:00:00+00:00", "userId": "u2", "movieId": "tt12", "action": "CLICK"}'),
    ("2024-03-31.jsonl", '{"ts": null, "userId": "2", "movieId": "10", "action": "list"}'),
    ("2024-03-31.jsonl", '{"ts": "not a time", "userId": 3, "movieId": "10", "action": "list", "note": "éè"}'),
    ("2024-03-31.jsonl", '{"ts": "2024-03-31T12:00:00", "userId": true, "movieId": "10"'),
    ("2024-03-31.jsonl", '[1, 2, 3]'),
    ("2024-03-31.jsonl", '"just text"'),
    ("2024-03-31.jsonl", ''),
    ("feedback-old.jsonl", '{"ts": "2023-12-01T00:00:00", "userId": "1", "movieId": "10", "action": "list"}'),
    ("2024-1-5.jsonl", '{"userId": "4", "movieId": "10", "action": "share"}'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line string")


def test_parse_skips_non_objects_and_types_fields(lines):
    ev = {(r.file_name, r.user_id, r.movie_id): r for r in parse_feedback_log(lines).collect()}
    assert len(ev) == 7
    r = ev[("2024-03-30.jsonl", "1", "11")]
    assert r.ts == datetime(2024, 3, 31, 0, 0) and r.day.isoformat() == "2024-03-30"
    assert ev[("2024-03-31.jsonl", "u2", "tt12")].action == "CLICK"
    assert ev[("2024-03-31.jsonl", "3", "10")].ts is None
    assert ev[("2024-03-31.jsonl", "2", "10")].ts is None
    assert ev[("feedback-old.jsonl", "1", "10")].day is None
    assert ev[("2024-1-5.jsonl", "4", "10")].day is None
    assert ev[("2024-03-30.jsonl", "1", "10")].ts == datetime(2024, 3, 30, 10, 0, 0, 123456)


def _brute_user_trending(events, pop, n, b=0.2):
    """Score every rated movie for every user, then cut (the direct definition)."""
    lo, hi = min(pop.values()), max(pop.values())
    ps = {m: (x - lo) / (hi - lo) if hi > lo else x - lo for m, x in pop.items()}
    out = {}
    for u in {e[0] for e in events}:
        own = {}
        for uu, m, w in events:
            if uu == u and w is not None:
                own[m] = own.get(m, 0.0) + w
        ts = {}
        if own:
            lo2, hi2 = min(own.values()), max(own.values())
            ts = {m: (x - lo2) / (hi2 - lo2) if hi2 > lo2 else x - lo2 for m, x in own.items()}
        keys = set(ts) | set(ps)
        scores = sorted(((-((1 - b) * ts.get(m, 0.0) + b * ps.get(m, 0.0)), m) for m in keys))
        out[u] = [(m, -s) for s, m in scores[:n]]
    return out
