"""Readers and writers: raw CSV, staging, artifacts and feedback appends."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from reelspark.sources import csv, feedback_log, staging


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_readers_quoting_and_types(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ratings = _write(os.path.join(d, "ratings.csv"),
                     "userId,movieId,rating,timestamp\n1,10,4.5,100\n2,10,abc,101\n,11,3.0,102\n3,4294967301,2.0,\n")
    movies = _write(os.path.join(d, "movies.csv"),
                    'movieId,title,genres\n10,"Heat, The (1995)",Action|Crime\n11,"Say ""Hi"" (2001)",Comedy\n12,Café (1999),Drama\n')
    links = _write(os.path.join(d, "links.csv"), "movieId,imdbId,tmdbId\n10,0012345,99\n11,0000001,\n")
    r = sorted(tuple(x) for x in csv.read_ratings_csv(spark, ratings).collect())
    assert r == [(1, 10, 4.5, 100), (3, 4294967301, 2.0, None)]
    assert csv.read_ratings_csv(spark, ratings, require_ts=True).count() == 1
    m = {x.movie_id: x.title for x in csv.read_movies_csv(spark, movies).collect()}
    assert m == {10: "Heat, The (1995)", 11: 'Say "Hi" (2001)', 12: "Café (1999)"}
    lk = {x.movie_id: (x.imdb_id, x.tmdb_id) for x in csv.read_links_csv(spark, links).collect()}
    assert lk == {10: ("0012345", 99), 11: ("0000001", None)}


def test_stage_dataset_requires_all_inputs(spark, sf_small):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = {"ratings": "movie_ratings", "movies": "movies", "tags": "movie_tags", "links": "movie_links"}
    sources = {k: os.path.join(sf_small, f"{v}.parquet") for k, v in names.items()}
    sources["links"] = os.path.join(sf_small, "missing.parquet")
    readers = {k: (lambda s, p: s.read.parquet(p)) for k in names}
    with pytest.raises(FileNotFoundError):
        staging.stage_dataset(spark, sources, readers, os.path.join(dst, "out"))
    assert not os.path.exists(os.path.join(dst, "out"))


def test_append_feedback_round_trip(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_dir = os.path.join(d, "log")
    # Made-up submissions: valid, numeric id (rejected), missing action (rejected), not an object (ignored).
    subs = spark.createDataFrame([
        ("x", '{"userId": "7", "movieId": "70", "action": "share"}'),
        ("x", '{"userId": "7", "movieId": 71, "action": "list"}'),
        ("x", '{"userId": "7", "movieId": "72"}'),
        ("x", "[1]"),
    ], "file_name string, line string")
    now = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)
    counts = feedback_log.append_feedback(subs, log_dir, now).collect()[0]
    assert (counts.accepted, counts.rejected) == (1, 2)
    feedback_log.append_feedback(subs, log_dir, now).collect()
    back = feedback_log.parse_feedback_log(feedback_log.read_feedback_dir(spark, log_dir)).collect()
    assert len(back) == 2
    assert {(r.file_name, str(r.day), str(r.ts), r.user_id, r.movie_id, r.action) for r in back} == {
        ("2024-04-01.jsonl", "2024-04-01", "2024-04-01 12:00:00", "7", "70", "share")}


def test_append_feedback_reads_submissions_once(spark):
    log_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "log")
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    # Made-up submissions; every third lacks its action.
    lines = [("x", '{"userId": "%d", "movieId": "1"%s}' % (i, ', "action": "list"' * (i % 3 > 0))) for i in range(30)]
    subs = spark.createDataFrame(spark.sparkContext.parallelize(lines, 4).map(count), "file_name string, line string")
    counts = feedback_log.append_feedback(subs, log_dir, datetime(2024, 4, 1, tzinfo=timezone.utc)).collect()
    assert [tuple(r) for r in counts] == [(20, 10)] and read.value == 30
    assert feedback_log.read_feedback_dir(spark, log_dir).count() == 20
