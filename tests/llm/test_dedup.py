"""Deduplication against brute force, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from reelspark.llm import exact_dedup, line_dedup, near_dup
from reelspark.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, n_lines string, _chunk int"


def table(spark, texts, parts=3):
    """Documents with ids from 1, and extra columns whose names operators use inside."""
    return spark.createDataFrame([(i + 1, t, "x", 7) for i, t in enumerate(texts)], SCHEMA).repartition(parts)


def test_perfect_hash_fills_all_slots_and_refuses_repeats():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    high[:10] = 5  # keys that share a half
    h = PerfectHash.from_bytes(*PerfectHash.build(high, low).to_bytes())
    assert sorted(h.slots(high, low)) == list(range(5000))
    assert len(PerfectHash.build(high[:0], low[:0]).slots(high, low)) == 5000
    with pytest.raises(ValueError):
        PerfectHash.build(high[[0, 0]], low[[0, 0]])


def test_common_lines(spark):
    texts = [None, "", "\n", " Menu \nown", "MENU\nmenu", "\tmenu\r\nÜber", "über\nmenu", "long " * 50_000 + "\nmenu", "menu"] + ["same\nrow"] * 3
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(table(spark, texts), min_docs=3, chunk_docs=2, shard_lines=3).collect()}
    seen = Counter(k for t in texts for k in {x.strip().lower() for x in (t or "").split("\n")})
    common = {"menu", "same", "row"}
    assert all(seen[k] >= 3 for k in common)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if x.strip(" \t\r").lower() not in common]
        assert got[i + 1] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_keeps_columns_and_empty_tables(spark):
    out = line_dedup.drop_common_lines(table(spark, []))
    assert out.columns == ["doc_id", "text", "_chunk", "n_lines", "n_dropped"] and out.count() == 0


def test_exact_duplicates(spark):
    texts = ["a b", "ab", " a  b ", "AB", None, "", " ", "x" * 300_000, "x" * 300_000, "é"]
    rows = {r.doc_id: r for r in exact_dedup.mark_duplicates(table(spark, texts), shard_digests=2).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {1: 3, 2: 3, 3: 3, 4: 4, 5: 7, 6: 7, 7: 7, 8: 8, 9: 8, 10: 10}
    assert [rows[i].group_size for i in (1, 4, 5, 8)] == [3, 1, 3, 2]
    assert rows[10].text_sha256 == hashlib.sha256("é".encode()).hexdigest()
    assert exact_dedup.mark_duplicates(table(spark, [])).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows_and_respect_history(spark):
    same = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t")], "doc_id long, text string")
    assert sum(r.kept for r in exact_dedup.mark_duplicates(same).collect()) == 1
    new = table(spark, ["known", "new", "n e w", "other"])
    old = spark.createDataFrame([(90, "kno wn")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.mark_duplicates(new, old).collect()}
    assert got == {1: (90, False), 2: (3, False), 3: (3, True), 4: (4, True)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts = [None, "", "one", "ONE", "one two"] + base
    for b in base[:6]:
        for _ in range(5):
            w = b.split()
            w[rng.randrange(400)] = "changed"
            texts.append(" ".join(w))
    got = {r.doc_id: r for r in near_dup.near_duplicates(table(spark, texts)).collect()}
    prints = [near_dup.fingerprint((t or "").encode(), 3) & (2**64 - 1) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i in range(len(texts)):
            for j in range(len(texts)):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    root[i] = min(root[i], root[j])
    assert {i: r.component_id for i, r in got.items()} == {i + 1: r + 1 for i, r in enumerate(root)}
    kept = near_dup.keep_representatives(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r + 1 for r in root})
    assert near_dup.near_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "first text"), (1, "another one"), (1, "another one"), (2, "first text"), (None, "without id"), (None, "Without ID"), (None, "first text"), (3, None), (None, "")]
    kept = near_dup.keep_representatives(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [(0, "without id"), (1, "another one"), (1, "first text"), (3, "")]


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "src long, dst long")
    got = {r.node: r.root for r in near_dup.components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}
