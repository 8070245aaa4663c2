"""Spelling variants against brute force, on words that the tests make up."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from reelspark.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, stem: str = "") -> list[str]:
    rng = random.Random(seed)
    words = {stem + "".join(rng.choices("abcdé", k=rng.randint(5, 9))) for _ in range(60)}
    for w in list(words):
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + rng.choice("abcdé") + w[i:], w[:i] + "z" + w[i + 1 :], w + "s"}
    return sorted(w for w in words if len(w) >= 6)


def test_index_finds_all_pairs():
    words = [*made_up_words(1), "x" * 5000, "x" * 4999, "x" * 2500 + "y" + "x" * 2499]
    found = [(words[a], words[b]) for part in spelling.PositionIndex(words).pairs() for a, b in zip(*part)]
    assert len(found) == len(set(found))
    assert set(found) == {p for p in permutations(words, 2) if one_letter_apart(*p)}


@pytest.mark.parametrize("shard_letters", [150, 65_536])
def test_near_words_across_shards_and_blocks(spark, shard_letters):
    words = made_up_words(2) + made_up_words(3, stem="prefix")  # half of them share their first half
    table = spark.createDataFrame([(w, i, 1) for i, w in enumerate(words)], "word string, n long, shard int").repartition(4)
    rows = spelling.near_words(table, shard_letters).collect()
    assert len(rows) == len({(r.word, r.near) for r in rows})
    assert {(r.word, r.near, r.near_n) for r in rows} == {(a, b, words.index(b)) for a, b in permutations(words, 2) if one_letter_apart(a, b)}


def test_variants(spark):
    texts = ["Wonderful! " * 130, "wonderfull WONDERFUL " * 26, "wonderfuls-" * 26, "wondrful," * 5 + "wondrfull " * 5, None, "", "Éclairs éclairs " * 5, "short " * 9, "rarely " * 4]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(docs).collect()}
    assert got == {
        "wonderful": (None, "wonderful", 156, 3, None),
        "wonderfull": ("wonderful", "wonderful", 26, 3, 156),
        "wonderfuls": ("wonderful", "wonderful", 26, 2, 156),
        "wondrful": ("wonderful", "wonderful", 5, 2, 156),
        "wondrfull": ("wonderfull", "wonderful", 5, 2, 26),
        "Éclairs": (None, "Éclairs", 5, 1, None),
        "éclairs": (None, "éclairs", 5, 1, None),
    }


def test_tables_without_frequent_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([("just once",), (None,)], "text string")).count() == 0
