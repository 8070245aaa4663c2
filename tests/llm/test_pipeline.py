"""The document pipeline on made-up rows."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, rates int"


def write(spark, folder, docs):
    rng = random.Random(2)
    item = " ".join("".join(rng.choices("bcdfgh", k=7)) for _ in range(30))
    spark.createDataFrame([(*d, 7) for d in docs(item)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_cleaned_texts_come_back_with_rates(spark, tmp_path):
    rng = random.Random(3)
    own = ["\n".join(" ".join("".join(rng.choices("aeioulmnst", k=6)) for _ in range(20)) for _ in range(3)) for _ in range(30)]

    def docs(item):
        rows = [(i, f"{t}\nshared line", "en" if i % 2 else "de", "s") for i, t in enumerate(own)]
        return [*rows, rows[3], (50, own[4], "en", "s"), (51, f"{own[0][:40]} {item}", "en", "s"), (52, None, None, None), (53, "", "de", "s")]

    write(spark, tmp_path, docs)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "rates", "rate"]
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == out.count() and rows.keys() == {*range(30), 52}
    assert all(rows[i].text == t and rows[i].rates == 7 and rows[i].rate >= 0 for i, t in enumerate(own))
    assert not rows[52].text


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, lambda item: [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
