"""Token alignment against a plain walk over the bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from reelspark.llm import token_alignment as ta
from reelspark.llm import vocabularies

tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with tokenizers")
A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Made-up texts, with tokenizers' control strings among them.
TEXTS = [None, "", " ", "plain words, twice: plain words", "plain words", "<|endoftext|></s> <unk>", "Zażółć gęślą 中文字 👍🏽\n\n\ttab", "x" * 3001, "antidisestablishmentarianism " * 40, "a▁b", "plain words"]


def walk(text: str, a: vocabularies.Vocabulary, b: vocabularies.Vocabulary) -> tuple | None:
    """A and B ids, links as id pairs, and groups, found byte by byte."""
    data = f" {text}".encode()
    ids = [v.encode([t])[0] for v, t in ((a, f" {text}"), (b, text))]
    if not text or any(v.decode(x) != data for v, x in zip((a, b), ids)):
        return None
    owner = [[i for i, k in enumerate(x) for _ in v.pieces[k]] for v, x in zip((a, b), ids)]
    links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*owner)))]
    groups, seen = [], (0, 0)
    for at in range(1, len(data) + 1):
        if at == len(data) or all(o[at] != o[at - 1] for o in owner):
            upto = tuple(o[at - 1] + 1 for o in owner)
            groups.append(tuple(x[s:e] for x, s, e in zip(ids, seen, upto)))
            seen = upto
    return *ids, links, groups


def test_byte_level_ids_equal_the_tokenizers_own():
    own = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, A))
    own.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert vocabularies.byte_level(os.path.join(FOLDER, A)).encode(texts) == [e.ids for e in own.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 24])
def test_alignment(spark, chunk_bytes):
    a, b = vocabularies.byte_level(os.path.join(FOLDER, A)), vocabularies.sentence_pieces(os.path.join(FOLDER, B))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, chunk int").repartition(2)
    got = {r.doc_id: r.asDict() for r in ta.align(docs, folder=FOLDER, chunk_bytes=chunk_bytes).collect()}
    true = {i: walk(t or "", a, b) for i, t in enumerate(TEXTS)}
    count = Counter(link for x in true.values() if x for link in x[2])
    best = {k: max(n for (_, j), n in count.items() if j == k) for _, k in count}
    assert got.keys() == true.keys() and true[0] is true[1] is true[9] is None
    for i, x in true.items():
        if x is None:
            assert set(got[i].values()) - {i} <= {0, ""}
            continue
        a_ids, b_ids, links, groups = x
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        assert got[i] == {
            "doc_id": i, "n_a": len(a_ids), "n_b": len(b_ids), "n_groups": len(groups), "n_links": len(links),
            "n_group_links": sum(len(g) * len(h) for g, h in groups), "groups": text,
            "n_best": sum(count[k] == best[k[1]] for k in links), "count_sum": sum(count[k] for k in links),
        }
    short = {r.doc_id: r.groups for r in ta.align(docs, folder=FOLDER, digest=True).collect()}
    assert short == {i: r["groups"] and hashlib.sha256(r["groups"].encode()).hexdigest() for i, r in got.items()}


def test_empty_table(spark):
    assert ta.align(spark.createDataFrame([], "doc_id long, text string"), folder=FOLDER).count() == 0


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(ta, "PART_BYTES", 64)
    rng = np.random.default_rng(4)
    a_ends, b_ends = (np.unique(np.r_[rng.choice(np.arange(1, 1000), 300, replace=False), 1000]) for _ in range(2))
    a, b = (np.searchsorted(e, np.arange(1000), "right") for e in (a_ends, b_ends))
    assert list(zip(*(x.tolist() for x in ta.overlap_links(a_ends, b_ends)))) == sorted(set(zip(a.tolist(), b.tolist())))
    a_groups, b_groups = ta.groups_of(a_ends, b_ends)
    left, right = ta.group_matrices(a_groups, b_groups)
    row, column, value = left.times(right)
    assert list(zip(row.tolist(), column.tolist())) == [(i, j) for i, g in enumerate(a_groups) for j in np.flatnonzero(b_groups == g).tolist()]
    assert (value == 1).all() and left.widths(right).sum() == len(row)
