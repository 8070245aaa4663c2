"""Align two tokenizers' tokens of the same texts, and count which ids meet.

Each tokenizer gives a sparse matrix of its tokens by the text's bytes.  The
product of one with the other's transpose links the tokens that share bytes.
Bytes where tokens of both end cut a text into groups; matrices of tokens by
groups give the links between all tokens of a group in the same way.

Statistics over all texts are looked up by chunk: a chunk of documents asks once
for each pair of ids it holds, so a pair that every document has stays cheap.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.llm.common import arrow_schema, cut_lineage
from reelspark.llm.vocabularies import Vocabulary, byte_level, sentence_pieces

PART_BYTES = 1 << 20  # text that is tokenized, and bytes that are multiplied, at once
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


@dataclass
class Sparse:
    """A matrix of ones by rows: row i has ``columns[starts[i]:starts[i + 1]]``, ascending."""

    starts: np.ndarray
    columns: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, n_columns: int) -> Sparse:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=n_columns)
        return Sparse(np.concatenate([[0], np.cumsum(counts)]), self.rows()[order])

    def widths(self, other: Sparse) -> np.ndarray:
        """How many entries of ``other`` each entry meets in a product."""
        return np.diff(other.starts)[self.columns]

    def times(self, other: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries, row by row.

        Each entry of a row adds the row of ``other`` that it points to.
        Tokens and groups follow each other, so equal entries are neighbours.
        """
        widths = self.widths(other)
        row = np.repeat(self.rows(), widths)
        first = np.repeat(other.starts[self.columns] - (np.cumsum(widths) - widths), widths)
        column = other.columns[first + np.arange(len(row))]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])]) if len(row) else np.arange(0)
        return row[new], column[new], np.diff(np.r_[new, len(row)])


def by_bytes(ends: np.ndarray, start: int = 0) -> Sparse:
    """Tokens by bytes, of tokens that follow each other from byte ``start`` on."""
    return Sparse(np.concatenate([[0], ends - start]), np.arange(ends[-1] - start if len(ends) else 0))


def by_groups(groups: np.ndarray) -> Sparse:
    """Tokens by groups, of tokens in the given groups."""
    return Sparse(np.arange(len(groups) + 1), groups)


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token; both must end at the same byte."""
    at = np.searchsorted(b_ends, a_ends)
    closes_a = b_ends[at] == a_ends
    closes_b = np.zeros(len(b_ends), bool)
    closes_b[at[closes_a]] = True
    return np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens that share bytes.

    Long texts are multiplied in parts, cut where both have a token's end.
    """
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    cuts = common[np.unique(np.searchsorted(common, np.arange(PART_BYTES, common[-1] if len(common) else 0, PART_BYTES)))]
    found, start, a_at, b_at = [], 0, 0, 0
    for cut in [*cuts.tolist(), *common[-1:].tolist()]:
        a_to, b_to = np.searchsorted(a_ends, cut, "right"), np.searchsorted(b_ends, cut, "right")
        if cut > start:
            a, b, _ = by_bytes(a_ends[a_at:a_to], start).times(by_bytes(b_ends[b_at:b_to], start).transposed(cut - start))
            found.append((a + a_at, b + b_at))
        start, a_at, b_at = cut, a_to, b_to
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.arange(0), np.arange(0))


def group_matrices(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[Sparse, Sparse]:
    """A tokens by groups, and groups by B tokens; their product links all tokens of a group."""
    return by_groups(a_groups), by_groups(b_groups).transposed(int(a_groups[-1]) + 1)


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: A ids, then B ids, in order."""

    def __init__(self, n_ids: int):
        self.n_ids = n_ids
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(n_ids)]

    def __call__(self, a_ids: np.ndarray, b_ids: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> bytes:
        n_groups = int(a_groups[-1]) + 1
        a_to, b_to = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (a_groups, b_groups))
        marked = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_marks[a_to - 1], b_marks[b_to - 1] = self.n_ids, 2 * self.n_ids
        b_before = np.r_[0, b_to[:-1]]
        marked[np.arange(len(a_ids)) + b_before[a_groups]] = a_ids + a_marks
        marked[np.arange(len(b_ids)) + a_to[b_groups]] = b_ids + b_marks
        return b"".join(map(self.written.__getitem__, marked.tolist()))[:-1]


class Chunk:
    """Documents' results, and how often each document links each pair of ids."""

    def __init__(self, a: Vocabulary, b: Vocabulary, write: GroupText, digest: bool):
        self.a, self.b, self.write, self.digest = a, b, write, digest
        self.size, self.docs, self.pairs, self.times = 0, [], [], []

    def add(self, doc_ids: list[int], texts: list[str]) -> None:
        encoded = zip(doc_ids, texts, self.a.encode([f" {t}" for t in texts]), self.b.encode(texts))
        for doc_id, text, a_ids, b_ids in encoded:
            data = f" {text}".encode()
            self.size += len(data)
            if not text or self.a.decode(a_ids) != data or self.b.decode(b_ids) != data:
                self.docs.append((doc_id, 0, 0, 0, 0, 0, ""))
                self.pairs.append(np.arange(0))
                self.times.append(np.arange(0))
                continue
            a_ids, b_ids = np.array(a_ids), np.array(b_ids)
            a_ends, b_ends = np.cumsum(self.a.lengths[a_ids]), np.cumsum(self.b.lengths[b_ids])
            a_groups, b_groups = groups_of(a_ends, b_ends)
            groups = self.write(a_ids, b_ids, a_groups, b_groups)
            by_a, by_b = group_matrices(a_groups, b_groups)
            n_group_links = int(by_a.widths(by_b).sum())  # the product itself can be large
            a_at, b_at = overlap_links(a_ends, b_ends)
            pairs, times = np.unique(a_ids[a_at] << 32 | b_ids[b_at], return_counts=True)
            groups = hashlib.sha256(groups).hexdigest() if self.digest else groups.decode()
            self.docs.append((doc_id, len(a_ids), len(b_ids), int(a_groups[-1]) + 1, len(a_at), n_group_links, groups))
            self.pairs.append(pairs)
            self.times.append(times)

    def to_batch(self) -> pa.RecordBatch:
        sizes = [len(p) for p in self.pairs]
        pairs, slots = np.unique(np.concatenate(self.pairs), return_inverse=True)
        times = np.concatenate(self.times)
        # Slots ascend within a document, so their steps are small and compress well.
        steps = np.diff(slots, prepend=0).astype(np.int32)
        matrix = [packed(x) for x in (np.array(sizes, np.int32), steps, times.astype(np.int32))]
        totals = np.bincount(slots, times, minlength=len(pairs)).astype(np.int64)
        columns = [[list(c)] for c in zip(*self.docs)] + [[pairs], [totals], [matrix]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CHUNKS)], schema=CHUNKS)


LONGS = pa.list_(pa.int64())
CHUNKS = pa.schema(
    [("doc_id", LONGS), *((c, LONGS) for c in COUNTS), ("groups", pa.list_(pa.string())), ("pairs", LONGS), ("totals", LONGS), ("matrix", pa.list_(pa.binary()))]
)
CHUNKS_DDL = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, n_group_links array<long>, groups array<string>, pairs array<long>, totals array<long>, matrix array<binary>"


def packed(values: np.ndarray) -> bytes:
    """32-bit values, compressed with equal bytes side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T).tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _tokenize(load: Callable[[], tuple[Vocabulary, Vocabulary]], digest: bool, chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load()
        write = GroupText(max(len(a.pieces), len(b.pieces)))
        chunk = Chunk(a, b, write, digest)
        for batch in batches:
            sizes = np.diff(np.cumsum([0, *(len(t.as_py() or "") for t in batch["text"])]) // PART_BYTES).nonzero()[0] + 1
            for at, to in zip([0, *sizes.tolist()], [*sizes.tolist(), batch.num_rows]):
                part = batch.slice(at, to - at)
                chunk.add(part["doc_id"].to_pylist(), [t or "" for t in part["text"].to_pylist()])
                if chunk.size >= chunk_bytes:
                    yield chunk.to_batch()
                    chunk = Chunk(a, b, write, digest)
        if chunk.docs:
            yield chunk.to_batch()

    return run


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, n_best long, count_sum long"


def _sum_up(chunks: pa.Table, pairs: pa.Table) -> pa.Table:
    row = chunks.to_pylist()[0]
    count, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    slot = pairs["slot"].to_numpy()
    count[slot], best[slot] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    sizes, steps, times = (unpacked(m).astype(np.int64) for m in row["matrix"])
    slots, doc = np.cumsum(steps), np.repeat(np.arange(len(sizes)), sizes)
    n_best, count_sum = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    np.add.at(n_best, doc, times * best[slots])
    np.add.at(count_sum, doc, times * count[slots])
    return pa.table([*(row[c] for c in ("doc_id", *COUNTS, "groups")), n_best, count_sum], schema=arrow_schema(RESULT))


def align(docs: DataFrame, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model", folder: str | None = None, digest: bool = False, chunk_bytes: int = 1 << 24) -> DataFrame:
    """How the tokens of a byte-level BPE (``a``) and a SentencePiece model (``b``) align in each text.

    Per row of ``docs``: n_a and n_b tokens, n_groups, n_links (A and B tokens
    that share bytes), n_group_links (A and B tokens that share a group),
    groups (`GroupText`, or its SHA-256 with ``digest``),
    count_sum (over the links: how often all texts link that pair of ids) and
    n_best (links whose pair is the commonest of its B id, ties included).
    Texts that are null or empty, or that either tokenizer alters, have no
    tokens: zeros and empty groups.  Other columns are ignored.

    The files are in ``folder``, by default the one that each machine's
    TOKENIZER_DIR names.
    """

    def load() -> tuple[Vocabulary, Vocabulary]:
        at = folder or os.environ["TOKENIZER_DIR"]
        return byte_level(os.path.join(at, a)), sentence_pieces(os.path.join(at, b))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    chunks = cut_lineage(texts.mapInArrow(_tokenize(load, digest, chunk_bytes), CHUNKS_DDL)).withColumn("chunk", F.monotonically_increasing_id())
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "totals")).alias("slot", "x")).select("chunk", "slot", "x.pairs", "x.totals")
    counted = asked.groupBy("pairs").agg(F.sum("totals").alias("count"))
    top = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(2**32 - 1))))
    counted = counted.select("pairs", "count", (F.col("count") == top).cast("long").alias("best"))
    answers = asked.select("chunk", "slot", "pairs").join(counted, "pairs").select(F.col("chunk").alias("of"), "slot", "count", "best")
    waiting = chunks.select("chunk", "doc_id", *COUNTS, "groups", "matrix")
    return waiting.groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(_sum_up, RESULT)
