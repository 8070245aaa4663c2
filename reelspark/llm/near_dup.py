"""Near-duplicate documents by SimHash, linked by exact Hamming search.

Two fingerprints that differ in at most ``max_bits`` bits agree on at least
one of ``max_bits + 1`` bands, so each band's value names a shard in which the
pair must meet.  Inside a shard a two-level vantage-point tree does the
search: fingerprints are dealt into rings by their distance from a first
vantage point and ordered by their distance from a second one.  The triangle
inequality bounds both: a partner lies at most ``max_bits`` further from either
point.  Fingerprints that close to their ring's edge also visit the next ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import arrow_schema, cut_lineage, map_batches, utf8

VANTAGE_RING, VANTAGE_ORDER = 0x5B3C6A1DE94F2787, 0x1F2E8D7C35B94A60
RING_WIDTH = 16
FORMAT = "shard long, distance int, fingerprint long"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash over word shingles, repeats included.

    A-Z lower-cased, words split at ASCII white space and joined by a space;
    with fewer words than a shingle has, all of them are one shingle; without
    words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())] or [digest(line, 42)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = np.array(hashes[at : at + 8192], np.uint64)
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *passed: str) -> DataFrame:
    """doc_id, fingerprint and the ``passed`` long columns of every row; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], [fingerprint(t, shingle_words) for t in batch["_text"].to_pylist()], *(batch[c] for c in passed)]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("_text"), *passed)
    return map_batches(rows, run, ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *passed)))


def spanning_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable position for each of ``n`` positions linked by the pairs."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _window_links(shard: np.ndarray, distance: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the window's close pairs connect: one a fingerprint at most.

    The arrays are ordered by shard and distance, so the partners that the
    triangle bound allows follow each fingerprint directly.
    """
    n, step, labels = len(prints), 1, np.arange(len(prints))
    left, found = np.arange(n), []
    while len(left := left[left + step < n]):
        to = left + step
        inside = (shard[to] == shard[left]) & (distance[to] - distance[left] <= max_bits)
        left, to = left[inside], to[inside]
        close = np.bitwise_count((prints[left] ^ prints[to]).view(np.uint64)) <= max_bits
        if close.any():
            found.append(np.stack([left[close], to[close]]))
            if sum(x.shape[1] for x in found) > 500_000:
                labels = spanning_labels(*np.concatenate(found, axis=1), n)
                found = [np.stack([np.arange(n), labels])[:, labels != np.arange(n)]]
        step += 1
    if found:
        labels = spanning_labels(*np.concatenate(found, axis=1), n)
    linked = labels != np.arange(n)
    return prints[linked], prints[labels[linked]]


def _search(max_bits: int):
    schema = arrow_schema("src long, dst long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "distance", "fingerprint")]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if not len(now[0]):
                continue
            src, dst = _window_links(*now, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], schema=schema)
            # Only the last shard's fingerprints within reach can still find a partner.
            open_ = (now[0] == now[0][-1]) & (now[1] >= now[1][-1] - max_bits)
            rest = [x[open_] for x in now]

    return run


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """src and dst fingerprints, enough of them to connect every two distinct
    fingerprints that a chain of close pairs connects."""
    bands = max_bits + 1
    edges = [64 * b // bands for b in range(bands + 1)]
    value = F.col("fingerprint")
    band = [F.shiftrightunsigned(value, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    ring_at = F.bit_count(value.bitwiseXOR(F.lit(VANTAGE_RING)))
    ring = F.floor(ring_at / RING_WIDTH)
    rings = F.when(ring_at % RING_WIDTH >= RING_WIDTH - max_bits, F.array(ring, ring + 1)).otherwise(F.array(ring))
    placed = (
        distinct.select(value, F.posexplode(F.array(*band)).alias("band", "value"), rings.alias("rings"))
        .select("fingerprint", "band", "value", F.explode("rings").alias("ring"))
        .select(
            F.xxhash64("band", "value", "ring").alias("shard"),
            F.bit_count(value.bitwiseXOR(F.lit(VANTAGE_ORDER))).cast("int").alias("distance"),
            "fingerprint",
        )
    )
    dealt = placed.repartition("shard").sortWithinPartitions("shard", "distance")
    return dealt.mapInArrow(_search(max_bits), "src long, dst long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) of every node in ``edges``.

    Alternates large-star and small-star steps, which turn any graph into
    stars in a few rounds, whatever its longest chain.  Only links between
    different fingerprints take part, and each round is written to the shared
    checkpoint folder.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    def star(e: DataFrame) -> DataFrame:
        root = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
        return e.join(root, "src")

    edges = cut_lineage(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst").distinct())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = star(both).where("dst > src").select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct()
        small = star(large)
        small = small.select(F.col("dst").alias("src"), F.col("root").alias("dst")).unionByName(small.select("src", F.col("root").alias("dst")))
        edges = cut_lineage(small.where("src != dst").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))


def _firsts(rows: DataFrame, key: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint of ``rows`` and the smallest ``key`` in its component, as ``first``."""
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min(key).alias("own")))
    roots = components(links(distinct, max_bits))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "own", F.coalesce("root", "fingerprint").alias("root"))
    return placed.join(placed.groupBy("root").agg(F.min("own").alias("first")), "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links, the document's
    own included.  Null and empty texts have fingerprint zero and link like any
    other.  Null ids never name a component unless it has no other id.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words))
    named = _firsts(rows, F.col("doc_id"), max_bits).withColumnRenamed("first", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, and
    the smallest text hash of rows that share it.

    A row without an id stays only if its whole group has none.  Different
    texts may share an id; each is judged by its own group.
    """
    text_hash = F.xxhash64("text")
    rows = cut_lineage(fingerprints(docs.select("doc_id", "text", text_hash.alias("text_hash")), shingle_words, "text_hash"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keep = _firsts(rows, key, max_bits).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", text_hash)
    kept = hashed.join(keep, hashed["doc_id"].eqNullSafe(keep["_id"]) & (hashed["_text_hash"] == keep["_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
