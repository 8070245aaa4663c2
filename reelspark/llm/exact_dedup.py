"""Exact deduplication against an index of digests seen before.

The distinct digests of the history are dealt into shards, each a minimal
perfect hash whose slots hold the full 32-byte digest, the locator of the row
that stays and the size of its group.  A row's digest picks a slot and is
compared byte for byte with the digest there; members take the slot's winner,
rows that aren't in the history are grouped among themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import cut_lineage, map_batches, utf8
from reelspark.llm.perfect_hash import PerfectHash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOCATOR = ("best_row", "keep_id", "group_size")


def _digest(batch: pa.RecordBatch) -> list:
    digests, lengths = [], []
    for text in batch["_text"].to_pylist():
        digests.append(hashlib.sha256(text.translate(None, WHITE_SPACE)).digest())
        lengths.append(len(text.decode()))
    return [batch["row"], batch["doc_id"], digests, lengths]


def digest_rows(docs: DataFrame) -> DataFrame:
    """One small row per document: a row number, its id, the digest of its text
    without ASCII white space, and the text's code points.  Written once, so
    row numbers hold if an executor is lost."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("_text"))
    return cut_lineage(map_batches(rows, _digest, "row long, doc_id long, digest binary, n_chars long"))


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest the row that stays: most code points, then smallest id (null last), then first row."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("best")
    return rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("group_size")).select("digest", F.col("best.row").alias("best_row"), F.col("best.doc_id").alias("keep_id"), "group_size")


def _halves(digests: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    full = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)
    return full, full[:, 0], full[:, 1]


def _build_shard(winners: pa.Table) -> pa.Table:
    full, high, low = _halves(winners["digest"])
    table = PerfectHash.build(high, low)
    order = np.argsort(table.slots(high, low))
    sizes, bits = table.to_bytes()
    out = {"shard": winners["shard"][:1], "sizes": [sizes], "bits": [bits], "digests": [full[order].tobytes()]}
    out |= {c: [winners[c].take(pa.array(order)).to_pylist()] for c in LOCATOR}
    return pa.table(out, schema=pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in ("sizes", "bits", "digests")), *((c, pa.list_(pa.int64())) for c in LOCATOR)]))


def _look_up(probes: pa.Table, shard: pa.Table) -> pa.Table:
    probes = probes.select(["part", "digest"])
    if not probes.num_rows or not shard.num_rows:
        return probes.slice(0, 0).append_column(LOCATOR[0], pa.array([], pa.int64())).append_column(LOCATOR[1], pa.array([], pa.int64())).append_column(LOCATOR[2], pa.array([], pa.int64()))
    full, high, low = _halves(probes["digest"])
    slot = PerfectHash.from_bytes(shard["sizes"][0].as_py(), shard["bits"][0].as_py()).slots(high, low)
    held = np.frombuffer(shard["digests"][0].as_py(), np.uint64).reshape(-1, 4)
    member = (slot >= 0) & (held[slot] == full).all(axis=1)
    out, at = probes.filter(pa.array(member)), pa.array(slot[member])
    for c in LOCATOR:
        out = out.append_column(c, shard[c].combine_chunks().flatten().take(at))
    return out


def mark_duplicates(docs: DataFrame, history: DataFrame | None = None, shard_digests: int = 250_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical without ASCII white space; a null
    text counts as empty.  ``history`` holds the documents whose texts are
    known already; by default it is ``docs`` itself, and every group is judged
    as a whole.  A text in the history points at the history's winner; other
    texts are grouped among themselves.  The winner has the most code points,
    then the smallest id, and of repeated rows exactly one is kept.  With a
    separate history no row of ``docs`` that repeats it is kept.  Other columns
    are ignored.
    """
    rows = digest_rows(docs)
    known = rows if history is None else digest_rows(history)
    shards = max(1, -(-known.count() // shard_digests))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    index = _winners(known).select("*", shard).groupBy("shard").applyInArrow(
        _build_shard, "shard long, sizes binary, bits binary, digests binary, best_row array<long>, keep_id array<long>, group_size array<long>"
    )
    # A digest is looked up once for each part of the input, so a text that a
    # third of all rows repeat costs a few lookups.
    part = F.shiftright("row", 33).alias("part")
    rows = rows.withColumn("part", part)
    probes = rows.select("part", "digest").distinct().select("*", shard)
    found = probes.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_look_up, "part long, digest binary, best_row long, keep_id long, group_size long")
    judged = rows.join(found, ["part", "digest"], "left")
    if history is None:
        kept = F.col("row") == F.col("best_row")
    else:
        judged = cut_lineage(judged)
        new = judged.filter(F.col("best_row").isNull()).drop(*LOCATOR)
        own = new.join(_winners(new), "digest").withColumn("kept", F.col("row") == F.col("best_row"))
        judged = judged.filter(F.col("best_row").isNotNull()).withColumn("kept", F.lit(False)).unionByName(own)
        kept = F.col("kept")
    return judged.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
