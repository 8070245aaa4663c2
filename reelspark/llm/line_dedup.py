"""Remove lines that many documents share.

Distinct line hashes are dealt into shards.  Each shard holds a minimal
perfect hash over its lines plus two compact arrays, a fingerprint and a
document count per slot.  Documents travel in chunks: a chunk probes each of
its distinct lines once, whatever number of its documents hold the line, and
gets back only the hashes of the lines to drop.  A line found in a third of
all documents therefore costs one probe a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.llm.common import cut_lineage, map_batches, utf8
from reelspark.llm.perfect_hash import PerfectHash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
OUTPUTS = ("n_lines", "n_dropped")


def line_keys(text: bytes) -> list[bytes]:
    """Every line's key: ASCII white space stripped, A-Z lower-cased."""
    return [line.strip(WHITE_SPACE) for line in text.lower().split(b"\n")]


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    flat = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return flat[:, 0], flat[:, 1]


def _distinct_lines(min_chars: int):
    def run(batch: pa.RecordBatch) -> list:
        chunks, digests = [], []
        for chunk, text in zip(batch["_chunk"].to_pylist(), batch["_text"].to_pylist()):
            for key in set(line_keys(text)):
                if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                    chunks.append(chunk)
                    digests.append(xxhash.xxh3_128_digest(key))
        return [chunks, *_halves(digests)]

    return run


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    table = PerfectHash.build(high, low)
    slot = table.slots(high, low)
    prints, counts = np.zeros(len(slot), np.uint32), np.zeros(len(slot), np.uint32)
    prints[slot] = low.astype(np.uint32)
    counts[slot] = np.minimum(lines["n_docs"].to_numpy(), 2**32 - 1)
    sizes, bits = table.to_bytes()
    return pa.table(
        {"shard": lines["shard"][:1], "sizes": [sizes], "bits": [bits], "prints": [prints.tobytes()], "counts": [counts.tobytes()]},
        schema=pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in ("sizes", "bits", "prints", "counts"))]),
    )


def _probe_shard(min_docs: int):
    def run(probes: pa.Table, shard: pa.Table) -> pa.Table:
        probes = probes.select(["_chunk", "high", "low"])
        if not probes.num_rows or not shard.num_rows:
            return probes.slice(0, 0)
        row = {c: shard[c][0].as_py() for c in ("sizes", "bits", "prints", "counts")}
        table = PerfectHash.from_bytes(row["sizes"], row["bits"])
        high, low = (probes[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        slot = table.slots(high, low)
        known = np.frombuffer(row["prints"], np.uint32)[slot] == low.astype(np.uint32)
        often = np.frombuffer(row["counts"], np.uint32)[slot] >= min_docs
        return probes.filter(pa.array((slot >= 0) & known & often))

    return run


def _drop_lines(docs: pa.Table, dropped: pa.Table) -> pa.Table:
    halves = np.column_stack([dropped[c].to_numpy() for c in ("high", "low")]).astype(np.int64)
    gone = {row.tobytes() for row in halves}
    texts, n_lines, n_dropped = [], [], []
    for text in docs["_text"].to_pylist():
        lines = text.split(b"\n")
        kept = [x for x, key in zip(lines, line_keys(text)) if xxhash.xxh3_128_digest(key) not in gone] if gone else lines
        texts.append(b"\n".join(kept).decode())
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    out = docs.select(["_row"]).append_column("text", pa.array(texts, pa.string()))
    return out.append_column("n_lines", pa.array(n_lines, pa.int64())).append_column("n_dropped", pa.array(n_dropped, pa.int64()))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, chunk_docs: int = 2000, chunk_bytes: int = 1 << 24, shard_lines: int = 250_000
) -> DataFrame:
    """``docs`` with every line removed whose key at least ``min_docs`` rows share.

    A key is the line without surrounding ASCII white space, A-Z lower-cased;
    keys under ``min_chars`` code points (blank lines, by default) always stay.
    A null or empty text is one empty line and comes back as empty text.
    Repeated rows count as documents of their own.  Other columns pass
    through, whatever their type; ``n_lines`` (before dropping) and
    ``n_dropped`` are added and replace columns of those names.

    A chunk has about ``chunk_docs`` documents, fewer if they are long: a task
    holds one chunk's texts, about ``chunk_bytes``, at a time.
    """
    docs = docs.drop(*OUTPUTS)
    n_docs, n_bytes = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chunks = max(1, -(-n_docs // chunk_docs), -(-n_bytes // chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("_chunk")

    lines = map_batches(docs.select(chunk, utf8("text").alias("_text")), _distinct_lines(min_chars), "_chunk long, high long, low long")
    probes = cut_lineage(lines.groupBy("_chunk", "high", "low").agg(F.count(F.lit(1)).alias("n")))
    shards = max(1, -(-probes.count() // shard_lines))
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    counted = probes.groupBy("high", "low").agg(F.sum("n").alias("n_docs"))
    index = counted.select("*", shard).groupBy("shard").applyInArrow(_build_shard, "shard long, sizes binary, bits binary, prints binary, counts binary")
    dropped = probes.select("_chunk", "high", "low", shard).groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_probe_shard(min_docs), "_chunk long, high long, low long")

    others = [c for c in docs.columns if c.lower() != "text"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"), chunk, utf8("text").alias("_text"))
    schema = T.StructType([packed.schema["_row"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    cleaned = packed.groupBy("_chunk").cogroup(dropped.groupBy("_chunk")).applyInArrow(_drop_lines, schema)
    order = [F.col("text") if c.lower() == "text" else F.col(f"_row.`{c}`") for c in docs.columns]
    return cleaned.select(*order, *OUTPUTS)
