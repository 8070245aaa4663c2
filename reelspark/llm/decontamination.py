"""Find documents that contain benchmark items, even in another order.

Documents and items are read as words.  Runs of ``min_match`` words that an
item has are seeds; a bit map of all items' seeds picks the few words of each
document that can match at all.  Documents and items that share seeds are
compared by greedy string tiling: the longest common runs are marked first,
found by running Karp-Rabin hashes, and no word is marked twice.  The share of
an item's words under tiles is its coverage.

An item that is covered well enough shares several seeds with the document, so
its seeds that most other items have too can be left out of the search.  That
keeps phrases like "which of the following is" from pairing all documents with
all items that have them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.common import cut_lineage, map_batches, utf8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PIECE = 1 << 18
MAX_BITS = 1 << 30

# ASCII letters, digits and the bytes of all other characters make words.
_TABLE = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
# Beyond ASCII, punctuation, symbols and spaces part words.
_BREAKS = re.compile("[%s]+" % "".join(c for c in map(chr, range(128, 0xD800)) if unicodedata.category(c)[0] in "PSZ") + "|[\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
# Scripts written without spaces, in which each character counts as a word:
# Thai to Lao, Burmese, Khmer, kana, Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(_PIECE + 1, base)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word in lower case, by polynomial prefix sums over the bytes."""
    if text.isascii():
        text = text.lower()
    else:
        text = _UNSPACED.sub(r" \g<0> ", _BREAKS.sub(" ", text.decode().lower())).encode()
    out, at = [], 0
    while at < len(text):
        b = _TABLE[np.frombuffer(text, np.uint8, count=min(_PIECE, len(text) - at), offset=at)]
        if at + len(b) < len(text) and len(breaks := np.flatnonzero(b == 0)):
            b = b[: breaks[-1] + 1]
        inside = np.concatenate([[False], b > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(b * _UP[: len(b)], dtype=np.uint64)])
        starts, ends = edges[::2], edges[1::2]
        out.append((sums[ends] - sums[starts]) * _DOWN[starts])
        at += len(b)
    return _mix(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        out = out * _BASE + words[k : k + n]
    return _mix(out)


def seeds_of(words: np.ndarray, min_match: int) -> np.ndarray:
    """Hash of every run of ``min_match`` words; fewer words make one run."""
    return windows(words, min(min_match, max(1, len(words))))


def _rare_seeds(items: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """The seeds by which each item is searched: all but its commonest ones.

    A seed covers at most ``min_match`` words, so coverage takes a least number
    of shared seeds.  One fewer can be left out without losing a match.
    """
    seeds = items.select("item", F.size("item_words").alias("n_words"), F.explode("seeds").alias("seed")).groupBy("item", "n_words", "seed").agg(F.count("*").alias("times"))
    seeds = seeds.join(seeds.groupBy("seed").agg(F.count("*").alias("n_items")), "seed")
    common_first = Window.partitionBy("item").orderBy(F.desc("n_items"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    needed = F.ceil(F.col("n_words") * min_coverage / min_match - 1e-9)
    return seeds.withColumn("so_far", F.sum("times").over(common_first)).where(F.col("so_far") >= needed).select("item", "seed")


def tile(item: list[int], text: list[int], min_match: int) -> int:
    """Words of ``item`` that greedy string tiling covers with runs of ``text``."""
    free_item, free_text = [True] * len(item), [w != 0 for w in text]
    size = max(min_match, len(item))
    while True:
        # Scan for common runs of unmarked words, at least as long as the search length.
        at = defaultdict(list)
        for t, h in _free_windows(text, free_text, size):
            at[h].append(t)
        found, longest = [], 0
        for p, h in _free_windows(item, free_item, size):
            for t in at.get(h, ()):
                if p and t and free_item[p - 1] and free_text[t - 1] and item[p - 1] == text[t - 1]:
                    continue  # part of a longer run
                n = 0
                while p + n < len(item) and t + n < len(text) and free_item[p + n] and free_text[t + n] and item[p + n] == text[t + n]:
                    n += 1
                if n >= size:
                    found.append((n, p, t))
                    longest = max(longest, n)
        found.sort(key=lambda m: (-m[0], m[1], m[2]))
        marked = False
        for n, p, t in found:
            if all(free_item[p : p + n]) and all(free_text[t : t + n]):
                free_item[p : p + n], free_text[t : t + n] = [False] * n, [False] * n
                marked = True
        if not marked:  # what is left over is searched for again before the length shrinks
            if size == min_match:
                return len(item) - sum(free_item)
            size = max(min_match, size // 2)


def _free_windows(words: list[int], free: list[bool], size: int):
    """Position and rolling hash of each run of ``size`` unmarked words."""
    modulus, base = (1 << 61) - 1, 1_000_003
    top, value, length = pow(base, size, modulus), 0, 0
    for k, word in enumerate(words):
        if not free[k]:
            value = length = 0
            continue
        value, length = (value * base + word) % modulus, length + 1
        if length > size:
            value = (value - words[k - size] * top) % modulus
        if length >= size:
            yield k - size + 1, value


def _seed_map(seeds: DataFrame) -> tuple[np.ndarray, int]:
    """Bit map of the seeds; grows with them up to 128 MB, beyond which more words pass it."""
    bits = 1 << min(MAX_BITS.bit_length() - 1, max(20, (seeds.count() * 256).bit_length()))
    at = F.col("seed").bitwiseAND(F.lit(bits - 1))
    words = seeds.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, cast((seed & {bits - 1}L) & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out, bits


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """doc_id, text_hash, item_id and coverage of every document and benchmark
    item of which the document covers at least ``min_coverage``.

    Words are compared without case and punctuation; in scripts without spaces
    each character is a word.  An item of fewer than ``min_match`` words says
    too little within a longer text, so it matches only documents that consist
    of the same words.  Null and empty texts have no words and never match.
    Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession

    def read_items(batch: pa.RecordBatch) -> list:
        words = [word_hashes(t) for t in batch["_text"].to_pylist()]
        return [batch["item_id"], [w.view(np.int64) for w in words], [seeds_of(w, min_match).view(np.int64) for w in words]]

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), utf8("text").alias("_text"))
    items = cut_lineage(map_batches(items, read_items, "item_id long, item_words array<long>, seeds array<long>").withColumn("item", F.monotonically_increasing_id()))
    seed_map, bits = _seed_map(items.select(F.explode("seeds").alias("seed")).distinct())
    shared = spark.sparkContext.broadcast(seed_map)

    def read_docs(batch: pa.RecordBatch) -> list:
        ids, hashes, words_out, seeds_out = [], [], [], []
        for doc_id, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["_text"].to_pylist()):
            words = word_hashes(text)
            seeds = seeds_of(words, min_match)
            at = seeds & np.uint64(bits - 1)
            hits = np.flatnonzero((shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1))
            if len(hits):
                near = np.unique((hits[:, None] + np.arange(min(min_match, len(words)))).ravel())
                gaps = np.flatnonzero(np.diff(near) > 1) + 1
                ids.append(doc_id)
                hashes.append(text_hash)
                words_out.append(np.insert(words[near], gaps, 0).view(np.int64))
                seeds_out.append(np.unique(seeds[hits]).view(np.int64))
        return [ids, hashes, words_out, seeds_out]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), utf8("text").alias("_text"))
    near = cut_lineage(map_batches(rows, read_docs, "doc_id long, text_hash long, doc_words array<long>, seeds array<long>").withColumn("row", F.monotonically_increasing_id()))
    pairs = near.select("row", F.explode("seeds").alias("seed")).join(_rare_seeds(items, min_match, min_coverage), "seed").select("row", "item").distinct()

    def compare(batch: pa.RecordBatch) -> list:
        cover = []
        for item, text in zip(batch["item_words"].to_pylist(), batch["doc_words"].to_pylist()):
            cover.append(tile(item, text, min(min_match, len(item))) / len(item))
        return [batch["doc_id"], batch["text_hash"], batch["item_id"], cover]

    joined = pairs.join(near.drop("seeds"), "row").join(items.drop("seeds"), "item")
    return map_batches(joined, compare, "doc_id long, text_hash long, item_id long, coverage double").where(F.col("coverage") >= min_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """``docs`` without the documents that :func:`contaminated` finds; rows are otherwise unchanged."""
    found = contaminated(docs, benchmark, min_match, min_coverage).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")
