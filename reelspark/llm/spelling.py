"""Group spelling variants: frequent words that differ by one letter.

Words that differ by one inserted, deleted or replaced letter share the first
or the last half of the shorter one, so those halves name the shards in which
they meet.  A shard keeps one bitset over its words for every position and
letter.  Reading a word letter by letter, four bitsets follow all words of the
shard at once: those without an error so far, and those with one replaced, one
extra or one missing letter, whose later letters stand at the same, the next or
the previous position.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import arrow_schema, cut_lineage, map_batches, utf8

WORD = re.compile("[A-Za-zÀ-ÿ]+")
BITSETS = 1 << 17  # 64-bit words of bitsets that a search holds at once


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """word and n of the words that occur ``min_count`` times or more in the texts of all rows.

    Words are runs of Latin letters with A-Z lower-cased; a null text has none.
    """

    def run(batch: pa.RecordBatch) -> list:
        counts: Counter = Counter()
        for text in batch["_text"]:
            counts.update(WORD.findall(text.as_py().lower().decode()))
        words = [w for w in counts if len(w) >= min_chars]
        return [words, [counts[w] for w in words]]

    counted = map_batches(docs.select(utf8("text").alias("_text")), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """One bitset over ``words`` for every (position, letter) and every length."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.array([len(w) for w in words])
        letters = np.array(words).view(np.uint32).reshape(len(words), -1)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        self.codes = codes.reshape(letters.shape)
        word, position = np.nonzero(letters)
        marks = np.zeros((letters.shape[1] + 2, len(self.alphabet), -(-len(words) // 64) * 64), bool)
        marks[position, self.codes[word, position], word] = True
        self.at = np.packbits(marks, axis=2, bitorder="little").view(np.uint64)
        sizes = np.zeros((letters.shape[1] + 2, marks.shape[2]), bool)
        sizes[self.lengths, np.arange(len(words))] = True
        self.long = np.packbits(sizes, axis=1, bitorder="little").view(np.uint64)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all ordered pairs of words that differ by exactly one letter."""
        for length in np.unique(self.lengths).tolist():
            rows = np.flatnonzero(self.lengths == length)
            step = max(1, BITSETS // self.at.shape[2])
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                found = self._near(self.codes[part, :length])
                row, block = np.nonzero(found)
                hit, bit = np.nonzero(found[row, block][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
                yield part[row[hit]], block[hit] * 64 + bit

    def _near(self, codes: np.ndarray) -> np.ndarray:
        length = codes.shape[1]
        same = np.full((len(codes), self.at.shape[2]), ~np.uint64(0))
        replaced, extra, missing = (np.zeros_like(same) for _ in range(3))
        for i, letter in enumerate(codes.T):
            here, after = self.at[i, letter], self.at[i + 1, letter]
            missing = missing & self.at[i - 1, letter] | same
            replaced = replaced & here | same & ~here
            extra = (extra | same) & after
            same = same & here
        return replaced & self.long[length] | missing & self.long[length - 1] | (extra | same) & self.long[length + 1]


def _shard_pairs(rows: pa.Table) -> pa.Table:
    rows = rows.group_by("word").aggregate([("n", "max")])
    words, counts = rows["word"].to_pylist(), rows["n_max"].to_numpy()
    found = list(PositionIndex(words).pairs())
    word, near = (np.concatenate(x) for x in zip(*found))
    names = rows["word"].combine_chunks()
    return pa.table([names.take(pa.array(word)), names.take(pa.array(near)), pa.array(counts[near])], schema=arrow_schema("word string, near string, near_n long"))


def near_words(words: DataFrame, shard_letters: int = 65_536) -> DataFrame:
    """word, near and near_n: every pair of ``words`` (word, n) that one letter tells apart, both ways round.

    A shard holds words of similar length with about ``shard_letters`` letters
    in all; words that share a very common half are dealt into blocks, and
    every two blocks meet.
    """
    length, word = F.length("word"), F.col("word")
    shorter = F.explode(F.array(length, length - 1)).alias("shorter")
    halves = words.select("word", "n", shorter).withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
    ends = F.explode(F.array(F.concat(F.lit("<"), F.left(word, F.col("half"))), F.concat(F.lit(">"), F.right(word, F.col("half")))))
    octave = F.length(F.bin("shorter")).alias("octave")
    keyed = cut_lineage(halves.select("word", "n", octave, "shorter", ends.alias("end")).select("word", "n", "octave", F.xxhash64("shorter", "end").alias("key")))

    common = keyed.groupBy("key").agg(F.sum(length).alias("letters")).where(F.col("letters") > shard_letters)
    blocks = F.coalesce(F.ceil(F.col("letters") / shard_letters), F.lit(1)).cast("int")
    dealt = keyed.join(common, "key", "left").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meet = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(F.col("blocks") > 1, F.xxhash64(F.least(own, other), F.greatest(own, other), F.col("key"))).otherwise(F.col("key")))
    sizes = {r.octave: r.letters for r in keyed.groupBy("octave").agg(F.sum(length).alias("letters")).collect()}
    shards = F.create_map(*[F.lit(x) for o, size in sizes.items() for x in (o, -(-size // shard_letters))]) if sizes else F.lit(None).cast("map<int,long>")
    placed = dealt.select("word", "n", "octave", F.explode(meet).alias("cell")).select("word", "n", "octave", F.pmod("cell", shards[F.col("octave")]).alias("shard"))
    return placed.groupBy("octave", "shard").applyInArrow(_shard_pairs, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following ``forms`` (word, form) ends.  Each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word in the texts of ``docs``.

    A word's form is its most frequent near word (of equals, the first in
    code-point order) if that occurs at least ``times`` as often, else null.
    The root is reached by following forms to the last; a word without a form
    is its own root.  Repeated rows count again; other columns are ignored.
    """
    words = cut_lineage(word_counts(docs, min_chars, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
