"""Hierarchical language identification: the language family first, then
one-versus-one linear support vector machines between the family's languages."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm import ngrams
from reelspark.llm.common import map_batches, utf8

UNDETERMINED = "und"

# Languages by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}


class LanguageModel:
    """Family machines (one against the rest) and pair machines within families."""

    def __init__(self, x: np.ndarray, y: np.ndarray, names: list[str], families: dict[str, tuple[str, ...]] = FAMILIES):
        home = {lang: family for family, langs in families.items() for lang in langs}
        self.families: dict[str, list[str]] = {}
        for name in names:
            self.families.setdefault(home.get(name, name), []).append(name)
        of = np.array([list(self.families).index(home.get(n, n)) for n in names] or [0])
        members = of[y] if len(y) else y
        self.tops = np.zeros((ngrams.SIZE + 1, len(self.families)), np.float32)
        if len(self.families) > 1:
            for k in range(len(self.families)):
                self.tops[:, k] = ngrams.fit_svm(x, members == k)
        self.pairs = {}
        for langs in self.families.values():
            for a, b in combinations(langs, 2):
                two = np.isin(y, [names.index(a), names.index(b)])
                self.pairs[a, b] = ngrams.fit_svm(x[two], y[two] == names.index(a)).astype(np.float32)

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and a score from 0 to 1 for each row of features."""
        margin = ngrams.linear(x, self.tops)
        chosen = margin.argmax(axis=1)
        spread = np.sort(margin, axis=1)
        score = _sure(spread[:, -1] - spread[:, -2]) if len(self.families) > 1 else np.ones(len(x))
        out = np.empty(len(x), object)
        for k, langs in enumerate(self.families.values()):
            mine = np.flatnonzero(chosen == k)
            votes = np.zeros((len(mine), len(langs)))
            for i, j in combinations(range(len(langs)), 2):
                p = _sure(2 * ngrams.linear(x[mine], self.pairs[langs[i], langs[j]]))
                votes[:, i] += p / (len(langs) - 1)
                votes[:, j] += (1 - p) / (len(langs) - 1)
            if len(langs) == 1:
                votes += 1
            out[mine] = np.array(langs, object)[votes.argmax(axis=1)] if len(mine) else []
            score[mine] = score[mine] * votes.max(axis=1) if len(mine) else []
        return out.tolist(), np.clip(score, 0, 1)


def _sure(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))


def train(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on about ``per_language`` whole documents (doc_id, text, lang) of each language."""
    return LanguageModel(*ngrams.labelled_sample(labelled, "lang", per_language))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out`` (passed through if there), ``lang_pred`` and ``score`` per row.

    A null text, or one without any letter, is ``und`` with score 0; so is
    every text if the model saw no labelled row.
    """
    passed = [c for c in ("doc_id", "held_out") if c in docs.columns]
    known = bool(model.families)

    def run(batch: pa.RecordBatch) -> list:
        texts = batch["_text"].to_pylist()
        lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        spoken = [i for i, t in enumerate(texts) if known and any(map(str.isalpha, t.decode()))]
        at = 0
        for x in ngrams.matrices([texts[i] for i in spoken]):
            names, sure = model.predict(x)
            for i, name, s in zip(spoken[at : at + len(x)], names, sure):
                lang[i], score[i] = name, s
            at += len(x)
        return [*(batch[c] for c in passed), lang, score]

    kinds = {"doc_id": "long", "held_out": "boolean"}
    ddl = ", ".join(f"{c} {kinds[c]}" for c in passed) + ", lang_pred string, score double"
    return map_batches(docs.select(*(F.col(c).cast(kinds[c]).alias(c) for c in passed), utf8("text").alias("_text")), run, ddl)
