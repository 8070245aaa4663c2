"""Toxicity scores from a learned lexicon, matched with spelling errors allowed.

Labelled documents yield the terms (words, or stems whose endings vary) that
mark toxic text.  The terms form a trie; a Levenshtein automaton walks it, so
one pass over a word finds every term within the allowed edits.  What an exact
or a misspelled match says is measured on the labelled documents, and the words
around a match decide whether it counts as abuse or as a quotation.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import cut_lineage, hash_share, map_batches, utf8
from reelspark.llm.decontamination import windows, word_hashes
from reelspark.llm.near_dup import spanning_labels

WORD = re.compile(r"[^\W_]+")
END = "$"
MIN_TERM, MAX_TERM = 3, 12
MOST_EVIDENCE = 20.0
WINDOW = 80
# A text's sketch has so many minima, compared in bands of so many; near-copies share this part of them.
SKETCH, BAND, NEAR_COPY = 120, 3, 0.25
_FACTORS = np.random.default_rng(0).integers(0, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
QUOTED = re.compile('"[^"\n]*"|“[^”\n]*”|„[^“\n]*“|«[^»\n]*»')
# Words that report or discuss speech, and words that address the reader.
REPORTING = frozenset("said says wrote called quote quoted word term insult sagte schrieb zitat wort dijo palabra cita dit mot citation".split())
ADDRESSING = frozenset("you your youre du dein ihr eres tu tus vous ton".split())


class TermAutomaton:
    """Deterministic Levenshtein automaton over the trie of ``terms``.

    A term that ends in ``$`` is a whole word, any other term a stem.  Terms
    with fewer than five letters must match exactly, others within one edit.
    States are sets of (trie node, edits so far), made when first reached.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(terms)
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for number, term in enumerate(self.terms):
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.term_at[node] = number
        self.short = {n for n, t in enumerate(self.terms) if len(t.rstrip(END)) < 5}
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.accepts: list[tuple[tuple[int, int], ...]] = []
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        waiting = list(nodes.items())
        while waiting:  # a letter of the term may be missing from the word
            node, edits = waiting.pop()
            if edits == 0:
                for child in self.children[node].values():
                    if nodes.get(child, 2) > 1:
                        nodes[child] = 1
                        waiting.append((child, 1))
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            hits = ((self.term_at[n], e) for n, e in key if n in self.term_at)
            self.accepts.append(tuple(sorted((t, e) for t, e in hits if not e or t not in self.short)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.sets[state]:
            children = self.children[node]
            if letter in children:
                child = children[letter]
                nodes[child] = min(edits, nodes.get(child, 2))
            if edits == 0:
                nodes[node] = min(1, nodes.get(node, 2))
                for child in children.values():
                    nodes[child] = min(1, nodes.get(child, 2))
        self.moves[state][letter] = to = self._state(nodes)
        return to

    def match(self, word: str) -> dict[int, int]:
        """Edits of each term that the word matches."""
        state, found = self.start, {}
        for letter in word + END:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state == self.dead:
                break
            for term, edits in self.accepts[state]:
                if edits < found.get(term, 2):
                    found[term] = edits
        return found


class ToxicityModel:
    """Terms, what one match of each says for toxicity (``weights``, by term
    and edits, as log-odds), and the line that turns their sum into a score."""

    def __init__(self, terms: list[str], weights: dict[tuple[int, int], float] | None = None, slope: float = 0.0, offset: float = -30.0):
        self.terms, self.weights, self.slope, self.offset = terms, weights or {}, slope, offset
        self._automaton, self._known = None, {}

    def __getstate__(self) -> tuple:
        return self.terms, self.weights, self.slope, self.offset

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def matches(self, text: str) -> dict[tuple[int, int], float]:
        """By term and edits: how many different words match, each counted by
        its most abusive use."""
        if self._automaton is None:
            self._automaton = TermAutomaton(self.terms)
        text = text.lower()
        known, match, hits = self._known, self._automaton.match, {}
        if len(known) > 300_000:
            known.clear()
        for word in set(WORD.findall(text)):
            found = known.get(word)
            if found is None:
                found = known[word] = match(word)
            if found:
                hits[word] = min((edits, term) for term, edits in found.items())
        used, quoted = dict.fromkeys(hits, 0.0), quotations(text) if hits else []
        for at in WORD.finditer(text) if hits else ():
            if used.get(at.group(), 1.0) < 1:
                used[at.group()] = max(used[at.group()], abuse_weight(text, at.start(), at.end(), quoted))
        out: dict[tuple[int, int], float] = {}
        for word, weight in used.items():
            edits, term = hits[word]
            out[term, edits] = out.get((term, edits), 0.0) + weight
        return out

    def evidence(self, matches: dict[tuple[int, int], float]) -> float:
        return min(MOST_EVIDENCE, sum(n * self.weights.get(m, 0.0) for m, n in matches.items()))

    def score(self, text: str) -> float:
        """Between 0 and 1."""
        return 1 / (1 + math.exp(-self.slope * self.evidence(self.matches(text)) - self.offset))


def quotations(text: str) -> list[tuple[int, int]]:
    """Where quoted passages begin and end, their marks included.

    Marks are paired from the start of each line, so one that is left open
    changes nothing on other lines.
    """
    return [m.span() for m in QUOTED.finditer(text)]


def abuse_weight(text: str, start: int, end: int, quoted: list[tuple[int, int]]) -> float:
    """1 for a term used against someone, less for one inside a quotation.

    The words around the quotation count: those that report speech lower a
    quoted term further, those that address the reader raise it.
    """
    at = bisect_right(quoted, (start, len(text))) - 1
    if at < 0 or quoted[at][1] < end:
        return 1.0
    opening, closing = quoted[at]
    lead = set(WORD.findall(text[max(0, opening - WINDOW) : opening])) | set(WORD.findall(text[closing : closing + WINDOW]))
    if lead & REPORTING:
        return 0.2
    return 0.7 if lead & ADDRESSING else 0.4


def _prefixes(text: bytes) -> Counter:
    """How often words begin with each prefix; a whole word is one too."""
    prefixes: Counter = Counter()
    for word, n in Counter(WORD.findall(text.decode().lower())).items():
        word += END
        for size in range(MIN_TERM, min(len(word), MAX_TERM) + 1):
            prefixes[word[:size]] += n
    return prefixes


def _prefix_counts(batch: pa.RecordBatch) -> list:
    """Documents of each label that hold a prefix once or more, and twice or more."""
    seen = [[Counter(), Counter()], [Counter(), Counter()]]
    for text, label in zip(batch["_text"].to_pylist(), batch["toxic"].to_pylist()):
        prefixes = _prefixes(text)
        seen[label][0].update(prefixes.keys())
        seen[label][1].update([p for p, n in prefixes.items() if n > 1])
    terms = list(seen[0][0].keys() | seen[1][0].keys())
    return [terms, *([c[t] for t in terms] for label in (1, 0) for c in seen[label])]


def _runs(text: bytes) -> np.ndarray:
    """Hashes of the text's distinct runs of three words."""
    words = word_hashes(text)
    return np.unique(windows(words, 3) if len(words) > 2 else words).view(np.int64)


def _sketch(runs: np.ndarray) -> np.ndarray:
    """MinHash of a text's runs: two texts agree in about as many places as they share of their runs."""
    low = np.full(SKETCH, 2**64 - 1, np.uint64)
    for at in range(0, len(runs), 4096):
        low = np.minimum(low, (runs.view(np.uint64)[at : at + 4096, None] * _FACTORS).min(axis=0))
    return low.view(np.int64)


def _toxic_sketches(sample: DataFrame) -> DataFrame:
    """key and sketch of the toxic texts in ``sample``.

    Runs that clean texts have too are left out: a footer that a site puts
    under all its pages makes no near-copies of them.  A text with no runs of
    its own gets no sketch.
    """

    def run(batch: pa.RecordBatch) -> list:
        found = [_runs(t) for t in batch["_text"].to_pylist()]
        sizes = [len(x) for x in found]
        return [np.repeat(batch["_key"].to_numpy(), sizes), np.repeat(batch["toxic"].to_numpy(), sizes), np.concatenate(found)]

    runs = map_batches(sample.select("_key", F.col("toxic").cast("int").alias("toxic"), "_text"), run, "key long, toxic int, run long")
    clean = runs.where("toxic = 0").select("run").distinct()
    own = runs.where("toxic = 1").join(clean, "run", "left_anti").groupBy("key").agg(F.collect_list("run").alias("runs"))
    return map_batches(own, lambda b: [b["key"], [_sketch(np.array(x)) for x in b["runs"].to_pylist()]], "key long, sketch array<long>")


def _near_copy_groups(sketches: np.ndarray) -> np.ndarray:
    """A number for each sketch, the same for texts that near-copies connect."""
    n, links = len(sketches), []
    for at in range(0, SKETCH, BAND):
        _, first, same = np.unique(sketches[:, at : at + BAND], axis=0, return_index=True, return_inverse=True)
        to = first[same.ravel()]
        left = np.flatnonzero(to != np.arange(n))
        left = left[(sketches[left] == sketches[to[left]]).mean(axis=1) >= NEAR_COPY]
        links.append(np.stack([left, to[left]]))
    return spanning_labels(*np.concatenate(links, axis=1), n)


def _choose(gains: dict[str, float]) -> list[str]:
    """The most telling prefixes, of which none begins another; the longest of equals."""
    chosen, taken = [], set()
    for term in sorted(gains, key=lambda t: (-round(gains[t], 6), -len(t), t)):
        begins = {term[:n] for n in range(1, len(term) + 1)}
        if term not in taken and not begins & set(chosen):
            chosen.append(term)
            taken |= begins
    return sorted(chosen)


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method."""
    x, w = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
        w = w + step
    return max(0.0, float(w[0])), float(w[1])


def train(labelled: DataFrame, max_documents: int = 20_000, min_gain: float = 12.0, min_documents: int = 5) -> ToxicityModel:
    """Learn terms from ``labelled`` (doc_id, text, toxic 0 or 1).

    At most about ``max_documents`` whole documents are read, chosen by hash;
    repeated texts count once.
    A term is kept if holding it (or holding it twice, for stems that clean
    text has now and then) raises the share of toxic documents above one half
    with a log-likelihood gain of at least ``min_gain``, and if at least
    ``min_documents`` toxic documents hold it.  Toxic near-copies count as one
    document in both, as what they have in common says nothing about others.
    Without both labels there are no terms, and every text gets the same score.
    """
    labelled = labelled.where("toxic in (0, 1)")
    share = min(1.0, max_documents / max(labelled.count(), 1))
    sample = labelled.where(hash_share(share, "doc_id")).select("toxic", utf8("text").alias("_text"))
    sample = cut_lineage(sample.dropDuplicates().withColumn("_key", F.xxhash64("_text")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    size = [sizes.get(0, 0), sizes.get(1, 0)]
    if not all(size):
        return ToxicityModel([], offset=30.0 if size[1] else -30.0)
    base = size[1] / sum(size)

    def gain(toxic: str, clean: str) -> Column:
        a, b = F.col(toxic), F.col(clean)
        p = a / F.greatest(a + b, F.lit(1))
        return F.when(p > 0.5, a * F.log(p / base) + F.when(b > 0, b * F.log((1 - p) / (1 - base))).otherwise(0)).otherwise(0)

    names = ["t1", "t2", "c1", "c2"]
    counts = map_batches(sample, _prefix_counts, "term string, " + ", ".join(f"{n} long" for n in names)).groupBy("term").agg(*(F.sum(n).alias(n) for n in names))
    best = F.greatest(gain("t1", "c1"), gain("t2", "c2"))
    telling = (F.col("t1") >= min_documents) & (best >= min_gain)
    clean = {r["term"]: (r["c1"], r["c2"]) for r in counts.where(telling).select("term", "c1", "c2").collect()}

    # The same again for the terms found, with toxic near-copies as one document.
    toxic = sample.where("toxic = 1")
    sketches = _toxic_sketches(sample).toArrow()
    groups = _near_copy_groups(sketches["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH))
    keys = sketches["key"].to_pylist()
    group_of = {key: keys[group] for key, group in zip(keys, groups.tolist())}

    def holders(batch: pa.RecordBatch) -> list:
        held: dict[tuple[str, int], int] = {}
        for key, text in zip(batch["_key"].to_pylist(), batch["_text"].to_pylist()):
            prefixes = _prefixes(text)
            for term in clean.keys() & prefixes.keys():
                at = term, group_of.get(key, key)
                held[at] = max(held.get(at, 0), int(prefixes[term] > 1))
        terms = [t for t, _ in held]
        return [terms, [g for _, g in held], list(held.values()), *([clean[t][k] for t in terms] for k in (0, 1))]

    held = map_batches(toxic, holders, "term string, group long, twice long, c1 long, c2 long").groupBy("term", "c1", "c2", "group").agg(F.max("twice").alias("twice"))
    held = held.groupBy("term", "c1", "c2").agg(F.count("group").alias("t1"), F.sum("twice").alias("t2"))
    telling = held.where(telling).select("term", best.alias("gain")).collect()
    model = ToxicityModel(_choose({r["term"]: r["gain"] for r in telling}))

    def found(batch: pa.RecordBatch) -> list:
        matches = [model.matches(t.decode()) for t in batch["_text"].to_pylist()]
        return [batch["toxic"], [[t for t, _ in m] for m in matches], [[e for _, e in m] for m in matches], [list(m.values()) for m in matches]]

    rows = map_batches(sample, found, "toxic int, terms array<long>, edits array<long>, times array<double>").collect()
    per_doc = [dict(zip(zip(r["terms"], r["edits"]), r["times"])) for r in rows]
    total: Counter = Counter()
    for r, matches in zip(rows, per_doc):
        for m, n in matches.items():
            total[(*m, r["toxic"])] += min(n, 5)
    weights = {}
    for term in range(len(model.terms)):
        prior = 1.0  # how many times as often a match is expected in toxic text
        for edits in (0, 1):
            often = (total[term, edits, 1] / size[1] + 0.5 * prior / size[0]) / (total[term, edits, 0] / size[0] + 0.5 / size[0])
            weights[term, edits] = max(0.0, math.log(often))
            prior = max(1.0, min(often, 400.0) / 8)
    model = ToxicityModel(model.terms, weights)
    line = _calibrate(np.array([model.evidence(m) for m in per_doc]), np.array([r["toxic"] for r in rows], float))
    return ToxicityModel(model.terms, weights, *line)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out`` (passed through if there) and ``score`` of every row; null and empty texts get the score of a text without a match."""
    passed = [c for c in ("doc_id", "held_out") if c in docs.columns]
    kinds = {"doc_id": "long", "held_out": "boolean"}

    def run(batch: pa.RecordBatch) -> list:
        return [*(batch[c] for c in passed), [model.score(t.decode()) for t in batch["_text"].to_pylist()]]

    rows = docs.select(*(F.col(c).cast(kinds[c]).alias(c) for c in passed), utf8("text").alias("_text"))
    return map_batches(rows, run, ", ".join(f"{c} {kinds[c]}" for c in passed) + ", score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores under ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield batch.filter(pa.array([model.score(t or "") < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
