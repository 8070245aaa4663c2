"""Document rates that mix content domains to target weights.

A classifier trained on labelled documents gives every document a soft
membership in each domain.  Nonnegative rates, one a document, are then fitted
by projected-gradient least squares so that the expected tokens of each domain
meet their targets.  A rate of 0.4 means keep with probability 0.4; 2.5 means
use twice and once more with probability 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm import ngrams
from reelspark.llm.common import cut_lineage, map_batches, utf8


def posteriors(docs: DataFrame, labelled: DataFrame, domain: str, per_domain: int = 1000) -> tuple[DataFrame, list[str]]:
    """doc_id, n_tokens (white-space words) and the domain posterior of every row.

    ``labelled`` holds doc_id, text and the column ``domain``; about
    ``per_domain`` of its documents train the classifier.
    """
    x, y, names = ngrams.labelled_sample(labelled, domain, per_domain)
    w = ngrams.fit_softmax(x, y, len(names)).astype(np.float32) if len(names) else None

    def run(batch: pa.RecordBatch) -> list:
        texts = batch["_text"].to_pylist()
        p = [row for m in ngrams.matrices(texts) for row in (ngrams.softmax(ngrams.linear(m, w)).astype(float) if w is not None else np.zeros((len(m), 0)))]
        return [batch["doc_id"], [len(t.split()) for t in texts], p]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("_text"))
    return map_batches(rows, run, "doc_id long, n_tokens long, posterior array<double>"), names


def _rates(p: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Replay the projected steps: each moves every rate along its posterior and clips at zero."""
    rate = np.ones(len(p))
    for step in steps:
        rate = np.maximum(0, rate - p @ step)
    return rate


def _column(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch["posterior"].flatten().to_numpy().reshape(-1, domains)


def fit_rates(members: DataFrame, weights: list[float], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """``members`` (doc_id, n_tokens, posterior) with a ``rate`` and ``expected_tokens`` column.

    The targets are ``weights``, scaled to sum to one, times all tokens.
    Minimises the squared gap between expected and target domain totals over
    rates of at least zero.  Each round tries several steps, from the one that
    would close the gap if no rate were at zero to ones along the gap itself,
    and takes the one that leaves the smallest gap; so no round makes it larger.  A round is one distributed sum of a few numbers; rates are
    recomputed from the rounds' steps, so no state is lost with an executor.
    Stops when every domain is within ``tolerance`` of all tokens, or when no
    step helps: a target that the documents can't reach is met as closely as
    least squares allows.
    """
    d = len(weights)
    target_share = np.array(weights, float) / max(sum(weights), 1e-12)
    steps = np.zeros((0, d))

    def totals(fixed: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each step tried: expected tokens by domain, and the sums of products over rows with a rate."""

        def run(batch: pa.RecordBatch) -> list:
            p, n = _column(batch, d), batch["n_tokens"].to_numpy().astype(float)
            rates = np.maximum(0, _rates(p, fixed)[:, None] - p @ tried.T)
            products = [p.T @ (p * (n * (r > 0))[:, None]) for r in rates.T]
            return [[np.concatenate([((rates * n[:, None]).T @ p).ravel(), np.ravel(products)])]]

        sums = map_batches(members.select("n_tokens", "posterior"), run, "sums array<double>")
        parts = sums.select(F.posexplode("sums").alias("k", "v")).groupBy("k").agg(F.sum("v").alias("v")).collect()
        out = np.zeros(len(tried) * (d + d * d))
        for r in parts:
            out[r["k"]] = r["v"]
        return out[: len(tried) * d].reshape(-1, d), out[len(tried) * d :].reshape(-1, d, d)

    if d:
        (now,), (products,) = totals(steps, np.zeros((1, d)))
        target = target_share * now.sum()
    for _ in range(rounds if d else 0):
        gap = now - target
        if np.abs(gap).max() <= tolerance * target.sum():
            break
        sizes, axes = np.linalg.eigh(products)
        widest = max(sizes[-1], 1e-12)
        damped = [axes @ (axes.T @ gap / (np.maximum(sizes, 0) + share * widest)) for share in 10.0 ** np.arange(-8, 1)]
        tried = np.array([step * length for step in damped for length in (0.25, 1, 4)] + [gap / widest * 4**k for k in range(5)])
        after, products_after = totals(steps, tried)
        best = np.square(after - target).sum(axis=1).argmin()
        if np.square(after[best] - target).sum() > (1 - 1e-6) * np.square(gap).sum():
            break
        steps, now, products = np.vstack([steps, tried[best]]), after[best], products_after[best]

    def run(batch: pa.RecordBatch) -> list:
        rate = _rates(_column(batch, d), steps) if d else np.ones(batch.num_rows)
        return [batch["doc_id"], batch["n_tokens"], batch["posterior"], rate, rate * batch["n_tokens"].to_numpy()]

    return map_batches(members, run, "doc_id long, n_tokens long, posterior array<double>, rate double, expected_tokens double")


def mix(docs: DataFrame, labelled: DataFrame, domain: str, targets: dict[str, float] | None = None) -> DataFrame:
    """Rates for every row of ``docs``; domains without a target get weight zero,
    and without ``targets`` all domains weigh the same.  A target whose domain
    has no labelled document is left out, as nothing could meet it.  Null texts count as
    empty; without labelled documents every rate is one."""
    members, names = posteriors(docs, labelled, domain)
    weights = [(targets or dict.fromkeys(names, 1.0)).get(n, 0.0) for n in names]
    rated = fit_rates(cut_lineage(members), weights)
    shares = F.create_map(*[x for k, n in enumerate(names) for x in (F.lit(n), F.col("posterior")[k])]) if names else F.create_map().cast("map<string,double>")
    return rated.select("doc_id", "n_tokens", shares.alias("domains"), "rate", "expected_tokens")
