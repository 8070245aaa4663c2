"""Byte-trigram features of whole texts, and linear models over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import hash_share, map_batches, utf8

BITS = 11
SIZE = 1 << BITS
_PIECE = 1 << 20

# ASCII letters in lower case; every other ASCII byte is a word break.
_TABLE = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], np.uint32)


def features(text: bytes) -> np.ndarray:
    """Unit-length vector of the square roots of hashed trigram counts."""
    counts = np.zeros(SIZE, np.int64)
    for at in range(0, len(text), _PIECE):
        b = _TABLE[np.frombuffer(text, np.uint8, count=min(_PIECE + 2, len(text) - at), offset=at)]
        code = (b[:-2] << np.uint32(16)) ^ (b[1:-1] << np.uint32(8)) ^ b[2:]
        code = code[(b[1:-1] != 32) | (b[2:] != 32)] if len(b) > 2 else code
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=SIZE)
    out = np.sqrt(counts).astype(np.float32)
    return out / max(float(np.linalg.norm(out)), 1e-9)


def matrices(texts: list[bytes], rows: int = 256):
    """Feature matrices of at most ``rows`` texts, so memory stays bounded."""
    for at in range(0, len(texts), rows):
        yield np.stack([features(t) for t in texts[at : at + rows]])


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Features, label numbers and label names of about ``per_label`` documents
    of each label, the same ones on every run.  Rows without text or label are left out."""
    rows = docs.where(F.col(label).isNotNull() & (F.length("text") > 0))
    sizes = dict(sorted((r[0], r[1]) for r in rows.groupBy(label).count().collect()))
    if not sizes:
        return np.zeros((0, SIZE), np.float32), np.zeros(0, np.int64), []
    share = F.lit(False)
    for name, n in sizes.items():
        share = share | ((F.col(label) == name) & hash_share(min(1.0, per_label / n), "doc_id", "text"))

    def run(batch: pa.RecordBatch) -> list:
        made = [x.astype(np.float16).tobytes() for m in matrices(batch["_text"].to_pylist()) for x in m]
        return [batch["label"], made]

    got = map_batches(rows.where(share).select(F.col(label).alias("label"), utf8("text").alias("_text")), run, "label string, made binary").collect()
    got.sort(key=lambda r: (r["label"], bytes(r["made"])))
    names = sorted({r["label"] for r in got})
    if missing := [str(name) for name in sizes if str(name) not in names]:
        raise ValueError(f"the sample of labelled documents has none of {', '.join(missing)}")
    x = np.stack([np.frombuffer(r["made"], np.float16) for r in got]).astype(np.float32)
    return x, np.array([names.index(r["label"]) for r in got]), names


def _descend(gradient, shape: tuple, step: float, rounds: int) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    w = ahead = np.zeros(shape, np.float32)
    for k in range(rounds):
        new = ahead - np.float32(step) * gradient(ahead)
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, rounds: int = 100) -> np.ndarray:
    """Linear support vector machine (squared hinge); the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)

    def gradient(w: np.ndarray) -> np.ndarray:
        slack = np.maximum(0, 1 - y * (x @ w))
        return np.float32(penalty) * w - 2 * x.T @ (weight * slack * y)

    return _descend(gradient, (x.shape[1],), 1 / (4 + penalty), rounds)


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, penalty: float = 1e-4, rounds: int = 100) -> np.ndarray:
    """Multinomial logistic regression; the last row holds the biases."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    goal = np.eye(classes, dtype=np.float32)[y]

    def gradient(w: np.ndarray) -> np.ndarray:
        return np.float32(penalty) * w + x.T @ (softmax(x @ w) - goal) / np.float32(len(x))

    return _descend(gradient, (x.shape[1], classes), 1.0, rounds)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
