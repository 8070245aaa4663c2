"""Public tokenizers as a common interface: ids of texts, and the bytes of each id."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import sentencepiece
import tiktoken

# How byte-level BPE cuts a text into pieces before merging.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """A tokenizer and the bytes that each of its ids stands for."""

    tokenizer: tiktoken.Encoding | sentencepiece.SentencePieceProcessor
    pieces: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; special tokens' strings are ordinary text."""
        if isinstance(self.tokenizer, tiktoken.Encoding):
            return [self.tokenizer.encode_ordinary(t) for t in texts]
        return self.tokenizer.encode(texts, num_threads=1)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE from a tokenizer JSON file.

    Its merges must be numbered in the order in which they apply; then the ids
    are ranks, by which a faster library gives the same tokens.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary, of = spec["model"]["vocab"], byte_characters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path}: not a plain byte-level BPE whose ids follow its merges")
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(of[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Vocabulary(tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}), pieces)


@cache
def sentence_pieces(path: str) -> Vocabulary:
    """A SentencePiece model; it puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    return Vocabulary(model, [piece_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())])
