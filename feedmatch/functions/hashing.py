"""Signed feature hashing of text (Weinberger et al., 2009), the default encoder.

A text is lowercased and split into maximal runs of Unicode letters and
digits. Each token's MD5 hex digest picks a slot, ``int(hex[0:8], 16) % dim``,
and a sign, ``+1`` when ``hex[8] < "8"`` else ``-1``; the vector is the sum.
Vectors are left unnormalized so every value is an exact small integer.

Tokenizing and hashing run in the JVM (``token_codes``); only the scatter of
codes into a dense vector is done on Arrow batches in Python.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits (Java and Python spellings).
TOKEN_PATTERN_JVM = r"[\p{L}\p{N}]+"
TOKEN_PATTERN_PY = re.compile(r"[^\W_]+")


def token_codes(text: Column, dim: int) -> Column:
    """Per token, ``slot * 2 + (1 if negative else 0)``, as ``array<int>``."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN_JVM), 0)
    digests = F.transform(tokens, lambda t: F.md5(t))

    def code(h: Column) -> Column:
        slot = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(dim))
        negative = F.when(F.substring(h, 9, 1) < F.lit("8"), 0).otherwise(1)
        return (slot * 2 + negative).cast("int")

    return F.transform(digests, code)


def scatter_codes(codes_flat: np.ndarray, lengths: np.ndarray, dim: int) -> np.ndarray:
    """Dense ``float32[n, dim]`` sums from concatenated per-row token codes."""
    n = len(lengths)
    out = np.zeros((n, dim), dtype=np.float32)
    if len(codes_flat):
        rows = np.repeat(np.arange(n), lengths)
        slots = codes_flat >> 1
        signs = (1 - 2 * (codes_flat & 1)).astype(np.float32)
        np.add.at(out, (rows, slots), signs)
    return out


def hash_text(text: str, dim: int) -> np.ndarray:
    """The same encoding for one Python string (used by tests and encoders)."""
    vec = np.zeros(dim, dtype=np.float32)
    for token in TOKEN_PATTERN_PY.findall(text.lower()):
        h = hashlib.md5(token.encode("utf-8")).hexdigest()
        vec[int(h[:8], 16) % dim] += 1.0 if h[8] < "8" else -1.0
    return vec


class HashingEncoder:
    """Picklable encoder: ``encode(list[str]) -> float32[n, dim]``."""

    def __init__(self, dim: int = 384):
        self.dim = dim

    def cache_key(self) -> str:
        return f"hashing-{self.dim}"

    def load(self) -> "HashingEncoder":
        return self

    def encode(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros((0, self.dim), dtype=np.float32)
        return np.stack([hash_text(t, self.dim) for t in texts])
