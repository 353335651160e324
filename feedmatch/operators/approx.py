"""Approximate correlation: random-hyperplane LSH instead of all pairs.

Each vector gets ``bands`` signatures of ``bits`` sign bits against fixed
random hyperplanes (SimHash, Charikar 2002): two vectors at angle theta
agree on a bit with probability 1 - theta/pi, so similar vectors share a
band signature far more often than unrelated ones. Only same-hour pairs that
share at least one (band, signature) are scored, exactly, and kept above the
threshold. Results are a subset of the exact correlation; recall depends on
``bands`` and ``bits`` and falls for thresholds near zero, where similar and
unrelated pairs are hard to tell apart by angle.

Rows meet in the tiles of the exact correlation, and each tile sorts its own
rows into buckets by signature. Candidates therefore never leave their task:
at low thresholds they are a large share of all pairs, far more than the rows.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmatch.config import BUCKET_UNIT, EMBEDDING_DIM, PAIRS_PER_TILE, ROWS_PER_TILE_SIDE, SIMILARITY_THRESHOLD
from feedmatch.operators.correlate import expand_copies, gold_project, scored_pairs, similar_rows
from feedmatch.schemas import GOLD
from feedmatch.streaming.udfs import dense_vectors


@lru_cache(maxsize=4)
def hyperplanes(dim: int, bands: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, bands * bits))


def signatures(vectors: np.ndarray, bands: int, bits: int, seed: int) -> np.ndarray:
    """One signature per row and band."""
    with np.errstate(invalid="ignore"):
        bits_on = (vectors @ hyperplanes(vectors.shape[1], bands, bits, seed) > 0).reshape(len(vectors), bands, bits)
    return (bits_on * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _buckets(codes: np.ndarray) -> dict[int, np.ndarray]:
    """The rows of each signature."""
    order = np.argsort(codes, kind="stable")
    found, first = np.unique(codes[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:])))


def score_candidates(left: pa.Array, right: pa.Array, threshold: float, bands: int, bits: int, seed: int,
                     dim: int = EMBEDDING_DIM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``score_tile`` for the pairs that share a signature. NULL and zero vectors have none."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    sides = [dense_vectors(side).get(dim) for side in (left, right)]
    if None not in sides:
        (li, a), (ri, b) = ((rows[m.any(axis=1)], m[m.any(axis=1)]) for rows, m in sides)
        ls, rs = signatures(a, bands, bits, seed), signatures(b, bands, bits, seed)
        for band in range(bands):
            others = _buckets(rs[:, band])
            for code, x in _buckets(ls[:, band]).items():
                if code not in others:
                    continue
                y = others[code]
                i, j, cos = similar_rows(a[x], b[y], threshold)
                i, j = x[i], y[j]
                new = ~(ls[i, :band] == rs[j, :band]).any(axis=1)  # not found in an earlier band
                found.append((li[i[new]], ri[j[new]], cos[new]))
    return tuple(map(np.concatenate, zip(*found)))


def approx_correlate(news_silver: DataFrame, edit_silver: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                     unit: str = BUCKET_UNIT, bands: int = 24, bits: int = 5, seed: int = 7,
                     pairs_per_tile: int = PAIRS_PER_TILE, rows_per_side: int = ROWS_PER_TILE_SIDE,
                     sides: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Same-hour pairs above ``threshold`` among LSH candidates (gold columns).
    ``sides`` reuses collapsed, embedded join sides (``prepared_sides*``)."""
    score = partial(score_candidates, bands=bands, bits=bits, seed=seed)
    scored = scored_pairs(news_silver, edit_silver, threshold, unit, "matrix", pairs_per_tile, rows_per_side,
                          sides=sides, score=score)
    return gold_project(expand_copies(scored)).select(*GOLD.fieldNames())
