"""Vectorized cosine similarity as an Arrow-batched pandas UDF.

Used where pairs stream through one at a time (the stream-stream join): it
scores a whole Arrow batch of pairs with one NumPy reduction, with the same
rules as ``functions.vectors.cosine_similarity``. ``register_cosine`` makes it
callable from SQL.

The stream join keeps every vector in its state and copies it into every candidate pair.
``pack_vectors`` therefore stores only the elements that aren't zero, a few for hashed texts, and
``packed_cosine_udf`` scores vectors of that form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from feedmatch.session import ship_code


def cosine_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.full(len(a), np.nan)
    valid = np.full(len(a), False)
    la = np.array([-1 if v is None else len(v) for v in a])
    lb = np.array([-1 if v is None else len(v) for v in b])
    for dim in set(la[(la >= 0) & (la == lb)]):
        idx = np.nonzero((la == dim) & (lb == dim))[0]
        if dim == 0:
            out[idx] = 0.0
            valid[idx] = True
            continue
        x = np.stack([np.asarray(a.iloc[i], dtype=np.float64) for i in idx])
        y = np.stack([np.asarray(b.iloc[i], dtype=np.float64) for i in idx])
        dots = np.einsum("ij,ij->i", x, y)
        denom = np.sqrt(np.einsum("ij,ij->i", x, x)) * np.sqrt(np.einsum("ij,ij->i", y, y))
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(denom == 0, 0.0, dots / np.where(denom == 0, 1.0, denom))
        score = np.where(np.isnan(denom), np.nan, score)
        out[idx] = score
        valid[idx] = np.isfinite(score)
    return pd.Series(np.where(valid, out, None), dtype="object").astype("float64")


cosine_udf = pandas_udf(cosine_batch, DoubleType())


def register_cosine(spark: SparkSession, name: str = "cosine_similarity") -> None:
    """Make ``name(a, b)`` available to SQL in this session."""
    ship_code(spark)
    spark.udf.register(name, cosine_udf)


#: A packed vector is its length, in ``at`` of the first entry, and then position and value of each non-zero element.
_ENTRY = np.dtype([("at", "<i4"), ("x", "<f4")])


def pack(vectors: pa.Array) -> pa.Array:
    """Packed forms of an array of float lists; NULL stays NULL, and a NULL element counts as NaN."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - (np.cumsum(lengths) - lengths)[rows]
    kept = flat != 0
    ends = np.cumsum(np.bincount(rows[kept], minlength=len(lengths)) + 1)
    entries = np.zeros(ends[-1] if len(ends) else 0, _ENTRY)
    first = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    entries["at"][first] = lengths
    others = np.ones(len(entries), bool)
    others[first] = False
    entries["at"][others], entries["x"][others] = at[kept], flat[kept]
    offsets = np.concatenate([[0], ends]).astype(np.int32) * _ENTRY.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())])
    return pc.if_else(vectors.is_valid(), packed, pa.scalar(None, pa.binary()))


def pack_vectors(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the vectors in ``column`` packed."""
    ship_code(df.sparkSession)
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == column else f for f in df.schema.fields])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [pack(batch.column(c)) if c == column else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return df.mapInArrow(packed, schema)


def _unpacked(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length and norm of each vector, and the keys (row and position in one number) and values of all elements."""
    entries = np.frombuffer(b"".join(packed), _ENTRY)
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // _ENTRY.itemsize
    first = np.cumsum(counts) - counts
    rows = np.repeat(np.arange(len(packed)), counts)
    others = np.ones(len(entries), bool)
    others[first] = False
    x = entries["x"][others].astype(np.float64)
    norms = np.sqrt(np.bincount(rows[others], x * x, len(packed)))
    return entries["at"][first], norms, (rows[others] << 32) + entries["at"][others], x


def dense_vectors(packed: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The packed vectors that aren't NULL, by length: their positions in ``packed``, and a matrix in double."""
    rows = np.nonzero(np.asarray(packed.is_valid()))[0]
    sizes, _, keys, x = _unpacked(packed.drop_null().to_pylist())
    out = {}
    for dim in np.unique(sizes).tolist():
        chosen = np.nonzero(sizes == dim)[0]
        place = np.full(len(sizes), -1)
        place[chosen] = np.arange(len(chosen))
        at = place[keys >> 32]
        matrix = np.zeros((len(chosen), dim))
        matrix[at[at >= 0], (keys & 0xFFFFFFFF)[at >= 0]] = x[at >= 0]
        out[dim] = rows[chosen], matrix
    return out


def packed_cosine_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    """``cosine_batch`` for packed vectors."""
    out = np.full(len(a), np.nan)
    both = (a.notna() & b.notna()).to_numpy()
    if both.any():
        size_a, norm_a, keys_a, x = _unpacked(a[both])
        size_b, norm_b, keys_b, y = _unpacked(b[both])
        _, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
        dots = np.bincount(keys_a[i] >> 32, x[i] * y[j], len(size_a))
        with np.errstate(invalid="ignore"):
            norm = norm_a * norm_b
            score = np.where(norm == 0, 0.0, dots / np.where(norm == 0, 1.0, norm))
        out[both] = np.where((size_a == size_b) & np.isfinite(norm), score, np.nan)
    return pd.Series(np.where(np.isfinite(out), out, None), dtype="object").astype("float64")


packed_cosine_udf = pandas_udf(packed_cosine_batch, DoubleType())
