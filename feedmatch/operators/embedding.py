"""Text embedding as a Spark stage, with a pluggable encoder.

The default encoder is signed feature hashing (``functions.hashing``): its
tokenizing and hashing are JVM expressions and only the scatter into dense
vectors runs in Python, vectorized over whole Arrow batches.

Any other encoder is an object with ``load() -> model`` and
``model.encode(list[str]) -> float32[n, dim]``. It is loaded once per Python
worker process and called once per Arrow batch. NULL and empty texts give a
NULL vector. With ``error_col`` set, a batch that fails is retried text by
text, so one bad text marks only its own row (NULL vector plus the error)
and the stream keeps running; a model that cannot be loaded fails at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.config import EMBEDDING_DIM
from feedmatch.functions.hashing import HashingEncoder, scatter_codes, token_codes
from feedmatch.schemas import VECTOR
from feedmatch.session import ship_code

_LOADED: dict[str, object] = {}


def _model(encoder):
    key = encoder.cache_key()
    if key not in _LOADED:
        _LOADED[key] = encoder.load()
    return _LOADED[key]


def _vectors_to_arrow(mat: np.ndarray, present: np.ndarray) -> pa.ListArray:
    n, dim = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    values = pa.array(np.ascontiguousarray(mat, dtype=np.float32).ravel())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~present))


def _found_vectors(parts: list[np.ndarray], present: np.ndarray) -> pa.ListArray:
    """The rows of ``parts`` one after another where ``present`` is true, NULL elsewhere."""
    mat = np.concatenate(parts) if parts else np.zeros((0, 0), np.float32)
    offsets = np.concatenate([[0], np.cumsum(present)]) * mat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(mat.ravel()), mask=pa.array(~present))


def _with_column(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [c for c in batch.schema.names if c != drop]
    arrays = [batch.column(c) for c in names]
    return pa.RecordBatch.from_arrays(arrays + [values], names=names + [name])


def embed_text(df: DataFrame, text_col: str, out_col: str = "embedding", encoder=None,
               error_col: str | None = None) -> DataFrame:
    """Append ``out_col`` (``array<float>``) embedding ``text_col`` of each row."""
    ship_code(df.sparkSession)
    if encoder is None:
        encoder = HashingEncoder(EMBEDDING_DIM)
    if isinstance(encoder, HashingEncoder) and error_col is None:
        return _embed_hashing(df, text_col, out_col, encoder.dim)
    return _embed_with_model(df, text_col, out_col, encoder, error_col)


def _embed_hashing(df: DataFrame, text_col: str, out_col: str, dim: int) -> DataFrame:
    text = F.col(text_col)
    staged = df.withColumn("_codes", F.when(text.isNotNull() & (text != ""), token_codes(text, dim)))
    out_schema = T.StructType(df.schema.fields + [T.StructField(out_col, VECTOR)])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("_codes")
            present = np.asarray(codes.is_valid())
            lengths = pc.fill_null(pc.list_value_length(codes), 0).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(codes).to_numpy(zero_copy_only=False).astype(np.int64)
            mat = scatter_codes(flat, lengths, dim)
            yield _with_column(batch, "_codes", out_col, _vectors_to_arrow(mat, present))

    return staged.mapInArrow(scatter, out_schema)


def _embed_with_model(df: DataFrame, text_col: str, out_col: str, encoder,
                      error_col: str | None) -> DataFrame:
    extra = [T.StructField(out_col, VECTOR)]
    if error_col:
        extra.append(T.StructField(error_col, T.StringType()))
    out_schema = T.StructType(df.schema.fields + extra)
    names = df.schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(encoder)
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            todo = [i for i, t in enumerate(texts) if t]
            present, parts = np.zeros(len(texts), bool), []
            errors: list[str | None] = [None] * len(texts)
            try:
                if todo:
                    parts = [np.asarray(model.encode([texts[i] for i in todo]), dtype=np.float32)]
                    present[todo] = True
            except Exception:
                if not error_col:
                    raise
                for i in todo:
                    try:
                        parts.append(np.asarray(model.encode([texts[i]]), dtype=np.float32))
                        present[i] = True
                    except Exception as exc:
                        errors[i] = f"{type(exc).__name__}: {exc}"
            arrays = [batch.column(c) for c in names]
            arrays.append(_found_vectors(parts, present))
            out_names = names + [out_col]
            if error_col:
                arrays.append(pa.array(errors, type=pa.string()))
                out_names.append(error_col)
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return df.mapInArrow(encode, out_schema)
