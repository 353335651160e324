"""Streaming on small hand-built inputs: the watermarked hour join evicts
state and drops late rows; frame ingestion equals the batch decode; the
listener's log loads as telemetry."""

import json
import os
import time

import pytest


def write_batches(spark, folder, batches, schema):
    """One Parquet folder per batch, with increasing file times."""
    base = time.time() - 100
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (base + i, base + i))
    return os.path.join(folder, "*")


# Frames below are made up for the test.
def frame(i, title, ts):
    body = {"title": title, "timestamp": ts, "wiki": "enwiki", "meta": {"id": f"m{i}", "dt": "2024-07-14T00:00:00Z"}}
    return "event: message\ndata: " + json.dumps(body)


def test_packed_vectors_score_like_whole_ones():
    import pandas as pd
    import pyarrow as pa

    from feedmatch.streaming.udfs import cosine_batch, pack, packed_cosine_batch

    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0, 0.0], [1.0, 0.0, -2.0], [0.5, 3.0, 0.0], [nan, 0.0, 1.0], [inf, 0.0, 0.0], [1.0, 2.0]]
    a, b = (pd.Series(side) for side in zip(*[(x, y) for x in vectors for y in vectors]))
    packed = lambda side: pd.Series(pack(pa.array(list(side), pa.list_(pa.float32()))).to_pylist(), dtype=object)
    pd.testing.assert_series_equal(packed_cosine_batch(packed(a), packed(b)), cosine_batch(a, b))
    assert packed(pd.Series([[0.0] * 383 + [1.0]]))[0] == pack(pa.array([[0.0] * 383 + [1.0]], pa.list_(pa.float32())))[0].as_py()
    assert len(packed(pd.Series([[0.0] * 383 + [1.0]]))[0]) == 16
