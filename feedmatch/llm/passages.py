"""Substring deduplication by Rabin-Karp hashes of every window of words.

A window is repeated if its words also start in a document with a smaller id.
Tasks hash all windows of their documents and settle the copies among them; of
each distinct window they send one hash, packed by the hash's bucket, so a
passage that a third of all documents share crosses the network once per task.
Buckets find the smallest id of each hash. The answers meet the texts again,
where repeated windows merge into maximal intervals that are cut out.

Defined cases: a NULL or empty text has no words; texts shorter than a window
lose nothing; rows of one id are judged alike and don't count against each
other; a document without id counts as larger than all others; an empty table
gives an empty result; extra columns don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.common import materialize, prepare_workers, read_input

WINDOW = 13
#: Text that one bucket stands for, and windows that a task settles at a time; both bound a task's memory.
BUCKET_BYTES = 16 << 20
WINDOWS_AT_ONCE = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).max
_PACKED = "bucket int, settled boolean, ids binary, hashes binary"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only


def window_hashes(words: list[bytes], window: int = WINDOW) -> np.ndarray:
    """The hash of each run of ``window`` words, a polynomial in the hashes of its words."""
    import xxhash

    if len(words) < window:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(w) for w in words], np.uint64)
    out = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        out = out * _BASE + values[i:i + len(out)]
    return out ^ (out >> np.uint64(29))


def covered(starts: np.ndarray, length: int, window: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by windows that begin at the given places."""
    edge = np.zeros(length + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    inside = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
    cuts = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(cuts[::2].tolist(), cuts[1::2].tolist()))


def _by_hash(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by hash: ids, hashes, the first place of each hash, and which ids exceed the smallest with that hash."""
    order = np.argsort(hashes, kind="stable")
    ids, hashes = ids[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    least = np.minimum.reduceat(ids, first)
    return ids, hashes, first, ids > np.repeat(least, np.diff([*first, len(ids)]))


def _packed(bucket: np.ndarray, ids: np.ndarray, hashes: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """One row per bucket, its ids in order."""
    order = np.lexsort((ids, bucket))
    bucket, ids, hashes = bucket[order], ids[order], hashes[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(ids) else [0]
    spans = list(zip(cuts, cuts[1:]))
    if spans:
        yield pa.record_batch([
            pa.array(bucket[[a for a, _ in spans]].astype(np.int32)), pa.array([settled] * len(spans)),
            pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary())], names=["bucket", "settled", "ids", "hashes"])


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Also computed in Spark for the documents' ids, hence this plain form."""
    return (values.astype(np.int64) >> 3) % buckets


def _ask(window: int, buckets: int):
    def settle(ids: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not sum(map(len, hashes)):
            return
        found, values, first, repeated = _by_hash(np.concatenate(ids), np.concatenate(hashes))
        smallest = np.flatnonzero(~repeated)
        asked = smallest[np.concatenate([[True], values[smallest][1:] != values[smallest][:-1]])]
        yield from _packed(_bucket(values[asked], buckets), found[asked], values[asked], False)
        yield from _packed(_bucket(found[repeated], buckets), found[repeated], values[repeated], True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                values = window_hashes(split_words(text.as_py()), window)
                ids.append(np.full(len(values), key.as_py(), np.int64))
                hashes.append(values)
                held += len(values)
                if held >= WINDOWS_AT_ONCE:
                    yield from settle(ids, hashes)
                    ids, hashes, held = [], [], 0
        yield from settle(ids, hashes)

    return run


def _answer(buckets: int):
    """Over packed rows of one bucket at a time: the repeated (id, hash) pairs, packed by the id's bucket."""
    def settle(ids: list[bytes], hashes: list[bytes]) -> Iterator[pa.RecordBatch]:
        if ids:
            found, values, _, repeated = _by_hash(np.frombuffer(b"".join(ids), np.int64),
                                                  np.frombuffer(b"".join(hashes), np.uint64))
            yield from _packed(_bucket(found[repeated], buckets), found[repeated], values[repeated], True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, hashes = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["settled"]:
                    yield pa.record_batch([[row[c]] for c in batch.schema.names], schema=batch.schema)
                    continue
                if row["bucket"] != current:
                    yield from settle(ids, hashes)
                    current, ids, hashes = row["bucket"], [], []
                ids.append(row["ids"])
                hashes.append(row["hashes"])
        yield from settle(ids, hashes)

    return run


def _cut(window: int):
    """Over one bucket at a time, answers first and then the documents."""
    out = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("kept", pa.string()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ids, hashes = None, [], np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            rows = []
            for bucket, packed_ids, packed, key, text in zip(*(batch.column(c) for c in (
                    "bucket", "ids", "hashes", "key", "text"))):
                if bucket.as_py() != current:
                    current, held, ids, hashes = bucket.as_py(), [], ids[:0], hashes[:0]
                if packed_ids.is_valid:
                    held.append((packed_ids.as_py(), packed.as_py()))
                    continue
                if held:
                    ids = np.frombuffer(b"".join(a for a, _ in held), np.int64)
                    order = np.argsort(ids, kind="stable")
                    ids, hashes, held = ids[order], np.frombuffer(b"".join(b for _, b in held), np.uint64)[order], []
                words = split_words(text.as_py())
                a, b = (np.searchsorted(ids, key.as_py(), side) for side in ("left", "right"))
                spans = []
                if a < b:
                    starts = np.flatnonzero(np.isin(window_hashes(words, window), hashes[a:b]))
                    spans = covered(starts, len(words), window)
                kept = [w for s, e in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(words)]) for w in words[s:e]]
                rows.append((None if key.as_py() == _NO_ID else key.as_py(), len(words),
                             b" ".join(kept).decode("utf-8", "surrogatepass"), [{"start": s, "end": e} for s, e in spans]))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return run


def cut_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``kept`` (the remaining words joined by one
    space) and ``removed`` (the intervals of words cut out)."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(_NO_ID))).alias("key"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    asked = texts.mapInArrow(_ask(window, buckets), _PACKED)
    answers = materialize(asked.repartition(buckets, "bucket").sortWithinPartitions("bucket")
                          .mapInArrow(_answer(buckets), _PACKED), "repeated_windows")
    placed = texts.select(F.pmod(F.shiftright("key", 3), F.lit(buckets)).cast("int").alias("bucket"),
                          F.lit(None).cast("binary").alias("ids"), F.lit(None).cast("binary").alias("hashes"), "key", "text")
    both = placed.unionByName(answers.drop("settled"), allowMissingColumns=True)
    return both.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("ids").isNull()).mapInArrow(
        _cut(window), "key long, n_words long, kept string, removed array<struct<start: long, end: long>>")


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without the passages of earlier ones."""
    cut = cut_repeated(read_input(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(F.col("key").alias("doc_id"), "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.size("removed").alias("n_spans"))
