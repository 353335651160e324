"""Deduplication of long byte strings with a sparse, distributed suffix array.

A string of ``length`` bytes is removed wherever it stands if it also starts
anywhere else. Sorting the suffixes at every byte would move each text hundreds of
times over, so suffixes are taken only at anchors: of all places in the first half
of a string, the one with the smallest hash. Equal strings have equal anchors.
Neighbouring strings with one anchor form a run, and runs are settled in two steps:

1. By two hashes: half a string from the anchor on (if that is unique, so is every
   string of the run), and the run as a whole (if that repeats, so does all of it).
2. What is left are the edges of repeated passages. Their suffixes are dealt out by
   their leading bytes with splitters that Spark samples; a suffix and its equals
   share a bucket, so no comparison has to cross a boundary. Buckets sort the strings
   of each run and compare neighbours. Where a suffix is so common that its strings
   would fill a task (the end of a licence that many texts continue differently), each
   string is hashed instead and dealt out by that hash, one per task and distinct string.

Defined cases: NULL is an empty text; texts shorter than ``length`` stay whole;
stored copies of a row count as texts of their own; an empty table gives an empty
result; extra columns don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.common import materialize_and_free, prepare_workers, read_input
from feedmatch.llm.passages import BUCKET_BYTES, _bucket

LENGTH = 400
RUNS_AT_ONCE = 1 << 19
STRINGS_AT_ONCE = 1 << 17
#: Hashed strings are dealt out this much finer than texts.
STRING_BUCKETS = 4
_ODD, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
_PLACE_BITS = np.uint64(28)

#: A run: hashes of half a string and of the whole run, its text, first byte, size in bytes and anchor,
#: and whether equal runs were seen already.
_RUN = np.dtype([("half", "<u8"), ("whole", "<u8"), ("text", "<i8"), ("at", "<u4"), ("size", "<u4"), ("anchor", "<u4"), ("seen", "u1")])
#: What becomes of it: cut out, compared by its bytes, or shown to those that are; the last two by hashes for common suffixes.
REMOVE, COMPARE, SHOW, COMPARE_HASHES, SHOW_HASHES = range(5)
#: A string: its hash, text and first byte, and whether it is known to be repeated.
_STRING = np.dtype([("hash", "<u8"), ("text", "<i8"), ("at", "<u4"), ("seen", "u1")])
_PACKED = "bucket int, settled boolean, runs binary"
_SHOWN = pa.schema([("suffix", pa.binary()), ("run", pa.binary()), ("anchor", pa.int64()), ("uid", pa.int64()), ("at", pa.int64()),
                    ("open", pa.bool_()), ("bucket", pa.int32()), ("settled", pa.bool_()), ("runs", pa.binary())])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest text needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            n = max(n, 1 << 16)
            power = lambda b: np.cumprod(np.array([1] + [b] * (n - 1), np.uint64))
            cls.up, cls.down = power(_BASE), power(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


def _hasher(text: bytes):
    """A function for the hashes of the parts of a text from each ``a`` to ``b``."""
    n = len(text)
    _Powers.reach(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[np.frombuffer(text, np.uint8)] * _Powers.up[:n], out=sums[1:])
    return lambda a, b: _mixed((sums[b] - sums[a]) * _Powers.down[a])


def runs_of(text: bytes, length: int, uid: int) -> np.ndarray:
    """The runs of a text: strings that begin side by side and share an anchor."""
    n, half = len(text), length // 2
    if n < length:
        return np.empty(0, _RUN)
    words = np.ndarray(n - 7, "<u8", text, strides=(1,))  # the eight bytes from each place on
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    keys = _mixed(words * _ODD) & ~mask | np.arange(n - 7, dtype=np.uint64)
    # Smallest key of every stretch of half + 1 places: the end of one block and the start of the next.
    width, count = half + 1, n - length + 1
    blocks = np.full(-(-(count + half) // width) * width, np.iinfo(np.uint64).max)
    blocks[:min(len(keys), len(blocks))] = keys[:len(blocks)]
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[:count], ahead[half:half + count]) & mask).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], count) - 1
    part = _hasher(text)
    runs, anchor = np.zeros(len(first), _RUN), anchors[first]
    runs["half"] = part(anchor, anchor + half)
    runs["at"], runs["size"], runs["anchor"], runs["text"] = first, last - first + length, anchor - first, uid
    runs["whole"] = part(first, last + length) + _mixed((runs["size"].astype(np.uint64) << np.uint64(32)) + runs["anchor"])
    return runs


def _packed(runs: np.ndarray, bucket: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    if len(runs):
        order = np.argsort(bucket, kind="stable")
        runs, bucket = runs[order], bucket[order]
        cuts = [*np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])), len(runs)]
        yield pa.record_batch([
            pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array([settled] * (len(cuts) - 1)),
            pa.array([runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["bucket", "settled", "runs"])


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted values: where each distinct one begins, and for every place the number of its group."""
    new = np.concatenate([[True], values[1:] != values[:-1]])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _removed(texts: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Runs to cut out for repeated strings at these places; strings that begin side by side make one."""
    runs = np.zeros(len(texts), _RUN)
    if len(texts):
        order = np.lexsort((places, texts))
        texts, places = texts[order], places[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (places[1:] > places[:-1] + 1)]))
        runs = runs[:len(first)]
        runs["text"], runs["at"] = texts[first], places[first]
        runs["size"] = places[np.append(first[1:], len(texts)) - 1] - places[first] + length
    return runs


def _ask(length: int, buckets: int):
    """Runs of all texts, by half hash. Of runs that a task sees twice one is sent; the others are settled."""
    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        runs = np.concatenate(held) if held else np.empty(0, _RUN)
        if not len(runs):
            return
        runs = runs[np.argsort(runs["whole"], kind="stable")]
        first, group = _groups(runs["whole"])
        sent = runs[first]
        sent["seen"] = np.bincount(group) > 1
        rest = np.delete(runs, first)
        rest["seen"] = REMOVE
        yield from _packed(sent, _bucket(sent["half"], buckets), False)
        yield from _packed(rest, _bucket(rest["text"], buckets), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for uid, text in zip(batch.column(0), batch.column(1)):
                held.append(runs_of(text.as_py() or b"", length, uid.as_py()))
                count += len(held[-1])
                if count >= RUNS_AT_ONCE:
                    yield from settle(held)
                    held, count = [], 0
        yield from settle(held)

    return run


def _decide(length: int, buckets: int, most: int):
    """Over packed runs of one bucket at a time: which to remove, and which to compare. Runs that share
    half a string are compared by hashes if they have more than ``most`` strings."""
    def settle(held: list[bytes]) -> Iterator[pa.RecordBatch]:
        runs = np.frombuffer(b"".join(held), _RUN)
        if not len(runs):
            return
        runs = runs[np.lexsort((runs["whole"], runs["half"]))]
        first, group = _groups(runs["whole"])
        repeated = ((np.bincount(group) > 1) | np.logical_or.reduceat(runs["seen"] > 0, first))
        _, half = _groups(runs["half"][first])
        open_ones = np.bincount(half, ~repeated) > 0
        chosen = (open_ones & (np.bincount(half) > 1))[half]
        compared = first[chosen]
        common = (np.bincount(half, runs["size"][first].astype(np.int64) - length + 1) > most)[half[chosen]]
        removed, asked = runs[repeated[group]].copy(), runs[compared].copy()
        removed["seen"] = REMOVE
        asked["seen"] = np.where(repeated[group[compared]], np.where(common, SHOW_HASHES, SHOW),
                                 np.where(common, COMPARE_HASHES, COMPARE))
        both = np.concatenate([removed, asked])
        yield from _packed(both, _bucket(both["text"], buckets), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["settled"]:
                    yield pa.record_batch([[row[c]] for c in batch.schema.names], schema=batch.schema)
                    continue
                if row["bucket"] != current:
                    yield from settle(held)
                    current, held = row["bucket"], []
                held.append(row["runs"])
        yield from settle(held)

    return run


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, bytes, np.ndarray]]]:
    """Key, text and runs of each text, over one bucket at a time with the runs before the texts."""
    current, held, runs = None, [], np.empty(0, _RUN)
    for batch in batches:
        out = []
        for bucket, packed, uid, key, text in zip(*(batch.column(c) for c in ("bucket", "runs", "uid", "key", "text"))):
            if bucket.as_py() != current:
                current, held, runs = bucket.as_py(), [], runs[:0]
            if packed.is_valid:
                held.append(packed.as_py())
                continue
            if held:
                runs, held = np.frombuffer(b"".join(held), _RUN), []
                runs = runs[np.argsort(runs["text"], kind="stable")]
                texts = np.ascontiguousarray(runs["text"])
            own = runs[slice(*(np.searchsorted(texts, uid.as_py(), s) for s in ("left", "right")))] if len(runs) else runs
            out.append((uid.as_py(), key.as_py(), text.as_py() or b"", own))
        yield out


def _repeated(held: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """What to cut out for the strings that are repeated among these, and one of each distinct string."""
    strings = np.concatenate(held)
    strings = strings[np.argsort(strings["hash"], kind="stable")]
    first, group = _groups(strings["hash"])
    repeated = (np.bincount(group) > 1) | np.logical_or.reduceat(strings["seen"] > 0, first)
    new = strings[repeated[group] & (strings["seen"] == 0)]
    one_each = strings[first]
    one_each["seen"] = repeated
    return _removed(new["text"], new["at"], length), one_each


def _show(length: int, buckets: int):
    """Of the runs that have to be compared their bytes, or for common suffixes the hashes of their strings."""
    def table(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _SHOWN], schema=_SHOWN)

    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        removed, strings = _repeated(held, length)
        for batch in (*_packed(removed, _bucket(removed["text"], buckets), True),
                      *_packed(strings, _bucket(strings["hash"], STRING_BUCKETS * buckets), False)):
            yield table(dict(zip(batch.schema.names, batch.columns)), batch.num_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for texts in _with_runs(batches):
            rows = []
            for uid, _, text, runs in texts:
                rows += [(text[at + anchor:at + anchor + length // 2], text[at:at + size], anchor, uid, at, seen == COMPARE)
                         for _, _, _, at, size, anchor, seen in runs[(runs["seen"] == COMPARE) | (runs["seen"] == SHOW)].tolist()]
                runs = runs[runs["seen"] >= COMPARE_HASHES]
                if not len(runs):
                    continue
                sizes = runs["size"].astype(np.int64) - length + 1
                places = np.repeat(runs["at"] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                strings = np.zeros(len(places), _STRING)
                strings["hash"], strings["text"], strings["at"] = _hasher(text)(places, places + length), uid, places
                strings["seen"] = np.repeat(runs["seen"] == SHOW_HASHES, sizes)
                held.append(strings)
                count += len(strings)
                if count >= RUNS_AT_ONCE:
                    yield from settle(held)
                    held, count = [], 0
            if rows:
                yield table({f.name: pa.array(c, f.type) for c, f in zip(zip(*rows), _SHOWN)}, len(rows))
        if held:
            yield from settle(held)

    return run


def _count(length: int, buckets: int):
    """Over packed strings of one bucket at a time: what to cut out for those that several tasks sent."""
    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            removed, _ = _repeated(held, length)
            yield from _packed(removed, _bucket(removed["text"], buckets), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != current:
                    yield from settle(held)
                    current, held = row["bucket"], []
                held.append(np.frombuffer(row["runs"], _STRING))
        yield from settle(held)

    return run


def _compare(length: int, buckets: int):
    """Over runs sorted by their suffix: sorts the strings of those with one suffix and marks equal neighbours."""
    half = length // 2

    def settle(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        # The suffix is common, so strings are equal if their anchors and the bytes around the suffix are.
        strings, owner, place = [], [], []
        for i, (group, run, anchor, *_rest) in enumerate(rows):
            around = np.frombuffer(run[:anchor] + run[anchor + half:], np.uint8)
            count = len(run) - length + 1
            head = np.empty((count, 12), np.uint8)
            head[:, :8] = np.frombuffer(np.int64(group).tobytes(), np.uint8)
            head[:, 8:] = (anchor - np.arange(count)).astype("<u4")[:, None].view(np.uint8)
            strings.append(np.hstack([head, np.lib.stride_tricks.sliding_window_view(around, length - half)[:count]]))
            owner.append(np.full(count, i))
            place.append(np.arange(count))
        if not rows:
            return
        data = np.ascontiguousarray(np.vstack(strings))
        data = data.view(f"S{data.shape[1]}").ravel()
        owner, place = np.concatenate(owner), np.concatenate(place)
        order = np.argsort(data, kind="stable")
        same = data[order][1:] == data[order][:-1]
        found = np.zeros(len(data), bool)
        found[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        uid, at, is_open = (np.array(c) for c in list(zip(*rows))[3:])
        found &= is_open[owner]
        runs = _removed(uid[owner[found]], (at[owner] + place)[found], length)
        yield from _packed(runs, _bucket(runs["text"], buckets), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix, group, rows, count = None, 0, [], 0
        for batch in batches:
            for new, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if new != suffix:
                    if count >= STRINGS_AT_ONCE:
                        yield from settle(rows)
                        rows, count = [], 0
                    suffix, group = new, group + 1
                rows.append((group, *row))
                count += len(row[0]) - length + 1
        yield from settle(rows)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    for texts in _with_runs(batches):
        rows = []
        for _, key, text, runs in texts:
            spans: list[list[int]] = []
            runs = runs[runs["seen"] == REMOVE]
            for start, size in sorted(zip(runs["at"].tolist(), runs["size"].tolist())):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + size)
                else:
                    spans.append([start, start + size])
            kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
            rows.append((key, len(text), kept, [{"start": a, "end": b} for a, b in spans]))
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)


def cut_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Per document: ``key``, ``n_bytes``, ``kept`` (the remaining bytes) and ``removed`` (the intervals cut out)."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.xxhash64(key, text).alias("uid"), F.col(key).cast("long").alias("key"),
                        F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    asked = texts.select("uid", "text").mapInArrow(_ask(length, buckets), _PACKED)
    decided = materialize_and_free(asked.repartition(buckets, "bucket").sortWithinPartitions("bucket")
                          .mapInArrow(_decide(length, buckets, STRINGS_AT_ONCE), _PACKED), "decided_runs").drop("settled")
    placed = texts.select(F.pmod(F.shiftright("uid", 3), F.lit(buckets)).cast("int").alias("bucket"),
                          F.lit(None).cast("binary").alias("runs"), "uid", "key", "text")

    def met(runs: DataFrame) -> DataFrame:
        both = placed.unionByName(runs, allowMissingColumns=True)
        return both.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("runs").isNull())

    shown = materialize_and_free(met(decided).mapInArrow(
        _show(length, buckets), f"suffix binary, run binary, anchor long, uid long, at long, open boolean, {_PACKED}"), "compared_runs")
    edges = shown.where(F.col("suffix").isNotNull()).select("suffix", "run", "anchor", "uid", "at", "open")
    compared = edges.repartitionByRange(buckets, "suffix").sortWithinPartitions("suffix").mapInArrow(
        _compare(length, buckets), _PACKED)
    strings = shown.where(~F.col("settled")).select("bucket", "settled", "runs")
    counted = strings.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_count(length, buckets), _PACKED)
    found = materialize_and_free(compared.union(counted), "compared_edges").union(
        shown.where("settled").select("bucket", "settled", "runs")).drop("settled")
    return met(decided.union(found)).mapInArrow(
        _cut, "key long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def distinct_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without the long strings that occur elsewhere."""
    cut = cut_repeated_bytes(read_input(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(F.col("key").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
