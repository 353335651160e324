"""SimHash near-duplicates by exact comparison of tiles of fingerprints.

Fingerprints are collapsed to distinct ones and laid in tiles by population
count: the number of ones in each 16-bit quarter. Two fingerprints that differ
in ``r`` bits have counts that differ by ``r`` at most, so a tile meets only the
tiles within that distance and all others are skipped. Tiles are compared with
numpy (exclusive-or, then bit counts); each pair of tiles passes on a spanning
forest of its links, never all pairs, and the links become components in Spark.

Defined cases: NULL, empty and blank texts have fingerprint zero and are linked
like any other; texts below the shingle length are one shingle; repeated rows
share a component; a component whose ids are all NULL has a NULL id; an empty
table gives an empty result; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm.common import as_rows, materialize, prepare_workers, read_input
from feedmatch.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints held in memory to be compared with those that stream past.
TILE = 1 << 14
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set where more than half of the shingles' hashes have it set."""
    import xxhash

    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``tie`` (a hash of key and text, to tell rows of one key apart) and ``fingerprint``."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(bits)], names=["key", "tie", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(key, text).alias("tie"), text).mapInArrow(
        run, "key long, tie long, fingerprint long")


def _counts(bits: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]


def _visits(tile: Column, radius: int) -> Column:
    """The later tiles within the radius; earlier ones visit this one instead."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if s > (0, 0, 0, 0) and sum(map(abs, s)) <= radius]
    fits = lambda i, d: (F.floor(tile / 17 ** (3 - i)) % 17 + d).between(0, 16)
    moved = [F.when(reduce(lambda a, b: a & b, (fits(i, d) for i, d in enumerate(step) if d)),
                    (tile + _index(step)).cast("int")) for step in steps]
    return F.array_compact(F.array(*moved))


def _index(counts):
    """Number of the tile with these four counts, or how far a step leads from it."""
    return reduce(lambda a, b: a * 17 + b, counts)


class _Tile:
    """Distinct fingerprints with a label each: the smallest index they are linked to."""

    def __init__(self, bits: np.ndarray, radius: int):
        self.bits, self.radius = bits, radius
        self.label = np.arange(len(bits))

    def meet(self, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links others to this tile; returns one link for each of them that has any."""
        left, right = [], []
        step = max(1, _PAIRS_AT_ONCE // max(1, len(self.bits)))
        for at in range(0, len(others), step):
            part = others[at:at + step]
            near = np.bitwise_count(part[:, None] ^ self.bits[None, :]) <= self.radius
            other, own = np.nonzero(near)
            if not len(own):
                continue
            while True:
                least = np.full(len(part), len(self.bits))
                np.minimum.at(least, other, self.label[own])
                merged = self.label.copy()
                np.minimum.at(merged, self.label[own], least[other])
                while not np.array_equal(jumped := merged[merged], merged):
                    merged = jumped
                if np.array_equal(merged, self.label):
                    break
                self.label = merged
            linked = np.flatnonzero(least < len(self.bits))
            left.append(part[linked])
            right.append(self.bits[least[linked]])
        none = [np.empty(0, np.uint64)]
        return np.concatenate(left or none), np.concatenate(right or none)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        moved = np.flatnonzero(self.label != np.arange(len(self.bits)))
        return self.bits[moved], self.bits[self.label[moved]]


def _compare(radius: int):
    """Over rows (tile, part, role, bits) sorted by the first three: role 0 is held, role 1 streams past."""
    def batch(links: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, tile = None, [], None
        for rows in batches:
            place = rows.column(0).to_numpy().astype(np.int64) << 32 | rows.column(1).to_numpy()
            role, bits = rows.column(2).to_numpy(), rows.column(3).to_numpy().view(np.uint64)
            edges = np.flatnonzero((np.diff(place) != 0) | (np.diff(role) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(place)]):
                if start == end:
                    continue
                if place[start] != current:
                    if current is not None:
                        tile = tile or _closed(held, radius)
                        yield batch(tile.links())
                    current, held, tile = place[start], [], None
                if role[start] == 0:
                    held.append(bits[start:end])
                else:
                    tile = tile or _closed(held, radius)
                    yield batch(tile.meet(bits[start:end]))
        if current is not None:
            yield batch((tile or _closed(held, radius)).links())

    return run


def _closed(held: list[np.ndarray], radius: int) -> _Tile:
    tile = _Tile(np.concatenate(held) if held else np.empty(0, np.uint64), radius)
    if len(tile.bits) > 1:
        tile.meet(tile.bits)
    return tile


def links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Enough links (a, b) between distinct ``fingerprint`` values within the radius to connect all that are."""
    bits = F.col("fingerprint")
    placed = distinct.select("fingerprint", _index(_counts(bits)).cast("int").alias("tile"))
    # At most 17^4 rows, however many fingerprints there are: safe to broadcast.
    parts = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    own = placed.join(F.broadcast(parts), "tile").withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    held = own.select("tile", "part", F.lit(0).alias("role"), "fingerprint")
    within = own.where("part + 1 < parts").select(
        "tile", F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)).alias("part"), F.lit(1), "fingerprint")
    visiting = placed.select("fingerprint", F.explode(_visits(F.col("tile"), radius)).alias("tile")) \
        .join(F.broadcast(parts), "tile").select(
            "tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1), "fingerprint")
    return held.union(within).union(visiting).repartition("tile", "part").sortWithinPartitions("tile", "part", "role") \
        .mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """Per document: ``key``, ``tie``, ``fingerprint``, ``root`` (the component's smallest
    fingerprint) and ``component_id`` (its smallest key)."""
    marked = materialize(fingerprints(docs, text, key, words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct_fingerprints")
    roots = connected_components(links(distinct, radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.select("fingerprint", "root").join(named, "root"), "fingerprint")


def keep_one_each(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                  radius: int = MAX_BITS) -> DataFrame:
    """One document of each component, the one with the smallest key, with its own columns."""
    found = near_duplicates(docs, text, key, words, radius)
    chosen = materialize(found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "tie")).alias("one"))
                         .select("one.tie"), "kept_documents")
    row = F.col("row")
    rows = as_rows(docs).withColumn("tie", F.xxhash64(row[key], row[text])).join(chosen, "tie")
    repeat = F.row_number().over(Window.partitionBy("tie").orderBy(F.lit(0)))  # the same row stored again
    return rows.withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    found = near_duplicates(read_input(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
