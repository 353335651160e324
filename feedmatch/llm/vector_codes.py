"""Product codes of vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors, in whole numbers. Vectors are
stored once in blocks, with a tree over the block's points for each part of the vector; a
second tree holds the codebook's entries. A round walks both trees together: the boxes
of two nodes bound all distances between them, so most combinations are dropped unseen.
A node of points left with one entry is assigned whole, by its cached sums, and only the
points of uncertain leaves are compared one by one, in whole numbers. Spark adds up the
tasks' sums; the driver holds nothing but the codebooks.

Defined cases: rows whose vector is NULL or holds NULL or non-finite components are left
out. Rows are returned with NULL code and error if their vector has another length
than that of the smallest id, or a component of 32,768 or more, whose squares could overflow.
A length that parts don't divide is filled up with zeros. Repeated rows are all coded; with fewer rows
than entries the codebooks are smaller; an empty table gives an empty result; other columns
of any name come back in ``row``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.llm.common import materialize, prepare_workers, read_input

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
LIMIT = 1 << 15
LEAF = 32
_BLOCK_BYTES = 8 << 20


class Tree:
    """Points in the order of a balanced tree; level ``l`` has ``2**l`` nodes, each a run of points."""

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        self.size = len(points)
        self.depth = max(0, int(np.log2(max(1, len(points) // leaf))))
        self.order = self._split(points) if order is None else order
        self.points = points[self.order]
        self.low, self.high = [], []
        for level in range(self.depth + 1):
            starts = self.edges(level)[:-1]
            self.low.append(np.minimum.reduceat(self.points, starts))
            self.high.append(np.maximum.reduceat(self.points, starts))

    def edges(self, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * self.size >> level

    def _split(self, points: np.ndarray) -> np.ndarray:
        order = np.arange(len(points))
        for level in range(self.depth):
            edges = self.edges(level)
            here = points[order]
            width = np.maximum.reduceat(here, edges[:-1]) - np.minimum.reduceat(here, edges[:-1])
            node = np.repeat(np.arange(1 << level), np.diff(edges))
            order = order[np.lexsort((here[np.arange(len(here)), width.argmax(1)[node]], node))]
        return order


def candidates(points: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Pairs (leaf of points, entry) that bounds can't rule out, in order, and the nodes
    (first point, end, entry) that have a single entry left. Ties always stay."""
    p, e, settled = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    for level in range(max(points.depth, entries.depth) + 1):
        at_p, at_e = min(level, points.depth), min(level, entries.depth)
        if level and at_p == level:
            p, e = np.concatenate([2 * p, 2 * p + 1]), np.concatenate([e, e])
        if level and at_e == level:
            p, e = np.concatenate([p, p]), np.concatenate([2 * e, 2 * e + 1])
        order = np.argsort(p, kind="stable")
        p, e = p[order], e[order]
        over = points.low[at_p][p] - entries.high[at_e][e]
        under = entries.low[at_e][e] - points.high[at_p][p]
        nearest = (np.maximum(np.maximum(over, under), 0) ** 2).sum(1)
        farthest = (np.minimum(over, under) ** 2).sum(1)
        first = np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1]]))
        count = np.diff([*first, len(p)])
        keep = nearest <= np.repeat(np.minimum.reduceat(farthest, first), count)
        p, e = p[keep], e[keep]
        if at_e == entries.depth:
            sizes, spans = np.diff(entries.edges(at_e)), points.edges(at_p)
            first = np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1]]))
            alone = (np.diff([*first, len(p)]) == 1) & (sizes[e[first]] == 1)
            for i in first[alone]:
                settled.append((int(spans[p[i]]), int(spans[p[i] + 1]), int(entries.order[entries.edges(at_e)[e[i]]])))
            left = np.ones(len(p), bool)
            left[first[alone]] = False
            p, e = p[left], e[left]
            if not len(p):
                break
    edges = entries.edges(entries.depth)
    sizes = np.diff(edges)[e]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(p, sizes), entries.order[np.repeat(edges[e], sizes) + within], settled


def nearest_entries(points: Tree, book: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The nearest entry of every point, in tree order (the lowest index of equally near ones),
    and the runs of points that were assigned whole."""
    leaves, entries, settled = candidates(points, Tree(book, 1))
    found = np.empty(len(points.points), np.int64)
    for start, end, entry in settled:
        found[start:end] = entry
    edges = points.edges(points.depth)
    cuts = np.flatnonzero(np.concatenate([[True], leaves[1:] != leaves[:-1], [True]])) if len(leaves) else [0]
    # Whole numbers below 2**53 are exact as doubles too, and much faster to multiply.
    largest = max(int(np.abs(points.points).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * largest * largest * max(1, book.shape[1]) < 1 << 53 else np.int64
    squares, values = (book * book).sum(1).astype(kind), book.astype(kind)
    for a, b in zip(cuts, cuts[1:]):
        some = np.sort(entries[a:b])
        start, end = edges[leaves[a]], edges[leaves[a] + 1]
        distance = squares[some] - 2 * (points.points[start:end].astype(kind) @ values[some].T)
        found[start:end] = some[distance.argmin(1)]
    return found, settled


def _trees(block: dict, parts: int) -> Iterator[tuple[int, Tree]]:
    points = np.frombuffer(block["points"], np.int32).astype(np.int64).reshape(block["size"], parts, -1)
    orders = np.frombuffer(block["orders"], np.int32).reshape(parts, -1)
    for part in range(parts):
        yield part, Tree(np.ascontiguousarray(points[:, part]), LEAF, orders[part])


def _pack(parts: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.zeros((len(batch), parts * width), np.int64)
            values = np.floor(values * SCALE).astype(np.int64).reshape(len(batch), -1)
            whole[:, :values.shape[1]] = values
            split = whole.reshape(len(batch), parts, width)
            orders = [Tree(np.ascontiguousarray(split[:, part]), LEAF).order.astype(np.int32) for part in range(parts)]
            rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("row"))
            yield pa.record_batch([rows, pa.array([len(batch)], pa.int32()), pa.array([whole.astype(np.int32).tobytes()], pa.binary()),
                                   pa.array([np.concatenate(orders).tobytes()], pa.binary())], names=["rows", "size", "points", "orders"])
    return run


def _sums(books: np.ndarray):
    """Over blocks: for each part and entry, the number of its points and their sum, one row per task and entry."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, 1 + width), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for part, tree in _trees(block, parts):
                    found, settled = nearest_entries(tree, books[part])
                    running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(tree.points, 0)])
                    open_points = np.ones(len(found), bool)
                    for start, end, entry in settled:
                        total[part, entry, 0] += end - start
                        total[part, entry, 1:] += running[end] - running[start]
                        open_points[start:end] = False
                    np.add.at(total[part, :, 1:], found[open_points], tree.points[open_points])
                    total[part, :, 0] += np.bincount(found[open_points], minlength=size)
        used = np.argwhere(total[:, :, 0] > 0)
        if len(used):
            yield pa.record_batch([pa.array(used[:, 0] * size + used[:, 1], pa.int64()),
                                   pa.array(total[used[:, 0], used[:, 1]].tolist(), pa.list_(pa.int64()))], names=["entry", "sums"])
    return run


def _codes(books: np.ndarray):
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.select(["size", "points", "orders"]).to_pylist()):
                codes, error = np.empty((block["size"], parts), np.int64), np.zeros(block["size"], np.int64)
                for part, tree in _trees(block, parts):
                    found, _ = nearest_entries(tree, books[part])
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(1)
                digits = max(2, len(f"{books.shape[1] - 1:x}"))
                text = ["".join(f"{c:0{digits}x}" for c in row) for row in codes.tolist()]
                yield pa.record_batch([batch.column("rows").slice(i, 1).flatten(), pa.array(text, pa.string()),
                                       pa.array(error)], names=["row", "code", "error"])
    return run


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``row`` (the other columns), ``code`` (hex digits of each part's entry) and ``error`` (the
    squared distance) of every usable vector, and the codebooks (part, entry, component).

    Codebooks start from the vectors of the smallest keys.
    """
    spark = vectors.sparkSession
    prepare_workers(spark, _BLOCK_BYTES)
    other = [c for c in vectors.columns if c != vector]
    kept = vectors.select(F.struct(*other).alias("row"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))  # NaN counts as the largest number
    by_key = [F.col(f"row.{key}").asc_nulls_last(), F.col("vector")]
    fits = F.forall("vector", lambda x: F.abs(x) < LIMIT)
    first = kept.where(fits).orderBy(*by_key).limit(1).collect()
    length = len(first[0].vector) if first else 0
    usable = fits & (F.size("vector") == length)
    width = -(-length // parts)
    seeds = kept.where(usable).orderBy(*by_key).limit(entries).select("vector").collect()  # as many as a codebook has
    start = np.zeros((len(seeds), parts * width), np.int64)
    for i, seed in enumerate(seeds):
        start[i, :length] = np.floor(np.array(seed.vector, np.float64) * SCALE)
    books = np.ascontiguousarray(start.reshape(len(seeds), parts, width).transpose(1, 0, 2))
    rest = kept.where(~usable).select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not seeds or not length:
        zero = F.when(usable, F.lit("00" * parts)), F.when(usable, F.lit(0).cast("long"))
        return kept.select("row", zero[0].alias("code"), zero[1].alias("error")), books

    row_type = kept.schema["row"].dataType.simpleString()
    blocks = materialize(kept.where(usable).mapInArrow(
        _pack(parts, width), f"rows array<{row_type}>, size int, points binary, orders binary"), "vector_blocks")
    for _ in range(rounds):
        sums = blocks.select("size", "points", "orders").mapInArrow(_sums(books), "entry long, sums array<long>")
        totals = sums.select("entry", F.posexplode("sums")).groupBy("entry", "pos").agg(F.sum("col").alias("n"))
        found = np.zeros((parts * len(seeds), 1 + width), np.int64)
        for r in totals.collect():  # one number for each component of the codebooks
            found[r.entry, r.pos] = r.n
        found = found.reshape(parts, len(seeds), 1 + width)
        count = found[:, :, :1]
        books = np.where(count > 0, found[:, :, 1:] // np.maximum(count, 1), books)
    coded = blocks.mapInArrow(_codes(books), f"row {row_type}, code string, error long")
    return coded.unionByName(rest), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all stored embeddings, with the error of each label's vectors and a digest of the codebooks."""
    vectors = read_input(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes(vectors)
    coded = materialize(coded.select("row.vec_id", "row.label", "code", "error"), "vector_codes")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
