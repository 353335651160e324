"""An interpolated modified Kneser-Ney model of word pairs, to score texts by their perplexity.

Texts are encoded once into blocks of word numbers. Pairs of neighbouring words are counted
per block, dealt to buckets by their first word and added up there; words so frequent that
one bucket could not hold their pairs spread over all buckets. Each bucket becomes
a file of sorted hashes with their counts, and so do the words with their weights.

Scoring asks the other way round: every block sends the hashes of its distinct words and
pairs to their buckets, where a worker maps that bucket's files into memory and answers
in the order of the question. So no task reads the whole model, however large it is.

Defined cases: a NULL or empty text has one token, its end; texts of any length are one
sequence; repeated rows count and are scored each time; with nothing to learn from all
words are equally unlikely; an empty table gives an empty result; other columns come back in ``row``.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.common import give_back_memory, materialize, materialize_and_free, prepare_workers, read_input
from feedmatch.llm.word_hashes import find_words, from_planes, joined, mixed, planes, slices_array
from feedmatch.session import new_output_dir, remove_output_dir

_BLOCK_BYTES = 3 << 20
_TOKENS_PER_BUCKET = 1_000_000
_TOKENS_PER_TASK = 4_000_000  # when blocks meet their answers
_FREQUENT = 10_000  # words with at least this part of all tokens, so never more words than this
_END, _START = np.uint64(0x1D8AF066B3B1A2C5), np.uint64(0x5C6E7A14D9B30F87)  # any two numbers that no word is likely to have
#: How many bytes of a word's and a pair's hash are asked for: enough to tell the million or so of a bucket apart.
_ASKED_BYTES = (6, 5)


@dataclass(frozen=True)
class Model:
    """``folder`` holds the files; ``files`` lists the path of each bucket's words and pairs. ``discounts`` are those of pairs seen
    once, twice and more often; ``unknown`` is the lower-order probability of a word never seen."""

    folder: str
    files: DataFrame
    buckets: int
    frequent: np.ndarray
    tokens: int
    words: int
    discounts: tuple[float, float, float]
    unknown: float


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Also computed in Spark, hence this plain form."""
    return ((hashes >> np.uint64(8)) & np.uint64(0x7FFFFFFF)).astype(np.int64) % buckets


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not len(batch):
            continue
        found, size = find_words(batch.column("text"), lower=True), len(batch)
        tokens = np.full(len(found.rows) + size, _END)
        tokens[np.arange(len(found.rows)) + found.rows] = found.hashes
        lengths = np.bincount(found.rows, minlength=size) + 1
        words, index, count = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield pa.record_batch([
            pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), batch.column("row")),
            pa.array([lengths.astype(np.int64).tobytes()], pa.binary()),
            pa.array([batch.column("learn").to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()], pa.binary()),
            pa.array([words[order].tobytes()], pa.binary()), pa.array([planes(place[index])], pa.binary())],
            names=["block", "rows", "lengths", "learn", "words", "tokens"])
        number += 1


class Block:
    """Texts as numbers of ``words``; the last word is the start, which comes before every text."""

    def __init__(self, row: dict):
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.frombuffer(row["learn"], np.uint8) > 0
        self.words = np.append(np.frombuffer(row["words"], np.uint64), _START)
        self.tokens = from_planes(row["tokens"])
        before = np.concatenate([[0], self.tokens[:-1]])
        before[self.starts] = len(self.words) - 1
        self.pairs = before * len(self.words) + self.tokens

    def learned(self, values: np.ndarray) -> np.ndarray:
        return values[np.repeat(self.learn, self.lengths)]

    def split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pairs // len(self.words), pairs % len(self.words)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0x9FB21C651E98DF25) + second)


def _pair_buckets(first: np.ndarray, hashes: np.ndarray, frequent: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket(np.where(np.isin(first, frequent), hashes, first), buckets)


_BLOCK_FIELDS = ("lengths", "learn", "words", "tokens")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).select(["block", *_BLOCK_FIELDS]).to_pylist()[0]
            yield row["block"], Block(row)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block in _blocks(batches):
        count = np.bincount(block.learned(block.tokens), minlength=len(block.words))
        count[-1] = block.learn.sum()
        seen = np.flatnonzero(count)
        yield pa.record_batch([pa.array(block.words[seen].view(np.int64)), pa.array(count[seen])], names=["word", "n"])


def _by_bucket(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket, the buckets there are, and their edges."""
    order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
    found = bucket[order]
    edges = np.append(np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])), len(found)) if len(found) else np.zeros(1, np.int64)
    return order, found[edges[:-1]], edges


def _count_pairs(frequent: np.ndarray, buckets: int):
    """Per block and bucket: first words with their numbers of pairs, second words, and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            pairs, count = np.unique(block.learned(block.pairs), return_counts=True)
            first, second = (block.words[i] for i in block.split(pairs))
            order, found, edges = _by_bucket(_pair_buckets(first, _pair_hashes(first, second), frequent, buckets))
            first, second, count = first[order], second[order], count[order]
            for bucket, a, b in zip(found.tolist(), edges, edges[1:]):
                starts = np.flatnonzero(np.concatenate([[True], first[a + 1:b] != first[a:b - 1]]))
                yield pa.record_batch([
                    pa.array([bucket], pa.int32()), pa.array([first[a:b][starts].tobytes()], pa.binary()),
                    pa.array([planes(np.diff([*starts, b - a]))], pa.binary()), pa.array([second[a:b].tobytes()], pa.binary()),
                    pa.array([planes(count[a:b])], pa.binary())], names=["bucket", "first", "runs", "second", "counts"])
    return run


def _store(folder: str) -> str:
    """The folder as an address that ``pyarrow`` opens."""
    return re.sub("^file:/(?!/)", "file:///", folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _write(folder: str, kind: str, columns: dict[str, np.ndarray]) -> str:
    """Arrays sorted by hash as an Arrow file of its own, also when a task is repeated."""
    path = f"{folder}/{kind}-{uuid.uuid4().hex}.arrow"
    store, at = pafs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(at), recursive=True)
    table = pa.table(columns).combine_chunks()
    with store.open_output_stream(at) as out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return path


def _map(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the store allows it."""
    store, at = pafs.FileSystem.from_uri(path)
    source = pa.memory_map(at) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(at)
    table = pa.ipc.open_file(source).read_all()
    return {name: table[name].combine_chunks().to_numpy() if table[name].num_chunks != 1 else table[name].chunk(0).to_numpy()
            for name in table.column_names}


_STATS = "bucket int, path string, word long, one long, two long, three long, four long, more long, before long"


def _merge_pairs(folder: str):
    """Writes a bucket's pairs; returns its file, how many pairs of each count begin with each word, and how many end with it."""
    def run(rows: pa.Table) -> pa.Table:
        give_back_memory()
        rows, bucket = rows.to_pylist(), rows["bucket"][0].as_py()
        numbers = lambda name: np.concatenate([np.frombuffer(r[name], np.uint64) for r in rows])
        first = np.repeat(numbers("first"), np.concatenate([from_planes(r["runs"]) for r in rows]))
        second, count = numbers("second"), np.concatenate([from_planes(r["counts"]) for r in rows])
        hashes = _pair_hashes(first, second)
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        count, kept = np.add.reduceat(count[order], starts), order[starts]
        path = _write(folder, "pairs", {"hash": hashes[kept], "n": count.astype(np.min_scalar_type(count.max()))})
        words, index = np.unique(first[kept], return_inverse=True)
        of = lambda which: np.bincount(index[which], minlength=len(words))
        last, before = np.unique(second[kept], return_counts=True)
        none, zero = np.zeros(len(last), np.int64), np.zeros(len(words), np.int64)
        both = lambda a, b: pa.array(np.concatenate([a, b]))
        size = len(words) + len(last)
        out = pa.table({
            "bucket": pa.nulls(size, pa.int32()), "path": pa.nulls(size, pa.string()),
            "word": both(words.view(np.int64), last.view(np.int64)), "one": both(of(count == 1), none), "two": both(of(count == 2), none),
            "three": both(of(count == 3), none), "four": both(of(count == 4), none), "more": both(of(count > 2), none), "before": both(zero, before)})
        file = pa.table({name: pa.array([{"bucket": bucket, "path": path}.get(name)], out.schema.field(name).type) for name in out.column_names})
        return pa.concat_tables([file, out])
    return run


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """From how many were seen once to four times; a small corpus that lacks one of these takes half of each count."""
    if not all(n):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))


def encode(docs: DataFrame, text: str = "text", learn: Column | None = None) -> DataFrame:
    """Blocks of encoded texts, written once. Models learn from the documents where ``learn`` is true."""
    prepare_workers(docs.sparkSession, _BLOCK_BYTES)
    plain = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).cast("string").alias("text"),
                        (F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))).alias("learn"))
    return materialize(plain.mapInArrow(_encode, (
        f"block long, rows array<{plain.schema['row'].dataType.simpleString()}>, lengths binary, learn binary, words binary, tokens binary")), "text_blocks")


def train(blocks: DataFrame) -> Model:
    spark = blocks.sparkSession
    made = new_output_dir(spark, "language_model")
    folder = _store(made)
    of_words, of_pairs = new_output_dir(spark, "word_counts"), new_output_dir(spark, "pair_counts")
    plain = blocks.select("block", *_BLOCK_FIELDS)
    counts = materialize_and_free(
        plain.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts", of_words)
    tokens, words = counts.where(F.col("word") != int(_START)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * _FREQUENT >= tokens + 1).select("word").collect()  # at most as many as _FREQUENT, and the start
    frequent = np.array([r.word for r in top], np.int64).view(np.uint64)
    buckets = tokens // _TOKENS_PER_BUCKET + 1

    stats = plain.mapInArrow(
        _count_pairs(frequent, buckets), "bucket int, first binary, runs binary, second binary, counts binary") \
        .groupBy("bucket").applyInArrow(_merge_pairs(folder), _STATS)
    names = ("one", "two", "three", "four", "more", "before")
    stats = materialize_and_free(stats, "pair_counts", of_pairs).groupBy("word", "bucket", "path").agg(*[F.sum(c).alias(c) for c in names])
    both = materialize_and_free(counts.join(stats, "word", "full"), "word_pairs")  # one row for each word, and one for each file
    for path in (of_words, of_pairs):
        remove_output_dir(spark, path)
    by_word = both.where("word is not null")
    seen = by_word.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in names], *[F.count_if(F.col("before") == k) for k in (1, 2, 3, 4)]).first()
    pair_discounts, types = _discounts(list(seen[:4])), seen[5]
    d = _discounts(list(seen[6:]))
    spare = (d[0] * seen[6] + d[1] * seen[7] + d[2] * (words - seen[6] - seen[7])) / types if types else 1.0
    unknown = spare / (words + 1)
    cut = F.when(F.col("before") == 1, d[0]).when(F.col("before") == 2, d[1]).otherwise(d[2])
    given_away = sum(F.col(c) * pair_discounts[i] for i, c in enumerate(("one", "two", "more")))
    weights = by_word.select(
        F.pmod(F.shiftright("word", 8).bitwiseAND(0x7FFFFFFF), F.lit(buckets)).cast("int").alias("bucket"), "word", "n",
        (given_away / F.col("n")).cast("float").alias("spare"),
        F.coalesce((F.col("before") - cut) / max(types, 1) + unknown, F.lit(unknown)).cast("float").alias("low"))

    def write(rows: pa.Table) -> pa.Table:
        hashes = rows["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        path = _write(folder, "words", {"hash": hashes[order], **{c: rows[c].to_numpy()[order] for c in ("n", "spare", "low")}})
        return pa.table({"bucket": rows["bucket"][:1], "words": [path]})

    word_files = materialize_and_free(weights.groupBy("bucket").applyInArrow(write, "bucket int, words string"), "word_files")
    files = word_files.join(both.where("path is not null").select("bucket", F.col("path").alias("pairs")), "bucket", "full")
    return Model(made, files, buckets, frequent, tokens, words, pair_discounts, unknown)


def _questions(block: Block, pairs: np.ndarray, frequent: np.ndarray, buckets: int):
    """The hashes of a block's words and distinct pairs, each with an order by bucket and its edges."""
    first, second = (block.words[i] for i in block.split(pairs))
    hashes = _pair_hashes(first, second)
    yield block.words, _by_bucket(_bucket(block.words, buckets))
    yield hashes, _by_bucket(_pair_buckets(first, hashes, frequent, buckets))


def _ask(frequent: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches):
            for kind, (hashes, (order, found, edges)) in enumerate(_questions(block, np.unique(block.pairs), frequent, buckets)):
                width = _ASKED_BYTES[kind]
                data = np.ascontiguousarray(hashes[order].view(np.uint8).reshape(-1, 8)[:, 8 - width:])
                yield pa.record_batch([
                    pa.array(np.full(len(found), number)), pa.array(found.astype(np.int32)), pa.array(np.full(len(found), kind, np.int32)),
                    slices_array(pa.binary(), data.reshape(-1), edges * width)], names=["block", "bucket", "kind", "hashes"])
    return run


def _answer(asked: pa.Table, files: pa.Table) -> pa.Table:
    """Looks up all questions of a bucket in its mapped files; zeros stand for what was never seen."""
    give_back_memory()
    paths = files.to_pylist()[0] if len(files) else {}
    out = []
    for kind, (name, columns) in enumerate((("words", ("n", "spare", "low")), ("pairs", ("n",)))):
        rows = asked.filter(pa.array(asked["kind"].to_numpy() == kind))
        data, sizes = joined(rows["hashes"])
        width = _ASKED_BYTES[kind]
        hashes = np.zeros((len(data) // width, 8), np.uint8)
        hashes[:, 8 - width:] = data.reshape(-1, width)
        hashes, sizes, unasked = hashes.view(np.uint64).reshape(-1), sizes // width, np.uint64(64 - 8 * width)
        answers = {c: np.zeros(len(hashes), np.float32 if c != "n" else np.int64) for c in columns}
        if paths.get(name) and len(hashes):
            stored = _map(paths[name])
            order = np.argsort(hashes)  # one pass through the file
            at = np.minimum(np.searchsorted(stored["hash"], hashes[order]), len(stored["hash"]) - 1)
            hit = stored["hash"][at] >> unasked == hashes[order] >> unasked
            for c in columns:
                answers[c][order[hit]] = stored[c][at[hit]]
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        packed = {c: [(planes(v[a:b]) + planes(v[a:b] >> 32)) if c == "n" else v[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                  for c, v in answers.items()}
        out.append(pa.table({"block": rows["block"], "bucket": rows["bucket"], "kind": rows["kind"],
                             **{c: pa.array(packed.get(c, [None] * len(rows)), pa.binary()) for c in ("n", "spare", "low")}}))
    return pa.concat_tables(out)


def _score(model_values: tuple, row_type: pa.DataType | None = None):
    frequent, buckets, tokens, words, discounts, unknown = model_values

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        give_back_memory()
        block = Block(blocks.select(_BLOCK_FIELDS).to_pylist()[0])
        pairs, index = np.unique(block.pairs, return_inverse=True)
        values, kinds, asked = [], answers["kind"].to_numpy(), answers["bucket"].to_numpy()
        for kind, (hashes, (order, found, edges)) in enumerate(_questions(block, pairs, frequent, buckets)):
            rows = {asked[i]: i for i in np.flatnonzero(kinds == kind).tolist()}
            for name in ("n", "spare", "low")[:1 if kind else 3]:
                placed = np.empty(len(hashes), np.int64 if name == "n" else np.float64)
                for bucket, start, end in zip(found.tolist(), edges, edges[1:]):
                    packed = answers[name][rows[bucket]].as_buffer()  # read in place
                    if name == "n":
                        half = packed.size // 2
                        placed[order[start:end]] = from_planes(packed[:half]) + (from_planes(packed[half:]) << 32)
                    else:
                        placed[order[start:end]] = np.frombuffer(packed, np.float32)
                values.append(placed)
        n, spare, low, together = values
        low = np.where(n > 0, low, unknown)
        first, second = block.split(pairs)
        cut = np.array([0.0, *discounts])[np.minimum(together, 3)]
        known = np.maximum(n[first], 1)
        chance = np.where(n[first] > 0, (together - cut) / known + spare[first] * low[second], low[second])
        add = lambda per_token: np.add.reduceat(per_token, block.starts)
        base = np.log10((n + 0.1) / (tokens + 0.1 * (words + 1)))
        rows = blocks["rows"].combine_chunks()
        rows = (rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows).flatten()
        return pa.table({"row": rows, "n_tokens": block.lengths, "n_known": add((n[block.tokens] > 0).astype(np.int64)),
                         "base_score": add(base[block.tokens]), "score": add(np.log10(chance)[index])})
    return run


def score(blocks: DataFrame, model: Model) -> DataFrame:
    """Per encoded document: ``row``, n_tokens (words and the end), n_known (seen in training), the
    log10 probability ``score`` under the model, and ``base_score`` under smoothed word frequencies.
    The model is read before this returns, not when the scores are."""
    asked = blocks.select("block", *_BLOCK_FIELDS).mapInArrow(
        _ask(model.frequent, model.buckets), "block long, bucket int, kind int, hashes binary")
    answers = materialize_and_free(asked.groupBy("bucket").cogroup(model.files.groupBy("bucket")).applyInArrow(
        lambda a, f: _answer(a, f), "block long, bucket int, kind int, n binary, spare binary, low binary"), "model_answers")
    row = blocks.schema["rows"].dataType.elementType.simpleString()
    values = (model.frequent, model.buckets, model.tokens, model.words, model.discounts, model.unknown)
    # A stated number of parts keeps small ones from being merged: each row is a few MB.
    parts = model.tokens // _TOKENS_PER_TASK + 1
    blocks, answers = blocks.repartition(parts, "block"), answers.repartition(parts, "block")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(values), f"row {row}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all stored documents by a model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    blocks = encode(docs.withColumn("held_out", held_out), learn=~held_out)
    model = train(blocks)
    scores = score(blocks, model)
    remove_output_dir(spark, model.folder)  # all its answers are written
    return scores.select("row.doc_id", "row.held_out", "n_tokens", "n_known",
                                       F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
