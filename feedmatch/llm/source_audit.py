"""How far the sources of a language differ in the words they use.

Texts are factored into chunks between white space. For a block of documents, Python workers
count each distinct chunk in the documents that hold it. The chunks of all blocks are dealt out by hash:
there, each chunk of the whole corpus is cut into terms once, and its terms go back to
the blocks that asked. A term may reach a document by several chunks ("Word," and "word"), so the
blocks merge their lists of documents before documents and occurrences are added up.

Term frequencies, smoothed and scaled to whole numbers, are compared between the sources
of a language, and between each source and its language as a whole.

Defined cases: a NULL text, language or source counts as an empty string; repeated rows are
documents of their own; texts of any length are counted whole; a source without terms is
still compared; an empty table gives an empty result; other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm.common import materialize, materialize_and_free, prepare_workers, read_input
from feedmatch.llm.word_hashes import find_words, from_planes, gathered, joined, planes, run_starts, slice_hashes, slices_array

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Terms are runs of letters: a-z, A-Z and everything beyond ASCII.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_BLOCK_BYTES = 9 << 20
_BUCKET_BYTES = 12 << 20
_ROWS = 1 << 16  # documents of a block are numbered in 16 bits
_ENTRIES = 200_000
_BLOCKS = ("block long, groups array<struct<lang:string,source:string>>, of binary, text binary, lengths binary, "
           "docs binary, sizes binary, counts binary")


def _edges(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so values sorted by hash are sorted by bucket too."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of (lang, source, text): the group of each document, the distinct chunks with
    a letter in order of their hashes, and for each chunk its documents and its counts in them."""
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for at in range(0, len(whole), _ROWS):
            batch = whole.slice(at, _ROWS)
            index: dict[tuple, int] = {}
            of = np.array([index.setdefault(key, len(index)) for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int32)
            words = find_words(batch.column(2))
            _, first, chunk = np.unique(words.hashes, return_index=True, return_inverse=True)
            text, edges = gathered(words.data, words.starts[first], words.ends[first])
            letters = np.logical_or.reduceat(~_NO_LETTER[text], edges[:-1]) if len(first) else np.zeros(0, bool)
            place = np.where(letters, np.cumsum(letters) - 1, -1)[chunk]
            key = np.sort((place * len(batch) + words.rows)[place >= 0])
            starts = run_starts(key)
            count, key = np.diff([*starts, len(key)]), key[starts]
            text, edges = gathered(text, edges[:-1][letters], edges[1:][letters])
            yield pa.record_batch([pa.array([v], f) for v, f in (
                (number, pa.int64()), ([{"lang": a, "source": b} for a, b in index], pa.list_(pa.struct([("lang", pa.string()), ("source", pa.string())]))),
                (of.tobytes(), pa.binary()), (text.tobytes(), pa.binary()), (planes(np.diff(edges)), pa.binary()),
                ((key % len(batch)).astype(np.uint16).tobytes(), pa.binary()),
                (planes(np.bincount(key // len(batch), minlength=letters.sum())), pa.binary()), (planes(count), pa.binary()))],
                names=["block", "groups", "of", "text", "lengths", "docs", "sizes", "counts"])
            number += 1


def _ask(buckets: int):
    """Deals the chunks of each block out by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, edges = np.frombuffer(row["text"], np.uint8), _edges(from_planes(row["lengths"]))
                bucket = _buckets(slice_hashes(text, edges[:-1], edges[1:]), buckets)
                starts = run_starts(bucket)
                cuts = np.append(starts, len(bucket))
                yield pa.record_batch([
                    pa.array(np.full(len(starts), row["block"], np.int64)), pa.array(bucket[starts].astype(np.int32)),
                    slices_array(pa.binary(), text, edges[cuts]),
                    pa.array([planes(np.diff(edges[a:b + 1])) for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["block", "bucket", "text", "lengths"])
    return run


_ANSWERS = "block long, bucket int, numbers binary, terms binary, names array<string>"


def cut_terms(asked: pa.Table) -> pa.Table:
    """Cuts each distinct chunk of a bucket once. For every block that asked: how many terms each of
    its chunks has, and their hashes; then one row with the terms themselves, ``names``, and their hashes."""
    text, _ = joined(asked["text"])
    lengths = [from_planes(v.as_buffer()) for v in asked["lengths"]]
    edges = _edges(np.concatenate(lengths))
    _, first, chunk = np.unique(slice_hashes(text, edges[:-1], edges[1:]), return_index=True, return_inverse=True)
    terms = find_words(slices_array(pa.binary(), *gathered(text, edges[:-1][first], edges[1:][first])), lower=True, gaps=_NO_LETTER)
    numbers = np.bincount(terms.rows, minlength=len(first))
    ends = np.cumsum(numbers)
    hashes, spans = gathered(terms.hashes, (ends - numbers)[chunk], ends[chunk])
    cuts = _edges(np.array([len(n) for n in lengths]))
    known, one = np.unique(terms.hashes, return_index=True)
    names = slices_array(pa.string(), *gathered(terms.data, terms.starts[one], terms.ends[one]))
    numbers = numbers[chunk]
    return pa.table({
        "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "bucket": pa.array([*asked["bucket"].to_pylist(), None], pa.int32()),
        "numbers": pa.array([*(planes(numbers[a:b]) for a, b in zip(cuts, cuts[1:])), None], pa.binary()),
        "terms": pa.array([*(hashes[spans[a]:spans[b]].tobytes() for a, b in zip(cuts, cuts[1:])), known.tobytes()], pa.binary()),
        "names": pa.concat_arrays([pa.nulls(len(lengths), pa.list_(pa.string())), pa.ListArray.from_arrays(pa.array([0, len(one)], pa.int32()), names)])})


_COUNTS = "bucket int, lang string, source string, terms binary, docs binary, counts binary"


def _merge(buckets: int):
    """Documents and occurrences of each term of a block, by group and dealt out by the terms' hashes."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        answers = answers.sort_by("bucket")
        of, groups = np.frombuffer(block["of"], np.int32), block["groups"]
        order = np.argsort(of, kind="stable")  # documents renumbered by group
        rank = np.empty(len(of), np.int64)
        rank[order] = np.arange(len(of))
        group = of[order].astype(np.int64)
        docs, sizes, counts = np.frombuffer(block["docs"], np.uint16), from_planes(block["sizes"]), from_planes(block["counts"])
        hashes, _ = joined(answers["terms"], np.uint64)
        numbers = np.concatenate([np.zeros(0, np.int64), *(from_planes(v.as_buffer()) for v in answers["numbers"])])
        names, term = np.unique(hashes, return_inverse=True)
        chunk = np.repeat(np.arange(len(sizes)), numbers)
        ends = np.cumsum(sizes)
        at, _ = gathered(np.arange(len(docs)), (ends - sizes)[chunk], ends[chunk])
        key = np.repeat(term, sizes[chunk]) * len(of) + rank[docs[at]]
        sort = np.argsort(key, kind="stable")
        key, counts = key[sort], counts[at[sort]]
        starts = run_starts(key)
        counts, key = np.add.reduceat(counts, starts) if len(key) else counts, key[starts]  # a term and document each
        key = key // len(of) * len(groups) + group[key % len(of)]
        starts = run_starts(key)
        documents, counts, key = np.diff([*starts, len(key)]), np.add.reduceat(counts, starts) if len(key) else counts, key[starts]
        order = np.argsort(key % len(groups), kind="stable")
        found, terms = (key % len(groups))[order], names[(key // len(groups))[order]]
        bucket = _buckets(terms, buckets)
        starts = run_starts(found * buckets + bucket)
        cuts = np.append(starts, len(found))
        slices = lambda values: pa.array([planes(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        field = lambda name: pa.array([groups[g][name] for g in found[starts]], pa.string())
        return pa.table({"bucket": pa.array(bucket[starts].astype(np.int32)), "lang": field("lang"), "source": field("source"),
                         "terms": slices_array(pa.binary(), terms.view(np.uint8), cuts * 8),
                         "docs": slices(documents[order]), "counts": slices(counts[order])})
    return run


def _keep(min_documents: int):
    """Adds a bucket's counts up and leaves out the terms in too few documents of their language."""
    def run(rows: pa.Table) -> pa.Table:
        langs: dict[str, int] = {}
        groups: dict[tuple, int] = {}
        keys = list(zip(rows["lang"].to_pylist(), rows["source"].to_pylist()))
        terms, sizes = joined(rows["terms"], np.uint64)
        names, term = np.unique(terms, return_inverse=True)
        lang = np.repeat([langs.setdefault(k[0], len(langs)) for k in keys], sizes)
        group = np.repeat([groups.setdefault(k, len(groups)) for k in keys], sizes)
        add = lambda values, index: np.bincount(index, weights=values).astype(np.int64)  # exact up to 2**53
        numbers = lambda name: np.concatenate([from_planes(v.as_buffer()) for v in rows[name]])
        _, index = np.unique(term * len(langs) + lang, return_inverse=True)
        kept = add(numbers("docs"), index)[index] >= min_documents
        key, index = np.unique(term[kept] * len(groups) + group[kept], return_inverse=True)
        pairs = list(groups)
        field = lambda i: pa.array([k[i] for k in pairs], pa.string()).take(pa.array(key % len(groups)))
        return pa.table({"lang": field(0), "source": field(1), "hash": names[key // len(groups)].view(np.int64), "n": add(numbers("counts")[kept], index)})
    return run


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): occurrences in each source of the terms that stand in at least
    ``min_documents`` documents of their language. ``docs`` has lang, source and text."""
    prepare_workers(docs.sparkSession, _BLOCK_BYTES)
    blocks = materialize(docs.mapInArrow(count_chunks, _BLOCKS), "chunk_blocks")
    size = blocks.agg(F.sum(F.octet_length("text") + F.octet_length("docs"))).first()[0] or 0
    buckets = size // _BUCKET_BYTES + 1
    answers = materialize_and_free(blocks.select("block", "text", "lengths").mapInArrow(
        _ask(buckets), "block long, bucket int, text binary, lengths binary").groupBy("bucket").applyInArrow(cut_terms, _ANSWERS), "chunk_terms")
    merged = blocks.select("block", "groups", "of", "docs", "sizes", "counts").groupBy("block").cogroup(
        answers.where("block is not null").select("block", "bucket", "numbers", "terms").groupBy("block")).applyInArrow(_merge(buckets), _COUNTS)
    kept = materialize_and_free(merged.groupBy("bucket").applyInArrow(_keep(min_documents), "lang string, source string, hash long, n long"), "kept_terms")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch([pa.array(np.frombuffer(batch.column(0)[i].as_buffer(), np.int64)), batch.column(1).slice(i, 1).flatten()], names=["hash", "term"])

    wanted = answers.where("names is not null").select("terms", "names").mapInArrow(names, "hash long, term string")
    wanted = wanted.join(kept.select("hash").distinct(), "hash", "left_semi").distinct()
    return kept.join(wanted, "hash").drop("hash")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share in billionths, rounded down; exact at any size."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, (total + 5 * terms).cast("decimal(20,0)"))


def _differences(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Over some terms of a language, the summed differences between each two of its sources.
    A source without an entry for a term has its share for a count of zero."""
    lang, zeros = sources["lang"][0].as_py(), np.array(sources["zeros"][0].as_py(), np.int64)
    terms = entries["term"].combine_chunks().dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks() if terms.num_chunks != 1 else terms.chunk(0)
    row, column, share = terms.indices.to_numpy(), entries["place"].to_numpy(), entries["share"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, share = row[order], column[order], share[order]
    total, step = np.zeros((len(zeros), len(zeros)), np.int64), max(1, 4_000_000 // max(1, len(zeros)))
    for first in range(0, len(terms.dictionary), step):
        a, b = np.searchsorted(row, [first, first + step])
        table = np.tile(zeros, (min(step, len(terms.dictionary) - first), 1))
        table[row[a:b] - first, column[a:b]] = share[a:b]
        for i in range(len(zeros)):
            total[i] += np.abs(table - table[:, i:i + 1]).sum(0)
    a, b = np.nonzero(total)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a.astype(np.int32), "b": b.astype(np.int32), "value": total[a, b]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source in every language.

    Part ``pair`` ranks the language's other sources by their difference to this one; part
    ``term`` the terms that the source uses more than the language does, up to ``top_terms``.
    Terms in fewer than ``min_documents`` documents of the language don't count.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(text("lang"), text("source"), text("text"))
    kept = frequent_terms(docs, min_documents)
    in_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"))
    kept = materialize_and_free(kept.join(in_lang, ["lang", "term"]), "kept_terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")), "audit_groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("usual"))
    over = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                (F.col("share") - F.col("usual")).alias("value"))
    ranked = lambda df: df.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    buckets = kept.count() // _ENTRIES + 1
    zeros = groups.where("terms > 0").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
        "place", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share")))).alias("zeros"))
    zeros = zeros.select("lang", F.col("zeros.share").alias("zeros"), F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    entries = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int").alias("bucket"), "term", "place", "share")
    apart = zeros.groupBy("lang", "bucket").cogroup(entries.groupBy("lang", "bucket")).applyInArrow(
        lambda sources, found: _differences(found, sources) if len(found) else _NO_PAIRS, "lang string, a int, b int, value long")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("place").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a != b").join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return ranked(pairs).unionByName(ranked(over).where(F.col("rank") <= top_terms))


_NO_PAIRS = pa.table({"lang": pa.array([], pa.string()), "a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "value": pa.array([], pa.int64())})


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all stored documents."""
    return source_divergence(read_input(spark, folder, "documents").select("lang", "source", "text"))
