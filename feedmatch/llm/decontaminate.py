"""Benchmark decontamination: documents that hold a benchmark item are found.

A document holds an item if some window as long as the item is similar enough to
it, by the weighted Jaccard similarity of their shingles of five words. The best
window of every document is found exactly, in three steps:

1. A bit filter of all benchmark shingles goes to every task. Only the few shingles
   of a document that pass it are kept, each with its places.
2. A window that is similar enough lacks few of the item's shingles, so it has one of
   any larger choice of them. The ones rarest in the documents are chosen; documents
   with one of these are compared.
3. Each place of a shared shingle counts for the windows in a span of starts. The start
   that lies in most spans is the best.

All of it is built from DataFrame functions.

Words are runs of letters and digits, in lower case. Defined cases: NULL, empty
and shorter texts hold nothing; an item below five words has no shingle and is
never found; a document shorter than an item is one window; repeated documents
and items are all reported; empty tables give an empty result; extra columns
don't matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.functions.once import computed_once
from feedmatch.llm.common import as_rows, materialize, read_input

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: The bit filter: bits for each shingle, and 64-bit words in each of its rows.
FILTER_BITS, FILTER_WORDS = 16, 1024


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(hashes: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for every run of so many words; none for shorter texts."""
    runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, words))))
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(0)))


def _filter_row(shingle: Column, rows: int) -> Column:
    return F.pmod(F.shiftright(shingle, 32), F.lit(rows)).cast("int")


def _filter_bits(shingle: Column) -> list[tuple[Column, Column]]:
    """Word and bit of the two places that stand for a shingle in its row."""
    part = lambda first, size: F.shiftrightunsigned(shingle, first).bitwiseAND(F.lit(size - 1)).cast("int")
    return [(part(0, FILTER_WORDS), part(10, 64)), (part(16, FILTER_WORDS), part(26, 64))]


def _bit_filter(shingle_rows: DataFrame, rows: int) -> DataFrame:
    """``row`` and ``words``, for a column ``shingle``."""
    places = F.array(*(F.struct(w.alias("word"), b.alias("bit")) for w, b in _filter_bits(F.col("shingle"))))
    bits = shingle_rows.select(_filter_row(F.col("shingle"), rows).alias("row"), F.inline(places)).select(
        "row", "word", F.expr("shiftleft(1L, bit)").alias("bits"))
    empty = shingle_rows.sparkSession.range(rows * FILTER_WORDS).select(
        F.expr(f"cast(id div {FILTER_WORDS} as int)").alias("row"), (F.col("id") % FILTER_WORDS).cast("int").alias("word"),
        F.lit(0).cast("long").alias("bits"))
    words = bits.union(empty).groupBy("row", "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def _items(benchmark: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """A row for each distinct shingle of an item, with the times it occurs there."""
    distinct = benchmark.select(F.col(key).alias("item_id"), F.col(text).alias("text")).distinct()
    hashed = distinct.select("item_id", F.xxhash64("item_id", "text").alias("item_tie"), computed_once(word_hashes(F.col("text")).alias("hashes")))
    sized = hashed.select("item_id", "item_tie", computed_once(
        F.size("hashes").alias("length"), shingles(F.col("hashes"), words).alias("shingles")))
    cut = sized.select("item_id", "item_tie", "length", F.explode("shingles").alias("shingle"))
    return materialize(cut.groupBy("item_id", "item_tie", "length", "shingle").agg(F.count("*").cast("int").alias("times")), "benchmark_items")


def _shared_shingles(docs: DataFrame, items: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """The documents' shingles that pass the filter: ``key``, ``tie``, ``n`` (all shingles of the document), ``shingle``, ``places``."""
    rows = max(1, math.ceil(items.count() * FILTER_BITS / (64 * FILTER_WORDS)))
    row, shingle = F.col("row"), F.col("shingle")
    hashed = as_rows(docs).select(row[key].alias("key"), F.xxhash64(row[key], row[text]).alias("tie"),
                                  computed_once(word_hashes(row[text]).alias("hashes")))
    cut = hashed.select("key", "tie", computed_once(shingles(F.col("hashes"), words).alias("shingles")))
    # The size is settled first: taken beside the explode, it would put the whole array in every row.
    sized = cut.select("key", "tie", computed_once(F.size("shingles").alias("n"), F.col("shingles")))
    every = sized.select("key", "tie", "n", F.posexplode("shingles").alias("place", "shingle"))
    bits = _bit_filter(items, rows).withColumnRenamed("row", "filter_row")
    passes = _filter_row(shingle, rows) == F.col("filter_row")
    for word, bit in _filter_bits(shingle):
        passes &= F.getbit(F.get("words", word), bit) == 1
    return materialize(every.join(F.broadcast(bits), passes, "left_semi").groupBy("key", "tie", "n", "shingle").agg(
        F.sort_array(F.collect_set("place")).alias("places")), "shared_shingles")


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_key: str = "item_id",
               words: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and item found in it: key, ``tie`` (a hash of key and text),
    item_id, the best ``similarity``, and the first word and length of the first such window."""
    items = _items(benchmark, text, item_key, words)
    shared = _shared_shingles(docs, items, text, key, words)
    size = F.col("length") - (words - 1)
    # Shingles that a similar window may lack, and one more; the small addition is for rounding.
    choice = F.floor(size * (1 - min_similarity) + 1e-6) + 1
    ranked = items.join(shared.groupBy("shingle").agg(F.count("*").alias("documents")), "shingle", "left")
    before = F.sum("times").over(Window.partitionBy("item_tie").orderBy(F.coalesce("documents", F.lit(0)), "shingle").rowsBetween(
        Window.unboundedPreceding, -1))
    chosen = ranked.withColumn("before", F.coalesce(before, F.lit(0))).where(
        (F.col("before") < choice) & F.col("documents").isNotNull()).select("item_tie", "shingle")
    pairs = shared.select("tie", "shingle").join(chosen, "shingle").select("tie", "item_tie").distinct()
    whole = items.groupBy("item_id", "item_tie", "length").agg(F.collect_list(F.struct("shingle", "times")).alias("item_shingles"))
    wanted = pairs.join(whole, "item_tie").select("tie", "item_id", "item_tie", "length", F.inline("item_shingles"))
    # A place counts from the start where the window reaches it, or where enough earlier ones of its kind have left.
    spans = F.transform("places", lambda place, i: F.struct(
        F.greatest(F.lit(0), place - size + 1, F.get("places", i - F.col("times")) + 1).alias("start"), (place + 1).alias("end")))
    pair = ["key", "tie", "n", "item_id", "item_tie", "length"]
    counted = wanted.join(shared, ["tie", "shingle"]).select(*pair, F.inline(spans)).where(
        F.col("start") <= F.greatest(F.lit(0), F.col("n") - size))
    changes = counted.select(*pair, F.inline(F.array(F.struct(F.col("start"), F.lit(1).alias("change")),
                                                     F.struct(F.col("end").alias("start"), F.lit(-1).alias("change")))))
    common = F.sum("change").over(Window.partitionBy(*pair).orderBy("start"))
    scored = changes.withColumn("common", common).withColumn(
        "similarity", F.try_divide("common", size + F.least(size, F.col("n")) - F.col("common")))
    return scored.where(F.col("similarity") >= min_similarity).groupBy("key", "tie", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length")).alias("best")).select(
            "key", "tie", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.length")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = materialize(find_items(docs, benchmark, text, key, **options).select("tie").distinct(), "contaminated")
    row = F.col("row")
    return as_rows(docs).withColumn("tie", F.xxhash64(row[key], row[text])).join(found, "tie", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    found = find_items(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "item_id", "similarity", "start_word", F.col("length").alias("n_words"))
