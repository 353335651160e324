"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a DataFrame expression over the whole text (no user
functions, no shuffle), so a document is judged where it is read.

Defined cases: a NULL or empty text has no words and is rejected; rows that
repeat are judged alike and all returned; an empty table gives an empty
result; extra columns of any name pass through untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.once import computed_once
from feedmatch.llm.common import as_rows, read_input, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Bounds (both included, None for open) that a document must keep.
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words_per_word", 0.04, None),
    ("duplicate_lines_per_line", None, 0.5),
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "aux", "ce", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "y",
)


def _repeated_words(hashes: str) -> Column:
    """Words inside windows (given by hash, in order) that occur twice or more.

    ``packed`` holds hash and position in one number, sorted: equal hashes are
    neighbours. A position takes as many bits as the text needs, the hash the rest.
    """
    packed, mask = F.col("packed"), F.col("mask")
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False))
    at = F.filter(
        F.transform(packed, lambda x, i: F.when(
            same(x, F.get(packed, i - 1)) | same(x, F.get(packed, i + 1)), x.bitwiseAND(mask))),
        lambda x: x.isNotNull())
    return F.array_sort(at).alias(hashes)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document as it came) with its measures:

    n_words, word_chars, n_symbols (``# * $ % & | < >``), n_lines (with a word),
    n_dup_lines (equal to an earlier one), n_stop_words, and n_repeat_words
    (words in three-word windows found twice or more in the text).
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    split = as_rows(docs).select("row", computed_once(
        words_of(F.col("row")[text]).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")))
    words = F.col("words")
    counted = split.select("row", "n_symbols", computed_once(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")))
    hashes = F.col("hashes")
    plain = [c for c in counted.columns if c != "hashes"]
    windows = counted.select(*plain, computed_once(F.slice(
        F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))),
        F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))).alias("windows"),
        (F.expr("shiftleft(1L, length(bin(size(hashes))))") - 1).alias("mask")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    packed = windows.select(*plain, computed_once(
        "mask", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(
            F.bitwise_not(F.col("mask"))).bitwiseOR(i.cast("long"))))).otherwise(
            F.array().cast("array<bigint>")).alias("packed")))
    starts = packed.select(*plain, computed_once(_repeated_words("starts")))
    at = F.col("starts")
    covered = F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    return starts.select(*plain, covered.alias("n_repeat_words"))


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """``measure`` with the ratios of the rule table, ``base_failed`` (too short,
    or mostly repeated phrases) and ``kept`` (not failed, and within every bound)."""
    ratio = lambda a, b: F.try_divide(F.col(a), F.col(b))
    measured = measure(docs, text).select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_stop_words", "n_words").alias("stop_words_per_word"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_lines_per_line"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"))
    bounds = [F.col(name) >= low for name, low, _ in rules if low is not None]
    bounds += [F.col(name) <= high for name, _, high in rules if high is not None]
    passed = reduce(lambda a, b: a & b, bounds, F.lit(True))
    return measured.withColumn("kept", ~F.col("base_failed") & F.coalesce(passed, F.lit(False)))


def keep_good(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, text, rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return judge(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_length", "symbols_per_word", "stop_words_per_word", "duplicate_lines_per_line")
