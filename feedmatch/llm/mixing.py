"""Mixing sources to target weights by fitting a budget of words exactly.

Documents are counted by source and exact length. A source whose target is
above its size is first taken whole as often as it fits; the remaining budget
is a bounded knapsack over the counts: an even share of every length, then a
dynamic programme over what is left. The chosen number of documents of each
length is drawn by a seeded hash, so reruns agree.

Defined cases: a NULL text has size 0, and documents of size 0 take no words;
NULL is a source of its own; repeated rows count as documents of their own; an
empty table gives an empty result; extra columns pass through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm.common import WORD, as_rows, materialize, prepare_workers, read_input

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
#: Documents of one source and length are drawn within this many hash cells, so that no task ranks a hot length alone.
CELLS = 256
#: Words of budget that the dynamic programme fills exactly.
EXACT_WORDS = 1 << 16


def size_of(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def targets(sized: DataFrame, weights=WEIGHTS, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its size and its target in words.

    Sources in code-point order, NULL last, carry the weights in turn. A target
    stops at ``max_repeats`` times the source; what is cut off is shared out again
    by weight. That settles at ``min(cap, level * weight)`` with one common level,
    found by adding up the sources in the order in which they reach their caps.
    """
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source_key") == "", "source_key")  # one row per source
    by_weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                             ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", by_weight).withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = capped.withColumn("level", level)
    settled = F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(
        F.col("cap") / F.col("weight"), "source_key", "level"))).over(everything)["level"]
    return levels.select("source_key", "source_size", F.least(
        "cap", F.coalesce(settled * F.col("weight"), F.col("cap"))).alias("target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near
    to ``budget`` as the counts allow, without passing it."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if rest <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - EXACT_WORDS) // int(lengths[i]) + 1, rest // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # reached_by[s]: the piece that first made the sum s; earlier pieces make the remainder.
    reached_by = np.full(rest + 1, -1, np.int64)
    reached_by[0] = 0
    pieces = [(0, 0)]
    for i in np.argsort(lengths, kind="stable"):
        length, left, amount = int(lengths[i]), int(min(counts[i] - taken[i], rest // lengths[i])), 1
        while left and reached_by[rest] < 0:
            amount = min(amount, left)
            step = amount * length
            fresh = np.flatnonzero((reached_by[:rest + 1 - step] >= 0) & (reached_by[step:] < 0)) + step
            reached_by[fresh] = len(pieces)
            pieces.append((i, amount))
            left, amount = left - amount, amount * 2
    at = int(np.flatnonzero(reached_by >= 0)[-1])
    while at:
        i, amount = pieces[reached_by[at]]
        taken[i] += amount
        at -= amount * int(lengths[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and the extra documents by length, for the histogram of one source."""
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int((target + 0.5) // size)
    extra = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), max(0, int(round(target - passes * size))))
    return rows[["source_key", "size"]].assign(passes=passes, extra=extra)


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights=WEIGHTS,
        share: float = 1.0, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per document: key, size, source_size, target, ``copies`` (how often the
    mix takes it) and ``draw`` (the hash that tells documents of one key apart)."""
    spark = docs.sparkSession
    prepare_workers(spark)
    row = F.col("row")
    sized = materialize(as_rows(docs).select(
        row[key].alias("key"), _source_key(row[source]).alias("source_key"), size_of(row[text]).alias("size"),
        F.xxhash64(row[key], row[text], F.lit(seed)).alias("draw")), "mix_sizes") \
        .withColumn("cell", F.pmod(F.col("draw"), F.lit(CELLS)))
    wanted = materialize(targets(sized, weights, share, max_repeats), "mix_targets")
    by_cell = sized.where("size > 0").groupBy("source_key", "size", "cell").agg(F.count("*").alias("n"))
    lengths = by_cell.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(wanted, "source_key")
    fitted = lengths.groupBy("source_key").applyInPandas(
        _fit_source, "source_key string, size long, passes int, extra long")
    earlier = Window.partitionBy("source_key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = by_cell.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n") \
        .join(fitted, ["source_key", "size"])
    place = Window.partitionBy("source_key", "size", "cell").orderBy("draw", "key")
    drawn = sized.join(cells, ["source_key", "size", "cell"], "left").withColumn(
        "copies", F.coalesce(F.col("passes") + (F.row_number().over(place) + F.col("earlier") <= F.col("extra"))
                             .cast("int"), F.lit(0)))
    return drawn.join(F.broadcast(wanted) if _small(wanted) else wanted, "source_key").select(
        "key", "size", "source_size", "target", "copies", "draw")


def _small(sources: DataFrame, rows: int = 100_000) -> bool:
    return sources.count() <= rows


def take_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = SEED,
             **options) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    chosen = mix(docs, text, source, key, seed=seed, **options).where("copies > 0") \
        .groupBy("draw").agg(F.max("copies").alias("copies"), F.sum("copies").alias("all"), F.count("*").alias("rows"))
    row = F.col("row")
    marked = as_rows(docs).withColumn("draw", F.xxhash64(row[key], row[text], F.lit(seed)))
    # Rows that repeat share one draw: together they are taken as often as the mix says.
    nth = F.row_number().over(Window.partitionBy("draw").orderBy(F.lit(0)))
    joined = marked.join(chosen, "draw").withColumn("nth", nth).withColumn(
        "times", F.expr("cast(all div rows + if(nth <= all % rows, 1, 0) as int)"))
    return joined.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source, target and words taken of every document."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"))
