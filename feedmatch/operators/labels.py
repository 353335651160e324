"""Scoring the correlation against human-labelled (news event, edit) pairs.

Only the labelled keys are looked up: both feeds are semi-joined to the
label keys before any text is embedded, so the cost follows the number of
labels, not the size of the feeds. Threshold searches reduce every label to
the number of candidate thresholds its score clears and work on that small
histogram instead of rescoring once per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.config import SIMILARITY_THRESHOLD, WIKI
from feedmatch.functions.timefuncs import epoch_to_timestamp
from feedmatch.functions.vectors import cosine_similarity
from feedmatch.operators.embedding import embed_text
from feedmatch.operators.silver import with_edit_text, with_news_text


def _one_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key (copies of a key are identical; the smallest is kept
    so the choice is deterministic). Aggregated map-side first."""
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_r")).select(key, "_r.*")


def labelled_news(news_projected: DataFrame, labels: DataFrame, encoder=None) -> DataFrame:
    """EventID, event time and embedding of every labelled news event."""
    keys = labels.select(F.col("event_id").alias("EventID")).distinct()
    news = news_projected.join(keys, "EventID", "left_semi")
    news = _one_per_key(with_news_text(news), "EventID", ["event_time", "news_text"])
    return embed_text(news, "news_text", encoder=encoder).select(
        "EventID", F.col("event_time").alias("news_time"), F.col("embedding").alias("news_vec"))


def labelled_edits(edit_bronze: DataFrame, labels: DataFrame, encoder=None) -> DataFrame:
    """meta_id, wiki, event time and embedding of every labelled edit (any wiki)."""
    keys = labels.select(F.col("meta_id")).distinct()
    edits = edit_bronze.where(F.col("meta_id").isNotNull()).join(keys, "meta_id", "left_semi")
    edits = edits.select("meta_id", "title", "parsedcomment", "wiki",
                         epoch_to_timestamp(F.col("timestamp")).alias("event_time"))
    edits = _one_per_key(with_edit_text(edits), "meta_id", ["wiki", "event_time", "edit_text"])
    return embed_text(edits, "edit_text", encoder=encoder).select(
        "meta_id", F.col("wiki").alias("edit_wiki"), F.col("event_time").alias("edit_time"),
        F.col("embedding").alias("edit_vec"), F.lit(True).alias("_edit_found"))


def pair_cosine(labels: DataFrame, news: DataFrame, edits: DataFrame) -> DataFrame:
    """Every label row with the cosine of its pair's texts and the same-hour
    flag, both NULL when a side is not found; also ``found`` and the edit's
    wiki, which the accuracy rules need."""
    joined = (labels.join(news, labels["event_id"] == news["EventID"], "left")
              .join(edits, "meta_id", "left"))
    both = F.col("EventID").isNotNull() & F.col("_edit_found").isNotNull()
    same = F.coalesce(F.date_trunc("hour", "news_time") == F.date_trunc("hour", "edit_time"), F.lit(False))
    return joined.select(
        "label_id", "event_id", "meta_id", "related",
        F.when(both, cosine_similarity(F.col("news_vec"), F.col("edit_vec"))).alias("cosine_sim"),
        F.when(both, same).alias("same_hour"),
        both.alias("found"), "edit_wiki")


def _eligible(wiki: str) -> Column:
    """Would the correlation consider this pair at all (before the threshold)?"""
    return (F.col("found") & (F.col("edit_wiki") == F.lit(wiki)) & F.col("same_hour")
            & F.col("cosine_sim").isNotNull() & ~F.isnan("cosine_sim"))


def confusion_by_threshold(scored: DataFrame, thresholds: Sequence[float], wiki: str = WIKI) -> DataFrame:
    """tp, fp, fn, tn and accuracy for each threshold, over labels with a
    non-NULL judgement (each row counts, repeated judgements included)."""
    ts = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in ts])
    k = F.when(_eligible(wiki), F.size(F.filter(arr, lambda t: F.col("cosine_sim") > t))).otherwise(0)
    judged = scored.where(F.col("related").isNotNull())
    hist = judged.groupBy(F.col("related").alias("_rel"), k.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    # Every histogram row adds to every threshold: to the totals always, and
    # to tp/fp for the thresholds it clears. One pass, no second use of hist.
    per_t = hist.select("_rel", "_k", "_n", F.explode(F.sequence(F.lit(0), F.lit(len(ts) - 1))).alias("_i"))
    rel, cleared = F.col("_rel"), F.col("_i") < F.col("_k")
    per_t = per_t.groupBy("_i").agg(
        F.sum(F.when(rel & cleared, F.col("_n")).otherwise(0)).alias("_tp"),
        F.sum(F.when(~rel & cleared, F.col("_n")).otherwise(0)).alias("_fp"),
        F.sum(F.when(rel, F.col("_n")).otherwise(0)).alias("_pos"),
        F.sum(F.when(~rel, F.col("_n")).otherwise(0)).alias("_neg"))
    spark = scored.sparkSession
    spine = spark.range(len(ts)).select(F.col("id").cast("int").alias("_i"))
    out = spine.join(per_t, "_i", "left")
    tp = F.coalesce(F.col("_tp"), F.lit(0)).cast("long")
    fp = F.coalesce(F.col("_fp"), F.lit(0)).cast("long")
    pos = F.coalesce(F.col("_pos"), F.lit(0)).cast("long")
    neg = F.coalesce(F.col("_neg"), F.lit(0)).cast("long")
    out = out.select(F.element_at(arr, F.col("_i") + 1).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                     (pos - tp).alias("fn"), (neg - fp).alias("tn"))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return out.withColumn("accuracy", F.when(total > 0, (F.col("tp") + F.col("tn")) / total))


def correlation_accuracy(scored: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                         wiki: str = WIKI) -> DataFrame:
    """One row: confusion counts and accuracy at ``threshold``."""
    return confusion_by_threshold(scored, [threshold], wiki).drop("threshold")


def calibration_grid(step: float = 0.01, top: float = 0.95) -> list[float]:
    return [round(i * step, 6) for i in range(int(round(top / step)) + 1)]


def threshold_calibration(scored: DataFrame, candidates: Sequence[float] | None = None,
                          baseline: float = SIMILARITY_THRESHOLD, wiki: str = WIKI) -> DataFrame:
    """The candidate threshold with the best accuracy (ties to the smallest),
    its confusion counts, and the accuracy at the baseline threshold."""
    cands = sorted(set(calibration_grid() if candidates is None else candidates) | {float(baseline)})
    grid = confusion_by_threshold(scored, cands, wiki)
    allowed = set(calibration_grid() if candidates is None else candidates)
    in_grid = F.col("threshold").isin(*[float(c) for c in sorted(allowed)])
    best_key = F.struct(F.coalesce(F.col("accuracy"), F.lit(-1.0)), -F.col("threshold"))
    best_row = F.struct("threshold", "tp", "fp", "fn", "tn", "accuracy")
    out = grid.groupBy().agg(
        F.max_by(F.when(in_grid, best_row), F.when(in_grid, best_key)).alias("_b"),
        F.max(F.when(F.col("threshold") == F.lit(float(baseline)), F.col("accuracy"))).alias("baseline_accuracy"))
    return out.select("_b.*", "baseline_accuracy")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs judged at least twice whose non-NULL judgements disagree."""
    out = labels.groupBy("event_id", "meta_id").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.count_if(F.col("related")).alias("related_true"),
        F.count_if(~F.col("related")).alias("related_false"))
    return out.where((F.col("related_true") > 0) & (F.col("related_false") > 0))
