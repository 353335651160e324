"""Feed metrics, alerts and label scoring on hand-computed cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedmatch.operators import labels as L
from feedmatch.operators.relatedness import holdout_accuracy
from feedmatch.plans import labels as label_jobs
from feedmatch.plans import monitoring

HOUR = datetime(2024, 7, 14, 10)


def classified(spark, rows):
    """rows: (received_at, reason, timestamp, title, wiki, meta_id)."""
    return spark.createDataFrame(
        rows, "received_at timestamp, reason string, timestamp bigint, title string, wiki string, meta_id string")


def scored_labels(spark, rows):
    return spark.createDataFrame(
        rows, "label_id bigint, event_id string, meta_id string, related boolean, cosine_sim double, "
              "same_hour boolean, found boolean, edit_wiki string")


def test_accuracy_counts(spark):
    ok = ("e", "m")
    rows = ([(i, *ok, True, 0.9, True, True, "enwiki") for i in range(3)]
            + [(3, *ok, False, 0.9, True, True, "enwiki")]
            + [(4, *ok, True, 0.01, True, True, "enwiki"), (5, *ok, True, 0.9, False, True, "enwiki")]
            + [(6 + i, *ok, False, None, None, False, None) for i in range(4)]
            + [(20, *ok, None, 0.9, True, True, "enwiki")])
    acc = L.correlation_accuracy(scored_labels(spark, rows)).first()
    assert (acc.tp, acc.fp, acc.fn, acc.tn) == (3, 1, 2, 4) and acc.accuracy == pytest.approx(0.7)


def test_calibration_prefers_smallest_best(spark):
    ok = ("e", "m")
    rows = [(1, *ok, True, 0.5, True, True, "enwiki"), (2, *ok, False, 0.2, True, True, "enwiki")]
    best = L.threshold_calibration(scored_labels(spark, rows)).first()
    assert best.threshold == pytest.approx(0.2) and best.accuracy == 1.0
    assert best.baseline_accuracy == pytest.approx(0.5)


def test_label_jobs_run_over_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pc = label_jobs.pair_cosine(spark, folder)
    labels = spark.read.parquet(f"{folder}/pair_labels.parquet")
    assert pc.count() == labels.count()
    preds = label_jobs.pair_relatedness_model(spark, folder)
    acc = {r.split: r.accuracy for r in holdout_accuracy(preds).collect()}
    majority = labels.where("related is not null").agg(F.avg(F.col("related").cast("double"))).first()[0]
    assert acc["test"] >= min(majority, 1 - majority) - 1e-9


def test_late_rows_and_delay_profile(spark, data_root):
    folder = f"{data_root}/sf0.01"
    late = monitoring.watermark_late_rows(spark, folder)
    assert late.where("lag_ms <= 4 * 3600 * 1000").count() == 0
    prof = monitoring.watermark_delay_profile(spark, folder)
    assert {r.feed for r in prof.select("feed").distinct().collect()} == {"news", "edit"}
