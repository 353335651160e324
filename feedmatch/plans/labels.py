"""Label jobs: pair scores, accuracy, threshold fitting, conflicts, a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmatch.operators import labels as L
from feedmatch.operators.relatedness import relatedness_model
from feedmatch.operators.silver import news_project
from feedmatch.plans.inputs import edit_bronze_rows, news_bronze_rows, table


def _scored_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = table(spark, folder, "pair_labels")
    news = L.labelled_news(news_project(news_bronze_rows(spark, folder)), labels)
    edits = L.labelled_edits(edit_bronze_rows(spark, folder), labels)
    return L.pair_cosine(labels, news, edits)


def pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled pair with its text cosine and same-hour flag."""
    return _scored_labels(spark, folder).drop("found", "edit_wiki")


def correlation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and accuracy of the correlation against the labels."""
    return L.correlation_accuracy(_scored_labels(spark, folder))


def threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity threshold that best reproduces the labels."""
    return L.threshold_calibration(_scored_labels(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs whose judgements disagree."""
    return L.label_conflicts(table(spark, folder, "pair_labels"))


def pair_relatedness_model(spark: SparkSession, folder: str) -> DataFrame:
    """A classifier of relatedness trained on labelled pairs; held-out predictions."""
    return relatedness_model(_scored_labels(spark, folder))
