"""A relatedness classifier for (news event, edit) pairs, trained in Spark.

Features are the text cosine, the same-hour flag, whether both sides were
found and whether the edit is on the English wiki. A logistic regression
(Spark ML, distributed fitting) is trained on a deterministic 80% of the
judged labels, chosen by a hash of the label id so reruns and retries see
the same split; the other 20% is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.config import WIKI

FEATURES = ["f_cosine", "f_same_hour", "f_found", "f_enwiki"]


def pair_features(scored: DataFrame, wiki: str = WIKI) -> DataFrame:
    """Numeric features of each labelled pair (NULL scores count as 0)."""
    return scored.select(
        "label_id", "event_id", "meta_id", "related",
        F.coalesce(F.col("cosine_sim"), F.lit(0.0)).alias("f_cosine"),
        F.coalesce(F.col("same_hour"), F.lit(False)).cast("double").alias("f_same_hour"),
        F.coalesce(F.col("found"), F.lit(False)).cast("double").alias("f_found"),
        F.coalesce(F.col("edit_wiki") == F.lit(wiki), F.lit(False)).cast("double").alias("f_enwiki"))


def holdout_split(*pair, folds: int = 5):
    """By the judged pair: repeated judgements of one pair stay on one side."""
    return F.when(F.pmod(F.xxhash64(*pair), F.lit(folds)) == 0, F.lit("test")).otherwise(F.lit("train"))


def relatedness_model(scored: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Train on the train split; return every judged label with its split,
    predicted probability of being related and predicted label."""
    judged = pair_features(scored).where(F.col("related").isNotNull())
    judged = judged.withColumn("split", holdout_split("event_id", "meta_id"))
    judged = judged.withColumn("label", F.col("related").cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged)
    model = LogisticRegression(maxIter=max_iter, regParam=reg).fit(assembled.where(F.col("split") == "train"))
    out = model.transform(assembled)
    return out.select("label_id", "event_id", "meta_id", "related", "split",
                      F.element_at(vector_to_array(F.col("probability")), 2).alias("probability"),
                      (F.col("prediction") == 1.0).alias("predicted"))


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy per split."""
    hit = (F.col("predicted") == F.col("related")).cast("double")
    return predictions.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
