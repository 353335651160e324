"""Silver jobs: projections, texts, embeddings and the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.vectors import nonzero_count, vector_norm
from feedmatch.operators import silver as S
from feedmatch.operators.embedding import embed_text
from feedmatch.functions.hashing import HashingEncoder
from feedmatch.config import EMBEDDING_DIM
from feedmatch.plans.inputs import edit_bronze_rows, news_bronze_rows, table
from feedmatch.session import new_output_dir
from feedmatch.sources.tables import table_compact, table_publish

SILVER_NAMESPACE = "correlation"


def news_project(spark: SparkSession, folder: str) -> DataFrame:
    """Valid news lines projected to the five correlation fields and event_time."""
    return S.news_project(news_bronze_rows(spark, folder))


def edit_project(spark: SparkSession, folder: str) -> DataFrame:
    """Every edit projected to title, user, time, wiki, comment and event_time."""
    return S.edit_project(edit_bronze_rows(spark, folder))


def enwiki_filter(spark: SparkSession, folder: str) -> DataFrame:
    """English-wiki edits only (exact code), before any embedding work."""
    return S.wiki_filter(S.edit_project(edit_bronze_rows(spark, folder)))


def news_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text representing each valid news line."""
    projected = S.with_news_text(S.news_project(news_bronze_rows(spark, folder)))
    return projected.select("EventID", "news_text")


def edit_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text representing each English-wiki edit."""
    edits = S.wiki_filter(edit_bronze_rows(spark, folder))
    return S.with_edit_text(edits).select("meta_id", "title", "edit_text")


def distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct news and edit texts tagged with their source.

    ``distinct`` aggregates map-side first, so a text repeated by a large
    share of rows is combined before the shuffle.
    """
    news = news_text(spark, folder).select(F.lit("news").alias("source"), F.col("news_text").alias("text"))
    edits = edit_text(spark, folder).select(F.lit("edit").alias("source"), F.col("edit_text").alias("text"))
    return news.distinct().unionByName(edits.distinct())


def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct news and edit text embedded with the hashing encoder."""
    return embed_text(distinct_texts(spark, folder), "text")


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Norm and non-zero count of every distinct text embedding."""
    embedded = embed_texts(spark, folder)
    return embedded.select("source", "text", vector_norm(F.col("embedding")).alias("norm"),
                           nonzero_count(F.col("embedding")).cast("int").alias("tokens"))


def embed_error_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts embedded through the generic encoder path with per-row
    error isolation: a text the encoder fails on gets a NULL vector and the
    error message in ``embed_error``; the other rows are unaffected."""
    return embed_text(distinct_texts(spark, folder), "text", encoder=HashingEncoder(EMBEDDING_DIM),
                      error_col="embed_error")


def news_silver_build(spark: SparkSession, folder: str, namespace: str = SILVER_NAMESPACE) -> DataFrame:
    """News silver, written as a described table with quality=silver."""
    silver = S.news_silver(news_bronze_rows(spark, folder))
    return table_publish(silver, f"{namespace}.news_silver",
                         "News events with correlation text and embedding",
                         {"quality": "silver"}, f"{new_output_dir(spark, 'news_silver')}/news_silver")


def edit_silver_build(spark: SparkSession, folder: str, namespace: str = SILVER_NAMESPACE) -> DataFrame:
    """English-wiki edit silver, written as a described table with quality=silver."""
    silver = S.edit_silver(edit_bronze_rows(spark, folder))
    return table_publish(silver, f"{namespace}.edit_silver",
                         "English-wiki edits with correlation text and embedding",
                         {"quality": "silver"}, f"{new_output_dir(spark, 'edit_silver')}/edit_silver")


def edit_silver_compact(spark: SparkSession, folder: str, target_files: int = 8) -> DataFrame:
    """Edit silver rewritten into at most ``target_files`` files at a new location.

    The silver table is first written as its producer writes it (one file per
    task), then compacted to a new folder; the original stays untouched.
    """
    out = new_output_dir(spark, "edit_silver_compact")
    built = S.edit_silver(edit_bronze_rows(spark, folder))
    built.write.parquet(f"{out}/edit_silver")
    written = spark.read.schema(built.schema).parquet(f"{out}/edit_silver")
    return table_compact(written, f"{out}/edit_silver_compacted", target_files)
