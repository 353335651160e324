"""Reading the raw inputs and building the shared intermediate layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmatch.operators.silver import edit_silver, news_silver
from feedmatch.session import ensure_utc, ship_code
from feedmatch.sources.edits import frames_to_classified
from feedmatch.sources.news import news_bronze
from feedmatch.sources.tables import read_input


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    ship_code(spark)
    return read_input(spark, folder, name)


def news_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    return news_bronze(table(spark, folder, "news_lines"))


def edit_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "wiki_edits")


def news_silver_rows(spark: SparkSession, folder: str, encoder=None, clock: str = "source") -> DataFrame:
    return news_silver(news_bronze_rows(spark, folder), encoder=encoder, clock=clock)


def edit_silver_rows(spark: SparkSession, folder: str, encoder=None, clock: str = "source") -> DataFrame:
    return edit_silver(edit_bronze_rows(spark, folder), encoder=encoder, clock=clock)


def classified_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Message frames with receipt time, flattened fields and reject reason."""
    return frames_to_classified(table(spark, folder, "edit_frames"), keep=("frame_no", "received_at"))
