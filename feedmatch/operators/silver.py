"""Bronze to silver: project, stamp the correlation clock, build text, embed.

Two clocks are offered. ``source`` (the default) correlates by when things
happened: the export's DATEADDED for news, the change timestamp for edits,
so a replay gives the same answer. ``processing`` stamps
``current_timestamp()`` instead, pairing records processed in the same hour; a
job of several steps passes one ``datetime`` for all of them.

Filters and projections run before the embedding stage so that Catalyst
pushes them into the scan and Python only sees the rows and columns it needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.config import WIKI
from feedmatch.functions.text import edit_text, news_text
from feedmatch.functions.timefuncs import epoch_to_timestamp, stamp_to_timestamp
from feedmatch.operators.embedding import embed_text
from feedmatch.schemas import EDIT_SILVER, NEWS_SILVER


def _clock(source_time: Column, clock: str | datetime) -> Column:
    if clock == "source":
        return source_time
    if isinstance(clock, datetime):
        return F.lit(clock)
    if clock == "processing":
        return F.current_timestamp()
    raise ValueError(f"clock must be 'source' or 'processing', not {clock!r}")


def news_project(bronze: DataFrame, clock: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """EventID and four fields unchanged, plus the correlation event_time; ``keep`` columns first."""
    return bronze.select(
        *keep, F.col("GLOBALEVENTID").alias("EventID"), "EventCode", "Actor1Name",
        "ActionGeo_Fullname", "SOURCEURL",
        _clock(stamp_to_timestamp(F.col("DATEADDED")), clock).alias("event_time"))


def edit_project(bronze: DataFrame, clock: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """Title, user, change time, wiki and comment, plus the correlation event_time; ``keep`` columns first."""
    ts = epoch_to_timestamp(F.col("timestamp"))
    return bronze.select(*keep, "title", "user", ts.alias("timestamp"), "wiki", "parsedcomment",
                         _clock(ts, clock).alias("event_time"))


def wiki_filter(edits: DataFrame, wiki: str = WIKI) -> DataFrame:
    """Exact, case-sensitive wiki code; NULL never matches."""
    return edits.where(F.col("wiki") == F.lit(wiki))


def with_news_text(projected: DataFrame) -> DataFrame:
    return projected.withColumn(
        "news_text", news_text(F.col("Actor1Name"), F.col("EventCode"), F.col("ActionGeo_Fullname")))


def with_edit_text(projected: DataFrame) -> DataFrame:
    return projected.withColumn("edit_text", edit_text(F.col("title"), F.col("parsedcomment")))


def news_silver(bronze: DataFrame, encoder=None, clock: str = "source") -> DataFrame:
    """News silver: eight columns in schema order, embedding included."""
    staged = with_news_text(news_project(bronze, clock))
    return embed_text(staged, "news_text", encoder=encoder).select(*NEWS_SILVER.fieldNames())


def edit_silver(bronze: DataFrame, encoder=None, clock: str = "source", wiki: str = WIKI) -> DataFrame:
    """Edit silver for one wiki: filtered before embedding, eight columns."""
    staged = with_edit_text(wiki_filter(edit_project(bronze, clock), wiki))
    return embed_text(staged, "edit_text", encoder=encoder).select(*EDIT_SILVER.fieldNames())
