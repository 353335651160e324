"""Ingestion jobs: landed news lines and captured edit frames into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.plans.inputs import classified_frames, table
from feedmatch.schemas import EDIT_BRONZE_COLUMNS, NEWS_BRONZE
from feedmatch.session import new_output_dir
from feedmatch.sources import edits as E
from feedmatch.sources.news import parse_news_lines
from feedmatch.sources.tables import table_compact, write_typed


def news_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All landed news lines typed into news bronze; corrupt lines quarantined.

    Writes the bronze and quarantine tables and returns the bronze table.
    """
    parsed = parse_news_lines(table(spark, folder, "news_lines"))
    bronze, _ = write_typed(parsed, new_output_dir(spark, "news_landing_ingest"), NEWS_BRONZE.fieldNames())
    return bronze


def news_corrupt_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that cannot be typed, unchanged, with the reason."""
    parsed = parse_news_lines(table(spark, folder, "news_lines"))
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def edit_feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Frames split into event name, id and data; frames without data dropped."""
    return E.decode_frames(table(spark, folder, "edit_frames"))


def message_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded frames whose event is a change message."""
    return E.message_filter(E.decode_frames(table(spark, folder, "edit_frames")))


def malformed_edit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Message frames whose JSON body is unusable, with the raw body and reason."""
    return E.rejected_edits(E.frames_to_classified(table(spark, folder, "edit_frames")))


def edit_frame_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Frames decoded and flattened into edit bronze (keyed by frame_no).

    Writes the bronze table and the quarantine of rejected frames, and
    returns the bronze table.
    """
    bronze, _ = write_typed(classified_frames(spark, folder), new_output_dir(spark, "edit_frame_ingest"),
                            ["frame_no", *EDIT_BRONZE_COLUMNS], raw="data")
    return bronze


def edit_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Newly captured frames appended to the existing edit bronze table.

    Only the new rows are written, with the existing table's types; the table
    (``wiki_edits``) stays where it is and both are read as one. Rejected
    frames are kept beside the new rows.
    """
    existing = table(spark, folder, "wiki_edits").select(*EDIT_BRONZE_COLUMNS)
    classified = E.frames_to_classified(table(spark, folder, "edit_frames"))
    added, _ = write_typed(classified, new_output_dir(spark, "edit_bronze_append"), EDIT_BRONZE_COLUMNS, raw="data")
    return existing.union(added.select(*[F.col(f.name).cast(f.dataType) for f in existing.schema.fields]))


def edit_bronze_compact(spark: SparkSession, folder: str, target_files: int = 8) -> DataFrame:
    """Edit bronze rewritten into at most ``target_files`` files at a new location."""
    source = table(spark, folder, "wiki_edits")
    return table_compact(source, f"{new_output_dir(spark, 'edit_bronze_compact')}/edit_bronze",
                         target_files)
