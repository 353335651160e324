"""Archive jobs: expand requests, fetch archives, extract lines, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators.correlate import semantic_correlate
from feedmatch.operators.silver import news_silver
from feedmatch.plans.inputs import edit_silver_rows, news_bronze_rows, table
from feedmatch.schemas import NEWS_BRONZE
from feedmatch.session import new_output_dir
from feedmatch.sources import archives as A
from feedmatch.sources.news import parse_news_lines
from feedmatch.sources.tables import register_table, replace_partitions, write_typed


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested stamp with the archive location to fetch."""
    return A.archive_manifest(table(spark, folder, "archive_requests"))


def archive_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct requested archive fetched from the store, or reported missing."""
    manifest = A.archive_manifest(table(spark, folder, "archive_requests"))
    return A.archive_fetch(manifest, table(spark, folder, "news_archives"))


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored archive unpacked into member lines, or an error row."""
    return A.archive_extract(table(spark, folder, "news_archives"))


def archive_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested stamp: requests, loaded / missing / unreadable, and the
    extracted, valid and corrupt line counts."""
    manifest = A.archive_manifest(table(spark, folder, "archive_requests"))
    requested = manifest.groupBy("stamp", "url").agg(F.count(F.lit(1)).alias("requests"))
    fetched = A.archive_fetch(manifest, table(spark, folder, "news_archives"))
    found = fetched.where(F.col("status") == "ok").select(F.col("url").alias("path"), "content")
    extracted = A.archive_extract(found)
    parsed = parse_news_lines(extracted, keep=("archive", "error"))
    has_line = F.col("line").isNotNull()
    per_archive = parsed.groupBy(F.col("archive").alias("url")).agg(
        F.count_if(F.col("error").isNotNull()).alias("_errors"),
        F.count_if(has_line).alias("_lines"),
        F.count_if(has_line & F.col("reason").isNull()).alias("_valid"),
        F.count_if(has_line & F.col("reason").isNotNull()).alias("_corrupt"))
    joined = (requested.join(fetched.select("url", "status"), "url", "left")
              .join(per_archive, "url", "left"))
    status = (F.when(F.col("status") != "ok", F.lit("missing"))
              .when(F.coalesce(F.col("_errors"), F.lit(0)) > 0, F.lit("unreadable"))
              .otherwise(F.lit("loaded")))
    loaded = status == "loaded"

    def count(c: str):
        return F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long")

    return joined.select("stamp", "url", "requests", status.alias("status"), count("_lines").alias("lines"),
                         count("_valid").alias("valid_lines"), count("_corrupt").alias("corrupt_lines"))


def archive_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Requested archives fetched, unpacked and typed into news bronze rows.

    The batch path from a request to bronze: each member's lines are typed
    as if the member had been extracted next to its archive, so ``file`` is
    the archive's folder plus the member name. Missing and unreadable
    archives contribute no rows (see ``archive_load_report``), and lines that
    cannot be typed are kept beside the bronze rows with their reason.
    """
    parsed = parse_news_lines(_member_lines(spark, folder))
    bronze, _ = write_typed(parsed, new_output_dir(spark, "archive_bronze"), NEWS_BRONZE.fieldNames())
    return bronze


def _member_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file, line_no and line of every member of the requested archives."""
    manifest = A.archive_manifest(table(spark, folder, "archive_requests"))
    fetched = A.archive_fetch(manifest, table(spark, folder, "news_archives"))
    found = fetched.where(F.col("status") == "ok").select(F.col("url").alias("path"), "content")
    lines = A.archive_extract(found).where(F.col("line").isNotNull())
    return lines.select(F.concat(F.regexp_replace("archive", "/[^/]*$", "/"), F.col("member")).alias("file"),
                        "line_no", "line")


def archive_gold_backfill(spark: SparkSession, folder: str, namespace: str = "correlation") -> DataFrame:
    """Fills gaps in the news from the requested archives, all the way to the gold table.

    Archived lines that have landed before, by their event id, add nothing; those that can't be typed are
    kept beside the bronze rows with their reason. The tables ``news_by_origin``,
    ``news_silver_by_origin`` and ``correlated_events_by_origin`` keep what stems from archives in a partition
    of its own. Each run puts that partition in place anew, so repeating it adds nothing, and rows of
    other origins stay as they are. Returns the gold rows of the archives.
    """
    out = new_output_dir(spark, "archive_gold")
    lines = _member_lines(spark, folder).where(F.lower("file").endswith(".csv"))
    typed, _ = write_typed(parse_news_lines(lines), f"{out}/typed", NEWS_BRONZE.fieldNames())
    landed = news_bronze_rows(spark, folder).select(F.col("GLOBALEVENTID").alias("landed")).distinct()
    missing = typed.join(landed, F.col("GLOBALEVENTID") == F.col("landed"), "left_anti")

    def keep(rows: DataFrame, name: str, quality: str, comment: str) -> DataFrame:
        name, rows = f"{namespace}.{name}", rows.withColumn("origin", F.lit("archives"))
        register_table(spark, name, rows.schema, comment, {"quality": quality}, f"{out}/{name}/table", partition_by="origin")
        replace_partitions(rows, name, "origin", ["archives"], f"{out}/{name}/archives")
        return spark.table(name).where("origin = 'archives'").drop("origin")

    bronze = keep(missing, "news_by_origin", "bronze", "Typed news export lines by origin")
    silver = keep(news_silver(bronze), "news_silver_by_origin", "silver", "News events with text and embedding by origin")
    return keep(semantic_correlate(silver, edit_silver_rows(spark, folder)), "correlated_events_by_origin", "gold",
                "News events paired with similar English-wiki edits of the same hour by origin")
