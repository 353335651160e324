"""Monitoring jobs: edit-feed health, streaming telemetry and feed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.config import LATENCY_BOUNDS_MS
from feedmatch.operators import metrics as M
from feedmatch.operators.profiles import delay_profile, late_rows
from feedmatch.functions.timefuncs import epoch_to_timestamp, iso_to_timestamp, stamp_to_timestamp
from feedmatch.operators.silver import wiki_filter
from feedmatch.plans.inputs import classified_frames, edit_bronze_rows, table
from feedmatch.session import materialize, new_output_dir
from feedmatch.sources import telemetry as TL
from feedmatch.sources.news import parse_news_lines
from feedmatch.sources.tables import table_append

WATERMARK_MS = 4 * 3600 * 1000


def _measured_frames(spark: SparkSession, folder: str) -> DataFrame:
    """What the metrics need of each frame, written once: several metrics together
    would otherwise read and parse the whole feed several times."""
    return materialize(classified_frames(spark, folder).select("received_at", "reason", *M.RULE_COLUMNS), "measured_frames")


def valid_record_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of edit messages passing every expectation, failures per rule."""
    return M.valid_record_rate(classified_frames(spark, folder))


def latency_histogram(spark: SparkSession, folder: str, bounds=LATENCY_BOUNDS_MS) -> DataFrame:
    """Edit-feed end-to-end latency counted in fixed millisecond buckets."""
    return M.latency_histogram(M.latencies(classified_frames(spark, folder)), bounds)


def latency_p99(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hourly 99th-percentile end-to-end latency of the edit feed."""
    return M.latency_p99(M.latencies(classified_frames(spark, folder)))


def latency_p99_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly 99th-percentile latency from a bounded quantile sketch."""
    return M.latency_p99(M.latencies(classified_frames(spark, folder)), approx=True)


def throughput_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly accepted edit events per second, silent hours as zero."""
    return M.throughput_rate(_measured_frames(spark, folder))


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour and metric breaching its alert threshold."""
    c = _measured_frames(spark, folder)
    return M.threshold_alerts(M.valid_record_rate(c), M.latency_p99(M.latencies(c)), M.throughput_rate(c))


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly edit-feed health with the number of breached thresholds."""
    return M.feed_health(_measured_frames(spark, folder))


def listener_telemetry_load(spark: SparkSession, folder: str) -> DataFrame:
    """The listener's JSON-lines log typed into a telemetry table; lines that
    cannot be read are kept with their raw text in a reject table."""
    log = table(spark, folder, "listener_log")
    out = new_output_dir(spark, "listener_telemetry")
    records = TL.telemetry_records(log)
    table_append(records, f"{out}/telemetry")
    table_append(TL.telemetry_rejects(log), f"{out}/telemetry_rejects")
    return spark.read.schema(records.schema).parquet(f"{out}/telemetry")


def query_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming query: start, stop, triggers, rows read, failure."""
    return TL.run_summary(TL.distinct_records(table(spark, folder, "listener_log")))


def telemetry_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per second per streaming query and hour, from progress records."""
    return TL.hourly_rates(TL.distinct_records(table(spark, folder, "listener_log")))


def _timed_news(spark: SparkSession, folder: str) -> DataFrame:
    """Valid news lines with a source time: id, landing time and event_time."""
    lines = table(spark, folder, "news_lines")
    parsed = parse_news_lines(lines, keep=("file", "line_no", "file_modified"))
    valid = parsed.where(F.col("reason").isNull())
    return (valid.select(F.col("GLOBALEVENTID").alias("id"), "file_modified",
                         stamp_to_timestamp(F.col("DATEADDED")).alias("event_time"))
            .where(F.col("event_time").isNotNull()))


def _timed_edits(spark: SparkSession, folder: str) -> DataFrame:
    """English-wiki edits with change time and arrival time (meta_dt)."""
    edits = wiki_filter(edit_bronze_rows(spark, folder)).where(
        F.col("timestamp").isNotNull() & F.col("meta_dt").isNotNull())
    return (edits.select(F.col("meta_id").alias("id"), epoch_to_timestamp(F.col("timestamp")).alias("event_time"),
                         iso_to_timestamp(F.col("meta_dt")).alias("arrival"))
            .where(F.col("arrival").isNotNull()))


def watermark_late_rows(spark: SparkSession, folder: str, delay_ms: int = WATERMARK_MS) -> DataFrame:
    """Rows a four-hour watermark may drop from the streaming join, per feed:
    those more than the delay behind the latest event time of their feed
    among rows that arrived strictly earlier."""
    news = late_rows(materialize(_timed_news(spark, folder), "timed_news"), "file_modified", "event_time", delay_ms)
    edits = late_rows(materialize(_timed_edits(spark, folder), "timed_edits"), "arrival", "event_time", delay_ms)
    cols = ["feed", "id", "event_time", "lag_ms"]
    return (news.withColumn("feed", F.lit("news")).select(*cols)
            .unionByName(edits.withColumn("feed", F.lit("edit")).select(*cols)))


def watermark_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and UTC day of event time: rows, P99 and max arrival delay
    in seconds, and rows arriving more than four hours late."""
    news = _timed_news(spark, folder)
    news_delay = F.unix_seconds(F.col("file_modified")) - F.unix_seconds(F.col("event_time"))
    edits = _timed_edits(spark, folder)
    edit_delay = F.unix_seconds(F.col("arrival")) - F.unix_seconds(F.col("event_time"))
    return delay_profile(news, "news", "event_time", news_delay).unionByName(
        delay_profile(edits, "edit", "event_time", edit_delay))
