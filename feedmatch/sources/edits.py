"""Captured change-stream frames: decode, keep messages, flatten, quarantine.

Frames arrive as raw server-sent-event text. Decoding is a JVM projection
(``functions.sse``); JSON bodies are parsed once into a VARIANT and read with
strict types (``functions.jsonfields``). A body that is not a JSON object, or
whose ``timestamp`` is present, non-null and not an integer, is rejected with
its raw text and a reason instead of stopping ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.functions import jsonfields as J
from feedmatch.functions import sse
from feedmatch.functions.once import computed_once
from feedmatch.functions.timefuncs import epoch_format
from feedmatch.schemas import EDIT_BRONZE_COLUMNS

REASON_NOT_OBJECT = "not_json_object"
REASON_BAD_TIMESTAMP = "bad_timestamp"

# Top-level keys copied into edit bronze, with their JSON types.
EDIT_KEYS = [
    ("title", "string"), ("user", "string"), ("timestamp", "bigint"), ("wiki", "string"),
    ("type", "string"), ("bot", "boolean"), ("server_name", "string"), ("server_url", "string"),
    ("parsedcomment", "string"),
]
# Keys of the nested ``meta`` object, flattened as meta_<key>.
META_KEYS = ["uri", "id", "dt", "stream"]


def decode_frames(frames: DataFrame, frame_col: str = "frame",
                  keep: tuple[str, ...] = ("frame_no",), drop_empty: bool = True) -> DataFrame:
    """One row per frame carrying data: ``keep`` columns, event, id, data.

    With ``drop_empty=False`` frames without data (comments, heartbeats) stay,
    with a NULL ``data``; a stream can then let them advance its watermark.
    """
    lines = sse.frame_lines(F.col(frame_col))
    decoded = frames.select(*keep, computed_once(lines.alias("_lines")))
    decoded = decoded.select(*keep, sse.frame_event(F.col("_lines")).alias("event"),
                             sse.frame_id(F.col("_lines")).alias("id"),
                             sse.frame_data(F.col("_lines")).alias("data"))
    return decoded.where(F.col("data").isNotNull()) if drop_empty else decoded


def message_filter(decoded: DataFrame) -> DataFrame:
    """Only change messages: event exactly ``message`` (unnamed frames count)."""
    return decoded.where(F.col("event") == F.lit("message"))


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ("frame_no",)) -> DataFrame:
    """Parse each message body once: ``keep`` columns, data, the 14 flattened
    bronze columns and ``reason`` (NULL when accepted)."""
    parsed = messages.select(*keep, "data", computed_once(J.parse(F.col("data")).alias("_v")))
    v = F.col("_v")
    ts_kind = J.kind(v, "$.timestamp")
    reason = (F.when(~J.is_object(F.col("data"), v), F.lit(REASON_NOT_OBJECT))
              .when(ts_kind.isNotNull() & (ts_kind != "VOID") & (ts_kind != "BIGINT"),
                    F.lit(REASON_BAD_TIMESTAMP)))
    fields = [J.typed(v, f"$.{k}", t).alias(k) for k, t in EDIT_KEYS]
    meta = [J.typed(v, f"$.meta.{k}", "string").alias(f"meta_{k}") for k in META_KEYS]
    flat = parsed.select(*keep, "data", *fields, *meta, reason.alias("reason"))
    return flat.withColumn("event_time", epoch_format(F.col("timestamp")))


def accepted_edits(classified: DataFrame, keep: tuple[str, ...] = ("frame_no",)) -> DataFrame:
    """Accepted messages as edit bronze rows (with the ``keep`` columns first)."""
    return classified.where(F.col("reason").isNull()).select(*keep, *EDIT_BRONZE_COLUMNS)


def rejected_edits(classified: DataFrame, keep: tuple[str, ...] = ("frame_no",)) -> DataFrame:
    """Rejected messages with the raw body and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*keep, "data", "reason")


def frames_to_classified(frames: DataFrame, keep: tuple[str, ...] = ("frame_no",)) -> DataFrame:
    """Decode, keep messages and classify, in one pass."""
    return classify_messages(message_filter(decode_frames(frames, keep=keep)), keep=keep)
