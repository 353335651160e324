"""News archives: requests to stamps, stamps to stored ZIPs, ZIPs to lines.

A request names comma-separated 14-digit stamps; each stamp locates one
archive, ``<base_url>/<stamp>.export.CSV.zip``. Archives are looked up in an
archive store (a binary-file listing: path, modificationTime, length,
content, as ``spark.read.format("binaryFile")`` gives). A missing archive or
unreadable bytes produce a report row instead of stopping the batch.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.session import ship_code

ARCHIVE_SUFFIX = ".export.CSV.zip"

EXTRACT_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])


def archive_manifest(requests: DataFrame, stamps_col: str = "stamps", base_col: str = "base_url") -> DataFrame:
    """One row per non-empty trimmed stamp of each request: request_id,
    position (1-based, counting empty pieces), stamp and url."""
    pieces = requests.select("request_id", base_col,
                             F.posexplode(F.split(F.col(stamps_col), ",", -1)).alias("pos", "piece"))
    stamp = F.trim(F.col("piece"))
    return (pieces.where(stamp != "")
            .select("request_id", (F.col("pos") + 1).cast("int").alias("position"), stamp.alias("stamp"),
                    F.concat(F.col(base_col), F.lit("/"), stamp, F.lit(ARCHIVE_SUFFIX)).alias("url")))


def archive_fetch(manifest: DataFrame, store: DataFrame) -> DataFrame:
    """One row per distinct requested url: status ``ok`` with the stored
    bytes, or ``missing`` with an error; bytes are returned unchanged."""
    wanted = manifest.select("stamp", "url").distinct()
    stored = store.select(F.col("path").alias("url"), "length", "content")
    # The inner join can send the few requests to the store; what is missing is found by path alone,
    # so the bytes of the store never move.
    found = wanted.join(stored, "url").select(
        "stamp", "url", F.lit("ok").alias("status"), "length", "content", F.lit(None).cast("string").alias("error"))
    missing = wanted.join(store.select(F.col("path").alias("url")), "url", "left_anti").select(
        "stamp", "url", F.lit("missing"), F.lit(None).cast("long"), F.lit(None).cast("binary"),
        F.concat(F.lit("no archive at "), F.col("url")))
    return found.union(missing)


def extract_archive(path: str, content: bytes) -> pd.DataFrame:
    """Lines of every member of one ZIP, or a single error row."""
    try:
        rows = []
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                text = zf.read(info).decode("utf-8", errors="replace")
                if not text:
                    continue
                lines = text.split("\n")
                if lines[-1] == "":
                    lines.pop()
                rows.extend((path, info.filename, i + 1, line, None) for i, line in enumerate(lines))
    except Exception as exc:
        return pd.DataFrame([(path, None, None, None, f"{type(exc).__name__}: {exc}")],
                            columns=EXTRACT_SCHEMA.fieldNames())
    return pd.DataFrame(rows, columns=EXTRACT_SCHEMA.fieldNames())


def archive_extract(archives: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Every member of every archive as text lines (archive, member, line_no,
    line), or one row with an error for bytes that are not a readable ZIP.

    Each archive is unpacked in memory by one Python task, one at a time, and
    its lines are emitted before the next is read.
    """
    ship_code(archives.sparkSession)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch[path_col], batch[content_col]):
                out = extract_archive(path, bytes(content) if content is not None else b"")
                if len(out):
                    out["line_no"] = out["line_no"].astype("Int32")
                    yield out

    return archives.select(path_col, content_col).mapInPandas(unpack, EXTRACT_SCHEMA)
