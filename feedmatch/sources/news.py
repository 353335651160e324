"""Landed news export lines: typing into news bronze, and the quarantine.

A news line is split on tabs with no quoting or trimming, and an empty field
is NULL. It is valid with 58 fields (bronze order) or 61 (an ADM2 code after
each ADM1 code, dropped) when every non-NULL DOUBLE and INT field parses.
Anything else goes to the quarantine with a reason, never silently dropped.

Everything here is a JVM projection: one ``split`` per line, then positional
picks, so the typing runs inside whole-stage codegen and scales with the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.functions.once import computed_once
from feedmatch.schemas import (
    NEWS_ADM2_AFTER, NEWS_BRONZE, NEWS_BRONZE_FIELDS, NEWS_FIELD_NAMES,
    NEWS_NARROW_WIDTH, NEWS_WIDE_WIDTH,
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"

_ADM1_POSITIONS = [NEWS_FIELD_NAMES.index(n) for n in NEWS_ADM2_AFTER]


def wide_position(narrow_position: int) -> int:
    """Position of a bronze field in the 61-field layout."""
    return narrow_position + sum(1 for p in _ADM1_POSITIONS if p < narrow_position)


def _narrow_fields(fields: Column, width: Column) -> Column:
    """The 58 bronze fields of either layout, as one array (NULL otherwise).

    The wide layout is cut into the runs between its ADM2 codes, which are
    concatenated back together; the arrays are built once per line.
    """
    runs, start = [], 0
    for p in _ADM1_POSITIONS + [NEWS_NARROW_WIDTH - 1]:
        length = p - start + 1
        runs.append(F.slice(fields, wide_position(start) + 1, length))
        start = p + 1
    return (F.when(width == NEWS_NARROW_WIDTH, fields)
            .when(width == NEWS_WIDE_WIDTH, F.concat(*runs)))


def parse_news_lines(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Type every line. Returns ``keep`` columns, ``line``, the 58 typed bronze
    fields and ``reason`` (NULL for a valid line)."""
    fields = F.split(F.col(line_col), "\t", -1)
    split_once = computed_once(F.size(fields).alias("_n"),
                               _narrow_fields(fields, F.size(fields)).alias("_v"))
    staged = lines.select(*keep, F.col(line_col).alias("line"), split_once)
    raw = [F.nullif(F.get(F.col("_v"), i), F.lit("")) for i in range(NEWS_NARROW_WIDTH)]
    staged = staged.select(*keep, "line", "_n", *[r.alias(f"_r{i}") for i, r in enumerate(raw)])
    typed, bad = [], []
    for i, (name, kind) in enumerate(NEWS_BRONZE_FIELDS):
        value = F.col(f"_r{i}")
        if kind != "STRING":
            # A cast also takes Java's type suffixes and hexadecimal floats, which are no numbers in the feed.
            value = F.when(~value.rlike(r"(?i)[0-9.][df]\s*$|0x"), value.try_cast(kind.lower()))
            bad.append(F.col(f"_r{i}").isNotNull() & value.isNull())
        typed.append(value.alias(name))
    width_ok = F.col("_n").isin(NEWS_NARROW_WIDTH, NEWS_WIDE_WIDTH)
    any_bad = reduce(lambda x, y: x | y, bad)
    reason = (F.when(~width_ok, F.lit(REASON_FIELD_COUNT))
              .when(any_bad, F.lit(REASON_BAD_NUMBER)))
    return staged.select(*keep, "line", *typed, reason.alias("reason"))


def news_bronze(lines: DataFrame) -> DataFrame:
    """Valid lines as news bronze rows: file, line_no and the 58 typed fields."""
    parsed = parse_news_lines(lines)
    return parsed.where(F.col("reason").isNull()).select(*NEWS_BRONZE.fieldNames())


def read_landed_text(spark: SparkSession, path: str, glob: str = "*.{csv,CSV}") -> DataFrame:
    """Landed export files as (file, line_no, line) rows.

    Line numbers are positions within each file, so every file must be read
    whole by one task; export files are small (one 15-minute batch each), and
    ``wholetext`` keeps them unsplit.
    """
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value"))
    return explode_file_lines(files, "value")


def explode_file_lines(files: DataFrame, text_col: str) -> DataFrame:
    """One row per ``\\n``-separated line of each file's text, 1-based, with no
    empty piece after a final newline."""
    pieces = F.split(F.col(text_col), "\n", -1)
    lines = F.slice(pieces, F.lit(1), F.size(pieces) - (F.element_at(pieces, -1) == "").cast("int"))
    return (files.select("file", F.posexplode(lines).alias("pos", "line"))
            .select("file", (F.col("pos") + 1).cast(T.IntegerType()).alias("line_no"), "line"))
