"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.session import materialize, ship_code
from feedmatch.sources.tables import read_input

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
GAP = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

__all__ = ["GAP", "WORD", "give_back_memory", "materialize", "materialize_and_free", "prepare_workers", "read_input", "words_of"]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def prepare_workers(spark: SparkSession, batch_bytes: int = 8 << 20) -> None:
    """Make the package importable by Python workers, and send them batches of
    bounded bytes: a batch bounded by rows alone grows with the length of the texts."""
    ship_code(spark)
    spark.conf.set(_BATCH_BYTES, str(batch_bytes))


def materialize_and_free(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``materialize``, then drop the shuffle files behind the written table: a job that
    shuffles whole texts several times would otherwise keep every copy on disk."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return materialize(df, label, path)
    finally:
        conf.set(name, before)


def give_back_memory() -> None:
    """Return what a Python worker has freed to the system. Workers live on after their task, and
    would hold the most that any task needed beside the next stage's own needs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def as_rows(docs: DataFrame) -> DataFrame:
    """Each row packed in one column ``row``, so that derived columns can't clash with its own."""
    return docs.select(F.struct("*").alias("row"))
