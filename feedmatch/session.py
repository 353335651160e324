"""Session settings the jobs rely on, and where they keep their outputs.

All times in the feeds are UTC, so every job pins the session time zone.
Outputs and streaming checkpoints live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); jobs never pick a machine-local folder.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

FEED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
    # Spark's default starts a task for each new file of a micro-batch, only to look it up.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
DEFAULT_CONF = FEED_CONF | {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feedmatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Feeds are UTC: hour buckets and formatted times must not shift. Senders
    may repeat a JSON key, and the last one counts; every progress report of a
    stream is kept, not just the latest. Feeds land in many small files, which
    few tasks look up."""
    for name, value in FEED_CONF.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, under which jobs write tables.

    Without one, the session's warehouse folder (also shared storage on a
    cluster) holds a ``feedmatch`` subfolder instead.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/feedmatch"
    return root.rstrip("/")


_MADE: set[str] = set()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    path = f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> None:
    """A small file on any storage the cluster shares; an existing one is left as it is."""
    at, store = _hadoop_path(spark, path)
    if not store.exists(at):
        out = store.create(at, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()


def make_shared_folder(spark: SparkSession, path: str) -> None:
    at, store = _hadoop_path(spark, path)
    store.mkdirs(at)


def remove_output_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results that nothing reads any more. Only folders
    that this process got from ``new_output_dir`` are removed; any other path is an error."""
    if path not in _MADE:
        raise ValueError(f"not a folder of this run: {path}")
    at, store = _hadoop_path(spark, path)
    store.delete(at, True)
    _MADE.discard(path)


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("feedmatch", os.path.relpath(full, root)))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:16]


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python stages (embedding, tile scoring, archive unpacking) run functions
    of this package on executors. Unless the package is installed there, a
    zip of it is written under the shared folder (through the Hadoop file
    system, so any cluster storage works) and added with ``addPyFile``,
    once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    data, digest = _package_zip()
    path = f"{shared_root(spark)}/_code/feedmatch-{digest}.zip"
    write_shared_file(spark, path, data)
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and return
    it read back: later uses scan the files instead of recomputing the
    lineage, and a lost executor costs a file re-read, not a recomputation.
    A caller that removes the table later gives a ``path`` from ``new_output_dir``."""
    spark = df.sparkSession
    path = path or new_output_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
