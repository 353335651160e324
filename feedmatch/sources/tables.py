"""Tables: reading inputs, appending, publishing with properties, compacting.

Tables are Parquet folders. Appends add files and never rewrite existing
ones; a compaction always writes a new location so the source (and a
streaming sink's commit log) stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def table_append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it on first write."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new table and return it read back (lineage cut at the write)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema keeps an empty result readable (no data files).
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_typed(parsed: DataFrame, path: str, columns: list[str], raw: str = "line") -> tuple[DataFrame, DataFrame]:
    """Writes parsed rows in one pass over the feed, good and bad ones in folders of
    their own; returns the good rows and the rejects. The ``raw`` text is kept for rejects only."""
    bad = F.col("reason").isNotNull()
    parsed.withColumn(raw, F.when(bad, F.col(raw))).withColumn("rejected", bad) \
        .write.mode("errorifexists").partitionBy("rejected").parquet(path)
    # The declared schema keeps an empty result readable.
    schema = T.StructType(parsed.schema.fields + [T.StructField("rejected", T.BooleanType())])
    stored = parsed.sparkSession.read.schema(schema).parquet(path)
    return stored.where(~F.col("rejected")).select(*columns), stored.where("rejected").drop("rejected")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_publish(df: DataFrame, table: str, comment: str, properties: dict[str, str],
                  location: str) -> DataFrame:
    """Create ``table`` (``namespace.name``) at ``location`` with a comment and
    table properties, fill it with ``df`` and return it read by name.

    The files are written first, so a failure leaves the old table in place. Being
    an external table, replacing its definition never deletes data.
    """
    df.write.mode("errorifexists").parquet(location)
    forget_table(df.sparkSession, table)
    return register_table(df.sparkSession, table, df.schema, comment, properties, location)


def forget_table(spark: SparkSession, table: str) -> None:
    """Free a table's name. Only for external tables, whose files stay."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table: dropping it would delete its data")
        spark.sql(f"DROP TABLE {table}")


def register_table(spark: SparkSession, table: str, schema: T.StructType, comment: str, properties: dict[str, str],
                   location: str, partition_by: str | None = None) -> DataFrame:
    """Make the Parquet files at ``location``, or those that will come there, readable as ``table``."""
    if "." in table:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    parts = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {parts} COMMENT {_quote(comment)} "
              f"TBLPROPERTIES ({props}) LOCATION {_quote(location)}")
    return spark.table(table)


def replace_partitions(df: DataFrame, table: str, partition: str, values: list[str], location: str) -> None:
    """Make the partitions ``values`` of an external table hold exactly the rows of ``df``.

    Only these rows are written, to the new folder ``location``; the table then points
    there, and a partition without rows is dropped. Other partitions and all old files
    stay as they are. A run that fails between the two statements can simply be repeated.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").partitionBy(partition).parquet(location)
    # At most one row per value given.
    filled = {r[0] for r in df.sparkSession.read.schema(df.schema).parquet(location).select(partition).distinct().collect()}
    if not filled <= set(values):
        raise ValueError(f"rows outside the partitions to replace: {sorted(filled - set(values))[:5]}")
    spec = lambda v: f"PARTITION ({partition} = {_quote(v)})"
    if values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec, values))}")
    if filled:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"{spec(v)} LOCATION {_quote(f'{location}/{partition}={v}')}" for v in sorted(filled)))


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_compact(df: DataFrame, dest: str, target_files: int = 8) -> DataFrame:
    """Rewrite ``df`` into at most ``target_files`` files at a new location.

    A round-robin repartition spreads rows evenly (and is retry-safe, since
    Spark sorts before round-robin); reading stays fully parallel.
    """
    df.repartition(int(target_files)).write.mode("errorifexists").parquet(dest)
    return df.sparkSession.read.schema(df.schema).parquet(dest)
