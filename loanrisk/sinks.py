"""Table and file sinks shared by the batch jobs.

Tables are created with their declared schema if absent and then fully
replaced (``INSERT OVERWRITE``), so a rerun never appends a second copy.
Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (a local run) is a private
folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanrisk.schemas import ddl

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one only for local runs where it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="loanrisk-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps start from the written table, so a lost executor costs a
    reread and never the work before it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_namespace(spark: SparkSession, table: str, location_root: str | None = None) -> None:
    """Create the table's database if it does not exist."""
    parts = table.split(".")
    if len(parts) < 2:
        return
    db = parts[-2]
    location = f" LOCATION '{location_root.rstrip('/')}/{db}.db'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{location}")


def table_location(table: str, location_root: str) -> str:
    """Folder of ``db.name`` under ``location_root``: ``<root>/<db>.db/<name>``."""
    parts = table.split(".")
    db = parts[-2] if len(parts) > 1 else "default"
    return f"{location_root.rstrip('/')}/{db}.db/{parts[-1]}"


def ensure_table(
    spark: SparkSession, table: str, schema: T.StructType, fmt: str = "parquet", location_root: str | None = None
) -> None:
    """Create ``table`` with ``schema`` if it does not exist.

    With ``location_root`` the table lives at a fixed folder under it, so a
    later session (or another driver) finds and replaces the same data
    instead of refusing an existing location.
    """
    location = f" LOCATION '{table_location(table, location_root)}'" if location_root else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING {fmt}{location}")


def upsert_partitions(
    spark: SparkSession, df: DataFrame, table: str, schema: T.StructType, partition: str, location_root: str | None = None
) -> None:
    """Create ``table`` partitioned by ``partition`` if absent, then replace only the partitions that ``df`` has rows in."""
    ensure_namespace(spark, table, location_root)
    location = f" LOCATION '{table_location(table, location_root)}'" if location_root else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet PARTITIONED BY (`{partition}`){location}")
    rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    mode = spark.conf.get(_OVERWRITE_MODE)
    # An option of the writer does not reach tables of the catalog.
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, mode)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    schema: T.StructType,
    location_root: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Create ``table`` if absent, then replace its whole contents with ``df``."""
    ensure_namespace(spark, table, location_root)
    ensure_table(spark, table, schema, fmt, location_root)
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.insertInto(
        table, overwrite=True
    )
