"""Columnar copies of the three inputs and the shared work folder.

The raw text files are often kept as Parquet after landing, with every column
still the raw string and a ``src_order`` column holding the line position in
the source file. These helpers load that layout and name the shared folder
where jobs write their durable outputs.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TABLES = ("companies", "investments", "category_mapping")


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(companies, investments, category_mapping) from ``data_dir``."""
    return tuple(read_table(spark, data_dir, n) for n in TABLES)  # type: ignore[return-value]


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder that every executor can reach, for outputs that must survive a lost machine.

    It lies below ``spark.checkpoint.dir``. A session without that setting, such
    as a local one, uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_shared")
    return posixpath.join(root.rstrip("/"), "fundlens", *parts)


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under :func:`shared_folder`."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, which ends its lineage.

    The files replace what led to them, so the shuffle files of this write are
    removed as soon as it is done.
    """
    path = fresh_folder(df.sparkSession, "stored")
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, but dealt out by ``key``, so that later joins on it don't move these rows again."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        rows = df.repartition(buckets, key).write.bucketBy(buckets, key).format("parquet")
        rows.option("path", fresh_folder(spark, "stored")).saveAsTable(name)
    found = spark.table(name)
    # Only the name goes; the files stay where they are.
    spark.sql(f"DROP TABLE {name}")
    return found


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
