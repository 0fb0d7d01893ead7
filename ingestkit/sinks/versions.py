"""Tables that are replaced as a whole while others read them.

Each version is written to a folder of its own.  A record that names the folder
is added last, and readers follow the newest record: they always see one whole
version, and a write that was cut short is never seen.  Earlier versions stay
where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.sources.tables import read_parquet_or_empty

RECORD_SCHEMA = "version BIGINT, folder STRING"


def _newest(spark: SparkSession, root: str):
    records = read_parquet_or_empty(spark, f"{root.rstrip('/')}/records", RECORD_SCHEMA)
    return records.agg(F.max(F.struct("version", "folder")).alias("newest")).first()["newest"]


def publish(df: DataFrame, root: str) -> int:
    """Replace the table at ``root`` by ``df`` and return its version number."""
    spark, root = df.sparkSession, root.rstrip("/")
    newest = _newest(spark, root)
    version = newest["version"] + 1 if newest else 1
    folder = f"version-{version}-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(version, folder)], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/records")
    return version


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest whole version of the table at ``root``."""
    newest = _newest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{newest['folder']}")
