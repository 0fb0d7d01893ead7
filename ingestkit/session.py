"""Session helpers: materialized intermediates and scratch locations.

Lineage is cut by writing an intermediate result as a Parquet table in the
shared folder the cluster names in ``spark.checkpoint.dir`` and reading it
back.  Unlike ``DataFrame.checkpoint()``, which evaluates its plan once to
count and again to write, the table is computed once, and it survives the
loss of any executor.  A local session without that setting gets a fresh
temporary folder; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that go to a Python worker at one time.
BATCH_BYTES = 4 << 20


_LOCAL_FALLBACK: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables: the
    ``spark.checkpoint.dir`` setting (or a checkpoint folder set on the
    context); a local session without either gets one temporary folder."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on storage shared by the cluster")
    key = spark.conf.get("spark.app.id", "local")
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="ingestkit-checkpoints-")
    return _LOCAL_FALLBACK[key]


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint
    folder and return the table: later actions read it instead of
    recomputing ``df``, and every action sees the same rows."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` as it is, and have its session send rows to Python workers a
    few MB at a time.  Spark and the worker each hold a batch several times over,
    so long texts in batches of thousands of rows would fill an executor.  A
    limit that the session already has stays."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared checkpoint folder, for
    outputs such as tables, quarantines and stream checkpoints."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
