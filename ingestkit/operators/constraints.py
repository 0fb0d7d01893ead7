"""Primary-key checks for rows about to enter the users table.

Spark's Parquet tables do not enforce keys, so a load checks its batch
before appending: NULL ids, ids repeated within the batch, and ids that the
table already holds.  All three are aggregations or a semi join on the id,
which spread evenly because a correct batch has unique ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATIONS_SCHEMA = "kind STRING, id BIGINT, rows BIGINT"


def check_primary_key(batch: DataFrame, existing: DataFrame | None = None, key: str = "id") -> DataFrame:
    """One row per violation: ``null_id`` (rows with a NULL id),
    ``repeated`` (an id on more than one row) and ``already_stored`` (an id
    present in ``existing``, counted over its batch rows)."""
    ids = batch.select(F.col(key).alias("id"))
    per_id = ids.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    null_ids = per_id.where(F.col("id").isNull()).select(F.lit("null_id").alias("kind"), "id", "rows")
    repeated = per_id.where(F.col("id").isNotNull() & (F.col("rows") > 1)).select(
        F.lit("repeated").alias("kind"), "id", "rows"
    )
    found = null_ids.unionByName(repeated)
    if existing is not None:
        stored = existing.select(F.col(key).alias("id"))
        collisions = per_id.where(F.col("id").isNotNull()).join(stored, "id", "left_semi")
        found = found.unionByName(collisions.select(F.lit("already_stored").alias("kind"), "id", "rows"))
    return found


class PrimaryKeyViolation(RuntimeError):
    """Raised to stop an append whose batch breaks the primary key."""


def require_clean(violations: DataFrame) -> None:
    """Stop with :class:`PrimaryKeyViolation` when any violation exists."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['kind']} id={r['id']} rows={r['rows']}" for r in sample)
        raise PrimaryKeyViolation(f"primary key violated: {shown}")
