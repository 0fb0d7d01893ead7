"""Serial ids and load timestamps for new rows of the users table.

The users table gives each inserted row the next integer id (a SERIAL
column) and stamps ``created_at`` with the load time.  Spark tables have no
sequences, so ids are computed from the data: rows sorted by a unique key
get ``start_after + 1``, ``start_after + 2``, ... without gaps.

A global ``row_number()`` would move every row into one task.  Instead the
rows are range-partitioned on the key (even splits, since the key is
unique), sorted, and stored together with their place in their partition, so
places stay fixed however often the result is recomputed or a task is
retried.  That is the only shuffle of the rows.  The offset of each partition
is a running sum over one count per partition, a table whose size is the
partition count and which is therefore safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize

# Low bits of a monotonically increasing id that count rows in a partition.
_ROW_BITS = 33


def assign_serial(
    df: DataFrame,
    order_by: Sequence[str],
    start_after: int = 0,
    id_column: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` in ``order_by`` order from ``start_after + 1``.

    ``order_by`` must be unique per row; the numbering then does not depend
    on partitioning, cluster size or how often it is computed.  The rows are
    dealt into ``partitions`` ranges (by default as many as a shuffle has) and
    numbered within each.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order_by)
    # Spark's increasing id is the partition number followed by 33 bits that
    # count the partition's rows in their sorted order.
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright("_place", _ROW_BITS)
    local = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    new_id = F.lit(int(start_after) + 1) + F.col("_offset") + local
    return numbered.withColumn(id_column, new_id.cast("bigint")).drop("_part", "_place", "_offset")


def with_previous(df: DataFrame, series: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous_<column>``: the value in the row before, in ``order_by``
    order within its series, NULL in the first.

    ``series`` and ``order_by`` together are unique and never NULL.  All rows are
    numbered once and joined with the number before, so that a series of any
    length spreads over all tasks.
    """
    numbered = assign_serial(df, [*series, *order_by], id_column="_number")
    before = numbered.select(
        (F.col("_number") + 1).alias("_number"), *series, *[F.col(c).alias(f"previous_{c}") for c in columns]
    )
    return numbered.join(before, ["_number", *series], "left").drop("_number")


def max_id(table: DataFrame, id_column: str = "id") -> int:
    """Largest id stored in ``table``, or 0 when it holds no rows."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0


def load_time(now: dt.datetime | None = None) -> dt.datetime:
    """The load timestamp: ``now`` when given, else the current UTC time,
    as a naive (zone-less) datetime."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now


def stamp_created_at(df: DataFrame, now: dt.datetime | None = None, column: str = "created_at") -> DataFrame:
    """Fill ``column`` with one load time for every row of the load."""
    # As text: a datetime literal would pass through the process's time zone.
    return df.withColumn(column, F.lit(load_time(now).isoformat(sep=" ")).cast("timestamp_ntz"))
