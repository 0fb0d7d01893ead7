"""Serial ids: gapless, ordered, continuing, and independent of partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ingestkit.operators.constraints import check_primary_key
from ingestkit.operators.serial import assign_serial, max_id, stamp_created_at


def _keys(spark, n, partitions):
    df = spark.range(n).select(
        (F.col("id") % 37).alias("endpoint_id"),
        F.date_add(F.lit(dt.date(2026, 3, 1)), (F.col("id") / 37).cast("int")).alias("run_date"),
    )
    return df.repartition(partitions)


def test_ids_follow_key_order_without_gaps(spark):
    df = _keys(spark, 1000, 7)
    rows = assign_serial(df, ["run_date", "endpoint_id"], start_after=41).collect()
    ordered = sorted(rows, key=lambda r: (r.run_date, r.endpoint_id))
    assert [r.id for r in ordered] == list(range(42, 1042))


def test_ids_do_not_depend_on_partitioning(spark):
    a = assign_serial(_keys(spark, 500, 3), ["run_date", "endpoint_id"], 0, partitions=2)
    b = assign_serial(_keys(spark, 500, 11), ["run_date", "endpoint_id"], 0, partitions=9)
    as_set = lambda df: {(r.endpoint_id, r.run_date, r.id) for r in df.collect()}
    assert as_set(a) == as_set(b)


def test_empty_input_and_max_id(spark):
    empty = _keys(spark, 10, 2).limit(0)
    assert assign_serial(empty, ["run_date", "endpoint_id"], 5).count() == 0
    assert max_id(spark.createDataFrame([], "id BIGINT")) == 0
    assert max_id(spark.createDataFrame([(3,), (9,), (None,)], "id BIGINT")) == 9


def test_created_at_is_one_value_per_load(spark):
    now = dt.datetime(2026, 5, 1, 12, 0)
    stamped = stamp_created_at(_keys(spark, 50, 4), now)
    assert {r.created_at for r in stamped.collect()} == {now}
    assert dict(stamped.dtypes)["created_at"] == "timestamp_ntz"


def test_primary_key_violations(spark):
    batch = spark.createDataFrame([(1,), (2,), (2,), (None,), (7,)], "id BIGINT")
    stored = spark.createDataFrame([(7,), (8,)], "id BIGINT")
    got = {(r.kind, r.id, r.rows) for r in check_primary_key(batch, stored).collect()}
    assert got == {("null_id", None, 1), ("repeated", 2, 2), ("already_stored", 7, 1)}
    clean = spark.createDataFrame([(10,), (11,)], "id BIGINT")
    assert check_primary_key(clean, stored).count() == 0


def test_rows_are_shuffled_once(spark):
    """The stored rows are numbered in place: reading them back moves only one
    count per partition."""
    numbered = assign_serial(_keys(spark, 200, 3), ["run_date", "endpoint_id"])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "endpoint_id" not in "".join(l for l in plan.splitlines() if "Exchange" in l)
