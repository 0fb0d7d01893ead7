"""Sketch-based estimates over runs, users and people.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``): both merge partial
sketches per task, so their cost is one pass and a tiny shuffle whatever the
data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.text import seconds_between
from ingestkit.operators.attempts import first_arrivals
from ingestkit.session import materialize

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: errors stay below 1/ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame, column: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row with an estimated quantile of ``column`` per named target;
    NULL when the column has no non-NULL value."""
    probs = list(quantiles.values())
    est = F.percentile_approx(F.col(column).cast("double"), probs, accuracy)
    row = df.agg(est.alias("_q"))
    return row.select(
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)]
    )


def seconds_to_ready(outcomes: DataFrame) -> DataFrame:
    """Seconds from each ready run's first attempt to its ready response."""
    return outcomes.where(F.col("ready_attempt_id").isNotNull()).select(
        seconds_between("first_polled_at", "ready_polled_at").alias("seconds")
    )


def heavy_endpoints(attempts: DataFrame, share: float = 0.0075) -> DataFrame:
    """Endpoints holding at least ``share`` of all distinct attempts, with
    their distinct attempt counts.

    Counts are exact: copies are removed on ``attempt_id``, which spreads a
    hot endpoint over all tasks; the per-endpoint counts are partially
    aggregated and written once, so the total and the filter both read that
    small table.  The default share sits between the 0.5% that must never
    be reported and the 1% that always must be.
    """
    per_endpoint = (
        first_arrivals(attempts, "endpoint_id")
        .groupBy("endpoint_id")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    per_endpoint = materialize(per_endpoint, "attempts-per-endpoint")
    total = per_endpoint.agg(F.sum("attempts")).first()[0] or 0
    return per_endpoint.where(F.col("attempts") >= F.lit(share * total)).select(
        "endpoint_id", F.col("attempts").cast("double").alias("attempts")
    )


def endpoint_latency_quantiles(attempts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per endpoint, answered distinct attempts and the estimated median and
    95th percentile of their latency in milliseconds.  The quantile sketches
    merge per task, so a hot endpoint is summarized without a hot task."""
    answered = first_arrivals(attempts, "endpoint_id", "latency_ms").where(F.col("latency_ms").isNotNull())
    est = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.95], accuracy)
    per_endpoint = answered.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("answered"), est.alias("_q")
    )
    return per_endpoint.select(
        "endpoint_id",
        "answered",
        F.col("_q")[0].cast("double").alias("p50_ms"),
        F.col("_q")[1].cast("double").alias("p95_ms"),
    )
