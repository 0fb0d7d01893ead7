"""One small summary per run date, from which any span of days can be estimated.

Each day is summarised once by mergeable sketches: a KLL sketch of the seconds to
ready, a HyperLogLog sketch of the emails stored, and exact counts.  Estimates for
a week, a month or any other span merge the stored days and never read the
attempt log again.  A day that is summarised anew replaces its earlier summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.text import seconds_between
from ingestkit.sources.tables import read_parquet_or_empty

# Rank error of about 0.3%, where 1% is allowed; merging does not add to it.
QUANTILE_K = 1000
# Standard error of about 0.8%: an error of 5% is six times that.
DISTINCT_LOG_K = 14

SUMMARY_SCHEMA = "run_date DATE, runs BIGINT, ready_runs BIGINT, seconds BINARY, emails BINARY, version BIGINT"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_days(classified: DataFrame) -> DataFrame:
    """One row per run date of the classified runs, with its counts and sketches."""
    ready = F.col("ready_attempt_id").isNotNull()
    waited = F.when(ready, seconds_between("first_polled_at", "ready_polled_at"))
    email = F.when(F.col("reject_reason").isNull(), F.col("email"))
    narrow = classified.select("run_date", waited.alias("waited"), email.alias("stored_email"))
    return narrow.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        F.count("waited").alias("ready_runs"),
        F.kll_sketch_agg_double("waited", QUANTILE_K).alias("seconds"),
        F.hll_sketch_agg("stored_email", DISTINCT_LOG_K).alias("emails"),
    )


def store_days(days: DataFrame, path: str) -> None:
    """Add the summaries of some days to those stored at ``path``."""
    stored = read_parquet_or_empty(days.sparkSession, path, SUMMARY_SCHEMA)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    days.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").parquet(path)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each day."""
    stored = read_parquet_or_empty(spark, path, SUMMARY_SCHEMA)
    newest = F.max_by(F.struct("runs", "ready_runs", "seconds", "emails"), "version").alias("day")
    return stored.groupBy("run_date").agg(newest).select("run_date", "day.*")


def weeks(days: DataFrame, length: int = 7) -> DataFrame:
    """The span of ``length`` days that ends on each summarised day."""
    return days.select(F.date_sub("run_date", length - 1).alias("first_date"), F.col("run_date").alias("last_date"))


def spans_of(spark: SparkSession, spans: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Spans given as pairs of a first and a last date."""
    return spark.createDataFrame(list(spans), "first_date DATE, last_date DATE")


def estimate_spans(days: DataFrame, spans: DataFrame) -> DataFrame:
    """Per span, both ends included: the exact number of ready runs, estimated
    quantiles of the seconds to ready (NULL without a ready run) and the
    estimated number of distinct stored emails."""
    dated = spans.distinct().withColumn("run_date", F.explode(F.expr("sequence(first_date, last_date)")))
    merged = dated.join(days, "run_date", "left").groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum("ready_runs"), F.lit(0)).alias("ready_runs"),
        F.kll_merge_agg_double(F.when(F.col("ready_runs") > 0, F.col("seconds")), QUANTILE_K).alias("seconds"),
        F.hll_union_agg("emails").alias("emails"),
    )
    some = F.when(F.col("ready_runs") > 0, F.col("seconds"))
    quantiles = [F.kll_sketch_get_quantile_double(some, F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    distinct = F.coalesce(F.hll_sketch_estimate("emails"), F.lit(0)).cast("double")
    return merged.select("first_date", "last_date", "ready_runs", *quantiles, distinct.alias("distinct_emails"))
