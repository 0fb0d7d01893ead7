"""Read-only jobs over a folder of the workload's tables.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing runs until the caller writes or collects
it.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.text import seconds_between
from ingestkit.operators import approx, attempts, corrections, daily_sketches, directory, history, outages, payload, profiles, runs, summary, users
from ingestkit.sources import results
from ingestkit.session import materialize, scratch_path
from ingestkit.sinks.results import write_quarantine
from ingestkit.sinks.versions import publish, read_published
from ingestkit.sources.tables import read_table


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poll_attempts")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return payload.classify_runs(_attempts(spark, folder))


# Attempt log --------------------------------------------------------------


def dedupe_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attempt, from its first arrival."""
    return attempts.dedupe_attempts(_attempts(spark, folder))


def repeated_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts delivered more than once."""
    return attempts.repeated_attempts(_attempts(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, max_delay_s: int = 3600) -> DataFrame:
    """Deliveries that reached the log more than ``max_delay_s`` late."""
    return attempts.late_arrivals(_attempts(spark, folder), max_delay_s)


def gate_status(spark: SparkSession, folder: str) -> DataFrame:
    """Done flag and payload of every delivered attempt."""
    return attempts.gate_status(_attempts(spark, folder))


def status_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attempts per status code."""
    return attempts.status_code_counts(_attempts(spark, folder))


def top_endpoints_by_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most polled endpoints."""
    return attempts.top_endpoints_by_attempts(_attempts(spark, folder), 10)


def attempts_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of distinct attempts per run."""
    return attempts.attempts_per_run(_attempts(spark, folder))


def orphan_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Polled endpoints missing from the registry."""
    return attempts.orphan_attempts(_attempts(spark, folder), read_table(spark, folder, "endpoints"))


def missing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Days an enabled, registered endpoint was not polled."""
    return attempts.missing_runs(_attempts(spark, folder), read_table(spark, folder, "endpoints"))


def payload_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Root kinds and array sizes of 200 bodies."""
    return profiles.payload_shape_profile(_attempts(spark, folder))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Key names of element 0 of 200 bodies."""
    return profiles.payload_key_profile(_attempts(spark, folder))


def content_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints whose declared content type and 200 bodies disagree."""
    return profiles.content_type_mismatches(_attempts(spark, folder))


def endpoint_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latency median and 95th percentile per endpoint."""
    return approx.endpoint_latency_quantiles(_attempts(spark, folder))


# Runs ---------------------------------------------------------------------


def first_ready_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's in-time first 200 response, or not ready."""
    return runs.first_ready_response(_attempts(spark, folder))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's ingest outcome."""
    return payload.run_outcomes(_classified(spark, folder))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """JSON validity and root type of ready bodies."""
    return payload.decode_payload(_classified(spark, folder))


def first_element(spark: SparkSession, folder: str) -> DataFrame:
    """Element 0 of array payloads."""
    return payload.first_element(_classified(spark, folder))


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Required keys of element 0."""
    return payload.require_keys(_classified(spark, folder))


def project_user(spark: SparkSession, folder: str) -> DataFrame:
    """The four user fields of valid payloads."""
    return payload.project_user(_classified(spark, folder))


def enforce_length(spark: SparkSession, folder: str) -> DataFrame:
    """The VARCHAR(255) rule on projected users."""
    return payload.enforce_length(_classified(spark, folder))


def overlong_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of otherwise valid payloads over the column limit."""
    return payload.overlong_fields(_classified(spark, folder))


def insert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The columns each accepted run appends, with its run key."""
    return payload.accepted_users(_classified(spark, folder))


def accepted_email_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted users whose stored email has a fault."""
    return users.email_quality(payload.accepted_users(_classified(spark, folder)))


def rejected_runs(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the rejected runs, with reason and raw first 200 body, and
    return the quarantine table (a new location when none is given)."""
    path = quarantine_path or scratch_path(spark, "rejected-runs")
    write_quarantine(payload.rejected_runs(_classified(spark, folder)), path)
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per outcome."""
    return payload.outcome_counts(payload.run_outcomes(_classified(spark, folder)))


def reject_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per run date and outcome."""
    return payload.outcome_counts(payload.run_outcomes(_classified(spark, folder)), "run_date")


def endpoint_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Polling summary per endpoint and run date."""
    return runs.endpoint_daily_health(_attempts(spark, folder))


def late_ready_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose first 200 came after the timeout."""
    return runs.late_ready_runs(_attempts(spark, folder))


def _ready_runs(log: DataFrame) -> DataFrame:
    ready = runs.first_ready_response(log)
    return ready.select(
        "endpoint_id",
        "run_date",
        "first_polled_at",
        F.col("attempt_id").alias("ready_attempt_id"),
        F.col("polled_at").alias("ready_polled_at"),
    )


def retry_success_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs ready in time only after failed attempts."""
    log = _attempts(spark, folder)
    return runs.retry_success_runs(log, _ready_runs(log))


def endpoint_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint over all days: runs, ready and accepted runs, mean time
    to ready, and the registered URL."""
    classified = _classified(spark, folder)
    ready = F.col("ready_attempt_id").isNotNull()
    per_endpoint = classified.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ready).alias("ready_runs"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted_runs"),
        F.avg(
            F.when(
                ready,
                seconds_between("first_polled_at", "ready_polled_at"),
            )
        ).alias("avg_seconds_to_ready"),
    )
    registry = read_table(spark, folder, "endpoints").select("endpoint_id", "url")
    return per_endpoint.join(registry, "endpoint_id", "left").select(
        "endpoint_id",
        "url",
        "runs",
        "ready_runs",
        "accepted_runs",
        F.col("avg_seconds_to_ready").cast("double").alias("avg_seconds_to_ready"),
    )


def endpoint_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of time in which an endpoint gave no 200."""
    return outages.endpoint_outages(_attempts(spark, folder))


def late_data_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that the daily load would judge differently today."""
    return corrections.late_data_corrections(_attempts(spark, folder))


def quarantine_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected runs that a repaired body would make acceptable."""
    return corrections.quarantine_repairs(_classified(spark, folder))


def user_directory(
    spark: SparkSession, folder: str, directory_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Replace the published directory of all endpoints' current users,
    quarantine the unusable elements with their reason, and return the directory
    (new locations when none are given)."""
    path = directory_path or scratch_path(spark, "user-directory")
    found = materialize(directory.response_users(directory.latest_usable_responses(_attempts(spark, folder))), "response-users")
    write_quarantine(found.where(F.col("reason").isNotNull()), quarantine_path or scratch_path(spark, "unusable-users"))
    publish(directory.current_users(found), path)
    return read_published(spark, path)


def _all_users(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every usable response, and the users in them."""
    responses = directory.usable_responses(_attempts(spark, folder))
    return responses, directory.response_users(responses)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every endpoint's users, with the time it was current."""
    return history.user_history(*_all_users(spark, folder))


def person_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each endpoint's user ids, told by shared emails."""
    return history.person_identities(_all_users(spark, folder)[1])


def timeout_tradeoff(spark: SparkSession, folder: str, timeouts: Sequence[int] = range(30, 6001, 30)) -> DataFrame:
    """What other polling timeouts would gain in runs and cost in waiting."""
    return runs.timeout_tradeoff(payload.classify_runs(_attempts(spark, folder), max(timeouts)), timeouts)


# Users table --------------------------------------------------------------


def merged_users(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per person of the users table, which stays as it is."""
    return users.merged_users(read_table(spark, folder, "stored_users"))


def stored_user_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Persons stored under more than one id."""
    return users.stored_user_repeats(read_table(spark, folder, "stored_users"))


def users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per load day."""
    return users.users_per_day(read_table(spark, folder, "stored_users"))


# People -------------------------------------------------------------------


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def summarize_people(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean age in one record."""
    return summary.summarize(_people(spark, folder))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of people."""
    return summary.count_records(_people(spark, folder))


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-NULL ages."""
    return summary.average(_people(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """The summary's three report lines."""
    return summary.format_report(summary.summarize(_people(spark, folder)))


def wrap_status(spark: SparkSession, folder: str) -> DataFrame:
    """The summary inside a completed-status envelope."""
    return summary.wrap_status(summary.summarize(_people(spark, folder)))


def summary_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean age per exact name."""
    return summary.summary_per_name(_people(spark, folder))


def repeated_people_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(name, age) pairs entered more than once."""
    return summary.repeated_people_rows(_people(spark, folder))


# Published results --------------------------------------------------------


def read_json_result(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each path's latest published write."""
    return results.read_json_result(read_table(spark, folder, "result_lines"))


def bad_result_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the live lines that are not usable summaries and return
    the quarantine table (a new location when none is given)."""
    path = quarantine_path or scratch_path(spark, "bad-result-lines")
    write_quarantine(results.bad_result_lines(read_table(spark, folder, "result_lines")), path)
    return spark.read.parquet(path)


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every published summary against the one it replaced."""
    return results.summary_drift(read_table(spark, folder, "result_lines"))


# Estimates ----------------------------------------------------------------


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct emails of the users a load would append."""
    accepted = payload.accepted_users(_classified(spark, folder))
    return approx.approx_distinct(accepted, "email", "distinct_emails")


def approx_seconds_to_ready_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated p50, p90 and p99 of seconds to a ready response."""
    seconds = approx.seconds_to_ready(_ready_runs(_attempts(spark, folder)))
    return approx.approx_quantiles(seconds, "seconds", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def weekly_ingest_estimates(
    spark: SparkSession, folder: str, spans: DataFrame | None = None, summaries_path: str | None = None
) -> DataFrame:
    """Store one summary per run date (at a new location when none is given)
    and estimate each span of days from the stored summaries alone; by default
    the seven days that end on each run date."""
    path = summaries_path or scratch_path(spark, "daily-summaries")
    daily_sketches.store_days(daily_sketches.summarize_days(_classified(spark, folder)), path)
    days = daily_sketches.stored_days(spark, path)
    return daily_sketches.estimate_spans(days, spans if spans is not None else daily_sketches.weeks(days))


def approx_heavy_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints holding a large share of the attempts."""
    return approx.heavy_endpoints(_attempts(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of ages."""
    return approx.approx_quantiles(_people(spark, folder), "age", {"p50": 0.5, "p90": 0.9})

