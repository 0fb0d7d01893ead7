"""Validation of ready payloads and the per-run ingest outcome.

For each ready run the chosen body must be strict JSON whose root is a
non-empty array, whose element 0 is an object holding ``id``,
``first_name``, ``last_name`` and ``email`` (a JSON null counts as
present), and whose three stored texts fit the users table's VARCHAR(255)
columns.  The first rule a run breaks is its ``reject_reason``, in this
order: ``not_ready``, ``invalid_json``, ``not_array``, ``empty_array``,
``not_object``, ``missing_key``, ``too_long``.  Later 200 responses and
later array elements never matter.

:func:`classify_runs` computes every step for every run in one plan: one
aggregation of the attempt log, one parse per ready body, then built-in
expressions.  The step views below select from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.json_text import payload_facts
from ingestkit.functions.text import VARCHAR_LIMIT, fit_varchar, overlong
from ingestkit.operators.runs import READY_TIMEOUT_S, RUN_KEY, run_polls, with_readiness
from ingestkit.session import in_small_batches

# Stored column for each payload key; the source id is read but not stored.
USER_FIELDS = (("id", "source_id"), ("first_name", "firstname"), ("last_name", "lastname"), ("email", "email"))
STORED_FIELDS = ("firstname", "lastname", "email")

REJECT_REASONS = (
    "not_ready",
    "invalid_json",
    "not_array",
    "empty_array",
    "not_object",
    "missing_key",
    "too_long",
)


def classify_runs(
    attempts: DataFrame, timeout_s: int = READY_TIMEOUT_S, limit: int = VARCHAR_LIMIT
) -> DataFrame:
    """Every run of the attempt log with its readiness, payload facts, user
    texts and outcome; see :func:`classify_polls` for the columns."""
    return classify_polls(run_polls(attempts), timeout_s, limit)


def classify_polls(
    polls: DataFrame, timeout_s: int = READY_TIMEOUT_S, limit: int = VARCHAR_LIMIT
) -> DataFrame:
    """Classify runs given as :func:`ingestkit.operators.runs.run_polls` rows.

    Columns: the run key, ``first_polled_at``, ``is_ready``,
    ``ready_attempt_id``, ``ready_polled_at``, ``first_ok_attempt_id`` and
    ``first_ok_body`` (the earliest 200 even when late), ``root_kind``,
    ``element_count``, ``first_kind``, ``first_keys``, ``missing_keys``,
    ``source_id`` and the raw ``firstname``/``lastname``/``email`` texts
    (``raw_*``), ``too_long``, the fitted stored texts and ``reject_reason``
    (NULL when accepted).  Works on batch and streaming input alike.  Where
    ``first_ok`` holds the ``facts`` of its body instead of the body,
    ``first_ok_body`` is NULL.
    """
    runs = with_readiness(in_small_batches(polls), timeout_s)
    ready = F.col("is_ready")
    keys = [k for k, _ in USER_FIELDS]
    if "facts" in polls.schema["first_ok"].dataType.names:
        body, facts = F.lit(None).cast("string"), F.when(ready, F.col("first_ok.facts"))
    else:
        body = F.col("first_ok.body")
        facts = payload_facts(F.when(ready, body), keys)
    parsed = runs.select(
        *RUN_KEY,
        "first_polled_at",
        "is_ready",
        F.when(ready, F.col("first_ok.attempt_id")).alias("ready_attempt_id"),
        F.when(ready, F.col("first_ok.polled_at")).alias("ready_polled_at"),
        F.col("first_ok.attempt_id").alias("first_ok_attempt_id"),
        body.alias("first_ok_body"),
        facts.alias("facts"),
    )
    wanted = F.array(*[F.lit(k) for k in keys])
    is_object = F.col("facts.first_kind") == "object"
    missing = F.when(
        is_object,
        F.array_sort(F.filter(wanted, lambda k: ~F.array_contains(F.col("facts.first_keys"), k))),
    )
    texts = [
        F.element_at(F.col("facts.first_values"), i + 1).alias(f"raw_{name}" if name != "source_id" else name)
        for i, (_, name) in enumerate(USER_FIELDS)
    ]
    staged = parsed.select(
        *RUN_KEY,
        "first_polled_at",
        "is_ready",
        "ready_attempt_id",
        "ready_polled_at",
        "first_ok_attempt_id",
        "first_ok_body",
        F.coalesce("facts.root_kind", F.lit("invalid")).alias("root_kind"),
        F.col("facts.element_count").alias("element_count"),
        F.col("facts.first_kind").alias("first_kind"),
        F.col("facts.first_keys").alias("first_keys"),
        missing.alias("missing_keys"),
        *texts,
    )
    too_long = F.lit(False)
    for name in STORED_FIELDS:
        too_long = too_long | F.coalesce(overlong(f"raw_{name}", limit), F.lit(False))
    reason = (
        F.when(~ready, "not_ready")
        .when(F.col("root_kind") == "invalid", "invalid_json")
        .when(F.col("root_kind") != "array", "not_array")
        .when(F.col("element_count") == 0, "empty_array")
        .when(F.col("first_kind") != "object", "not_object")
        .when(F.size("missing_keys") > 0, "missing_key")
        .when(too_long, "too_long")
    )
    fitted = [
        F.when(~too_long, fit_varchar(f"raw_{name}", limit)).alias(name) for name in STORED_FIELDS
    ]
    return staged.select("*", too_long.alias("too_long"), *fitted, reason.alias("reject_reason"))


def run_outcomes(classified: DataFrame) -> DataFrame:
    """Each run's first reject reason, or NULL when it is accepted."""
    return classified.select(
        *RUN_KEY, "first_polled_at", "ready_attempt_id", "reject_reason"
    )


def decode_payload(classified: DataFrame) -> DataFrame:
    """Ready runs whose body is not strict JSON (``invalid_json``) or whose
    root is not an array (``not_array``), with the array's element count."""
    reason = (
        F.when(F.col("root_kind") == "invalid", "invalid_json")
        .when(F.col("root_kind") != "array", "not_array")
    )
    return classified.where(F.col("is_ready")).select(
        *RUN_KEY, reason.alias("reject_reason"), "element_count"
    )


def first_element(classified: DataFrame) -> DataFrame:
    """Array payloads: ``empty_array`` when there is no element 0, and the
    JSON type of element 0 otherwise."""
    arrays = classified.where(F.col("is_ready") & (F.col("root_kind") == "array"))
    return arrays.select(
        *RUN_KEY,
        F.when(F.col("element_count") == 0, "empty_array").alias("reject_reason"),
        F.col("first_kind").alias("element_type"),
    )


def require_keys(classified: DataFrame) -> DataFrame:
    """Non-empty arrays: ``not_object`` or ``missing_key`` for element 0,
    with the absent key names in ascending order."""
    rows = classified.where(
        F.col("is_ready") & (F.col("root_kind") == "array") & (F.col("element_count") > 0)
    )
    reason = (
        F.when(F.col("first_kind") != "object", "not_object")
        .when(F.size("missing_keys") > 0, "missing_key")
    )
    return rows.select(*RUN_KEY, reason.alias("reject_reason"), "missing_keys")


def _projectable(classified: DataFrame) -> DataFrame:
    return classified.where(
        F.col("is_ready")
        & (F.col("root_kind") == "array")
        & (F.col("element_count") > 0)
        & (F.col("first_kind") == "object")
        & (F.size("missing_keys") == 0)
    )


def project_user(classified: DataFrame) -> DataFrame:
    """Valid element-0 objects: the four user fields as text, renamed."""
    return _projectable(classified).select(
        *RUN_KEY,
        "source_id",
        F.col("raw_firstname").alias("firstname"),
        F.col("raw_lastname").alias("lastname"),
        F.col("raw_email").alias("email"),
    )


def enforce_length(classified: DataFrame) -> DataFrame:
    """Projected users under the VARCHAR(255) rule: ``too_long`` (and NULL
    texts) when a value is over the limit beyond trailing spaces; values
    whose excess is only spaces are cut."""
    return _projectable(classified).select(
        *RUN_KEY,
        F.when(F.col("too_long"), "too_long").alias("reject_reason"),
        *STORED_FIELDS,
    )


def overlong_fields(classified: DataFrame, limit: int = VARCHAR_LIMIT) -> DataFrame:
    """Each (run, field) of a projected user whose value exceeds ``limit``
    code points after trailing spaces are removed, with its full length."""
    fields = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(f"raw_{name}").alias("value"))
                for name in STORED_FIELDS
            ]
        )
    ).alias("f")
    rows = _projectable(classified).select(*RUN_KEY, fields)
    return rows.where(overlong("f.value", limit)).select(
        *RUN_KEY, F.col("f.field").alias("field"), F.length("f.value").alias("length")
    )


def rejected_runs(classified: DataFrame) -> DataFrame:
    """Quarantine rows: each rejected run with its reason and its earliest
    200 response's id and raw body (also when that response was late)."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *RUN_KEY,
        "reject_reason",
        "first_polled_at",
        F.col("first_ok_attempt_id").alias("attempt_id"),
        F.col("first_ok_body").alias("body"),
    )


def insert_columns(users: DataFrame, columns=STORED_FIELDS, keep=RUN_KEY) -> DataFrame:
    """The columns an append writes: the three stored texts (the source id
    is read from the payload but never stored), plus the run key that
    orders the serial ids."""
    return users.select(*keep, *columns)


def load_columns(classified: DataFrame) -> DataFrame:
    """What a load needs of each run: the texts of accepted ones, and the reason
    and raw body of rejected ones only."""
    body = F.when(F.col("reject_reason").isNotNull(), F.col("first_ok_body"))
    return classified.select(
        *RUN_KEY, "first_polled_at", "reject_reason", "first_ok_attempt_id", body.alias("first_ok_body"), *STORED_FIELDS
    )


def accepted_users(classified: DataFrame) -> DataFrame:
    """Accepted runs with the three texts the users table stores."""
    return insert_columns(classified.where(F.col("reject_reason").isNull()))


def outcome_counts(outcomes: DataFrame, *by: str) -> DataFrame:
    """Runs per outcome ('accepted' or the reject reason), optionally per
    further columns such as ``run_date``."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    return outcomes.groupBy(*by, outcome).agg(F.count(F.lit(1)).alias("runs"))
