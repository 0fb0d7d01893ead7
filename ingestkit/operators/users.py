"""Reports over the users table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = ("firstname", "lastname", "email")


def stored_user_repeats(users: DataFrame) -> DataFrame:
    """Persons (exact firstname, lastname, email; NULL equal to NULL) stored
    under more than one id, with their first and last id."""
    return (
        users.groupBy(*PERSON)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") > 1)
    )


def users_per_day(users: DataFrame) -> DataFrame:
    """Stored users per calendar date of ``created_at`` (NULL its own row)."""
    return users.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("users")
    )


# Any character with the Unicode White_Space property.
_SPACE = r"\p{IsWhite_Space}"


def _core(email: Column) -> Column:
    """An email without the white space around it."""
    return F.regexp_replace(email, rf"\A{_SPACE}+|{_SPACE}+\z", "")


def _well_formed(core: Column) -> Column:
    return core.rlike(rf"\A[^@\p{{IsWhite_Space}}]+@[^@\p{{IsWhite_Space}}]+\z")


def person_email(email: Column | str) -> Column:
    """The address that tells a person: without outer white space and in lower
    case; NULL if it is missing or malformed."""
    core = _core(F.col(email) if isinstance(email, str) else email)
    return F.when(_well_formed(core), F.lower(core))


def merged_users(users: DataFrame) -> DataFrame:
    """One row per person of the users table, with the latest names.

    Rows with one address (see :func:`person_email`) are one person; a row without a
    usable address is a person of its own.  The smallest id stays the person's id when
    later loads append more rows.
    """
    address = person_email("email")
    alone = F.when(address.isNull(), F.col("id"))
    latest = F.max(F.struct("id", "firstname", "lastname", F.coalesce(address, "email").alias("email"))).alias("latest")
    persons = users.groupBy(address.alias("address"), alone.alias("alone")).agg(
        F.min("id").alias("id"),
        latest,
        F.min("created_at").alias("first_stored_at"),
        F.max("created_at").alias("last_stored_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return persons.select("id", "latest.firstname", "latest.lastname", "latest.email", "first_stored_at", "last_stored_at", "copies")


def email_quality(accepted: DataFrame) -> DataFrame:
    """Accepted users whose email has a fault, with the email as stored.

    ``is_malformed``: without the white space around it, it holds white space or
    is not one @ between at least one character on each side.  ``is_padded``: white
    space at either end.  ``not_lower_case``: it differs from its lower-case form.
    A NULL email has no fault.
    """
    email = F.col("email")
    faults = {
        "is_malformed": ~_well_formed(_core(email)),
        "is_padded": email.rlike(rf"\A{_SPACE}|{_SPACE}\z"),
        "not_lower_case": email != F.lower(email),
    }
    judged = accepted.where(email.isNotNull()).select("endpoint_id", "run_date", "email", *[f.alias(n) for n, f in faults.items()])
    return judged.where("is_malformed or is_padded or not_lower_case")
