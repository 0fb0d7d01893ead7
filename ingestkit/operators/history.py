"""What all responses of an endpoint tell about its users over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.groups import linked_groups
from ingestkit.operators.payload import STORED_FIELDS
from ingestkit.operators.users import person_email
from ingestkit.session import materialize


def user_history(responses: DataFrame, users: DataFrame) -> DataFrame:
    """One row per version of a user: an unbroken stretch of an endpoint's
    responses that hold the user with the same texts.

    ``responses`` are those of :func:`ingestkit.operators.directory.usable_responses`
    and ``users`` the rows of :func:`ingestkit.operators.directory.response_users`
    for them.  valid_to is when the next response had the user changed or gone, and
    NULL for current users.

    The responses are numbered in order, so a stretch begins where the number before
    is not among the user's rows with the same texts, and ends where the next is not.
    All steps look at one user of one endpoint, in order: the users' texts are moved
    once, and no task has to walk through all responses of a busy endpoint.
    """
    user = Window.partitionBy("endpoint_id", "source_id")
    in_time, number = user.orderBy("number", "position"), F.col("number")
    held = users.where(F.col("reason").isNull()).select("endpoint_id", "source_id", "number", "position", "attempt_id", "polled_at", *STORED_FIELDS)
    # Of a repeated id the last element counts.
    held = held.withColumn("_next", F.lead("number").over(in_time)).where("_next is null or _next <> number")
    texts = F.struct(*STORED_FIELDS)
    unlike = lambda row, step: ~(row(number).over(in_time).eqNullSafe(number + step) & row(texts).over(in_time).eqNullSafe(texts))
    edges = held.select("*", unlike(F.lag, -1).alias("begins"), unlike(F.lead, 1).alias("ends")).where("begins or ends")
    last = F.when(F.col("ends"), number).otherwise(F.lead("number").over(in_time))
    versions = edges.withColumn("last", last).where("begins")
    after = responses.select((number - 1).alias("last"), "endpoint_id", F.col("polled_at").alias("valid_to"))
    return versions.join(after, ["endpoint_id", "last"], "left").select(
        "endpoint_id", "source_id", F.col("attempt_id").alias("first_attempt_id"), *STORED_FIELDS,
        F.col("polled_at").alias("valid_from"), "valid_to", (F.col("last") - number + 1).alias("snapshots"),
    )


def person_identities(users: DataFrame) -> DataFrame:
    """The person behind every (endpoint_id, source_id) among usable users.

    Identities that share an email address, directly or through others, are one
    person, named by the smallest of them.  Missing and malformed addresses link nothing.
    Each address links its identities to the smallest one, not to each other.
    """
    identity = F.struct("endpoint_id", "source_id").alias("identity")
    seen = users.where(F.col("reason").isNull()).select(identity, person_email("email").alias("email")).distinct()
    seen = materialize(seen, "identities")
    known = seen.where(F.col("email").isNotNull())
    first = known.groupBy("email").agg(F.min("identity").alias("b"))
    groups = linked_groups(known.join(first, "email").select(F.col("identity").alias("a"), "b"))
    every = seen.select("identity").distinct().join(groups, F.col("identity") == F.col("member"), "left")
    every = materialize(every.select("identity", F.coalesce("least", "identity").alias("person")), "persons")
    sizes = every.groupBy("person").agg(F.count("*").alias("identities"))
    return every.join(sizes, "person").select(
        "identity.*", F.col("person.endpoint_id").alias("person_endpoint_id"), F.col("person.source_id").alias("person_source_id"), "identities"
    )
