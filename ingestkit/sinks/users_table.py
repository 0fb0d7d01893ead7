"""The users table: creation, appends and the JDBC variant.

The table keeps the fixed schema of the ingest job: ``id`` BIGINT NOT NULL,
three VARCHAR(255) texts and ``created_at`` TIMESTAMP_NTZ defaulting to the
insert time.  Appends name their columns, so the default and the VARCHAR
length check of Spark's table writer both apply, and nothing is merged or
de-duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USERS_COLUMNS = ("id", "firstname", "lastname", "email", "created_at")

USERS_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
    id BIGINT NOT NULL,
    firstname VARCHAR(255),
    lastname VARCHAR(255),
    email VARCHAR(255),
    created_at TIMESTAMP_NTZ DEFAULT localtimestamp()
) USING parquet
"""


def ensure_table(spark: SparkSession, table: str, location: str | None = None) -> DataFrame:
    """Create ``table`` when it is absent and return its rows; an existing
    table keeps its rows and schema."""
    ddl = USERS_DDL.format(table=table)
    if location is not None:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    return spark.table(table)


def append_rows(df: DataFrame, table: str, columns=USERS_COLUMNS) -> None:
    """Append ``df``'s rows to ``table`` as they are (INSERT with a column
    list); the same person twice makes two rows."""
    spark = df.sparkSession
    view = f"_append_{uuid.uuid4().hex}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(columns)
        spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    columns=("firstname", "lastname", "email"),
    partitions: int | None = None,
) -> None:
    """Append users into a relational database table that assigns ``id`` and
    ``created_at`` itself: only the three texts are sent, in batched
    parameterized INSERTs from ``partitions`` parallel connections."""
    out = df.select(*[F.col(c) for c in columns])
    if partitions is not None:
        out = out.repartition(partitions)
    out.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
