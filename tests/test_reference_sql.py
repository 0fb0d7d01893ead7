"""Each job with reference SQL returns what DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from ingestkit.plans import reports
from ingestkit.plans.sql import reference_sql
from ingestkit.sources.tables import SCHEMAS, table_path

SQL = reference_sql()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder_name):
    folder = str(data_root / folder_name)
    job = getattr(reports, name)
    assert_same_rows(job(spark, folder).collect(), duck(folder, SQL[name]))
