"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from mailsieve.operators.dns import HOST_ADDRESS_CLASSES_SQL
from mailsieve.operators.publish import SNAPSHOT_ROWS_SQL
from mailsieve.plans import jobs

CASES = [
    ("load_snapshot", SNAPSHOT_ROWS_SQL, ["published"]),
    ("classify_addresses", HOST_ADDRESS_CLASSES_SQL, ["dns_records"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_job_equals_reference_sql(spark, name, sql, tables, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in getattr(jobs, name)(spark, path).collect())
    assert got == want
