"""Every batch query with reference SQL returns exactly what the SQL returns.

The SQL restates the ingest rules and each query in DuckDB over the same
raw tables; rows are compared as multisets.  ``odd`` holds nulls, repeated
rows and repeated keys.
"""

import os

import duckdb
import pytest

from socialstream.catalog import BATCH_QUERIES
from socialstream.plans.reference_sql import available, reference_sql
from tests.helpers import duck_rows, rows_of

TABLES = ["friendship_log", "post_log", "comment_log", "result_msgs"]
NAMES = [n for n in available() if n in BATCH_QUERIES]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_con(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder_and_con, name):
    folder, con = folder_and_con
    df = BATCH_QUERIES[name](spark, folder)
    assert rows_of(df) == duck_rows(con, reference_sql(name), df.columns)
