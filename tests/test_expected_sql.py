"""Every query that has expected SQL returns exactly the rows that SQL returns.

The statements run in DuckDB over the raw tables; the Spark plans
run over the same files.  Both the small scale and the folder with nulls,
copies and repeated keys are checked.
"""

from __future__ import annotations

import pytest

duckdb = pytest.importorskip("duckdb")

from tidemart.plans import queries as q
from tidemart.plans import stream_queries as sq
from tidemart.plans import warehouse as wh
from tidemart.plans.expected_sql import BY_QUERY
from tidemart.sources.tables import SCHEMAS

from ._compare import as_bag, bag_diff

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in SCHEMAS:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{folder}/{t}.parquet'")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_expected_sql(spark, duck, data_root, folder, name):
    query = next(getattr(module, name) for module in (q, sq, wh) if hasattr(module, name))
    got = query(spark, f"{data_root}/{folder}").collect()
    want = duck[folder].sql(BY_QUERY[name]).fetchall()
    assert as_bag(got) == as_bag(want), bag_diff(got, want)
