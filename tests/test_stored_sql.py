"""Stored-table jobs against their reference SQL run by an embedded engine."""
import os

import duckdb
import numpy as np
import pytest

from stockwright.plans import stored
from stockwright.plans.stored_sql import REFERENCE_SQL

TABLES = ("inventory_state", "order_state", "order_line_state", "bom_state", "reorder_prefixes",
          "sync_marks", "address_state")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
        if not os.path.isdir(path):
            path = os.path.join(data_root, "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd tables next to the test data")
        return path
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, con, folder, name):
    expected = con.sql(REFERENCE_SQL[name]).df()
    got = getattr(stored, name)(spark, folder).toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols
    assert len(got) == len(expected)
    a = expected.sort_values(cols).reset_index(drop=True)
    b = got[cols].sort_values(cols).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9,
                               equal_nan=True), c
        else:
            assert (x.astype(str) == y.astype(str)).all(), c
