"""Every query with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import pytest

from slotledger.plans import views
from slotledger.plans.reference_sql import REFERENCE_SQL
from tests.compare import as_multiset, duck_rows, duckdb_over, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    return {scale: duckdb_over(f"{data_root}/{scale}") for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, duck, name, scale):
    df = getattr(views, name)(spark, f"{data_root}/{scale}")
    got = spark_rows(df)
    names, want = duck_rows(duck[scale], REFERENCE_SQL[name])
    assert df.columns == names
    assert len(got) == len(want)
    assert as_multiset(got) == as_multiset(want)
