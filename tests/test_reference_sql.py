"""Every query with reference SQL returns the same rows as that SQL, on two table sets."""

import os

import pytest

from ledgerlake.plans import dashboard, dashboard_sql, feeds, feeds_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [(feeds, name, sql) for name, sql in feeds_sql.REFERENCE_SQL.items()] + \
        [(dashboard, name, sql) for name, sql in dashboard_sql.REFERENCE_SQL.items()]
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, sql, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    if not os.path.exists(tables_dir):
        pytest.skip(f"no {dataset} tables")
    df = getattr(module, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, sql, ordered=name in ("daily_sales_quantity", "top_products"))
