"""Every report with reference SQL returns exactly what DuckDB computes from
that SQL over the same tables (the small scale and the folder of odd rows:
nulls, repeated rows and repeated keys)."""

import pytest

from oracle_compare import assert_same, data_dir, duck
from tillroll.operators import oracles
from tillroll.plans import jobs

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(oracles) if n.endswith("_SQL") and not n.startswith("_"))

ORDERED = {
    "top_stock_codes", "duplicate_keys", "top_products", "merchandise_performance", "country_breakdown",
    "country_breakdown_geographic", "rfm_summary", "cohort_retention",
    "cohort_retention_exact", "revenue_trend", "monthly_revenue", "assign_line_ids",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, getattr(oracles, name.upper() + "_SQL"), ordered=name in ORDERED)
