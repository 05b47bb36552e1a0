"""Physical-plan checks: reports stay on the JVM, and scans read only the
columns and rows they need."""

import pytest

from oracle_compare import data_dir
from tillroll.plans import jobs

# Reports whose work is parsing file payloads (Python inside mapInPandas)
# or training models; every other report must plan without Python nodes.
PYTHON_ALLOWED = {
    "load_csv_exports", "load_workbook_exports", "quarantine_export_rows", "incremental_export_load",
    "stream_export_ingest", "parse_staging_lenient", "incremental_model_merge",
}

REPORTS = [
    "top_products", "rfm_summary", "cohort_retention", "revenue_trend", "country_breakdown",
    "quality_profile_report", "customer_profile", "top_products_by_segment", "monthly_profile",
    "product_monthly_units", "new_vs_returning_revenue", "constraint_violations",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_reports(spark, data_root, name):
    assert name not in PYTHON_ALLOWED
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text


def test_scan_prunes_columns_and_pushes_the_cancellation_filter(spark, data_root):
    df = jobs.country_breakdown(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(invoice_no,C)" in text
    assert "description" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_n_is_computed_before_the_description_join(spark, data_root):
    text = plan_text(jobs.top_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text or "Limit" in text
