"""Jobs that store tables, run twice on one store."""

import os

import pytest

from tillroll.plans import jobs, pipelines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [jobs.load_csv_exports, jobs.load_workbook_exports, jobs.incremental_export_load, jobs.stream_export_ingest,
     jobs.refresh_tables, jobs.incremental_model_merge, jobs.streaming_monthly_revenue, jobs.streaming_duplicate_line_drop],
)
def test_a_second_run_changes_nothing(spark, folder, tmp_path, job):
    first = sorted(map(repr, job(spark, folder, str(tmp_path / "store")).collect()))
    assert first == sorted(map(repr, job(spark, folder, str(tmp_path / "store")).collect()))


@pytest.mark.parametrize("job", [jobs.upsert_customers, jobs.upsert_products])
def test_a_second_merge_finds_the_table_up_to_date(spark, folder, tmp_path, job):
    first = job(spark, folder, str(tmp_path)).drop("change").collect()
    second = job(spark, folder, str(tmp_path))
    assert {row.change for row in second.select("change").distinct().collect()} <= {"unchanged", "kept"}
    assert sorted(map(repr, first)) == sorted(map(repr, second.drop("change").collect()))


def test_reports_run_on_stored_tables(spark, folder, tmp_path):
    jobs.refresh_tables(spark, folder, str(tmp_path))
    stored, built = pipelines.stored_model(spark, str(tmp_path)), jobs.clean_model(spark, folder)
    for report in (jobs.products.top_products, jobs.rfm.rfm_segmented, jobs.trends.invoice_size_distribution):
        assert sorted(map(repr, report(stored).collect())) == sorted(map(repr, report(built).collect()))
