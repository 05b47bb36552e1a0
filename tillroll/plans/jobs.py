"""Jobs over a data folder holding the export tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  The clean model is rebuilt from the raw export on each call,
and Catalyst prunes it to what the report needs.  Jobs that store tables
or run streams take a ``store``, the folder that they keep from one run to
the next, and return what it holds; without one they start in a fresh folder
below ``spark.checkpoint.dir``.  Ranking and model jobs checkpoint there.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approx,
    cohorts,
    learning,
    normalize,
    products,
    profile,
    purchases,
    quality,
    recommendations,
    reconciliation,
    returns,
    rfm,
    segments,
    similarity,
    trends,
)
from tillroll.operators.cleaning import non_cancelled_orders as _non_cancelled
from tillroll.plans import incremental, pipelines, weekly, withdrawals
from tillroll.session import checkpointed, scratch_path
from tillroll.sources import exports, ingest
from tillroll.sources.staging import conform_staging as conform
from tillroll.sources.tables import export_files, raw_transactions, read_table, stream_location
from tillroll.streaming import monitors


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return _non_cancelled(_raw(spark, data_dir))


def clean_model(spark: SparkSession, data_dir: str) -> normalize.CleanModel:
    return normalize.build_model(_raw(spark, data_dir))


# ---- profiling -------------------------------------------------------------

def non_cancelled_orders(spark, data_dir):
    return _kept(spark, data_dir)


def cancellation_count(spark, data_dir):
    return profile.cancellation_count(_raw(spark, data_dir))


def top_stock_codes(spark, data_dir):
    return profile.top_stock_codes(_kept(spark, data_dir))


def customer_completeness(spark, data_dir):
    return profile.customer_completeness(_raw(spark, data_dir))


def cancel_only_customers(spark, data_dir):
    return profile.cancel_only_customers(_raw(spark, data_dir))


def negative_quantity_count(spark, data_dir):
    return profile.negative_quantity_count(_kept(spark, data_dir))


def non_positive_price_count(spark, data_dir):
    return profile.non_positive_price_count(_kept(spark, data_dir))


def unit_price_stats(spark, data_dir):
    return profile.unit_price_stats(_kept(spark, data_dir))


def unspecified_country_customers(spark, data_dir):
    return profile.unspecified_country_customers(_kept(spark, data_dir))


def country_breakdown(spark, data_dir):
    return profile.country_breakdown(_kept(spark, data_dir))


def country_breakdown_geographic(spark, data_dir):
    return profile.country_breakdown(_kept(spark, data_dir), exclude_unspecified=True)


def monthly_profile(spark, data_dir):
    return profile.monthly_profile(_kept(spark, data_dir))


def duplicate_keys(spark, data_dir):
    return profile.duplicate_keys(_kept(spark, data_dir))


def duplicate_line_invoices(spark, data_dir):
    return profile.duplicate_line_invoices(_kept(spark, data_dir))


def quality_profile_report(spark, data_dir):
    return profile.quality_profile_report(_raw(spark, data_dir))


def description_variant_groups(spark, data_dir):
    return profile.description_variant_groups(_kept(spark, data_dir))


def customer_country_changes(spark, data_dir):
    return profile.customer_country_changes(_kept(spark, data_dir))


def cancellation_rate_by_month(spark, data_dir):
    return profile.cancellation_rate_by_month(_raw(spark, data_dir))


# ---- normalisation ---------------------------------------------------------

def build_products(spark, data_dir):
    return clean_model(spark, data_dir).products


def build_customers(spark, data_dir):
    return clean_model(spark, data_dir).customers


def build_invoices(spark, data_dir):
    return clean_model(spark, data_dir).invoices


def build_invoice_lines(spark, data_dir):
    return clean_model(spark, data_dir).lines


def assign_line_ids(spark, data_dir):
    return normalize.assign_line_ids(clean_model(spark, data_dir).lines)


def table_row_counts(spark, data_dir):
    return normalize.table_row_counts(clean_model(spark, data_dir))


# ---- analytics -------------------------------------------------------------

def top_products(spark, data_dir):
    return products.top_products(clean_model(spark, data_dir))


def merchandise_performance(spark, data_dir):
    return products.merchandise_performance(clean_model(spark, data_dir))


def product_abc_classes(spark, data_dir):
    return products.product_abc_classes(clean_model(spark, data_dir))


def products_bought_together(spark, data_dir):
    return products.products_bought_together(clean_model(spark, data_dir))


def similar_descriptions(spark, data_dir):
    return similarity.similar_descriptions(clean_model(spark, data_dir).products)


def customer_return_curve(spark, data_dir):
    return purchases.customer_return_curve(clean_model(spark, data_dir).invoices)


def customer_reorder_cycles(spark, data_dir):
    return purchases.customer_reorder_cycles(clean_model(spark, data_dir))


def product_demand_forecast(spark, data_dir):
    return purchases.product_demand_forecast(clean_model(spark, data_dir), MODEL_CUTOFF)


def net_invoice_revenue(spark, data_dir):
    raw = _raw(spark, data_dir)
    return returns.net_invoice_revenue(raw, normalize.build_model(raw))


def rfm_metrics(spark, data_dir):
    return rfm.rfm_metrics(clean_model(spark, data_dir))


def rfm_scores(spark, data_dir):
    return rfm.rfm_scores(rfm.rfm_metrics(clean_model(spark, data_dir)))


def rfm_segmented(spark, data_dir):
    return rfm.rfm_segmented(clean_model(spark, data_dir))


def rfm_segmented_recent_best(spark, data_dir):
    return rfm.rfm_segmented(clean_model(spark, data_dir), recent_is_best=True, with_scores=True)


def rfm_summary(spark, data_dir):
    return rfm.rfm_summary(rfm.rfm_segmented(clean_model(spark, data_dir)))


def approx_rfm_scores(spark, data_dir):
    return rfm.approx_rfm_scores(rfm.rfm_metrics(clean_model(spark, data_dir)))


def cohort_activity(spark, data_dir):
    return cohorts.cohort_activity(clean_model(spark, data_dir).invoices)


def cohort_sizes(spark, data_dir):
    return cohorts.cohort_sizes(cohorts.cohort_activity(clean_model(spark, data_dir).invoices))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(cohorts.cohort_activity(clean_model(spark, data_dir).invoices))


def cohort_retention_exact(spark, data_dir):
    return cohorts.cohort_retention(cohorts.cohort_activity(clean_model(spark, data_dir).invoices), exact=True)


def monthly_revenue(spark, data_dir):
    return trends.monthly_revenue(clean_model(spark, data_dir))


def revenue_trend(spark, data_dir):
    return trends.revenue_trend(trends.monthly_revenue(clean_model(spark, data_dir)))


def country_revenue_trend(spark, data_dir):
    return trends.country_revenue_trend(clean_model(spark, data_dir))


def new_vs_returning_revenue(spark, data_dir):
    return trends.new_vs_returning_revenue(cohorts.customer_months(clean_model(spark, data_dir).invoice_totals()))


def product_monthly_units(spark, data_dir):
    return trends.product_monthly_units(clean_model(spark, data_dir))


def invoice_size_distribution(spark, data_dir):
    return trends.invoice_size_distribution(clean_model(spark, data_dir))


def product_price_history(spark, data_dir):
    return trends.product_price_history(clean_model(spark, data_dir))


def cohort_revenue_retention(spark, data_dir):
    return cohorts.cohort_revenue_retention(cohorts.customer_months(clean_model(spark, data_dir).invoice_totals()))


def returns_by_product(spark, data_dir):
    raw = _raw(spark, data_dir)
    return trends.returns_by_product(raw, normalize.build_model(raw))


def segment_cohort_retention(spark, data_dir):
    model = clean_model(spark, data_dir)
    activity = cohorts.customer_months(model.invoice_totals()).withColumnRenamed("month", "active_month")
    return cohorts.segment_cohort_retention(activity, rfm.rfm_segmented(model))


def customer_profile(spark, data_dir):
    return segments.customer_profile(clean_model(spark, data_dir))


def segment_country_mix(spark, data_dir):
    model = clean_model(spark, data_dir)
    return segments.segment_country_mix(model, rfm.rfm_segmented(model))


def monthly_revenue_by_segment(spark, data_dir):
    model = clean_model(spark, data_dir)
    return segments.monthly_revenue_by_segment(model, rfm.rfm_segmented(model))


def top_products_by_segment(spark, data_dir):
    model = clean_model(spark, data_dir)
    return segments.top_products_by_segment(model, rfm.rfm_segmented(model))


# Snapshot boundary of the segment-migration report: segments as of the
# first half of 2024 against segments over the whole export.
MIGRATION_SNAPSHOT = "2024-07-01 00:00:00"


def segment_migration(spark, data_dir):
    raw = _raw(spark, data_dir)
    before = rfm.rfm_segmented(normalize.build_model(segments.invoice_date_before(raw, MIGRATION_SNAPSHOT)))
    after = rfm.rfm_segmented(normalize.build_model(raw))
    return segments.segment_migration(before, after)


# ---- validation ------------------------------------------------------------

def constraint_violations(spark, data_dir):
    return pipelines.audit_export(spark, _raw(spark, data_dir), scratch_path(spark, "audit"))


def dependency_violations(spark, data_dir):
    return quality.dependency_violations(_kept(spark, data_dir))


# ---- approximate reports ---------------------------------------------------

def approx_distinct_customers_by_country(spark, data_dir):
    return approx.approx_distinct_customers_by_country(_kept(spark, data_dir))


def approx_monthly_active_customers(spark, data_dir):
    return approx.approx_monthly_active_customers(clean_model(spark, data_dir).invoices)


def approx_unit_price_quantiles(spark, data_dir):
    return approx.approx_unit_price_quantiles(clean_model(spark, data_dir).lines)


def approx_top_products(spark, data_dir):
    return approx.approx_top_products(_kept(spark, data_dir))


# ---- export files ----------------------------------------------------------

def _distinct_files(spark, data_dir):
    return exports.distinct_export_files(export_files(spark, data_dir))


def load_csv_exports(spark, data_dir, store=None):
    """Stage every distinct CSV export (replacing the previous staging
    table), quarantine records with the wrong field count, and return the
    staged rows as stored."""
    store = store or scratch_path(spark, "csv-staging")
    files = _distinct_files(spark, data_dir).where(F.col("file_format") == "csv")
    records = checkpointed(exports.csv_records(files))
    exports.staged_csv(records).write.mode("overwrite").parquet(f"{store}/staging")
    bad = records.where(F.col("field_count") != exports.FIELD_COUNT)
    bad.select("file_id", "record_no", F.lit(exports.REASON_FIELD_COUNT).alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{store}/quarantine")
    return spark.read.parquet(f"{store}/staging")


def load_workbook_exports(spark, data_dir, store=None):
    """Stage every distinct workbook export (replacing the previous staging
    table), report workbooks rejected for extra columns, and return the
    staged rows as stored."""
    store = store or scratch_path(spark, "workbook-staging")
    files = _distinct_files(spark, data_dir).where(F.col("file_format") == "xlsx")
    records = checkpointed(exports.workbook_records(files))
    staged = exports.staged_workbook(records).withColumnRenamed("record_no", "row_no")
    staged.write.mode("overwrite").parquet(f"{store}/staging")
    records.where(~F.col("workbook_ok")).select(
        "file_id", "record_no", F.lit(exports.REASON_WORKBOOK).alias("reason")
    ).write.mode("overwrite").parquet(f"{store}/rejected_workbooks")
    return spark.read.parquet(f"{store}/staging")


def quarantine_export_rows(spark, data_dir):
    files = _distinct_files(spark, data_dir)
    return exports.quarantine(exports.csv_records(files), exports.workbook_records(files))


def incremental_export_load(spark, data_dir, store=None):
    """Offer every export file to the exactly-once loader and return the
    staging history (offering them again would load nothing)."""
    store = store or scratch_path(spark, "export-store")
    ingest.ingest_exports(spark, export_files(spark, data_dir), store)
    return ingest.staging_history(spark, store)


def stream_export_ingest(spark, data_dir, store=None):
    """Ingest the export files as a stream with a checkpoint (a restart
    resumes from it) and return the staging history."""
    store = store or scratch_path(spark, "export-stream")
    folder, pattern = stream_location(spark, data_dir, "export_files")
    query = ingest.stream_exports(spark, folder, f"{store}/store", f"{store}/checkpoint", glob=pattern)
    query.awaitTermination()
    return ingest.staging_history(spark, f"{store}/store")


def parse_staging_lenient(spark, data_dir):
    files = _distinct_files(spark, data_dir)
    staged, _rejected = ingest.staged_exports(files)
    return exports.parse_staging_lenient(staged)


# ---- storage and publication ------------------------------------------------

# Run time stamped on rows that a dimension merge inserts or updates.
UPSERT_RUN_TIME = datetime.datetime(2025, 1, 11, 0, 0, 0)


def conform_staging(spark, data_dir):
    return conform(read_table(spark, data_dir, "raw_transactions"))


def refresh_tables(spark, data_dir, store=None):
    return pipelines.refresh_tables(spark, _raw(spark, data_dir), store or scratch_path(spark, "warehouse"))


def stored_model_reports(spark, data_dir, store=None):
    """Store the clean tables, then write the reports from them alone."""
    store = store or scratch_path(spark, "warehouse")
    pipelines.refresh_tables(spark, _raw(spark, data_dir), store)
    return pipelines.stored_model_reports(spark, store)


def migrate_clean_model(spark, data_dir, store=None):
    store = store or scratch_path(spark, "warehouse")
    counts, _published = pipelines.migrate_clean_model(spark, _raw(spark, data_dir), store)
    return counts


def full_refresh_run(spark, data_dir, store=None):
    return pipelines.full_refresh_run(spark, _raw(spark, data_dir), store or scratch_path(spark, "warehouse"))


def publish_views(spark, data_dir):
    return pipelines.publish_views(spark, _raw(spark, data_dir))


def upsert_customers(spark, data_dir, store=None):
    published = read_table(spark, data_dir, "published_customers")
    return pipelines.merge_customers(
        spark, _raw(spark, data_dir), published, store or scratch_path(spark, "customers"), UPSERT_RUN_TIME
    )


def upsert_products(spark, data_dir, store=None):
    published = read_table(spark, data_dir, "published_products")
    return pipelines.merge_products(
        spark, _raw(spark, data_dir), published, store or scratch_path(spark, "products"), UPSERT_RUN_TIME
    )


def incremental_model_merge(spark, data_dir, store=None):
    """Build the model state from the raw export if the store has none, stage
    the export files, merge their well-formed records into the state (merging
    them again changes nothing) and report the clean tables' row counts."""
    store = store or scratch_path(spark, "model-state")
    state = incremental.ModelState(spark, f"{store}/model")
    if state.version() is None:
        state.initialize(_raw(spark, data_dir))
    ingest.ingest_exports(spark, export_files(spark, data_dir), f"{store}/exports")
    new_rows = ingest.staging_history(spark, f"{store}/exports", with_digest=True).where(~exports.loses_value())
    state.merge(new_rows)
    return state.row_counts()


def _merged_exports(spark, data_dir, store):
    """The model state over the raw export and all export files, merged as in
    ``incremental_model_merge``."""
    incremental_model_merge(spark, data_dir, store)
    return incremental.ModelState(spark, f"{store}/model")


def load_reconciliation(spark, data_dir):
    """What became of every exported record, by source and outcome."""
    files = _distinct_files(spark, data_dir)
    judged = exports.judged_records(exports.csv_records(files), exports.workbook_records(files))
    return reconciliation.load_reconciliation(_raw(spark, data_dir), judged)


def repair_export_rows(spark, data_dir, store=None):
    """Repair quarantined export records whose meaning is plain, merge them into
    the clean tables and return them; running again loads none twice."""
    store = store or scratch_path(spark, "model-state")
    state = _merged_exports(spark, data_dir, store)
    ingest.repair_records(spark, f"{store}/exports")
    state.merge(ingest.staging_history(spark, f"{store}/exports", with_digest=True).where(~exports.loses_value()))
    return ingest.repaired_history(spark, f"{store}/exports").drop("file_name", "digest")


def withdraw_export_file(spark, data_dir, store=None, file_id=None):
    """Take an export file (the first by default) and its copies back out of the
    clean tables and report what that removed and changed."""
    store = store or scratch_path(spark, "model-state")
    state = _merged_exports(spark, data_dir, store)
    files = export_files(spark, data_dir)
    wanted = files if file_id is None else files.where(F.col("file_id") == file_id)
    first = wanted.agg(F.min_by(F.struct("file_name", F.sha2("payload", 256).alias("digest")), "file_id").alias("file")).first().file
    return withdrawals.withdraw_file(spark, state, _raw(spark, data_dir), f"{store}/exports", first.file_name, first.digest)


def weekly_delta_loads(spark, data_dir, store=None):
    """Load the export files week by week into the store's clean tables and
    report what each week changed; weeks loaded before stay as they are."""
    store = store or scratch_path(spark, "weekly-loads")
    return weekly.weekly_loads(spark, _raw(spark, data_dir), export_files(spark, data_dir), store)


# ---- customer models -------------------------------------------------------

# Scoring cutoff of the customer models: history before it, outcome after.
MODEL_CUTOFF = datetime.datetime(2024, 9, 1, 0, 0, 0)


def repeat_purchase_model(spark, data_dir):
    return learning.repeat_purchase_model(_raw(spark, data_dir), MODEL_CUTOFF, horizon_days=90)


def customer_spend_forecast(spark, data_dir):
    return learning.customer_spend_forecast(_raw(spark, data_dir), MODEL_CUTOFF, months=3)


def product_recommendations(spark, data_dir):
    """Ten products for each customer that it had not bought before the cutoff."""
    return recommendations.product_recommendations(clean_model(spark, data_dir), MODEL_CUTOFF)


def rfm_kmeans_clusters(spark, data_dir):
    return learning.rfm_kmeans_clusters(rfm.rfm_metrics(clean_model(spark, data_dir)))


# ---- streaming monitors ----------------------------------------------------


def _monitor(spark, data_dir, name, store):
    """Run a monitor over the raw export read as a stream until the
    available rows are processed (a restart resumes from its checkpoint),
    and read its result."""
    root = store or scratch_path(spark, f"stream-{name}")
    folder, pattern = stream_location(spark, data_dir, "raw_transactions")
    monitors.run_monitor(spark, name, monitors.export_stream(spark, folder, pattern), root)
    return monitors.read_monitor(spark, name, root)


def streaming_monthly_revenue(spark, data_dir, store=None):
    return _monitor(spark, data_dir, "monthly_revenue", store)


def streaming_cancellation_monitor(spark, data_dir, store=None):
    return _monitor(spark, data_dir, "cancellations", store)


def streaming_first_purchase(spark, data_dir, store=None):
    return _monitor(spark, data_dir, "first_purchase", store)


def streaming_rfm_state(spark, data_dir, store=None):
    return _monitor(spark, data_dir, "rfm_state", store)


def streaming_duplicate_line_drop(spark, data_dir, store=None):
    """Distinct rows with their copy counts; each distinct row is also
    emitted once, in the micro-batch where it first arrives."""
    return _monitor(spark, data_dir, "row_copies", store)


__all__ = [
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
]
