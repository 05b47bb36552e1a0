"""Pipelines that store and publish: refresh, migration, full batch run,
published views and dimension upserts.

Every pipeline writes into a ``TableStore`` under a root folder it is
given; publication is all-or-nothing per version (see
``tillroll.sources.storage``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE
from tillroll.operators import cohorts, normalize, products, quality, rfm, trends
from tillroll.operators.cleaning import non_cancelled_orders
from tillroll.operators.upsert import upsert_customers, upsert_products
from tillroll.sources.storage import TableStore

MODEL_TABLES = ("products", "customers", "invoices", "invoice_lines")
PUBLISHED_VIEWS = ("non_cancelled_orders", "rfm_segmented", "cohort_retention")


def model_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """The four clean tables of a staging DataFrame, lines numbered."""
    model = normalize.build_model(raw)
    return {
        "products": model.products,
        "customers": model.customers,
        "invoices": model.invoices,
        "invoice_lines": normalize.assign_line_ids(model.lines),
    }


def _counts(spark: SparkSession, store: TableStore, names, version: int, label: str = "table_name") -> DataFrame:
    """Row counts of stored tables, read back from storage, as one job."""
    parts = [
        spark.read.parquet(store.table_path(name, version)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias(label), "row_count")
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_tables(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store staging and the four clean tables as one new version, replacing
    the previous content, and report row counts read back from storage."""
    store = TableStore(spark, root)
    tables = {"staging": raw, **model_tables(raw)}
    version = store.publish(tables)
    return _counts(spark, store, list(tables), version)


def _reader(store: TableStore, version: int):
    def read(name: str) -> DataFrame:
        return store.spark.read.parquet(store.table_path(name, version))

    return read


def audit(store: TableStore, version: int) -> DataFrame:
    read = _reader(store, version)
    return quality.constraint_violations(read("products"), read("customers"), read("invoices"), read("invoice_lines"))


def audit_export(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Build the four clean tables once, as an uncommitted version of the
    store, and audit them there."""
    store = TableStore(spark, root)
    version = store.next_version()
    store.write(model_tables(raw), version)
    return audit(store, version)


def stored_model(spark: SparkSession, root: str, version: int | None = None) -> normalize.CleanModel:
    """The clean model as stored by a refresh, migration or full run: its
    newest published version by default.  Every report that takes a model runs
    on it without reading the raw export again."""
    store = TableStore(spark, root)
    version = store.latest_version() if version is None else version
    if version is None:
        raise LookupError(f"no published model in {root}")
    read = _reader(store, version)
    return normalize.CleanModel(
        products=read("products"), customers=read("customers"), invoices=read("invoices"),
        lines=read("invoice_lines").drop("line_id"),
    )


def report_frames(model: normalize.CleanModel) -> dict[str, tuple[DataFrame, Column]]:
    """The standing reports with the text that names each of their rows."""
    retention = cohorts.cohort_retention(cohorts.cohort_activity(model.invoices))
    return {
        "revenue_trend": (trends.revenue_trend(trends.monthly_revenue(model)), F.col("month")),
        "rfm_summary": (rfm.rfm_summary(rfm.rfm_segmented(model)), F.col("category")),
        "cohort_retention": (retention, F.concat("cohort", F.lit("/"), "month_number")),
        "top_products": (products.top_products(model), F.col("stock_code")),
        "merchandise_performance": (products.merchandise_performance(model), F.col("stock_code")),
    }


_NOT_MEASURES = {"month", "category", "cohort", "month_number", "stock_code", "description"}


def stored_model_reports(spark: SparkSession, root: str) -> DataFrame:
    """Writes the standing reports from the stored clean tables and returns them as
    one row for each report row and measure.

    Each report is a dataset of its own below ``reports``, replaced as a whole, so
    readers see either the earlier or the new one.
    """
    measures = []
    for name, (frame, item) in report_frames(stored_model(spark, root)).items():
        store = TableStore(spark, f"{root}/reports/{name}")
        store.publish({name: frame.withColumn("item", item)})
        stored = store.read(name)
        values = [c for c in stored.columns if c not in _NOT_MEASURES and c != "item"]
        measures.append(
            stored.select("item", *[F.col(c).cast(MONEY_TYPE).alias(c) for c in values])
            .unpivot("item", values, "measure", "value").select(F.lit(name).alias("report"), "item", "measure", "value")
        )
    return reduce(DataFrame.unionByName, measures)


def migrate_clean_model(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, bool]:
    """Build, number, audit and publish the four clean tables.

    The tables are written as a candidate version; only when the audit
    finds no violation is that version committed, otherwise the previous
    version stays current.  Returns the row counts of the built tables and
    whether they were published.
    """
    store = TableStore(spark, root)
    version = store.next_version()
    store.write(model_tables(raw), version)
    violations = audit(store, version).agg(F.sum("violations")).first()[0] or 0
    published = violations == 0
    if published:
        store.commit(MODEL_TABLES, version)
    return _counts(spark, store, MODEL_TABLES, version), published


def view_frames(raw: DataFrame, model: normalize.CleanModel | None = None) -> dict[str, DataFrame]:
    """What the views non_cancelled_orders, rfm_segmented and cohort_retention hold."""
    model = model or normalize.build_model(raw)
    return {
        "non_cancelled_orders": non_cancelled_orders(raw),
        "rfm_segmented": rfm.rfm_segmented(model),
        "cohort_retention": cohorts.cohort_retention(cohorts.cohort_activity(model.invoices)),
    }


def register_views(frames: dict[str, DataFrame]) -> None:
    """Register the frames as temporary views, replacing views of the same name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def view_counts(frames: dict[str, DataFrame], label: str = "view_name") -> DataFrame:
    parts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, frame in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_views(spark: SparkSession, raw: DataFrame) -> DataFrame:
    frames = view_frames(raw)
    register_views(frames)
    return view_counts(frames)


def full_refresh_run(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stage the export, rebuild and audit the four tables, publish them
    (all or nothing) and the three views over the stored tables, and report
    the rows of every object.  After a refused run the earlier version and
    views stay as they were, and the report counts the refused candidates."""
    store = TableStore(spark, root)
    version = store.next_version()
    store.write({"staging": raw, **model_tables(raw)}, version)
    violations = audit(store, version).agg(F.sum("violations")).first()[0] or 0
    if violations == 0:
        store.commit(("staging", *MODEL_TABLES), version)
    frames = view_frames(_reader(store, version)("staging"), stored_model(spark, root, version))
    if violations == 0:
        register_views(frames)
    tables = _counts(spark, store, ("staging", *MODEL_TABLES), version, label="object_name")
    tables = tables.withColumn(
        "object_name", F.when(F.col("object_name") == "staging", F.lit("raw_transactions")).otherwise(F.col("object_name"))
    )
    return tables.unionByName(view_counts(frames, label="object_name"))


def publish_dimension(spark: SparkSession, merged: DataFrame, root: str, name: str) -> DataFrame:
    """Atomically replace a published dimension with a merged one and return
    the merge result (with its change column) as stored."""
    store = TableStore(spark, root)
    version = store.publish({name: merged})
    return spark.read.parquet(store.table_path(name, version))


def _last_published(spark: SparkSession, first: DataFrame, root: str, name: str) -> DataFrame:
    """The dimension as the last merge left it; ``first`` before any merge."""
    store = TableStore(spark, root)
    return first if store.latest_version() is None else store.read(name).drop("change")


def merge_customers(spark, raw: DataFrame, published: DataFrame, root: str, run_time: _dt.datetime) -> DataFrame:
    published = _last_published(spark, published, root, "customers")
    merged = upsert_customers(published, normalize.build_model(raw).customers, run_time)
    return publish_dimension(spark, merged, root, "customers")


def merge_products(spark, raw: DataFrame, published: DataFrame, root: str, run_time: _dt.datetime) -> DataFrame:
    published = _last_published(spark, published, root, "products")
    merged = upsert_products(published, normalize.build_model(raw).products, run_time)
    return publish_dimension(spark, merged, root, "products")
