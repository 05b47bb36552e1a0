"""Continuously maintained views of the export, read as a stream.

None of these aggregations drops late rows: they keep state without a
watermark.  Their keys are months or days (bounded by the calendar) or
customers, invoices and distinct rows, whose state lives in the
distributed state store (RocksDB on a cluster).  Results go to a keyed
changelog (``tillroll.streaming.sinks``); a restart resumes from the
checkpoint, and a replayed micro-batch overwrites its own output, so
nothing is counted twice.

Distinct counts are not streaming aggregates in Spark, so monitors that
need them keep state per (key, invoice) and aggregate the small state
table when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of, month_start, year_month_text
from tillroll.functions.money import round2
from tillroll.operators.cleaning import has_positive_price, is_cancellation, is_kept, require_parsable, typed
from tillroll.sources.staging import STAGING_COLUMNS, STAGING_SCHEMA
from tillroll.streaming.sinks import compact, current_state, run_update_stream


def export_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """The staging rows of Parquet files under ``source_dir`` as a stream,
    a fixed number of files per micro-batch."""
    return (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _strict(stream: DataFrame) -> DataFrame:
    return typed(require_parsable(stream, quantity=True, price=True, timestamp=True))


def _qualifying(stream: DataFrame) -> DataFrame:
    return _strict(stream).where(
        is_kept() & F.col("customer_id").isNotNull() & (F.col("qty") > 0) & has_positive_price()
    )


# ---- monthly revenue -------------------------------------------------------

MONTHLY_STATE = "month date, lines long, units long, revenue decimal(38,6)"


def monthly_revenue_updates(stream: DataFrame) -> DataFrame:
    rows = _qualifying(stream)
    return rows.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("long").alias("units"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,6)").alias("revenue"),
    )


def monthly_revenue_view(state: DataFrame) -> DataFrame:
    return state.select("month", "lines", "units", round2("revenue").alias("revenue"))


# ---- cancellations per day -------------------------------------------------

CANCELLATION_STATE = "day date, invoice_no string, lines long, value decimal(38,6)"


def cancellation_updates(stream: DataFrame) -> DataFrame:
    rows = _strict(stream).where(is_cancellation())
    return rows.groupBy(day_of("ts").alias("day"), "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(-F.col("qty") * F.col("price")).cast("decimal(38,6)").alias("value"),
    )


def cancellation_view(state: DataFrame) -> DataFrame:
    per_day = state.groupBy("day").agg(
        F.sum("lines").cast("long").alias("cancelled_lines"),
        F.count(F.lit(1)).alias("cancelled_invoices"),
        F.sum("value").alias("_value"),
    )
    return per_day.select("day", "cancelled_lines", "cancelled_invoices", round2("_value").alias("cancelled_value"))


# ---- first purchase per customer -------------------------------------------

FIRST_PURCHASE_STATE = "customer_id string, first_purchase_at timestamp_ntz, first_invoice_no string"


def first_purchase_updates(stream: DataFrame) -> DataFrame:
    """Customers whose rows all lack a date have no first purchase yet."""
    rows = _strict(stream).where(is_kept() & F.col("customer_id").isNotNull())
    dated = F.when(F.col("ts").isNotNull(), F.struct("ts", "invoice_no"))
    first = rows.groupBy("customer_id").agg(F.min(dated).alias("_first"))
    return first.select(
        "customer_id",
        F.col("_first.ts").alias("first_purchase_at"),
        F.col("_first.invoice_no").alias("first_invoice_no"),
    )


def first_purchase_view(state: DataFrame) -> DataFrame:
    return state.withColumn("cohort", year_month_text("first_purchase_at"))


# ---- distinct rows ---------------------------------------------------------

ROW_COPIES_STATE = ", ".join(f"{c} string" for c in STAGING_COLUMNS) + ", copies long"


def row_copies_updates(stream: DataFrame) -> DataFrame:
    """Copies per distinct row, with the micro-batch times at which the
    row was first and last seen (a row is new in the batch where both are
    equal).  Counting is partially aggregated before the shuffle, so even a
    row with a large share of copies never reaches one task in bulk."""
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(*STAGING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )


def distinct_row_writer(changelog: str):
    """Write each micro-batch's copy counts to the changelog, marking the rows
    first seen in that batch; a replayed batch overwrites its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        is_new = (F.col("_first_seen") == F.col("_last_seen")).alias("is_new")
        batch.select(*STAGING_COLUMNS, "copies", is_new).write.mode("overwrite").parquet(f"{changelog}/batch={int(batch_id)}")

    return write


# ---- running RFM state -----------------------------------------------------

RFM_STATE = "customer_id string, invoice_no string, last_purchase_at timestamp_ntz, amount decimal(38,2)"


def rfm_state_updates(stream: DataFrame) -> DataFrame:
    rows = _qualifying(stream)
    return rows.groupBy("customer_id", "invoice_no").agg(
        F.max("ts").alias("last_purchase_at"),
        F.sum(round2(F.col("qty") * F.col("price"))).cast("decimal(38,2)").alias("amount"),
    )


def rfm_state_view(state: DataFrame) -> DataFrame:
    return state.groupBy("customer_id").agg(
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").cast("decimal(38,2)").alias("amount_spent"),
    )


# ---- running the monitors --------------------------------------------------

MONITORS = {
    "monthly_revenue": (monthly_revenue_updates, ["month"], MONTHLY_STATE, monthly_revenue_view),
    "cancellations": (cancellation_updates, ["day", "invoice_no"], CANCELLATION_STATE, cancellation_view),
    "first_purchase": (first_purchase_updates, ["customer_id"], FIRST_PURCHASE_STATE, first_purchase_view),
    "row_copies": (row_copies_updates, list(STAGING_COLUMNS), ROW_COPIES_STATE, None),
    "rfm_state": (rfm_state_updates, ["customer_id", "invoice_no"], RFM_STATE, rfm_state_view),
}


def run_monitor(spark: SparkSession, name: str, stream: DataFrame, root: str):
    """Process the available input of a monitor's stream into its changelog
    under ``root`` (checkpoint included)."""
    updates, _keys, _schema, _view = MONITORS[name]
    changelog, checkpoint = f"{root}/{name}/changelog", f"{root}/{name}/checkpoint"
    if name == "row_copies":
        return run_update_stream(updates(stream), changelog, checkpoint, distinct_row_writer(changelog))
    return run_update_stream(updates(stream), changelog, checkpoint)


def compact_monitor(spark: SparkSession, name: str, root: str) -> int | None:
    """Snapshot a monitor's changelog so later reads start from it."""
    _updates, keys, schema, _view = MONITORS[name]
    return compact(spark, f"{root}/{name}/changelog", keys, schema)


def emitted_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct row once, from the batch in which row_copies first saw it."""
    log = spark.read.schema(ROW_COPIES_STATE + ", is_new boolean, batch long").parquet(f"{root}/row_copies/changelog")
    return log.where("is_new").select(*STAGING_COLUMNS)


def read_monitor(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The current result of a monitor."""
    _updates, keys, schema, view = MONITORS[name]
    state = current_state(spark, f"{root}/{name}/changelog", keys, schema)
    return view(state) if view else state


