"""Loading received export files week by week, with an account of each load.

Every week is one run: its files go through the exactly-once loader, their
records are merged into the clean tables, and the changes are logged under
``runs/run_week=<Monday>``.  The log also holds the table version it accounts for,
so a run that stopped between merging and logging is accounted for by the next.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.incremental import ModelState
from tillroll.session import scratch_path, stored
from tillroll.sources import exports, ingest
from tillroll.sources.tables import read_or_empty

RUN_SCHEMA = "table_name string, inserted long, updated long, row_count long, version int, run_week date"


def files_by_week(files: DataFrame) -> DataFrame:
    """The files with the Monday of the week in which each first came; copies
    with the same name and payload share it."""
    digested = exports.with_digest(files)
    first = digested.groupBy("file_name", "digest").agg(F.min("exported_at").alias("first_at"))
    week = F.trunc(F.to_date("first_at"), "week").alias("run_week")
    # Stored, so that Spark knows that they are small and leaves the payloads in place.
    weeks = stored(first.select("file_name", "digest", week), "file-weeks")
    return digested.join(weeks, ["file_name", "digest"]).select(*files.columns, "run_week")


def load_week(spark: SparkSession, state: ModelState, files: DataFrame, store: str, week: _dt.date) -> None:
    """Load one week's files, merge them and log what changed."""
    log = read_or_empty(spark, f"{store}/runs", RUN_SCHEMA)
    last = {row.table_name: row for row in log.orderBy("run_week").collect()}  # four rows a week
    if last:
        before, since = {name: row.row_count for name, row in last.items()}, max(row.version for row in last.values())
    else:
        since = state.first_version()
        before = {row.table_name: row.row_count for row in state.row_counts(since).collect()}
    run = ingest.ingest_exports(spark, files, f"{store}/exports")
    names = ingest.ledger(spark, f"{store}/exports").where(F.col("run") == run).select("file_name", "digest").distinct()
    staged = ingest.staging_history(spark, f"{store}/exports", with_digest=True).join(names, ["file_name", "digest"], "left_semi")
    state.merge(staged.where(~exports.loses_value()))
    rows = [
        (row.table_name, row.inserted, row.updated, before[row.table_name] + row.inserted, state.version())
        for row in state.changes(since).collect()
    ]
    spark.createDataFrame(rows, RUN_SCHEMA.rsplit(",", 1)[0]).coalesce(1).write.mode("overwrite").parquet(f"{store}/runs/run_week={week}")


def weekly_loads(spark: SparkSession, raw: DataFrame, files: DataFrame, store: str) -> DataFrame:
    """Bring the store up to date with all files, a week at a time, and return one
    row per week and clean table: keys inserted and updated, and rows afterwards."""
    state = ModelState(spark, f"{store}/model")
    if state.version() is None:
        state.initialize(raw)
    done = read_or_empty(spark, f"{store}/runs", RUN_SCHEMA).select("run_week").distinct()
    # Sorted into weeks once, so that each run reads only its own files.
    received = scratch_path(spark, "received-files")
    dated = files_by_week(files).join(done, "run_week", "left_anti")
    dated.write.partitionBy("run_week").parquet(received)
    dated = spark.read.schema(dated.schema).parquet(received)
    for week in sorted(row.run_week for row in dated.select("run_week").distinct().collect()):
        load_week(spark, state, dated.where(F.col("run_week") == F.lit(week)).drop("run_week"), store, week)
    return read_or_empty(spark, f"{store}/runs", RUN_SCHEMA).select("run_week", "table_name", "inserted", "updated", "row_count")
