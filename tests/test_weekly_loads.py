"""Weekly loads of made-up export files against full rebuilds."""

import csv
import datetime
import io
import os

from fixture_rows import GOLDEN_ROWS, frame
from test_incremental_merge import NEW_ROWS
from tillroll.operators import normalize
from tillroll.plans.weekly import files_by_week, weekly_loads

FILES = "file_id long, file_name string, file_format string, exported_at timestamp, payload binary"


def payload(rows):
    text = io.StringIO()
    csv.writer(text).writerows([["" if value is None else value for value in row] for row in rows])
    return text.getvalue().encode()


def tables(spark, rows):
    model = normalize.build_model(frame(spark, rows))
    keyed = {"products": model.products, "customers": model.customers, "invoices": model.invoices}
    return {name: {row[0]: tuple(row) for row in table.collect()} for name, table in keyed.items()}, model.lines.count()


def test_each_week_equals_a_rebuild(spark, tmp_path):
    monday = datetime.datetime(2025, 1, 6, 9)
    weeks = [NEW_ROWS[:4], [], NEW_ROWS[4:]]
    files = [(i, f"week{i}.csv", "csv", monday + datetime.timedelta(days=7 * i + i), payload(rows)) for i, rows in enumerate(weeks)]
    # Sent again in the last week: adds nothing.
    files.append((9, "week0.csv", "csv", monday + datetime.timedelta(days=16), files[0][4]))
    received, store = spark.createDataFrame(files, FILES), str(tmp_path / "store")
    found = sorted(map(tuple, weekly_loads(spark, frame(spark, GOLDEN_ROWS), received, store).collect()))
    expected, rows = [], list(GOLDEN_ROWS)
    before, lines = tables(spark, rows)
    for i, new in enumerate(weeks):
        rows += new
        after, more = tables(spark, rows)
        week = (monday + datetime.timedelta(days=7 * i)).date()
        for name, table in after.items():
            changed = sum(table[key] != row for key, row in before[name].items())
            expected.append((week, name, len(table) - len(before[name]), changed, len(table)))
        expected.append((week, "invoice_lines", more - lines, 0, more))
        before, lines = after, more
    assert found == sorted(expected)
    assert sorted(map(tuple, weekly_loads(spark, frame(spark, GOLDEN_ROWS), received, store).collect())) == found


def test_payloads_stay_in_place_when_files_are_sorted_into_weeks(spark, tmp_path):
    # Made-up payloads, together larger than what Spark sends to every task here.
    files = [(i, f"{i}.csv", "csv", datetime.datetime(2025, 1, 6), os.urandom(50_000)) for i in range(4)]
    spark.createDataFrame(files, FILES).write.parquet(str(tmp_path / "files"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = files_by_week(spark.read.parquet(str(tmp_path / "files")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
