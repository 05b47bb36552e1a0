"""Streaming monitors: late rows count, restarts add nothing, and the final
state equals the batch computation."""

from decimal import Decimal as D

import pytest

from fixture_rows import GOLDEN_ROWS, frame
from tillroll.streaming import monitors

# Made-up export lines arriving in three files, the last one weeks late.
EARLY = GOLDEN_ROWS[:8]
LATER = GOLDEN_ROWS[8:16]
LATE = GOLDEN_ROWS[16:] + [GOLDEN_ROWS[0], ("C100020", "A", "MUG", "-4", "2010-12-02 09:00:00", "2.50", "11", "UK")]


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("arrivals")
    for i, rows in enumerate((EARLY, LATER, LATE)):
        frame(spark, rows).coalesce(1).write.parquet(f"{root}/src/part{i}")
    return str(root)


def test_monthly_revenue_counts_late_rows_once(spark, arrivals, tmp_path):
    root = str(tmp_path / "m")
    source = f"{arrivals}/src"
    stream = spark.readStream.schema(monitors.STAGING_SCHEMA).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(source)
    monitors.run_monitor(spark, "monthly_revenue", stream, root)
    monitors.run_monitor(spark, "monthly_revenue", stream, root)
    got = {str(r.month): (r.lines, r.units, r.revenue) for r in monitors.read_monitor(spark, "monthly_revenue", root).collect()}
    assert got["2010-12-01"] == (7, 116, D("485.00"))
    assert got["2011-03-01"] == (1, 1, D("0.00"))


def test_monitors_equal_batch_results(spark, arrivals, tmp_path):
    source = f"{arrivals}/src"
    stream = spark.readStream.schema(monitors.STAGING_SCHEMA).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(source)
    everything = frame(spark, EARLY + LATER + LATE)
    for name in ("cancellations", "first_purchase", "row_copies", "rfm_state"):
        root = str(tmp_path / name)
        monitors.run_monitor(spark, name, stream, root)
        streamed = monitors.read_monitor(spark, name, root)
        updates, keys, schema, view = monitors.MONITORS[name]
        batch = updates(everything)
        batch = view(batch) if view else batch.drop("_first_seen", "_last_seen")
        assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.select(*streamed.columns).collect())), name


def test_duplicate_rows_are_emitted_once(spark, arrivals, tmp_path):
    source = f"{arrivals}/src"
    stream = spark.readStream.schema(monitors.STAGING_SCHEMA).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(source)
    root = str(tmp_path / "d")
    monitors.run_monitor(spark, "row_copies", stream, root)
    monitors.run_monitor(spark, "row_copies", stream, root)
    emitted = monitors.emitted_distinct_rows(spark, root)
    assert emitted.count() == emitted.distinct().count() == len(set(EARLY + LATER + LATE))
    copies = {tuple(r[:8]): r.copies for r in monitors.read_monitor(spark, "row_copies", root).collect()}
    assert copies[GOLDEN_ROWS[0]] == 2


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    source, root = str(tmp_path / "src"), str(tmp_path / "c")
    frame(spark, EARLY).coalesce(1).write.parquet(f"{source}/part0")

    def stream():
        return spark.readStream.schema(monitors.STAGING_SCHEMA).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(source)

    monitors.run_monitor(spark, "monthly_revenue", stream(), root)
    before = sorted(map(repr, monitors.read_monitor(spark, "monthly_revenue", root).collect()))
    assert monitors.compact_monitor(spark, "monthly_revenue", root) is not None
    assert sorted(map(repr, monitors.read_monitor(spark, "monthly_revenue", root).collect())) == before
    frame(spark, LATER).coalesce(1).write.parquet(f"{source}/part1")
    frame(spark, LATE).coalesce(1).write.parquet(f"{source}/part2")
    monitors.run_monitor(spark, "monthly_revenue", stream(), root)
    got = {str(r.month): r.lines for r in monitors.read_monitor(spark, "monthly_revenue", root).collect()}
    assert got["2010-12-01"] == 7 and got["2011-03-01"] == 1


def test_state_is_kept_on_disk_whatever_the_session_says(spark, arrivals, tmp_path):
    stream = spark.readStream.schema(monitors.STAGING_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{arrivals}/src")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(setting, in_memory)
    try:
        query = monitors.run_monitor(spark, "row_copies", stream, str(tmp_path))
        assert spark.conf.get(setting) == in_memory
    finally:
        spark.conf.set(setting, before)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all("rocksdbPutCount" in state["customMetrics"] for state in states)
