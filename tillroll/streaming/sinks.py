"""An idempotent keyed changelog sink for update-mode streaming results.

Each micro-batch writes the rows it updated to ``<path>/batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.  The current state is the newest row per key
across batches, read with one aggregation (``max_by`` on the batch id).

``compact`` writes the current state as a snapshot covering every batch so
far (``<path>_snapshots/upto=<id>``); readers then start from the newest
snapshot and apply only later batches, so reads stop growing with the
number of micro-batches.  Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_or_empty

# State grows with the data: RocksDB keeps it on disk, with a bound on the memory
# that all its stores in a process share, and checkpoints only what changed.
_STORES = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STORES}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORES}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORES}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORES}.rocksdb.trackTotalNumberOfRows": "false",  # it looks up every key once more
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, whatever the session's
    own settings, which hold again afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")

    return write


def _latest_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame | None, int]:
    snapshots = read_or_empty(spark, f"{path}_snapshots", schema + ", upto long")
    upto = snapshots.select(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    rows = snapshots.where(F.col("upto") == upto).drop("upto").withColumn("batch", F.lit(int(upto)).cast("long"))
    return rows, int(upto)


def current_state(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Newest row per key of a changelog folder (empty when nothing ran),
    starting from its newest snapshot when there is one."""
    snapshot, upto = _latest_snapshot(spark, path, schema)
    log = read_or_empty(spark, path, schema + ", batch long").where(F.col("batch") > upto)
    if snapshot is not None:
        log = snapshot.unionByName(log)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> int | None:
    """Snapshot the current state of a changelog; returns the last batch id
    it covers (None when there is nothing to compact)."""
    upto = read_or_empty(spark, path, schema + ", batch long").select(F.max("batch")).first()[0]
    if upto is None:
        return None
    state = current_state(spark, path, keys, schema)
    state.where(F.lit(True)).write.mode("overwrite").parquet(f"{path}_snapshots/upto={int(upto)}")
    return int(upto)


def run_update_stream(aggregated: DataFrame, path: str, checkpoint: str, writer=None):
    """Run an update-mode streaming aggregation into a changelog (or a
    custom per-batch ``writer``) until the available input is processed."""
    stream = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(writer or changelog_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(aggregated.sparkSession):
        query = stream.start()
    query.awaitTermination()
    return query
