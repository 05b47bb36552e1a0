"""Exactly-once loading of export files into a staging history.

Store layout (all Parquet, one sub-folder per run ``run=R``):

* ``ledger``      every file offered in run R: file_id, file_name, digest.
                  Writing a run's ledger partition is that run's commit.
* ``staging``     staged records of the files first loaded in run R.
* ``quarantine``  rejected records and workbooks of those files.

A run loads only files whose (name, digest) no earlier committed run has
seen.  Its staging and quarantine partitions are written with overwrite,
then its ledger partition; readers only see runs present in the ledger.  A
run that stops midway is invisible, and the retry (which takes the same run
number) overwrites its partial output, so reruns and restarts neither lose
nor repeat a file.  Streaming ingestion uses the micro-batch id as the run
number, which Spark replays with the same files after a failure.

Two more folders change what readers see of committed runs:

* ``repaired``    quarantined records in repaired form, one sub-folder per run
                  that they came with.  Writing them again gives the same rows.
* ``withdrawn``   files taken back.  Their records are no longer seen, and the
                  ledger keeps them from being loaded again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed, stored
from tillroll.sources import exports, repairs
from tillroll.sources.staging import STAGING_COLUMNS
from tillroll.sources.tables import read_or_empty

# Stands between the digest of a file and the number of a record repaired in it.
REPAIR_MARK = "#"
LEDGER_SCHEMA = "file_id long, file_name string, digest string, run int"
STAGED_SCHEMA = (
    "file_id long, file_name string, digest string, record_no int, "
    + ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    + ", run int"
)
WITHDRAWN_SCHEMA = "file_name string, digest string"
QUARANTINE_SCHEMA = "file_id long, file_name string, digest string, record_no int, reason string, run int"


def ledger(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA)


def next_run(spark: SparkSession, store: str) -> int:
    latest = ledger(spark, store).agg(F.max("run")).first()[0]
    return 0 if latest is None else int(latest) + 1


def staged_exports(files: DataFrame) -> DataFrame:
    """Parse export files (already de-duplicated) into staged records and
    quarantined records: (file_id, record_no, 8 text columns) and
    (file_id, record_no, reason).  The parsed records are checkpointed once
    so both outputs come from a single parse."""
    csv_recs = checkpointed(exports.csv_records(files))
    book_recs = checkpointed(exports.workbook_records(files))
    staged = exports.staged_csv(csv_recs).unionByName(exports.staged_workbook(book_recs))
    return staged, exports.quarantine(csv_recs, book_recs)


def ingest_exports(spark: SparkSession, files: DataFrame, store: str, run: int | None = None) -> int:
    """Load the offered ``files`` that no earlier run has loaded; return the
    run number.  Files re-sent within the offer count once, under their
    smallest file_id."""
    run = next_run(spark, store) if run is None else run
    seen = ledger(spark, store).where(F.col("run") < run).select("file_name", "digest")
    offered = exports.with_digest(files).select("file_id", "file_name", "file_format", "digest", "payload")
    # Decide on the small (id, name, digest) rows.  They are stored, so that Spark
    # knows that they are small and sends them to the payloads, of which only those
    # to load are moved, for parsing.
    offered_ids = stored(offered.select("file_id", "file_name", "digest"), "offered-files")
    first = (
        offered_ids.join(seen, ["file_name", "digest"], "left_anti")
        .groupBy("file_name", "digest")
        .agg(F.min("file_id").alias("file_id"))
    )
    to_load = offered.join(first.select("file_id"), "file_id", "left_semi")
    names = first.select("file_id", "file_name", "digest")
    staged, rejected = staged_exports(to_load)
    (
        staged.join(names, "file_id")
        .select("file_id", "file_name", "digest", "record_no", *STAGING_COLUMNS)
        .write.mode("overwrite")
        .parquet(f"{store}/staging/run={run}")
    )
    (
        rejected.join(names, "file_id")
        .select("file_id", "file_name", "digest", "record_no", "reason")
        .write.mode("overwrite")
        .parquet(f"{store}/quarantine/run={run}")
    )
    offered_ids.write.mode("overwrite").parquet(f"{store}/ledger/run={run}")
    return run


def _first_ids(spark: SparkSession, store: str) -> DataFrame:
    return ledger(spark, store).groupBy("file_name", "digest").agg(F.min("file_id").alias("first_file_id"))


def _committed(spark: SparkSession, store: str, name: str, schema: str, with_withdrawn: bool = False) -> DataFrame:
    """The rows of committed runs, files withdrawn since left out."""
    runs = ledger(spark, store).select("run").distinct()
    rows = read_or_empty(spark, f"{store}/{name}", schema).join(runs, "run", "left_semi")
    if with_withdrawn:
        return rows
    withdrawn = read_or_empty(spark, f"{store}/withdrawn", WITHDRAWN_SCHEMA)
    return rows.join(withdrawn, ["file_name", "digest"], "left_anti")


def repaired_history(spark: SparkSession, store: str, with_withdrawn: bool = False) -> DataFrame:
    """Repaired records, with the digest of their file."""
    rows = _committed(spark, store, "repaired", STAGED_SCHEMA, with_withdrawn)
    return rows.join(_first_ids(spark, store), ["file_name", "digest"]).select(
        F.col("first_file_id").alias("file_id"), "file_name", "digest", "record_no", *STAGING_COLUMNS
    )


def staging_history(spark: SparkSession, store: str, with_digest: bool = False, with_withdrawn: bool = False) -> DataFrame:
    """Staged records of committed runs; file_id is the smallest id under
    which the file was ever offered.  ``with_digest`` adds the payload
    digest that identifies the file together with its name, ``with_withdrawn``
    the records of files taken back since.

    A repaired record follows beside the one received; its digest also names the
    record, as repairs are merged once each, whenever their file was."""
    extra = ["digest"] if with_digest else []
    staged = _committed(spark, store, "staging", STAGED_SCHEMA, with_withdrawn).join(_first_ids(spark, store), ["file_name", "digest"]).select(
        F.col("first_file_id").alias("file_id"), "file_name", "digest", "record_no", *STAGING_COLUMNS
    )
    mended = repaired_history(spark, store, with_withdrawn).withColumn("digest", F.concat("digest", F.lit(REPAIR_MARK), "record_no"))
    return staged.unionByName(mended).select("file_id", "file_name", *extra, "record_no", *STAGING_COLUMNS)


def quarantine_history(spark: SparkSession, store: str) -> DataFrame:
    """Rejected records of committed runs that were not repaired."""
    rejected = _committed(spark, store, "quarantine", QUARANTINE_SCHEMA)
    mended = _committed(spark, store, "repaired", STAGED_SCHEMA).select("file_name", "digest", "record_no")
    left = rejected.join(mended, ["file_name", "digest", "record_no"], "left_anti")
    return left.join(_first_ids(spark, store), ["file_name", "digest"]).select(
        F.col("first_file_id").alias("file_id"), "file_name", "record_no", "reason"
    )


def repair_records(spark: SparkSession, store: str) -> None:
    """Add the repairable records of all runs to the staging history, once each."""
    staged = read_or_empty(spark, f"{store}/staging", STAGED_SCHEMA)
    for row in ledger(spark, store).select("run").distinct().collect():  # one row a run
        mended = repairs.repaired(staged.where(F.col("run") == row.run)).drop("run")
        mended.write.mode("overwrite").parquet(f"{store}/repaired/run={row.run}")


def withdraw_file(spark: SparkSession, store: str, file_name: str, digest: str) -> None:
    """Take a file's records out of the staging history for good."""
    name = f"{digest}-{hashlib.sha256(file_name.encode()).hexdigest()}"
    row = spark.createDataFrame([(file_name, digest)], WITHDRAWN_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(f"{store}/withdrawn/file={name}")


def stream_exports(spark: SparkSession, source_dir: str, store: str, checkpoint: str, glob: str = "*.parquet"):
    """Start a stream that ingests export files arriving as Parquet files
    under ``source_dir``; each micro-batch is the store's next ingest run, so
    runs of other sources stay as they are.  A batch repeated after a failure
    loads only what was not committed.  Returns the StreamingQuery (use ``availableNow`` triggers for
    catch-up runs)."""
    schema = "file_id long, file_name string, file_format string, exported_at timestamp, payload binary"
    stream = spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(source_dir)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_exports(batch.sparkSession, batch, store)

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
