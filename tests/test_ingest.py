"""Exactly-once loading of export files, in batches and as a stream.
Payloads are made up for the tests."""

import datetime

from tillroll.sources import ingest

FILE_SCHEMA = "file_id long, file_name string, file_format string, exported_at timestamp, payload binary"
WHEN = datetime.datetime(2025, 1, 1, 10, 0)


def payload(invoice, lines):
    return "".join(
        f"{invoice},{300000 + i},ITEM {i},{i + 1},2024-12-20 10:00:00,1.50,2100001,UK\n" for i in range(lines)
    ).encode()


def offer(spark, rows):
    return spark.createDataFrame([(i, n, "csv", WHEN, p) for i, n, p in rows], FILE_SCHEMA)


def staged_keys(spark, store):
    return sorted((r.file_id, r.file_name, r.record_no) for r in ingest.staging_history(spark, store).collect())


def test_reruns_and_resent_files_load_once(spark, tmp_path):
    store = str(tmp_path / "store")
    a, b = payload("7800001", 3), payload("7800002", 2)
    ingest.ingest_exports(spark, offer(spark, [(1, "a.csv", a)]), store)
    ingest.ingest_exports(spark, offer(spark, [(1, "a.csv", a), (2, "b.csv", b)]), store)
    ingest.ingest_exports(spark, offer(spark, [(7, "a.csv", a)]), store)
    ingest.ingest_exports(spark, offer(spark, [(1, "a.csv", a), (2, "b.csv", b)]), store)
    assert staged_keys(spark, store) == [(1, "a.csv", 1), (1, "a.csv", 2), (1, "a.csv", 3), (2, "b.csv", 1), (2, "b.csv", 2)]


def test_late_copy_with_smaller_id_takes_over_the_id(spark, tmp_path):
    store = str(tmp_path / "store")
    a = payload("7800001", 2)
    ingest.ingest_exports(spark, offer(spark, [(9, "a.csv", a)]), store)
    ingest.ingest_exports(spark, offer(spark, [(4, "a.csv", a)]), store)
    assert staged_keys(spark, store) == [(4, "a.csv", 1), (4, "a.csv", 2)]


def test_same_name_different_payload_is_another_file(spark, tmp_path):
    store = str(tmp_path / "store")
    ingest.ingest_exports(spark, offer(spark, [(1, "a.csv", payload("7800001", 1)), (2, "a.csv", payload("7800002", 1))]), store)
    assert staged_keys(spark, store) == [(1, "a.csv", 1), (2, "a.csv", 1)]


def test_an_interrupted_run_is_invisible_and_its_retry_does_not_duplicate(spark, tmp_path):
    store = str(tmp_path / "store")
    a, b = payload("7800001", 2), payload("7800002", 2)
    ingest.ingest_exports(spark, offer(spark, [(1, "a.csv", a)]), store)
    # Simulate a run that wrote its staging partition and stopped before committing.
    interrupted = offer(spark, [(2, "b.csv", b)])
    staged, _ = ingest.staged_exports(ingest.exports.with_digest(interrupted))
    run = ingest.next_run(spark, store)
    staged.withColumn("file_name", ingest.F.lit("b.csv")).withColumn("digest", ingest.F.lit("x")).select(
        "file_id", "file_name", "digest", "record_no", *ingest.STAGING_COLUMNS
    ).write.parquet(f"{store}/staging/run={run}")
    assert [k[1] for k in staged_keys(spark, store)] == ["a.csv", "a.csv"]
    ingest.ingest_exports(spark, offer(spark, [(2, "b.csv", b)]), store)
    assert staged_keys(spark, store) == [(1, "a.csv", 1), (1, "a.csv", 2), (2, "b.csv", 1), (2, "b.csv", 2)]


def test_stream_ingest_restarts_without_losing_or_repeating(spark, tmp_path):
    source, store, checkpoint = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    offer(spark, [(2, "b.csv", payload("7800002", 2))]).write.parquet(f"{source}/part1")
    ingest.stream_exports(spark, f"{source}/part1", store, checkpoint).awaitTermination()
    # A later, out-of-order arrival with a smaller id and a re-sent copy.
    offer(spark, [(1, "a.csv", payload("7800001", 1))]).write.mode("append").parquet(f"{source}/part1")
    offer(spark, [(3, "b.csv", payload("7800002", 2))]).write.mode("append").parquet(f"{source}/part1")
    ingest.stream_exports(spark, f"{source}/part1", store, checkpoint).awaitTermination()
    ingest.stream_exports(spark, f"{source}/part1", store, checkpoint).awaitTermination()
    assert staged_keys(spark, store) == [(1, "a.csv", 1), (2, "b.csv", 1), (2, "b.csv", 2)]
