"""Jobs over a data folder that holds documents, pages and their companions.

Each takes ``(spark, data_dir)`` and returns a DataFrame over its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    collocations,
    compression,
    decontamination,
    html_blocks,
    licenses,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    url_rules,
    web_archive,
)
from tillroll.session import scratch_path
from tillroll.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_blocks.extract_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontamination.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license wording in every document."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and compressibility verdict of every document."""
    return compression.compression_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standing address rules on every page."""
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every page is stored in a web archive, as read back from it."""
    return web_archive.archive_pages(read_table(spark, data_dir, "pages"), scratch_path(spark, "web-archive"))
