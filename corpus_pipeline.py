"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
the last returns the pieces of the packed sequences.  Between stages the
documents are written and read again, so a stage that fails can be repeated
without its predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, packing, personal_data, quality, simhash
from tillroll.session import checkpoint_root, scratch_path
from tillroll.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts and keeps ``n_chars`` in step."""
    clean = personal_data.redact_personal_data(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", redact),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder ``sf_dir``."""
    checkpoint_root(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
