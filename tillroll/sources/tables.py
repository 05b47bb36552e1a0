"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet.
    Any other failure to read it is raised.  The optimizer sees that the empty
    table is empty and drops the joins with it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).where("false")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``; Catalyst prunes its columns
    and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.sources.staging import conform_staging

    return conform_staging(read_table(spark, data_dir, "raw_transactions"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a stored table's files can
    be read as a stream: the table's own folder when it is a directory of
    part files, else its parent folder restricted to the table's file."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    own_name = path.rstrip("/").split("/")[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + own_name):
        return data_dir.rstrip("/"), own_name
    return path, "*.parquet"
