"""Taking a wrongly sent export file back out of everything it was loaded into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.incremental import ModelState
from tillroll.session import checkpointed
from tillroll.sources import exports, ingest
from tillroll.sources.staging import STAGING_COLUMNS


def withdraw_file(
    spark: SparkSession, state: ModelState, raw: DataFrame, exports_store: str, file_name: str, digest: str
) -> DataFrame:
    """Withdraw the file with this name and payload digest, repaired records
    included, and report removed and updated keys and the rows left by clean table.

    The records first leave the staging history, where the ledger keeps the file
    from being loaded again, then the clean tables.  If the run stops in between,
    the next one finds the records still stored and completes it.
    """
    own = (F.col("file_name") == file_name) & (F.substring_index("digest", ingest.REPAIR_MARK, 1) == digest)
    history = ingest.staging_history(spark, exports_store, with_digest=True, with_withdrawn=True).where(~exports.loses_value())
    rows = checkpointed(history.where(own).select("file_name", "digest", *STAGING_COLUMNS))
    ingest.withdraw_file(spark, exports_store, file_name, digest)
    others = ingest.staging_history(spark, exports_store).where(~exports.loses_value())
    return state.withdraw(rows, raw.select(*STAGING_COLUMNS).unionByName(others.select(*STAGING_COLUMNS)))
