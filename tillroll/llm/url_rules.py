"""Allow and block rules for web addresses, as a sort-merge range join.

Written with its labels reversed, a host is a prefix of its subdomains, so
each rule covers one interval of the sorted addresses.  Rules and addresses
are dealt into the same key ranges, a rule into every range that its interval
touches, and each range is swept once with a stack of the rules that are open.
Ranges are cut by rows, not by host, so a host with very many pages is split.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Host, path and verdict of the standing rules.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SAMPLED_KEYS_PER_RANGE = 50

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Sorts after every character that a host may hold.
_LAST = "\U0010ffff"


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _cuts(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the table into ``ranges`` parts of similar size, from a
    random sample of about ``SAMPLED_KEYS_PER_RANGE`` keys for each."""
    wanted = ranges * SAMPLED_KEYS_PER_RANGE
    share = wanted / max(keys.count(), 1)
    sample = sorted(row[0] for row in (keys.sample(share, seed=7) if share < 1 else keys).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def _longest(path: str, open_rules: list[tuple[str, dict]]) -> tuple[str | None, str | None]:
    best = (None, None)
    for _, by_path in open_rules:  # subdomains come later and win a tie
        for length in {len(p) for p in by_path}:
            found = by_path.get(path[:length])
            if found and (best[0] is None or len(found[0]) >= len(best[0])):
                best = found
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page with its host, path, deciding rule and verdict.

    ``rules`` has the columns host, path and verdict.  A rule fits its host
    and all subdomains where the address's path starts with the rule's path;
    the longest fitting rule decides, and ``default`` where none fits.  A null
    address, or one without ``://``, has an empty host and path.  Repeated
    pages are judged each on their own, and further columns are ignored.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.coalesce(F.col("url"), F.lit(""))
    addresses = pages.select(
        F.col("page_id"),
        F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, _ADDRESS, 2).alias("path"),
        F.hex(F.xxhash64("url", "page_id")).alias("salt"),
    ).select("page_id", "host", "path", F.concat(_host_key(F.col("host")), F.lit("\0"), F.col("salt")).alias("key"))
    cuts = _cuts(addresses.select("key"), ranges)

    @F.pandas_udf(T.IntegerType())
    def range_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(cuts, k)).astype("int32")

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ranges_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: list(range(bisect_right(cuts, k), bisect_left(cuts, k + _LAST) + 1)))

    rule_rows = (
        rules.dropDuplicates(["host", "path"])
        .where("host is not null and path is not null")
        .select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict", _host_key(F.col("host")).alias("key"))
        .withColumn("range", F.explode(ranges_of("key")))
    )
    url_rows = addresses.withColumn("verdict", F.lit(None).cast("string")).withColumn("range", range_of("key"))
    dealt = (
        url_rows.withColumn("is_rule", F.lit(False))
        .unionByName(rule_rows.withColumn("is_rule", F.lit(True)))
        .repartitionByRange(ranges, "range")
        .sortWithinPartitions("range", "key")
        .select("page_id", "host", "path", "verdict", "key", "range", "is_rule")
    )

    result = T.StructType([pages.schema["page_id"], *T.StructType.fromDDL("host string, path string, rule string, verdict string").fields])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules: list[tuple[str, dict]] = []
        current = None
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(1, 7)]
            taken, hits = [], []
            for i, (host, path, verdict, key, number, is_rule) in enumerate(zip(*columns, strict=True)):
                if number != current:
                    current, open_rules = number, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if is_rule:
                    if not open_rules or open_rules[-1][0] != key:
                        open_rules.append((key, {}))
                    open_rules[-1][1][path] = (host + path, verdict)
                else:
                    taken.append(i)
                    hits.append(_longest(path, open_rules))
            kept = batch.take(pa.array(taken, type=pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    kept.column(0), kept.column(1), kept.column(2),
                    pa.array([rule for rule, _ in hits], type=pa.string()),
                    pa.array([verdict or default for _, verdict in hits], type=pa.string()),
                ],
                names=result.names,
            )

    return dealt.mapInArrow(sweep, result)
