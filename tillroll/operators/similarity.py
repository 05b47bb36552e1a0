"""Products that go by nearly the same description."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

# Descriptions of up to so many words meet over several shared words at once.
SHORT_WORDS = 16
MOST_SHARED = 4


def words_in_common(least_percent: int) -> int:
    """Over how many words descriptions meet: different sets of words that are
    alike share at least share / (1 - share) of them."""
    return min(MOST_SHARED, -(-least_percent // max(100 - least_percent, 1)))


def meeting_keys(ranked: DataFrame, shared: int, least_percent: int) -> DataFrame:
    """Every choice of ``shared`` words among the rarest of each description.

    Of n words an alike description has ceil(n * share) or more.  So the ``shared``
    rarest words of both are among the n - ceil(n * share) + ``shared`` rarest.
    """
    needed = F.expr(f"size(ranked) - cast(ceil(size(ranked) * {least_percent} / 100) as int) + {shared}")
    keys = ranked.where(F.size("ranked") >= shared).select(
        "words", F.slice("ranked.word", F.lit(1), needed).alias("rare"), F.lit(0).alias("last"), F.array().cast("array<string>").alias("key")
    )
    for left in reversed(range(shared)):
        keys = keys.select("words", "rare", "key", F.explode(F.sequence(F.col("last") + 1, F.size("rare") - left)).alias("last"))
        keys = keys.withColumn("key", F.concat("key", F.array(F.element_at("rare", F.col("last")))))
    return keys.select("key", "words")


def _alike(descriptions: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of different sets of ``words`` that are alike, and their similarity."""
    each = descriptions.select("words", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = checkpointed(each.join(counts, "word").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked")))
    short = F.size("words") <= SHORT_WORDS
    # A longer description meets all that can be like it over single words.
    beside_long = F.size("words") * 100 >= (SHORT_WORDS + 1) * least_percent
    keys = meeting_keys(ranked.where(short), words_in_common(least_percent), least_percent).unionByName(meeting_keys(ranked.where(beside_long), 1, least_percent))
    first = keys.select("key", F.col("words").alias("a"))
    second = keys.select("key", F.col("words").alias("b"))
    # Descriptions of very different length cannot be alike.
    close = F.expr(f"a < b and 100 * least(size(a), size(b)) >= {least_percent} * greatest(size(a), size(b))")
    met = first.join(second, "key").where(close).withColumn("shared", F.size(F.array_intersect("a", "b")))
    either = F.size("a") + F.size("b") - F.col("shared")
    return met.where(F.col("shared") * 100 >= either * least_percent).select("a", "b", (F.col("shared") / either).alias("similarity")).distinct()


def similar_descriptions(products: DataFrame, least_percent: int = 80) -> DataFrame:
    """Pairs of stock codes whose descriptions share ``least_percent`` of their
    distinct words or more.

    Descriptions of the same words are compared once, however many products have
    them, and only meet those with which they share several of their rarest words.
    What meets is compared in full.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.upper("description"), r"(?U)\s+"), lambda word: word != "")))
    described = checkpointed(products.select("stock_code", words.alias("words")).where(F.size("words") > 0))
    alike = _alike(described.select("words").distinct(), least_percent)
    first = described.select(F.col("words").alias("a"), F.col("stock_code").alias("one"))
    second = described.select(F.col("words").alias("b"), F.col("stock_code").alias("other"))
    same = first.join(second, F.col("a") == F.col("b")).where("one < other").withColumn("similarity", F.lit(1.0))
    pairs = [pair.select("one", "other", "similarity") for pair in (same, alike.join(first, "a").join(second, "b"))]
    return reduce(DataFrame.unionByName, pairs).select(
        F.least("one", "other").alias("stock_code_a"), F.greatest("one", "other").alias("stock_code_b"), "similarity"
    )
