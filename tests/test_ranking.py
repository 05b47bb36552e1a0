"""Distributed ranking equals the single-partition built-ins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import approximate_tiles, exact_tiles, global_positions, most_frequent, tile_of


def _rows(n, seed):
    rng = random.Random(seed)
    # Few distinct values so that ties span partitions.
    return [(f"c{i:05d}", rng.randint(0, 6), rng.choice(["a", "b", None])) for i in range(n)]


@pytest.mark.parametrize("n,parts", [(1, 2), (3, 3), (7, 4), (200, 1), (997, 8), (2000, 5)])
def test_exact_tiles_equal_ntile(spark, n, parts):
    df = spark.createDataFrame(_rows(n, n), "id string, v int, s string").repartition(parts)
    order = [F.asc("v"), F.asc("id")]
    ours = exact_tiles(df, order, "tile").select("id", "tile")
    builtin = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("tile"))
    assert sorted(ours.collect()) == sorted(builtin.collect())


def test_positions_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(500, 3), "id string, v int, s string").repartition(7)
    order = [F.desc("v"), F.asc("id")]
    got = global_positions(df, order, "pos").select("id", "pos")
    want = df.select("id", (F.row_number().over(Window.orderBy(*order)) - 1).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_tile_formula_matches_ntile_for_small_counts(spark):
    for n in range(1, 40):
        df = spark.range(n).select(F.col("id").alias("i"))
        rows = df.select("i", tile_of(F.col("i"), F.lit(n), 5).alias("t")).collect()
        ours = [r.t for r in sorted(rows)]
        want = [r.t for r in df.select("i", F.ntile(5).over(Window.orderBy("i")).alias("t")).orderBy("i").collect()]
        assert ours == want, n


def test_approximate_tiles_differ_only_near_boundaries(spark):
    n = 20000
    df = spark.createDataFrame(_rows(n, 9), "id string, v int, s string")
    exact = global_positions(df, [F.asc("v"), F.asc("id")], "pos")
    exact = exact.withColumn("t", tile_of(F.col("pos"), F.lit(n), 5)).select("id", "pos", "t")
    approx = approximate_tiles(df, "id", [("a", "v")]).select("id", "a")
    joined = exact.join(approx, "id").collect()
    starts = [k * n // 5 for k in range(1, 5)]
    assert all(abs(r.t - r.a) <= 1 for r in joined)
    off = [r for r in joined if r.t != r.a]
    assert all(min(abs(r.pos - b) for b in starts) <= 0.001 * n for r in off)


def test_approximate_tiles_of_a_small_table_are_exact(spark):
    df = spark.createDataFrame(_rows(3000, 4), "id string, v int, s string")
    exact = exact_tiles(df, [F.asc("v"), F.asc("id")], "t").select("id", "t")
    approx = approximate_tiles(df, "id", [("t", "v")]).select("id", "t")
    assert sorted(exact.collect()) == sorted(approx.collect())


def test_most_frequent_ties_and_nulls(spark):
    rows = [("k", "Y"), ("k", "X"), ("k", None), ("k", "X"), ("k", "Y"), ("k", None),
            ("m", None), ("m", None), ("m", "Z"), (None, "Q")]
    df = spark.createDataFrame(rows, "key string, value string")
    got = {r.key: r.value for r in most_frequent(df, "key", "value").collect()}
    assert got == {"k": "X", "m": None}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_stacked_tiles_equal_separate_ntiles(spark, parts):
    from tillroll.functions.ranking import stacked_tiles

    rows = [(f"c{i:04d}", i % 7, (i * 37) % 11, float((i * 13) % 5)) for i in range(403)]
    df = spark.createDataFrame(rows, "id string, a int, b int, c double").repartition(parts)
    got = stacked_tiles(df, "id", [("ta", F.col("a"), False), ("tb", F.col("b"), True), ("tc", F.col("c"), False)])
    want = df.select(
        "id",
        F.ntile(5).over(Window.orderBy(F.asc("a"), F.asc("id"))).alias("ta"),
        F.ntile(5).over(Window.orderBy(F.desc("b"), F.asc("id"))).alias("tb"),
        F.ntile(5).over(Window.orderBy(F.asc("c"), F.asc("id"))).alias("tc"),
    )
    assert sorted(got.select("id", "ta", "tb", "tc").collect()) == sorted(want.collect())
