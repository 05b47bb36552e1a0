"""Distributed ranking primitives.

* ``most_frequent`` — the mode of a value per key as one aggregation.
* ``global_positions`` — exact 0-based position of every row in a total
  order, without funnelling the rows through one task.
* ``tile_of`` — the equal-count tile of a position (the NTILE rule).
* ``approximate_tiles`` — tiles from quantile summaries, no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

# Running totals are summed in about so many runs of at least so many rows.
_RUNS, _LEAST_RUN = 2_000, 10_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``div``)."""
    return F.call_function("div", a, b)


def most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-NULL ``key`` with the ``value`` found on most rows.

    NULL is a candidate value like any other.  Ties go to the smallest value
    in binary order, and NULL loses every tie.  Counting (key, value) pairs
    first gives map-side partial aggregation, so a key holding a large share
    of the rows never reaches one task as raw rows; the winner is then the
    minimum of (−count, is-NULL, value) per key, a second small aggregation
    instead of a sort.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    best = counts.groupBy(key).agg(
        F.min(
            F.struct(
                (-F.col("_rows")).alias("neg_rows"),
                F.col(value).isNull().alias("is_null"),
                F.col(value).alias("value"),
            )
        ).alias("_best")
    )
    return best.select(F.col(key), F.col("_best.value").alias(value))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "_position",
    count_col: str | None = None,
    num_partitions: int | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Attach the exact 0-based position of each row in ``order``.

    The order should be total (end with a unique key); rows equal on every
    order column get consecutive positions in an unspecified order.  With
    ``group_col`` (which must be the first order column) positions restart
    at 0 in every group, so several orderings can share one sort.

    Plan: range-partition on the full order (ties on the leading column are
    spread because the tie-breaker is part of the range key), sort within
    partitions, number rows inside each partition, and checkpoint so the
    sampled range bounds cannot change if a stage is recomputed.  Per
    (partition, group) row counts — a table sized by the partition count —
    give each partition's offset through running sums that are broadcast
    back.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    partition = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local_index = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    group = F.col(group_col) if group_col else F.lit(0)
    counts = tagged.groupBy(partition.alias("_pid"), group.alias("_grp")).agg(F.count(F.lit(1)).alias("_n"))
    earlier_partitions = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier_groups = Window.partitionBy("_pid").orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        "_grp",
        (
            F.coalesce(F.sum("_n").over(earlier_partitions), F.lit(0))
            - F.coalesce(F.sum("_n").over(earlier_groups), F.lit(0))
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("_grp")).alias("_total"),
    )
    joined = tagged.join(F.broadcast(offsets), (partition == F.col("_pid")) & (group == F.col("_grp")))
    out = joined.withColumn(position_col, F.col("_offset") + local_index)
    if count_col:
        out = out.withColumn(count_col, F.col("_total"))
    return out.drop("_mid", "_pid", "_grp", "_offset", "_total")


def running_totals(
    df: DataFrame, order: Sequence[Column], value: str, position_col: str, running_col: str, total_col: str
) -> DataFrame:
    """Attach the 0-based position of each row in ``order``, the exact sum of
    ``value`` up to and with the row, and the sum over all rows.

    Rows are sorted and numbered by ``global_positions``, cut into runs of
    consecutive positions, and summed within their runs; the sums of earlier
    runs, a table of at most a few thousand rows, are added to them.
    """
    ranked = global_positions(df, order, position_col, count_col="_rows")
    run = _div(F.col(position_col), F.greatest(_div(F.col("_rows"), F.lit(_RUNS)), F.lit(_LEAST_RUN)))
    ranked = ranked.withColumn("_run", run).drop("_rows")
    sums = ranked.groupBy("_run").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_sum").over(Window.partitionBy()).alias(total_col)
    )
    within = Window.partitionBy("_run").orderBy(position_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranked.withColumn("_within", F.sum(value).over(within)).join(F.broadcast(sums), "_run")
    return out.withColumn(running_col, F.col("_earlier") + F.col("_within")).drop("_run", "_earlier", "_within")


def tile_of(position, total, tiles: int = 5) -> Column:
    """Equal-count tile (1-based) of a 0-based position among ``total`` rows.

    With q = total div tiles, r = total mod tiles and c = r·(q+1), the first
    r tiles hold q+1 rows and the rest q: tile = i div (q+1) + 1 when i < c,
    else r + (i − c) div q + 1.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    div = _div
    q = div(n, F.lit(tiles))
    r = (n % tiles).cast("long")
    c = r * (q + 1)
    first = div(i, q + 1) + 1
    rest = r + div(i - c, F.when(q > 0, q)) + 1
    return F.when(i < c, first).otherwise(rest).cast("int")


def exact_tiles(df: DataFrame, order: Sequence[Column], tile_col: str, tiles: int = 5) -> DataFrame:
    """Attach the equal-count tile of every row in ``order``."""
    ranked = global_positions(df, order, position_col="_i", count_col="_N")
    return ranked.withColumn(tile_col, tile_of("_i", "_N", tiles)).drop("_i", "_N")


def stacked_tiles(
    df: DataFrame,
    id_col: str,
    specs: Sequence[tuple[str, Column, bool]],
    tiles: int = 5,
    value_type: str = "decimal(38,6)",
) -> DataFrame:
    """Several equal-count tiles of the same rows from one range sort.

    ``specs`` lists (tile column, value, descending); every tile orders the
    rows by its value, ties by ``id_col`` ascending.  The rows are stacked
    once per spec with a common value type, positioned in a single
    distributed sort grouped by spec, and pivoted back to one row per id.
    """
    parts = []
    for index, (_name, value, descending) in enumerate(specs):
        v = value.cast(value_type)
        parts.append(df.select(F.lit(index).alias("_spec"), (-v if descending else v).alias("_value"), id_col))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    order = [F.asc("_spec"), F.asc("_value"), F.asc(id_col)]
    ranked = global_positions(stacked, order, position_col="_i", count_col="_N", group_col="_spec")
    tiled = ranked.select(id_col, "_spec", tile_of("_i", "_N", tiles).alias("_tile"))
    return tiled.groupBy(id_col).agg(
        *[F.max(F.when(F.col("_spec") == index, F.col("_tile"))).alias(name) for index, (name, _v, _d) in enumerate(specs)]
    )


def approximate_tiles(
    df: DataFrame, id_col: str, specs: Sequence[tuple[str, str]], tiles: int = 5, accuracy: int = 10_000
) -> DataFrame:
    """Tiles for each (tile column, value column), with no global sort of ``df``.

    Every row feeds mergeable quantile summaries: one of the values, which
    gives the value at each tile start, and one of the ids that share that
    value, which splits the tie in the ids' text order.  A row can be off by one
    tile only where its exact position is within about ``1 / accuracy`` of the
    table from a tile start.
    """
    total = df.count()
    size, larger = divmod(total, tiles)
    starts = [t * size + min(t, larger) for t in range(1, tiles)]
    starts = [start for start in starts if start < total]
    if not starts:
        return df.select("*", *[F.lit(1).alias(name) for name, _ in specs])
    shares = [(start + 0.5) / total for start in starts]
    values = {name: F.col(column).cast("double") for name, column in specs}
    found = df.agg(*[F.percentile_approx(value, shares, accuracy).alias(name) for name, value in values.items()]).first()
    cuts = [(name, start, cut) for name in values for start, cut in zip(starts, found[name])]
    counts = df.agg(
        *[F.count_if(values[name] < cut).alias(f"below{i}") for i, (name, _, cut) in enumerate(cuts)],
        *[F.count_if(values[name] == cut).alias(f"equal{i}") for i, (name, _, cut) in enumerate(cuts)],
    ).first()
    ties = []
    for i, (name, start, cut) in enumerate(cuts):
        equal = counts[f"equal{i}"]
        ties.append((values[name] == cut, min(max(start - counts[f"below{i}"], 0), equal - 1), equal))
    first_ids = _ids_at(df, id_col, ties, max(total // accuracy, 1), accuracy)
    tile = {name: F.lit(1) for name in values}
    for (name, _, cut), first_id in zip(cuts, first_ids):
        reached = (values[name] > cut) | ((values[name] == cut) & (F.col(id_col).cast("string").cast("binary") >= F.lit(first_id)))
        tile[name] = tile[name] + reached.cast("int")
    return df.select("*", *[column.alias(name) for name, column in tile.items()])


_SLICE = 6  # bytes of an id that a summary keeps exactly, as it stores doubles


def _ids_at(df: DataFrame, id_col: str, ties: Sequence[tuple[Column, int, int]], tolerance: int, accuracy: int) -> list[bytes]:
    """For each (condition, place, count) about the ``place``-th id, in byte
    order, of the ``count`` rows that meet the condition.

    Ids are compared a slice at a time: a summary finds the slice at the place,
    and only rows that share it go on to the next, until few enough are left.
    """
    found = [b"" for _ in ties]
    left = dict(enumerate(ties))
    position = 1
    while left:
        part_of_id = F.substring(F.col(id_col).cast("string").cast("binary"), position, _SLICE)
        number = F.conv(F.rpad(F.hex(part_of_id), 2 * _SLICE, "0"), 16, 10).cast("long")
        slices = df.agg(
            *[F.percentile_approx(F.when(rows, number), (place + 0.5) / count, accuracy).alias(f"s{i}") for i, (rows, place, count) in left.items()]
        ).first()
        counted = df.agg(
            *[F.count_if(rows & (number < slices[f"s{i}"])).alias(f"below{i}") for i, (rows, _, _) in left.items()],
            *[F.count_if(rows & (number == slices[f"s{i}"])).alias(f"equal{i}") for i, (rows, _, _) in left.items()],
        ).first()
        for i, (rows, place, _) in list(left.items()):
            part = int(slices[f"s{i}"]).to_bytes(_SLICE, "big")
            found[i] += part.rstrip(b"\0")
            equal = counted[f"equal{i}"]
            if equal <= tolerance or part.endswith(b"\0"):
                del left[i]
            else:
                left[i] = (rows & (number == slices[f"s{i}"]), min(max(place - counted[f"below{i}"], 0), equal - 1), equal)
        position += _SLICE
    return found
