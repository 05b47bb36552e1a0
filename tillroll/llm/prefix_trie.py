"""What conversations share from their beginnings: the trie of their turns.

Conversations are sorted by their turns and dealt to shards in that order, so a
node of the trie is a run of rows.  A shard reads its conversations as matrices of
turn ids, a band of columns at a time: sorting them and comparing each row with
the one before shows where nodes start at every depth.  Everything a node reports
is a minimum or a sum over its rows, once each row knows how many turns it shares
with its neighbours.  Nodes that reach over the border of a shard are put
together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed, scratch_path

TURNS_PER_SHARD = 1_000_000
_BAND = 16
_ID_BYTES = 16
_ROWS_AT_ONCE = 50_000
_IDS_AT_ONCE = 100_000
_NOTHING = hashlib.sha256(b"").hexdigest()

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ", ".join(
    ["conv_id long", "depth long", "parent_conv_id long", *(f"{name} long" for name in _SUMS), "ends_sha256 string"]
)
_PARTS = f"{_NODE}, opened_in long, parent_opened_in long, shard long, part long, ends string"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id: ``path``, its turns' ids one after another, and
    ``sizes``, the length of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col("turn"), turn_id.alias("id"), F.length(text).alias("size"))
    found = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        found = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(found, "conv_id", "full")
    return found.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.unhex(F.expr("array_join(transform(turns, x -> hex(x.id)), '')")), F.lit(b"")).alias("path"),
        F.coalesce(F.expr("transform(turns, x -> x.size)"), F.expr("cast(array() as array<int>)")).alias("sizes"),
    )


class _Rows:
    """The conversations of a shard in order, with what neighbours share."""

    def __init__(self, table: pa.Table) -> None:
        conv, path, sizes = (table.column(name).combine_chunks() for name in ("conv_id", "path", "sizes"))
        self.conv = conv.to_numpy().astype(np.int64)
        flat = np.frombuffer(b"".join(path.to_pylist()), ">u8").reshape(-1, 2).astype(np.uint64)
        self.lengths = np.fromiter((len(x.as_py()) // _ID_BYTES for x in path), np.int64, len(path))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.before = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy().astype(np.int64))])
        # Small numbers in the order of the ids; zero is kept for the padding.
        order = np.lexsort((flat[:, 1], flat[:, 0]))
        new = np.ones(len(flat), np.int64)
        new[1:] = (flat[order][1:] != flat[order][:-1]).any(axis=1)
        self.ids = np.zeros(len(flat), np.int64)
        self.ids[order] = np.cumsum(new)
        self._sort()
        self._compare()

    def _matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn ids from ``start`` on, a row for each conversation, padded with zeros."""
        columns = start + np.arange(_BAND)
        inside = columns < self.lengths[rows, None]
        places = np.where(inside, self.starts[rows, None] + columns, 0)
        return np.where(inside, self.ids[places] if len(self.ids) else 0, 0)

    def _sort(self) -> None:
        """Sorts by turns, then by conv_id.  Only rows that are still equal need
        their next band; ``ranks`` is the place of the first row equal so far."""
        ranks, rows = np.zeros(len(self.conv), np.int64), np.arange(len(self.conv))
        for start in count(0, _BAND):
            if not len(rows):
                break
            matrix = self._matrix(rows, start)
            order = np.lexsort((*matrix.T[::-1], ranks[rows]))
            rows, matrix = rows[order], matrix[order]
            rank = ranks[rows]
            group, new = np.ones(len(rows), bool), np.ones(len(rows), bool)
            group[1:] = rank[1:] != rank[:-1]
            new[1:] = group[1:] | (matrix[1:] != matrix[:-1]).any(axis=1)
            at = np.arange(len(rows))
            first = np.maximum.accumulate(np.where(new, at, 0))
            ranks[rows] = rank + first - np.maximum.accumulate(np.where(group, at, 0))
            alike = np.bincount(first, minlength=len(rows))[first] > 1
            rows = rows[alike & (self.lengths[rows] >= start + _BAND)]
        order = np.lexsort((self.conv, ranks))
        self.conv, self.lengths, self.starts = self.conv[order], self.lengths[order], self.starts[order]

    def _compare(self) -> None:
        """How many turns each row shares with the row before."""
        self.shared = np.zeros(len(self.conv), np.int64)
        rows = np.arange(1, len(self.conv))
        for start in count(0, _BAND):
            if not len(rows):
                break
            one, other = self._matrix(rows - 1, start), self._matrix(rows, start)
            changed = np.logical_or.accumulate((one != other) | (other == 0), axis=1)
            self.shared[rows] += (~changed).sum(axis=1)
            rows = rows[~changed[:, -1]]

    def text_before(self, turns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Code points in the first ``turns`` turns of the rows."""
        return self.before[self.starts[rows] + np.maximum(turns, 0)] - self.before[self.starts[rows]]


def _chunks(ids: np.ndarray) -> list[str]:
    return [",".join(map(str, ids[i : i + _IDS_AT_ONCE].tolist())) for i in range(0, len(ids), _IDS_AT_ONCE)]


def _nodes(rows: _Rows, shard: int, borders: dict[int, tuple[int, int]]) -> Iterator[list]:
    """The nodes of a shard by depth, as columns.  ``borders`` tells for each
    shard how many turns its first row shares with the last row before it, and
    how many with its own last row."""
    shards = sorted(borders)
    place = shards.index(shard)
    before = borders[shard][0]
    after = borders[shards[place + 1]][0] if place + 1 < len(shards) else -1
    rows.shared[0] = before
    leaves = np.append(rows.shared[1:], after) < rows.lengths

    def opened(depth: int) -> int:
        """The shard in which the node of this depth starts that reaches into this one."""
        at = place - 1
        while min(borders[shards[at]]) >= depth:
            at -= 1
        return shards[at]

    inside = np.arange(len(rows.conv))
    parent, parent_opened = np.full(len(inside), -1), np.full(len(inside), -1)
    for depth in count():
        inside = inside[rows.lengths[inside] >= depth]
        if not len(inside):
            return
        new = rows.shared[inside] < depth
        new[0] = True
        starts = np.flatnonzero(new)
        convs = np.diff(starts, append=len(inside))
        smallest = np.minimum.reduceat(rows.conv[inside], starts)
        shared, lengths = rows.shared[inside], rows.lengths[inside]
        saved = np.maximum(rows.text_before(shared, inside) - rows.text_before(np.full(len(inside), depth - 1), inside), 0)
        saved[shared < depth] = 0
        ended = np.add.reduceat((lengths == depth).astype(np.int64), starts)
        in_shard = np.full(len(starts), -1)
        if inside[0] == 0 and before >= depth:
            in_shard[0] = opened(depth)
        if inside[-1] == len(rows.conv) - 1 and after >= depth and in_shard[-1] < 0:
            in_shard[-1] = shard
        digests, ends = [], []
        for start, n, open_node in zip(inside[starts].tolist(), ended.tolist(), (in_shard >= 0).tolist(), strict=True):
            chunks = _chunks(rows.conv[start : start + n])
            ends.append(chunks if open_node else [])
            digests.append(None if open_node else hashlib.sha256(",".join(chunks).encode()).hexdigest() if n else _NOTHING)
        sums = [
            convs, np.add.reduceat(((lengths > depth) & (shared <= depth)).astype(np.int64), starts),
            np.add.reduceat(leaves[inside].astype(np.int64), starts), np.add.reduceat(saved, starts),
        ]
        tops = inside[starts]
        yield [smallest, np.full(len(starts), depth), parent[tops], *sums, digests, in_shard, parent_opened[tops], ends]
        parent[inside], parent_opened[inside] = np.repeat(smallest, convs), np.repeat(in_shard, convs)


def _batch(columns: list, depth: int, shard: int) -> pa.RecordBatch:
    """The nodes of one depth as rows of ``_PARTS``; the ids that end in a node on
    a border follow in rows of their own where they are many."""
    *values, digests, in_shard, parent_opened, ends = columns
    more = [(i, part, chunk) for i, chunks in enumerate(ends) for part, chunk in enumerate(chunks[1:], start=1)]
    at, n = [i for i, _, _ in more], len(in_shard)
    smallest, depths, parents, *sums = (np.concatenate([v, v[at]]) if more else v for v in values)
    for value in sums:
        value[n:] = 0
    opened, above = (np.concatenate([v, v[at]]) if more else v for v in (in_shard, parent_opened))
    no_parent = np.full(len(depths), depth == 0) | (above >= 0)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(smallest), pa.array(depths), pa.array(parents, mask=no_parent), *map(pa.array, sums),
            pa.array([*digests, *[None] * len(more)], pa.string()), pa.array(opened, mask=opened < 0), pa.array(above, mask=above < 0),
            pa.array(np.full(len(depths), shard)), pa.array([0] * n + [part for _, part, _ in more], pa.int64()),
            pa.array([chunks[0] if chunks else None for chunks in ends] + [chunk for _, _, chunk in more], pa.string()),
        ],
        names=[field.split()[0] for field in _PARTS.split(", ")],
    )


def _parts(borders: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if borders else None
        if table is None or not table.num_rows:
            return
        shard = table.column("shard")[0].as_py()
        waiting: list[pa.RecordBatch] = []
        for columns in _nodes(_Rows(table), shard, borders):
            waiting.append(_batch(columns, int(columns[1][0]), shard))
            if sum(batch.num_rows for batch in waiting) >= _ROWS_AT_ONCE:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def _common(one: bytes, other: bytes) -> int:
    """How many turns two paths share."""
    length = min(len(one), len(other)) // _ID_BYTES
    one, other = (np.frombuffer(path, np.uint64, 2 * length).reshape(-1, 2) for path in (one, other))
    changed = (one != other).any(axis=1)
    return int(changed.argmax()) if changed.any() else length


def _shared_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (shard, last path of the shard before, first path, last path) how
    many turns the first path shares with the one before, and with the last."""
    for batch in batches:
        paths = [(before, first, last) for before, first, last in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)]
        shared = [-1 if before is None else _common(before, first) for before, first, _ in paths]
        within = [_common(first, last) for _, first, last in paths]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int64()), pa.array(within, pa.int64())], names=["shard", "shared", "within"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of each node, which follow each other in the order of
    their shards; only one node is held at a time."""
    names = [field.split()[0] for field in _NODE.split(", ")]
    names += ["opened_in", "parent_opened_in"]
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in names])
    node, digest, any_end = None, None, False
    done: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if node is None or (row["opened_in"], row["depth"]) != (node["opened_in"], node["depth"]):
                if node is not None:
                    done.append({**node, "ends_sha256": digest.hexdigest()})
                node, digest, any_end = {name: row[name] for name in names}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in _SUMS:
                    node[name] += row[name]
            if row["ends"] is not None:
                digest.update((("," if any_end else "") + row["ends"]).encode())
                any_end = True
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if node is not None:
        yield pa.RecordBatch.from_pylist([{**node, "ends_sha256": digest.hexdigest()}], schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    conv_ids that have no turns.  A node's members are the conversations that start
    with its turns.  It reports its smallest member (``conv_id``), ``depth``, its
    parent's smallest member, its members and children, the childless nodes below
    it, the code points saved there if shared turns are kept once, and the SHA-256
    of the sorted ids of the members that end with it.

    Turns go by ``turn``, null first, and by content where it repeats.  A null role
    or text is empty, rows without a conv_id are left out, an empty table gives no
    rows, and further columns are ignored.  One conversation's turn ids, 20 bytes
    each, must fit into a task.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "turn-sequences")
    turn_sequences(turns, conversations).write.parquet(path)
    sequences = spark.read.parquet(path)
    size = sequences.agg((F.count("*") + F.coalesce(F.sum(F.size("sizes")), F.lit(0))).alias("n")).first().n
    # Kept, as the borders between shards hold only for these.
    shards = checkpointed(
        sequences.repartitionByRange(size // turns_per_shard + 1, "path", "conv_id").withColumn("shard", F.spark_partition_id().cast("long"))
    )
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(Window.orderBy("shard")).alias("before"), "first", "last")
    # Two numbers for each shard.
    borders = {row.shard: (row.shared, row.within) for row in edges.mapInArrow(_shared_turns, "shard long, shared long, within long").collect()}
    path = scratch_path(spark, "trie-parts")
    shards.mapInArrow(_parts(borders), _PARTS).write.parquet(path)
    parts = spark.read.parquet(path)

    path = scratch_path(spark, "trie-border-nodes")
    ordered = parts.where("opened_in is not null").repartition("opened_in", "depth").sortWithinPartitions("opened_in", "depth", "shard", "part")
    ordered.mapInArrow(_joined, f"{_NODE}, opened_in long, parent_opened_in long").write.parquet(path)
    on_border = spark.read.parquet(path)
    nodes = parts.where("opened_in is null").select(on_border.columns).unionByName(on_border)
    parents = on_border.select(F.col("opened_in").alias("above"), (F.col("depth") + 1).alias("below"), F.col("conv_id").alias("above_conv_id"))
    return nodes.join(parents, F.expr("parent_opened_in = above and depth = below"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), *_SUMS, "ends_sha256"
    )
