"""Benchmark passages in training text, found through an FM-index.

The words of each shard of documents are indexed by their Burrows-Wheeler
transform, with ranks answered by a wavelet matrix.  All test phrases are then
searched backwards together, and their occurrences located through sampled
suffix positions.  The benchmark goes to the documents, never the reverse:
no text is shuffled, and a shard is bounded by ``SHARD_WORDS``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import merged, plain_words

WINDOW = 13
SHARD_WORDS = 1_000_000
# Distance between the text positions kept for locating occurrences.
SAMPLING = 8
# Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARACTERS = 8_000_000


class WaveletMatrix:
    """Answers how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self._levels = []
        for bit in reversed(range(max(int(largest).bit_length(), 1))):
            ones = symbols >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self._levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        start = np.zeros_like(positions)
        for bit, before, zeros in self._levels:
            one = (symbols >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            positions = np.where(one, zeros + before[positions], positions - before[positions])
        return positions - start


def suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until none tie."""
    n, width = len(ranks), 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - width] = ranks[width:] + 1
        keys = ranks * (max(n, int(ranks.max()) + 1) + 1) + following
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if ranks[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Index of runs of symbols (1 and up), each followed by a 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        ends = symbols == 0
        # Every run end is a symbol of its own, so that no match crosses it.
        order = suffix_array(np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()))
        self._last = symbols[order - 1]
        largest = int(symbols.max())
        self._first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self._ranks = WaveletMatrix(self._last, largest)
        # Positions after a run end are kept too: a 0 cannot be stepped over.
        kept = (order % SAMPLING == 0) | (self._last == 0)
        self._kept = np.where(kept, order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence of the rows of
        ``phrases``, which are of one length."""
        known = phrases.max(axis=1) < len(self._first) - 1
        numbers = np.flatnonzero(known)
        phrases = phrases[known]
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self._last), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[:, column]
            low = self._first[symbols] + self._ranks.rank(symbols, low)
            high = self._first[symbols] + self._ranks.rank(symbols, high)
            open_ = low < high
            numbers, phrases, low, high = numbers[open_], phrases[open_], low[open_], high[open_]
        count = high - low
        numbers = np.repeat(numbers, count)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        places = np.full(len(rows), -1, dtype=np.int64)
        todo, steps = np.arange(len(rows)), 0
        while len(todo):
            at = self._kept[rows]
            done = at >= 0
            places[todo[done]] = at[done] + steps
            todo, rows = todo[~done], rows[~done]
            symbols = self._last[rows]
            rows = self._first[symbols] + self._ranks.rank(symbols, rows)
            steps += 1
        return numbers, places


def phrases_of(text: str | None, width: int = WINDOW) -> set[tuple[bytes, ...]]:
    """The windows of ``width`` words, or all words of a shorter text."""
    words = plain_words(text or "")
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


class PhraseSearch:
    """The phrases of a block of benchmark items, and their search in texts."""

    def __init__(self, items: list[tuple[object, str | None]]) -> None:
        owners: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
        for item, text in items:
            for phrase in phrases_of(text):
                owners[phrase].append(str(item))
        self.number = {word: n for n, word in enumerate(sorted({w for p in owners for w in p}), start=1)}
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        # For each length, the items of each phrase and the phrases as word numbers.
        self.groups = [
            ([owners[p] for p in group], np.array([[self.number[w] for w in p] for p in group], dtype=np.int32))
            for group in by_length.values()
        ]
        self.shortest = min(by_length, default=0)

    def shard(self, texts: list[np.ndarray]) -> list[tuple[list, set[str]]]:
        """For each text, as word numbers, its merged hit spans and the items hit."""
        found = [([], set()) for _ in texts]
        if not self.groups or not texts:
            return found
        # A phrase stands within a run of benchmark words; only such runs of
        # at least the shortest phrase's length enter the index.
        symbols = np.concatenate([x for text in texts for x in (text, np.zeros(1, dtype=np.int32))])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols != 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        starts, lengths = starts[long], (ends - starts)[long]
        if not len(starts):
            return found
        offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths + 1)
        index = FMIndex(symbols[source])
        text_starts = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
        hits = np.zeros(len(symbols) + 1, dtype=np.int64)
        for items, phrases in self.groups:
            numbers, places = index.find(phrases)
            places = source[places]
            np.add.at(hits, places, 1)
            np.add.at(hits, places + phrases.shape[1], -1)
            owners = np.searchsorted(text_starts, places, side="right") - 1
            for owner, number in np.unique(np.column_stack([owners, numbers]), axis=0).tolist():
                found[owner][1].update(items[number])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hits) > 0, [0]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            owner = int(np.searchsorted(text_starts, start, side="right")) - 1
            found[owner][0].append((start - int(text_starts[owner]), end - int(text_starts[owner])))
        return found

    def search(self, texts: Iterator[str]) -> Iterator[tuple[int, list, set[str]]]:
        """(number of words, hit spans, items hit) of each text, shard by shard."""
        shard: list[np.ndarray] = []
        size, number = 0, self.number.get
        for text in texts:
            words = plain_words(text)
            shard.append(np.fromiter((number(w, 0) for w in words), dtype=np.int32, count=len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                yield from ((len(t), *f) for t, f in zip(shard, self.shard(shard), strict=True))
                shard, size = [], 0
        yield from ((len(t), *f) for t, f in zip(shard, self.shard(shard), strict=True))


def _blocks(benchmark: DataFrame) -> Iterator[PhraseSearch]:
    """The benchmark in blocks of bounded size, read one after the other."""
    block, size = [], 0
    for item, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if size >= BLOCK_CHARACTERS:
            yield PhraseSearch(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield PhraseSearch(block)


def _adding(block: PhraseSearch, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds a block's finds to (row, n_words, spans, items)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(0).flatten()[text])
            counts, spans, items = [], [], []
            earlier = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            for (n_words, found, hit), (spans_before, items_before) in zip(block.search(texts), earlier, strict=True):
                counts.append(n_words)
                joined = merged([*((x["start"], x["end"]) for x in spans_before), *found])
                spans.append([{"start": start, "end": end} for start, end in joined])
                items.append(sorted(hit.union(items_before)))
            columns = [pa.array(c, type=batch.schema.field(i).type) for i, c in enumerate((counts, spans, items), start=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=batch.schema.names)

    return run


def _overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document as ``row``, with the number of its words, the merged spans
    of its benchmark passages, their length and the ids of their items.

    A pass over the documents holds one block of the benchmark, whatever the
    size of either; most benchmarks are a single block.
    """
    found = documents.select(
        F.struct("*").alias("row"), F.expr("0L").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for turn, block in enumerate(_blocks(benchmark)):
        if turn:
            found = found.checkpoint()
        found = found.mapInArrow(_adding(block, documents.columns.index("text")), found.schema)
    length = F.aggregate("spans", F.expr("0L"), lambda total, x: total + x["end"] - x["start"])
    return found.withColumn("n_hit", length).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the benchmark passages that it repeats.

    A passage is any 13 consecutive words of an item, or all words of a shorter
    one.  ``spans`` holds the words to remove, merged; ``contaminated`` marks
    documents of which they are a twentieth or more.  A null or empty text has
    no words and is clean, as is everything beside an empty benchmark; items
    with null or repeated ids count by their id as text; repeated documents are
    searched each on their own, and further columns are ignored.
    """
    return _overlap(documents.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    return _overlap(documents, benchmark).where("not contaminated").select("row.*")
