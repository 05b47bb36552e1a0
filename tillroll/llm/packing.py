"""Packing tokenised documents into training sequences of fixed length.

Each partition packs its own documents by best fit and emits the sequences
that are nearly full.  The underfull ones go on as single items: rounds of
fewer, larger groups pack them again, until one group is left or a round
saves no sequence.  Only descriptions of pieces move between tasks, never ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.session import stored

SEQUENCE_TOKENS = 2048
# A sequence with at most this many free places is done.
NEARLY_FULL = 8
# Underfull sequences that one task packs in a later round.
ITEMS_PER_TASK = 20_000

# Separates words, numbers, punctuation and white space before merging pairs.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = "<|endoftext|>"
# White space runs this long are taken out before the pattern sees them, as it
# cannot match a run of several hundred thousand characters.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_CACHED_CHUNKS = 200_000


class TokenIds(dict):
    """Ids of texts, as little-endian 32-bit numbers.

    Tokens never span a single space between two characters that are not white
    space, so texts are encoded chunk by chunk and frequent chunks are kept.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END: len(ranks)}
        )

    def _encoded(self, text: str) -> bytes:
        ids, position = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The last space belongs to the word that follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(_END, run.end()))
            ids += self._short(text[position : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            position = end
        ids += self._short(text[position:])
        return pack(f"<{len(ids)}I", *ids)

    def _short(self, text: str) -> list[int]:
        """Ids of a text without very long white space."""
        return self._encoding.encode(text, allowed_special={_END}) if _END in text else self._encoding.encode_ordinary(text)

    def __missing__(self, chunk: str) -> bytes | None:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        ids = self._encoded(" " + chunk)
        if len(self) < _CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and first and not first[-1].isspace():
            chunks = list(map(self.__getitem__, rest))
            if None not in chunks:
                return self._encoded(first) + b"".join(chunks)
        return self._encoded(text)


@lru_cache(maxsize=1)
def _token_ids(vocabulary: str) -> TokenIds:
    """One per Python worker: the vocabulary is slow to load."""
    return TokenIds(vocabulary)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each bin: longest first, each into the fullest bin that
    still has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a bin has room for exactly r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        room -= length
        if room:
            by_room[room].append(number)
            rooms |= 1 << room
    return bins


def _pieces(identity: object, ids: bytes, capacity: int) -> Iterator[dict]:
    """A document's pieces; only the first may be shorter than ``capacity``."""
    total = len(ids) // 4
    start, number = 0, 0
    while start < total:
        length = (total - start - 1) % capacity + 1 if number == 0 else capacity
        yield {
            "doc_id": identity, "piece": number, "start": start, "length": length,
            "ids_crc32": crc32(ids[4 * start : 4 * (start + length)]), "offset": 0,
        }
        start, number = start + length, number + 1


def _emit(items: list[tuple[int, list[dict]]], capacity: int, turn: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Packs the items, each a length and its pieces, and yields the sequences."""
    base = (turn << 52) | (TaskContext.get().partitionId() << 28)
    rows = []
    for number, members in enumerate(best_fit([length for length, _ in items], capacity)):
        filled, pieces = 0, []
        for member in members:
            for piece in items[member][1]:
                piece["offset"] += filled
                pieces.append(piece)
            filled += items[member][0]
        rows.append({"sequence_id": base | number, "filled": filled, "pieces": pieces})
        if len(rows) == 5000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document, with its sequence and offset there.

    A document's ids end with id 0.  Only documents longer than ``capacity``
    are cut, into full pieces after a first one that may be shorter.  A null or
    empty text is a document of that one id; repeated rows are packed each on
    their own; an empty table gives no rows, and further columns are ignored.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every executor and
    defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = documents.select("doc_id", "text")
    identity = T.StructField("doc_id", source.schema["doc_id"].dataType)
    piece = T.StructType([identity, *T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long, offset long").fields])
    schema = T.StructType([*T.StructType.fromDDL("sequence_id long, filled int").fields, T.StructField("pieces", T.ArrayType(piece))])
    arrow = to_arrow_schema(schema)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _token_ids(vocabulary)
        items = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = ids.of(text.as_py() or "") + b"\0\0\0\0"
                items.extend((x["length"], [x]) for x in _pieces(doc_id.as_py(), found, capacity))
        ids.clear()
        yield from _emit(items, capacity, 0, arrow)

    def again(turn: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = [(row["filled"], row["pieces"]) for batch in batches for row in batch.to_pylist()]
            yield from _emit(items, capacity, turn, arrow)

        return merge

    full = F.col("filled") >= capacity - NEARLY_FULL
    packed = stored(source.mapInArrow(first, schema), "packed-0")
    done, turn = [packed.where(full)], 0
    underfull = packed.where(~full)
    count = underfull.count()
    while count:
        turn += 1
        tasks = -(-count // ITEMS_PER_TASK)
        packed = stored(underfull.repartition(tasks).mapInArrow(again(turn), schema), f"packed-{turn}")
        done.append(packed.where(full))
        underfull = packed.where(~full)
        before, count = count, underfull.count()
        if tasks == 1 or count == before:
            done.append(underfull)
            break
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
