"""Near-duplicate documents by SimHash and multi-index hashing.

Two 64-bit fingerprints that differ in at most two bits differ in at most one
bit of their lower or of their upper half.  Each half is therefore a table: a
fingerprint looks up its own half and all halves one bit away, and whatever it
finds is compared in full.  Copies share a fingerprint and are handled as one,
and a fingerprint has at most 2080 others within two bits, so the number of
links follows the number of distinct fingerprints, never that of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import annotate
from tillroll.session import stored

SHINGLE_WORDS = 3
MOST_DIFFERING_BITS = 2
SEED = 42
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes whose bits are set where over half of the shingles' hashes
    have theirs set; zero for a text without words."""
    words = text.encode("utf-8").lower().split()
    shingles = max(len(words) - width + 1, min(len(words), 1))
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, shingles, _HASHES_AT_ONCE):
        part = words[start : min(start + _HASHES_AT_ONCE, shingles) + width - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([digest(shingle, SEED) for shingle in joined], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > shingles).tobytes()


def _fingerprints() -> Callable[[Iterator[str]], Iterable[tuple]]:
    return lambda texts: ((int.from_bytes(fingerprint(text), "big", signed=True),) for text in texts)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct 64-bit numbers ``bits`` that differ in one
    or two bits; a pair may appear in either order and more than once."""
    halves = prints.select(
        "bits", F.posexplode(F.array(F.expr("bits & 4294967295"), F.shiftrightunsigned("bits", 32))).alias("half", "value")
    )
    # Of two halves that differ in one bit, the one without the bit looks for
    # the other; so only unset bits are tried.
    lookups = halves.select(
        F.col("bits").alias("a"), "half",
        F.explode(F.expr("array_distinct(concat(array(value), transform(sequence(0, 31), i -> value | shiftleft(1L, i))))")).alias("value"),
    )
    return lookups.join(halves.withColumnRenamed("bits", "b"), ["half", "value"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_DIFFERING_BITS)
    ).select("a", "b")


def connected(pairs: DataFrame) -> DataFrame:
    """(a, b) with b the smallest number connected to a, for every a that is
    not itself the smallest.

    Alternates two steps until nothing changes: each number hands its larger
    neighbours, then its smaller ones, to the smallest of all.  Both keep what
    is connected and flatten long chains in few rounds.
    """
    edges = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == seen:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            edges.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smallest.withColumnRenamed("low", "b")).distinct().checkpoint()
        )


def _grouped(documents: DataFrame) -> DataFrame:
    """Each row's id, hash of its text and fingerprint ``bits``, with the ``root``
    fingerprint and the smallest id of its group."""
    marked = annotate(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), _fingerprints, "bits long", keep=("doc_id", "text_hash")
    )
    marked = stored(marked, "fingerprints")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    roots = connected(close_fingerprints(prints.select("bits"))).select(F.col("a").alias("bits"), F.col("b").alias("root"))
    rooted = prints.join(roots, "bits", "left").select("bits", "least_id", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("bits", "root", "component_id"), "bits")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with its fingerprint and group.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints of at most two differing bits.  Null and empty texts
    have the fingerprint zero and are linked like any other; repeated rows share
    a group; null ids are never the smallest unless a group has no other; an
    empty table gives no rows, and further columns are ignored.
    """
    return _grouped(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns.

    It is the one with the smallest id, and of several with that id the one
    whose text has the smallest hash; rows without an id come last.

    Ids and hashes of the rows to drop are few beside the texts.  They are written
    first, so that Spark knows their size and sends them to the texts if they are
    small; only rows that repeat an id and a text are compared with each other.
    """
    rows = _grouped(documents).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies")).checkpoint()
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    first = first.select(F.col("root").alias("group"), "first.*")
    kept = F.expr("root = group and rows.doc_id <=> first.doc_id and rows.text_hash = first.text_hash")
    texts = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))

    def keys(chosen: DataFrame, name: str) -> DataFrame:
        return stored(chosen.select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash")), name)

    same = F.expr("id <=> key_id and hash = key_hash")
    texts = texts.join(keys(rows.alias("rows").join(first.alias("first"), kept, "left_anti"), "near-duplicates"), same, "left_anti")
    repeated = keys(rows.where("copies > 1"), "repeated-documents")
    if not repeated.isEmpty():
        once = texts.join(repeated, same, "left_semi").select("row", "id", F.col("row.text").alias("text")).dropDuplicates(["id", "text"])
        texts = texts.join(repeated, same, "left_anti").select("row").unionByName(once.select("row"))
    return texts.select("row.*")
