"""Phrases whose words stand together more often than their parts apart.

Words that follow the same words are counted in one stripe: a prefix with a
counter of its next words.  Every task makes stripes of its own texts, and Spark
adds them up element by element, so a common prefix never meets in one task.
The merged stripes hold all that the scores need: a phrase's own count is an
element of its prefix's stripe, the counts of its parts are elements of shorter
stripes, and the largest elements around it tell whether it is only a part of a
longer phrase.

Prefixes grow by one word from pass to pass.  A phrase can only be frequent if
the phrases within it are, so each pass counts no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.membership import Membership
from tillroll.session import scratch_path

LONGEST = 4
LEAST_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
# A phrase is part of a longer one that has this share of its places, in percent.
SUBSUMING_PERCENT = 80

_WORDS_AT_ONCE = 250_000
_BYTES_AT_ONCE = 1_000_000
# A-Z become a-z, tabs become spaces, and all ends of pieces become full stops.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_END = b"."
_STRIPES = "lang string, prefix string, counter map<string, long>"


def _word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, with full stops between its pieces."""
    folded, start = text.encode("utf-8").translate(_FOLDED), 0
    while start < len(folded):
        end = folded.find(_END, start + _BYTES_AT_ONCE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].replace(_END, b" . ").split()
        start = end


def _stripes(lang: str, words: list[bytes], length: int, frequent: Membership | None, table: np.ndarray) -> pa.RecordBatch:
    """One stripe for each prefix of ``length`` words."""
    coded = pa.array([*words, _END], pa.binary()).dictionary_encode()
    ids, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    end = known.index(pa.scalar(_END, pa.binary())).as_py()
    hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in known.to_pylist()] if length else [], np.uint64)
    whole = ids != end
    if length:
        places = len(ids) - length + 1
        numbers, inside = np.zeros(max(places, 0), np.uint64), np.ones(max(places, 0), bool)
        for i in range(length if places > 0 else 0):
            numbers = numbers << np.uint64(13) ^ hashes[ids[i : i + places]]
            inside &= whole[i : i + places]
        inside &= frequent.among(table, numbers)
        starts = np.flatnonzero(inside[:-1] & inside[1:])
    else:
        starts = np.flatnonzero(whole)
    prefixes = np.zeros(len(starts), np.int64)
    for i in range(length):
        prefixes = np.unique(prefixes * len(known) + ids[starts + i], return_inverse=True)[1]
    phrases, first, counts = np.unique(prefixes * len(known) + ids[starts + length], return_index=True, return_counts=True)
    stripes = np.flatnonzero(np.diff(phrases // len(known), prepend=-1))
    at = starts[first]
    texts = [known.take(pa.array(ids[at[stripes] + i])) for i in range(length)]
    prefix = pc.binary_join_element_wise(*texts, b" ") if texts else pa.array([b""] * len(stripes), pa.binary())
    counter = pa.MapArray.from_arrays(
        pa.array(np.append(stripes, len(phrases)), pa.int32()), known.take(pa.array(ids[at + length])).cast(pa.string()), pa.array(counts, pa.int64())
    )
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(stripes), pa.string()), prefix.cast(pa.string()), counter], names=["lang", "prefix", "counter"])


def next_words(documents: DataFrame, length: int, frequent: Membership | None = None) -> DataFrame:
    """The merged stripes of all prefixes of ``length`` words, one row for each
    element: lang, n, and the phrase that the prefix and next word make.  With
    ``frequent`` it leaves out elements whose first or last ``length`` words are
    not in there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.table() if frequent else np.empty(0, np.uint8)
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                words: list[bytes] = []
                for row in np.flatnonzero(langs == lang):
                    # Slices of one text meet at the full stop that starts the later one.
                    for more in _word_lists(batch.column(1)[row].as_py() or ""):
                        words += more
                        if len(words) >= _WORDS_AT_ONCE:
                            yield _stripes(lang, words, length, frequent, table)
                            words.clear()
                    words.append(_END)
                yield _stripes(lang, words, length, frequent, table)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    elements = texts.mapInArrow(count, _STRIPES).select("lang", "prefix", F.explode("counter").alias("word", "n"))
    # One short key, as this is most of what is shuffled.
    phrase = F.concat("prefix", F.lit(" " if length else ""), "word").alias("phrase")
    return elements.select("lang", phrase, "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words with at least ``least`` places
    (lang, phrase, words, n), and the count of all words by lang."""
    spark = documents.sparkSession
    frequent, found, totals = None, None, None
    for length in range(longest):
        stripes = next_words(documents, length, frequent)
        path = scratch_path(spark, f"stripes-{length}")
        (stripes.where(F.col("n") >= least) if length else stripes).write.parquet(path)
        stripes = spark.read.parquet(path)
        if totals is None:
            totals = stripes.groupBy("lang").agg(F.sum("n").alias("total"))
        phrases = stripes.where(F.col("n") >= least).select("lang", "phrase", F.lit(length + 1).alias("words"), "n")
        found = phrases if found is None else found.unionByName(phrases)
        if length + 1 < longest:
            number = F.expr("aggregate(split(phrase, ' '), 0L, (number, word) -> shiftleft(number, 13) ^ xxhash64(word))")
            frequent = Membership(phrases.select(number))
    return found, totals


def collocations(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each lang by how much they hold together.

    A phrase of 2 to ``longest`` words stands within one piece of text, between
    punctuation or line ends, at ``least`` places or more.  Cut in two, it scores
    2,000,000 times its count (``a``) over the summed counts of both parts (``l``
    and ``r``), rounded down; the cut with the lowest score counts, the earliest
    if several have it.  Phrases that mostly stand within one longer phrase are
    left out.  ``n`` is the number of words in the lang.

    A null lang is ``und``, a null text is empty, rows that repeat count each
    time, an empty table gives no rows, and further columns are ignored.
    """
    counts, totals = frequent_phrases(documents, least, longest)
    part = counts.select(F.col("lang").alias("in_lang"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    def with_part(frame: DataFrame, phrase: str, name: str) -> DataFrame:
        same = (F.col("lang") == F.col("in_lang")) & (F.col(phrase) == F.col("part"))
        return frame.join(part, same).drop("in_lang", "part").withColumnRenamed("part_n", name)

    cuts = counts.where("words > 1").select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    scored = with_part(with_part(cuts, "first", "l"), "rest", "r").withColumn(
        "score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    longer = (
        counts.where("words > 2")
        .select("lang", "n", F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    own = lowest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {SUBSUMING_PERCENT} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
