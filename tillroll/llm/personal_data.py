"""Personal data found by form, and by the contexts in which it appears.

Addresses, card and telephone numbers have forms of their own.  They are the
seeds: the two words before them are patterns, and a pattern that introduces
known personal data introduces it elsewhere too, whatever its form.  Two words that
stand before such data by chance mostly stand elsewhere, so tasks first count them,
and only what follows the others is looked at.  What speaks against a pattern are
tokens that mostly stand elsewhere, such as common words; a token seen nowhere else
says nothing about it.  Tokens so found lead to further patterns until no more are
found.  Each round reads the texts again for the tokens in question, so only counts
and short contexts are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.membership import Membership
from tillroll.llm.stretches import ALPHANUMERIC, LETTER, VISIBLE, Stretches
from tillroll.llm.texts import annotate, merged
from tillroll.session import stored

KINDS = ("email", "ip", "card", "phone")
# A pattern comes into question from so many distinct identifiers, if they follow it
# at this share of its places.  It counts if they are the share below of them and
# the tokens against it: first for tokens with digits, where only such tokens speak
# against it, then for others, where all do.
LEAST_TRUSTED = 3
LEAST_INTRODUCED = 0.05
LEAST_CONFIDENCE = 0.8
LEAST_CONFIDENCE_IN_WORDS = 0.5
# A token is an identifier if this share of its places follows such patterns.
LEAST_SHARE = 0.2

# The optional address after a whole run of name characters keeps the search
# linear in the text: a run without one is passed over at once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers in groups count as one token.
_TOKEN = re.compile(r"[(]?[0-9][0-9()./-]*+(?: [(]?[0-9][0-9()./-]*+)+(?!\w)|\S+")
_SINGLE = re.compile(r"\S+")
_GROUPED = re.compile(r"[0-9()./-] [(]?[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TEXTS_AT_ONCE = 200


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _has_digits(text: str) -> bool:
    # Ten searches for one character take less time than one for any of ten.
    return any(map(text.__contains__, "0123456789"))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the data that shows by its form."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if not _has_digits(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _digits(match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class PairsOfWords:
    """The numbers of all pairs of words in a row, where the second word of each
    ends and which text each is from."""

    def __init__(self, stretches: Stretches) -> None:
        starts, ends = stretches.runs(LETTER)
        words, text = stretches.numbers(starts, ends), stretches.texts_at(starts)
        together = text[1:] == text[:-1]
        self.numbers = (words[:-1] << np.uint64(13) ^ words[1:])[together]
        self.ends, self.text = ends[1:][together], text[1:][together]

    def before(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In a single text, the pair before each place, however far off, and
        whether there is one."""
        place = np.searchsorted(self.ends, starts, "right")
        return np.concatenate([np.zeros(1, np.uint64), self.numbers])[place], place > 0


def _tokens(text: str) -> Iterator[tuple[int, int, bool, bool]]:
    """(start, end, has digits, follows words) of the tokens outside the data
    known by form, without the punctuation around them.

    A token without digits follows words only directly, one with digits also
    after other numbers, as in a list.
    """
    taken = merged((start, end) for _, start, end in base_spans(text))
    next_taken = taken[0][0] if taken else len(text)
    direct = False
    for match in (_TOKEN if _GROUPED.search(text) else _SINGLE).finditer(text):
        start, end = match.span()
        token = match[0]
        if token.isalpha() and end <= next_taken:
            yield start, end, False, direct
            direct = True
            continue
        numbered, follows = False, direct
        if token.isalpha():
            direct = True
        else:
            while start < end and not text[start].isalnum():
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start == end:
                continue
            numbered = _DIGIT.search(text, start, end) is not None
            follows = direct or numbered
            direct = text[end - 1].isalpha()
        if end > next_taken:
            before = bisect_left(taken, (end,)) - 1
            next_taken = taken[before + 1][0] if before + 1 < len(taken) else len(text)
            if taken[before][1] > start:
                # The rest of a span that goes on after this token is taken too.
                next_taken = min(next_taken, end) if taken[before][1] > end else next_taken
                direct = False
                continue
        yield start, end, numbered, follows


def _extract() -> Callable[[Iterator[str]], Iterable[tuple]]:
    def one(text: str) -> tuple:
        spans = base_spans(text)
        base = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(kind == k for kind, _, _ in spans) for k in range(len(KINDS))]
        contexts = []
        if spans:
            stretches = Stretches([text])
            places = sorted((start, end) for _, start, end in spans)
            starts, ends = (stretches.first[0] + np.array([place[i] for place in places]) for i in (0, 1))
            patterns, there = PairsOfWords(stretches).before(starts)
            numbers = stretches.numbers(starts, ends)
            contexts = [{"pattern": p, "identifier": n} for p, n in zip(patterns[there].view(np.int64).tolist(), numbers[there].view(np.int64).tolist(), strict=True)]
        return (*counts, hashlib.sha256(base.encode()).hexdigest(), base, contexts)

    return lambda texts: map(one, texts)


def _without_base_spans(text: str) -> str:
    parts, position = [], 0
    for start, end in merged((start, end) for _, start, end in base_spans(text)):
        parts.append(text[position:start])
        position = end
    return " ".join([*parts, text[position:]])


def _tokens_in(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the same tokens, where places do not matter, and which text
    each is from."""
    plain, grouped, owners = [], [], []
    for i, text in enumerate(texts):
        if "@" in text or _has_digits(text):
            text = _without_base_spans(text)
            if _GROUPED.search(text):
                tokens = _TOKEN.findall(text)
                grouped += tokens
                owners += [i] * len(tokens)
                text = ""
        plain.append(text)
    stretches = Stretches(plain)
    starts, ends = stretches.trimmed(*stretches.runs(VISIBLE), ALPHANUMERIC)
    numbers, text = [stretches.numbers(starts, ends)], [stretches.texts_at(starts)]
    if grouped:
        stretches = Stretches(grouped)
        starts, ends = stretches.trimmed(stretches.first[:-1], stretches.first[1:] - 1, ALPHANUMERIC)
        numbers.append(stretches.numbers(starts, ends))
        text.append(np.array(owners)[stretches.texts_at(starts)])
    return np.concatenate(numbers), np.concatenate(text)


def _counts(documents: DataFrame, chosen: DataFrame, total: str, numbers_in: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """How often each of the chosen numbers is among those in the texts."""
    column, members = chosen.columns[0], Membership(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, numbers, counts = members.table(), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                found = numbers_in([value or "" for value in batch.column(0)[start : start + _TEXTS_AT_ONCE].to_pylist()])
                found = found[members.among(table, found)]
                numbers, place = np.unique(np.concatenate([numbers, found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, np.ones(len(found), np.int64)]), len(numbers)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(counts)], names=[column, total])

    counted = documents.select("text").mapInArrow(count, f"{column} long, {total} long").groupBy(column).agg(F.sum(total).alias(total))
    return counted.join(chosen, column, "left_semi")


def _pattern_counts(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of the patterns stands in the texts, whatever follows."""
    return _counts(documents, patterns, "total", lambda texts: PairsOfWords(Stretches(texts)).numbers)


def _places(documents: DataFrame, numbers: DataFrame, column: str) -> DataFrame:
    """The tokens whose ``column``, pattern or identifier, is among the numbers."""
    chosen = Membership(numbers)

    def make() -> Callable[[Iterator[str]], Iterable[tuple]]:
        table = chosen.table()

        def one(text: str) -> tuple:
            tokens = [(start, end, numbered) for start, end, numbered, follows in _tokens(text) if follows]
            if not tokens:
                return ([],)
            stretches = Stretches([text])
            starts, ends = (stretches.first[0] + np.array([token[i] for token in tokens]) for i in (0, 1))
            patterns, there = PairsOfWords(stretches).before(starts)
            identifiers = stretches.numbers(starts, ends)
            there &= chosen.among(table, patterns if column == "pattern" else identifiers)
            patterns, identifiers = patterns.view(np.int64), identifiers.view(np.int64)
            return ([
                {"start": tokens[i][0], "end": tokens[i][1], "pattern": int(patterns[i]), "identifier": int(identifiers[i]), "numbered": tokens[i][2]}
                for i in np.flatnonzero(there).tolist()
            ],)

        def compute(texts: Iterator[str]) -> Iterator[tuple]:
            # Few texts hold what is asked for, and a quick look finds them.
            while group := list(islice(texts, _TEXTS_AT_ONCE)):
                if column == "pattern":
                    found = PairsOfWords(Stretches(group))
                    numbers, text = found.numbers, found.text
                else:
                    numbers, text = _tokens_in(group)
                hit = {*text[chosen.among(table, numbers)].tolist()}
                yield from (one(text) if i in hit else ([],) for i, text in enumerate(group))

        return compute

    places = annotate(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), make,
        "places array<struct<start: long, end: long, pattern: long, identifier: long, numbered: boolean>>", keep=("doc_id", "text_hash"),
    )
    return stored(places.select("doc_id", "text_hash", F.inline("places")), "places").join(numbers, column, "left_semi")


def _frequencies(documents: DataFrame, identifiers: DataFrame) -> DataFrame:
    """How often each of the identifiers stands in the texts, wherever it is."""
    return _counts(documents, identifiers, "places", lambda texts: _tokens_in(texts)[0])


def _scored(known: DataFrame, trusted: DataFrame, places: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The places that hold identifiers, of those after the patterns in question.

    ``known`` and ``trusted`` are distinct (pattern, identifier) pairs: of the
    data known by form, and of what was found by context so far.  A pattern with
    enough known data is refused only for tokens that speak against it: those
    that mostly stand elsewhere or also follow a refused pattern.  Any other
    pattern rests on what was found, so its unseen tokens speak against it too.
    """
    pairs = places.groupBy("pattern", "identifier", "numbered").agg(F.count("*").alias("n"))
    pairs = pairs.join(trusted.withColumn("held", F.lit(1)), ["pattern", "identifier"], "left").checkpoint()
    patterns = (
        pairs.groupBy("pattern").agg(F.count("*").alias("tokens"), F.count("held").alias("held"))
        .join(known.groupBy("pattern").agg(F.count("*").alias("known")), "pattern", "left").na.fill(0, ["known"])
        .select("pattern", "known", (F.col("known") >= LEAST_TRUSTED).alias("seed"), F.expr(f"held + known >= {LEAST_CONFIDENCE} * (tokens + known)").alias("held_up"))
    )
    pairs = pairs.drop("held").join(patterns, "pattern").checkpoint()
    against = (
        pairs.groupBy("identifier").agg(F.expr("coalesce(sum(n) filter (where seed or held_up), 0)").alias("near"), F.expr("bool_or(not seed and not held_up)").alias("refused"))
        .join(frequencies, "identifier").where(F.col("refused") | (F.col("near") < LEAST_SHARE * F.col("places"))).select("identifier", F.lit(1).alias("against"))
    )
    verdicts = pairs.join(against, "identifier", "left").groupBy("pattern", "known", "seed", "held_up").agg(
        F.count("against").alias("all"), F.expr("count(against) filter (where numbered)").alias("numbers")
    ).select(
        "pattern",
        F.expr(f"if(seed, known >= {LEAST_CONFIDENCE} * (known + numbers), held_up)").alias("for_numbers"),
        F.expr(f"if(seed, known >= {LEAST_CONFIDENCE_IN_WORDS} * (known + all), held_up)").alias("for_words"),
    )
    accepted = pairs.join(verdicts, "pattern").where("if(numbered, for_numbers, for_words)").select("pattern", "identifier", "n").checkpoint()
    found = (
        accepted.groupBy("identifier").agg(F.sum("n").alias("n")).join(frequencies, "identifier")
        .where(F.col("n") >= LEAST_SHARE * F.col("places")).select("identifier")
    )
    return places.join(accepted.join(found, "identifier", "left_semi"), ["pattern", "identifier"], "left_semi")


def found_by_context(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Places of identifiers that show by their contexts, from the (pattern,
    identifier) pairs of the data known by form and their counts ``n``."""
    pairs, spark = known.select("pattern", "identifier"), documents.sparkSession
    trusted, totals = known, spark.createDataFrame([], "pattern long, total long")
    introducing, counted = known.select("pattern").limit(0), known.select("identifier").limit(0)
    places = frequencies = found = identifiers = None
    while True:
        enough = trusted.groupBy("pattern").agg(F.count("*").alias("ids"), F.sum("n").alias("held")).where(F.col("ids") >= LEAST_TRUSTED).checkpoint()
        unknown = enough.select("pattern").join(totals, "pattern", "left_anti").checkpoint()
        if not unknown.isEmpty():
            totals = totals.unionByName(stored(_pattern_counts(documents, unknown), "pattern-counts"))
        new = (
            enough.join(totals, "pattern").where(F.col("held") >= LEAST_INTRODUCED * F.col("total"))
            .select("pattern").join(introducing, "pattern", "left_anti").checkpoint()
        )
        more = None if new.isEmpty() else _places(documents, new, "pattern").checkpoint()
        if more is None or more.isEmpty():
            if found is not None:
                return found
            return more if more is not None else _places(documents.limit(0), new, "pattern")
        introducing = introducing.unionByName(new)
        places = more if places is None else places.unionByName(more)
        uncounted = more.select("identifier").distinct().join(counted, "identifier", "left_anti").checkpoint()
        counted = counted.unionByName(uncounted)
        counts = stored(_frequencies(documents, uncounted), "token-counts")
        frequencies = counts if frequencies is None else frequencies.unionByName(counts)
        found = _scored(pairs, trusted.select("pattern", "identifier"), places, frequencies).checkpoint()
        fresh = found.select("identifier").distinct()
        fresh = (fresh if identifiers is None else fresh.join(identifiers, "identifier", "left_anti")).checkpoint()
        if fresh.isEmpty():
            return found
        identifiers = fresh if identifiers is None else identifiers.unionByName(fresh)
        # What was found once stays trusted, so the rounds come to an end.
        elsewhere = _places(documents, fresh, "identifier").groupBy("pattern", "identifier").agg(F.count("*").alias("n"))
        trusted = trusted.unionByName(elsewhere).groupBy("pattern", "identifier").agg(F.max("n").alias("n")).checkpoint()


def _entities(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's own findings with its id and the hash of its text, and
    the spans found by context with the same two as ``found_id`` and ``found_hash``."""
    entities = annotate(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), _extract,
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
        "contexts array<struct<pattern: long, identifier: long>>",
        keep=("doc_id", "text_hash"),
    )
    entities = stored(entities, "personal-data")
    known = entities.select(F.inline("contexts")).groupBy("pattern", "identifier").agg(F.count("*").alias("n")).checkpoint()
    found = (
        found_by_context(documents, known).groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))
        .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "found")
    )
    return entities, found


_SAME_TEXT = "doc_id <=> found_id and text_hash = found_hash"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with the personal data found in it.

    ``spans`` lists ``kind:start:end`` by kind, then start, in characters with
    the end excluded: the kinds known by form, then ``context``.  A null or
    empty text has none; rows that repeat an id and text get the same spans
    each; an empty table gives no rows, and further columns are ignored.
    """
    entities, found = _entities(documents)
    by_context = F.expr("transform(found, x -> concat('context:', x.start, ':', x.end))")
    return entities.join(found, F.expr(_SAME_TEXT), "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.array_join(F.concat(F.array_compact(F.array(F.nullif("base", F.lit("")))), F.coalesce(by_context, F.array())), ",").alias("spans"),
    )


def redacted(text: str, by_context: list[tuple[int, int]]) -> str:
    """The text with each piece of personal data replaced by its kind."""
    spans = sorted([(start, end, KINDS[kind]) for kind, start, end in base_spans(text)] + [(*span, "context") for span in by_context])
    parts, position = [], 0
    for start, end, kind in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without personal data.

    Spans found by context are few beside the texts.  They are written first,
    so that Spark knows their size and sends them to the texts if they are
    small, instead of shuffling the texts.
    """
    _, found = _entities(documents)
    found = stored(found, "found-personal-data")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(found, F.expr(_SAME_TEXT), "left").select("row", "found")
    names, at = documents.columns, documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            spans = ([(x["start"], x["end"]) for x in value.as_py() or ()] for value in batch.column(1))
            texts = [None if text.as_py() is None else redacted(text.as_py(), s) for text, s in zip(columns[at], spans, strict=True)]
            columns[at] = pa.array(texts, type=columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(redact, documents.schema)
