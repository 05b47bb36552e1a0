"""Text quality by compressibility.

Prose compresses to a narrow band of its size.  Text far below the band
repeats itself; text far above it is noise such as encoded binary data.
Each document is compressed whole and in fixed chunks, so a long document
cannot hide a repetitive half behind a normal one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame

from tillroll.llm.texts import annotate

CHUNK_BYTES = 4096
# A final chunk shorter than this is judged with the whole document only.
SHORTEST_CHUNK = 1024
# Share of chunks outside their band from which a document is rejected.
BAD_CHUNK_SHARE = 1 / 3
# (bytes from, lowest ratio, highest ratio) of compressed to plain size.  Below 4 KB the
# lowest lie about a twentieth under the ratios measured on texts labelled as good, which
# fall with length; from there on they leave room for prose with a small vocabulary.
BANDS = (
    (0, 0.0, float("inf")),
    (128, 0.50, 1.10),
    (512, 0.48, 0.90),
    (1024, 0.45, 0.85),
    (2048, 0.43, 0.80),
    (4096, 0.34, 0.75),
    (16384, 0.30, 0.75),
    (65536, 0.25, 0.75),
    (1048576, 0.15, 0.75),
)

_SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def band(size: int) -> tuple[float, float]:
    """Lowest and highest ratio accepted for a text of ``size`` bytes."""
    return next((low, high) for start, low, high in reversed(BANDS) if size >= start)


def in_band(compressed: int, size: int) -> bool:
    low, high = band(size)
    return low * size <= compressed <= high * size


def repeated_window_words(words: list, width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = reach = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + width - max(start, reach)
            reach = start + width
    return total


def _measure() -> object:
    compressor = zstandard.ZstdCompressor(level=3)

    def size_of(data: bytes) -> int:
        return len(compressor.compress(data))

    def one(text: str) -> tuple:
        data = text.encode("utf-8")
        words = data.split()
        letters = b"".join(words).decode("utf-8")
        lines = Counter(line for line in data.split(b"\n") if line.strip())
        duplicates = lines.total() - len(lines)
        repeated = repeated_window_words(words)
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        whole = size_of(data)
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        chunks = [chunk for chunk in chunks if len(chunk) >= SHORTEST_CHUNK]
        bad = sum(not in_band(size_of(chunk), len(chunk)) for chunk in chunks)
        fits = in_band(whole, len(data)) and bad < BAD_CHUNK_SHARE * max(len(chunks), 1)
        return (
            len(words), len(letters), len(letters) - len(letters.translate(_SYMBOLS)), duplicates, repeated,
            failed, fits and not failed, whole / len(data) if data else None, bad,
        )

    def compute(texts: Iterator[str]) -> Iterable[tuple]:
        return map(one, texts)

    return compute


def compression_quality(documents: DataFrame) -> DataFrame:
    """One row per document with its repetition counts and verdict.

    Words are runs of characters other than ASCII white space.  ``base_failed``
    marks documents of under ten words or with over a fifth of their words in
    repeated five-word windows; ``kept`` also needs the whole text and more
    than two thirds of its chunks inside their compression band.  A null or
    empty text has no words, fails and has a null ``ratio``; repeated rows are
    judged each on their own, and further columns are ignored.
    """
    return annotate(
        documents, _measure,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, n_bad_chunks long",
    )
