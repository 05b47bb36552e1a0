"""Running a text function over a table, one Arrow batch at a time.

A text function is made once per task (so it may load a model or keep a
cache) and maps the texts of a batch, in order, to one result each.  A null
text reaches it as an empty string.  No row moves between partitions, so a
lost executor only repeats its own input splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TextFunction = Callable[[Iterator[str]], Iterable]

# Separators become spaces and A-Z become a-z; digits, letters and every byte
# of a non-ASCII character stay.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8").translate(_PLAIN).split()


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _texts(column: pa.Array) -> Iterator[str]:
    return (value.as_py() or "" for value in column)


def annotate(
    frame: DataFrame, make: Callable[[], TextFunction], result: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The ``keep`` columns of every row, then the columns of the DDL string
    ``result`` that the text function returns as a tuple."""
    source = frame.select(*(F.col(name) for name in keep), F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *T.StructType.fromDDL(result).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            rows = list(compute(_texts(batch.column(len(keep)))))
            if rows:
                values = [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                for i, column in enumerate(zip(*rows, strict=True), start=len(keep)):
                    values.append(pa.array(column, type=arrow.field(i).type))
                yield pa.RecordBatch.from_arrays(values, schema=arrow)

    return source.mapInArrow(run, schema)


def keep_rows(frame: DataFrame, make: Callable[[], TextFunction], text: str = "text") -> DataFrame:
    """The rows, with all their columns, for whose text the function is true."""
    position = frame.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            verdicts = [bool(x) for x in compute(_texts(batch.column(position)))]
            yield batch.filter(pa.array(verdicts, type=pa.bool_()))

    return frame.mapInArrow(run, frame.schema)
