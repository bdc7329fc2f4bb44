"""Column helpers for work on whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = re.compile(rb"\s")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used.

    The optimiser may otherwise repeat an expression, such as splitting a text,
    at each place that reads it, even for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_slices(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same values a few rows at a time, so that a task never holds the
    results of a whole batch of texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def word_runs(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text between ASCII white space, a stretch of about
    ``size`` bytes at a time, so that a very long text takes little memory."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):  # move on to the end of the word
            rest = WHITE_SPACE.search(text, end)
            end = rest.start() if rest else len(text)
        yield text[start:end].split()
        start = end
