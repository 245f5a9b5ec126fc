"""Column expressions over whole texts, made of built-in functions only."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.evaluation import let

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 1024


def to_valid_text(column: Column | str) -> Column:
    """The text as valid UTF-8, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(column: Column | str) -> Column:
    return F.regexp_count(to_valid_text(column), F.lit(WORD_PATTERN)).cast("long")


def temp_column_name(stem: str) -> str:
    """A name for a working column, which cannot clash with the caller's columns."""
    return f"_{stem}_{uuid.uuid4().hex[:12]}"


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running sums, or other running totals that start from 0, of an array.

    Each step doubles the stretch that an element covers, which avoids the quadratic cost of appending to an array.
    """

    def widen(totals: Column, step: Column) -> Column:
        stretch = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stretch), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, widen
        )

    return let(values, scan)


def find_all(text: Column, pattern: str, accept: Callable[[Column], Column]) -> Column:
    """Those leftmost, non-overlapping matches of a pattern that ``accept`` passes, or null if there are none.

    Each is a struct of ``start``, exclusive ``end`` and ``value``. Positions count code points from 0.
    """

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = prefix_scan(
            F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            found,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(
            F.exists(found, accept), F.filter(spans, lambda span: accept(span["value"]))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def chunk_text(text: Column) -> Column:
    """The text cut into equal pages, for :func:`excerpt`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def slice_chunked_text(pages: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a paged text. ``substring`` would walk there from the top."""
    length = F.greatest(end - start, F.lit(0))
    covering = F.slice(
        pages,
        (start / _CHUNK_CHARS).cast("int") + 1,
        (length / _CHUNK_CHARS).cast("int") + 2,
    )
    return F.substr(F.array_join(covering, ""), start % _CHUNK_CHARS + 1, length)
