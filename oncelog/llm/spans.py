"""Where a regular expression matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What a match is: its place and text, and what stands before it.
SPAN = "struct<start: int, end: int, found: string, before: string>"

#: Numbers that are added up together; appending copies an array, so long ones are built from parts.
CHUNK = 200


def _totals(numbers: Column) -> Column:
    """0 and the running totals of a short array of numbers."""
    start = F.array(F.lit(0))
    return F.aggregate(numbers, start, lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def running_totals(numbers: Column) -> Column:
    """The running totals of an array of numbers."""

    def joined(parts: Column) -> Column:
        before = F.slice(_totals(F.transform(parts, lambda part: F.element_at(part, -1))), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, before, lambda part, by: F.transform(F.slice(part, 2, CHUNK), lambda n: n + by)))

    def parts_of(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK))
        return F.transform(firsts, lambda first: _totals(F.slice(numbers, first, CHUNK)))

    return _once(_once(numbers, parts_of), joined)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: Column, before: int = 0) -> Column:
    """All matches from left to right, none overlapping: an array of ``SPAN``.

    ``start`` and ``end`` (exclusive) count characters; ``before`` holds the
    last so many characters between the match and the one before it.  The
    pattern must not match an empty text.
    """
    # What lies between the matches gives their places; the last piece is behind them all.
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")
    )

    def placed(found: Column) -> Column:
        ends = running_totals(F.transform(found, lambda own: F.length(own["gap"]) + F.length(own["found"])))
        return F.zip_with(
            found,
            ends,
            lambda own, end: F.struct(
                (end - F.length(own["found"])).alias("start"),
                end.alias("end"),
                own["found"].alias("found"),
                F.right(own["gap"], F.lit(before)).alias("before"),
            ),
        )

    return _once(F.filter(pieces, lambda own: own["found"].isNotNull()), placed)
