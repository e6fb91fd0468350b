"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(steps: Column) -> Column:
    """The running sums of an array of longs.

    Growing an array copies it, so sums run within pieces of about the square
    root of its length, and then each piece is raised by those before it.
    """
    def grown(values: Column, step: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + step(x))))

    def joined(pieces: Column) -> Column:
        starts = F.slice(grown(pieces, lambda piece: F.element_at(piece, -1)), 1, F.size(pieces))
        return F.flatten(F.zip_with(pieces, starts, lambda piece, start: F.transform(
            F.slice(piece, 2, F.size(piece)), lambda x: x + start)))

    def in_pieces(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        return joined_once(F.transform(F.sequence(F.lit(0), F.size(values) - 1, width),
                                       lambda at: grown(F.slice(values, at + 1, width), lambda x: x)))

    def joined_once(pieces: Column) -> Column:
        return let(pieces, joined)

    return let(steps, lambda values: F.when(F.size(values) > 0, in_pieces(values))
               .otherwise(F.array().cast("array<bigint>")))


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlaps.

    An array of ``start``, ``end`` (code points, exclusive), ``value`` and
    ``before``, the text since the match before.
    """
    def placed(parts: Column) -> Column:
        steps = F.transform(parts["found"], lambda v, i: (F.length(v) + F.length(F.get(parts["between"], i)))
                            .cast("long"))
        return let(running_totals(steps), lambda ends: F.transform(parts["found"], lambda v, i: F.named_struct(
            F.lit("start"), F.get(ends, i) - F.length(v), F.lit("end"), F.get(ends, i),
            F.lit("value"), v, F.lit("before"), F.get(parts["between"], i))))

    return let(F.named_struct(F.lit("between"), F.split(text, pattern), F.lit("found"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), placed)
