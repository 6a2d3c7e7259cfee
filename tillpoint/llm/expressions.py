"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is worked out once per row, however often and however
    deep inside other lambdas ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """0, then 0 combined with the first number, with the first two, and so on: one entry more than
    ``numbers`` (array<int>) has.

    Every step copies the results of its block only, so long arrays take little more than linear time."""
    def through(before: Column, part: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(before), lambda found, n: F.concat(
            found, F.array(combine(F.element_at(found, -1), n)))), 2, block)

    def every(given: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.greatest(F.size(given) - 1, F.lit(0)), F.lit(block))
        return F.flatten(F.aggregate(blocks, F.array(F.array(F.lit(0))), lambda found, at: F.concat(
            found, F.array(through(F.element_at(F.element_at(found, -1), -1), F.slice(given, at + 1, block))))))

    return let(numbers, every)


def unused(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores before it as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
