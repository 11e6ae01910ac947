"""Helpers for long arrays in Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items in a block. Appending to an array copies it, so results are gathered block by block.
BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, first: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """``step(last, item)`` for every item in order, where ``last`` is the result before.

    ``first`` stands in for the result before the first item, and ``kind`` is the
    SQL type of a result. All blocks but the last are run through once for the result
    that the next one starts with, and then again for all results.
    """
    def in_blocks(all_items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")),
                           lambda i: F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK)))

    def next_result(last: Column, item: Column) -> Column:
        return step(last, item).cast(kind)

    def results(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, item: F.concat(
            done, F.array(next_result(F.element_at(done, -1), item))), lambda done: F.slice(done, 2, F.size(done)))

    def over(blocks: Column) -> Column:
        starts = F.aggregate(
            F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(first.cast(kind)), lambda done, block: F.concat(
                done, F.array(F.aggregate(block, F.element_at(done, -1), next_result))))
        return F.flatten(F.zip_with(blocks, starts, results))

    return let(let(items, in_blocks), over)
