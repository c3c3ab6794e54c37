"""Array expressions that scale to very large arrays in a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, and slicing a string scans from its start. Processing in blocks bounds both costs.
BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it, including from inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def blocks(values: Column) -> Column:
    """Split an array into blocks of up to ``BLOCK_SIZE`` elements. An empty array yields one empty block.

    ``values`` is referenced repeatedly, so it should be cheap to evaluate.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK_SIZE)
    )
    return F.transform(starts, lambda start: F.slice(values, start, BLOCK_SIZE))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold an integer array starting from 0 and return every accumulator value, including the initial 0."""

    def scan_element(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_block(acc: Column, block: Column) -> Column:
        carry = F.slice(F.element_at(acc, -1), -1, 1)
        return F.concat(
            acc,
            F.array(F.slice(F.aggregate(block, carry, scan_element), 2, BLOCK_SIZE)),
        )

    initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.flatten(F.aggregate(let(values, blocks), initial, scan_block))
