"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it once per row however often lambdas refer to it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(elements: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(elements) + 1).cast("int"))
        strides = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
        return F.aggregate(strides, elements, scan_step)

    return let(values, scan)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements. The array must be at least that long.

    Each pass merges two windows that may overlap, so ``combine`` may see an element twice.
    """

    def merge_windows(stride: int, acc: Column) -> Column:
        num_windows = F.size(acc) - stride
        return F.zip_with(
            F.slice(acc, 1, num_windows), F.slice(acc, stride + 1, num_windows), combine
        )

    current_width = 1
    while stride := min(current_width, width - current_width):
        values = let(values, partial(merge_windows, stride))
        current_width = current_width + stride
    return values
