"""Helpers for per-row array operations using Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would re-evaluate it on each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    Appending one result at a time would copy the array for each element. Instead, the stride
    doubles with each pass (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)
