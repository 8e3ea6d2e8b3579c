"""Array helpers that avoid repeated full-array scans and copies in higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this length, a linear scan is faster than setting up a binary search.
_SHORT_ARRAY_LENGTH = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.get(F.transform(F.array(value), lambda bound_value: body(bound_value)), 0)


def span(array: Column | str, start: Column, count: Column) -> Column:
    """Return ``count`` elements from index ``start``, avoiding the full-array copy in ``slice``."""
    return F.transform(
        F.array_repeat(start, count), lambda offset, i: F.get(array, offset + i)
    )


def find_indexes(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the indexes of the elements matching ``predicate``, in ascending order."""
    indexes = F.transform(array, lambda element, i: F.when(predicate(element), i))
    return F.filter(indexes, lambda index: F.isnotnull(index))


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the values less than ``limit`` in an ascending array, using binary search."""
    exponents = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.try_element_at(sorted_array, candidate) < limit, candidate
        ).otherwise(count)

    return F.aggregate(exponents, F.lit(0), advance)


def take_in_range(
    sorted_array: Column, start: Column, stop: Column, count: int
) -> Column:
    """Return up to ``count`` of the smallest values in ``[start, stop)`` of an ascending array."""
    candidates = span(sorted_array, count_below(sorted_array, start), F.lit(count))
    search_result = F.filter(candidates, lambda x: x < stop)
    scan_result = F.slice(
        F.filter(sorted_array, lambda x: (x >= start) & (x < stop)), 1, count
    )
    return F.when(
        F.array_size(sorted_array) <= _SHORT_ARRAY_LENGTH, scan_result
    ).otherwise(search_result)
