"""Column expressions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that ``vector`` is non-zero and has exactly ``dimensions`` elements, all finite."""
    # NaN sorts above infinity, so the upper bound on max_abs also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        vector.isNotNull()
        & (size(vector) == dimensions)
        & (size(array_compact(vector)) == dimensions)
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def unit_length(vector: Column) -> Column:
    """L2-normalize a non-zero vector in double precision."""
    doubles = vector.cast("array<double>")
    norm = sqrt(_sum_of_squares(doubles))
    # Referencing the norm inside the lambda would recompute it for every element.
    return zip_with(doubles, array_repeat(norm, size(vector)), lambda x, y: x / y)


def squared_distance(left: Column, right: Column) -> Column:
    return _sum_of_squares(zip_with(left, right, lambda x, y: x - y))


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
