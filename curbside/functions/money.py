"""Exact arithmetic on amounts and distances, which are published as doubles with two decimals.

Floating-point sums depend on row order, and therefore on partitioning. Sums of integer hundredths
are deterministic and much cheaper than decimal sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# Amounts of at least this magnitude, in hundredths, are summed separately as doubles.
LARGE_HUNDREDTHS = 1e9


def to_hundredths(amount: Column | str) -> Column:
    """Convert an amount to whole cents or hundredths of a mile, as a double to avoid overflow."""
    amount = col(amount) if isinstance(amount, str) else amount
    return rint(amount * 100)


def from_hundredths(hundredths: Column) -> Column:
    return hundredths / 100


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts exactly to two decimals, up to 9e13. Ignores nulls; all-null input gives null.

    An extreme outlier cannot overflow the sum or, once refunded, cost the other values precision.
    """
    hundredths = to_hundredths(amount)
    is_large = F.abs(hundredths) >= LARGE_HUNDREDTHS
    integer_sum = F.sum(when(is_large, 0).otherwise(hundredths).cast("long"))
    return from_hundredths(integer_sum + F.sum(when(is_large, hundredths).otherwise(0)))
