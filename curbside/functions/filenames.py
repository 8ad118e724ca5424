"""Column expressions for monthly filenames of the form ``<service>_tripdata_<yyyy>-<MM>.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, substring, when

from curbside.schemas import Service


def file_month_number(filename: Column) -> Column:
    """Return the file's month index: the number of months since January of year 0.

    The index sorts in the same order as the filename. Unlike a string, it supports ``min`` and
    ``max`` in a hash aggregation, which avoids sorting the input.
    """
    year = substring(filename, -11, 4)
    month = substring(filename, -6, 2)
    return year.cast("int") * 12 + month.cast("int") - 1


def month_number(date: Column) -> Column:
    """Return the month index of ``date``, as defined by :func:`file_month_number`."""
    return F.year(date) * 12 + F.month(date) - 1


def filename_for_month(service: Service, month_index: Column) -> Column:
    """Build the filename for a :func:`file_month_number` index; null if the index is null."""
    name = format_string(
        f"{service.table}_%04d-%02d.csv", floor(month_index / 12), month_index % 12 + 1
    )
    return when(month_index.isNotNull(), name)
