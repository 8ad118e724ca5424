"""Split records into training and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.periods import Month
from curbside.schemas import Service


def split_by_file_month(
    records: DataFrame, service: Service, month: Month
) -> tuple[DataFrame, DataFrame]:
    """Split records into those from files before ``month`` and those from ``month`` onwards.

    The split uses the source file rather than the pickup time to avoid leakage: a late-arriving
    record was not yet available at the end of its pickup month.
    """
    is_before_cutoff = col("filename") < service.filename(month)
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)
