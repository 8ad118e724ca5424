"""Read CSV files that have no declared schema and infer their column types."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DoubleType, LongType

from curbside.functions.csv_fields import is_valid_field
from curbside.functions.names import column_named
from curbside.functions.text import null_if_missing

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ("bigint", "double", "string")
BIGINT, DOUBLE, STRING = range(len(INFERRED_TYPES))


def infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``text``.

    As in pandas, a missing value promotes an integer column to double.
    """
    return (
        when(text.isNull(), DOUBLE)
        .when(is_valid_field(text, LongType()), BIGINT)
        .when(is_valid_field(text, DoubleType()), DOUBLE)
        .otherwise(STRING)
    )


def read_text_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a quoted CSV file with a header as string columns, converting null markers to null.

    ``multi_line`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
    return raw_df.withColumns(
        {name: null_if_missing(column_named(name)) for name in raw_df.columns}
    )


def with_inferred_types(df: DataFrame, keep_text: Collection[str] = ()) -> DataFrame:
    """Infer column types from all values in one pass and cast the columns not in ``keep_text``."""
    type_indices = df.agg(
        *[F.max(infer_type_index(column_named(name))) for name in df.columns]
    ).first()
    return df.withColumns(
        {
            name: column_named(name).cast(INFERRED_TYPES[type_index])
            for name, type_index in zip(df.columns, type_indices, strict=True)
            if type_index is not None and name not in keep_text
        }
    )
