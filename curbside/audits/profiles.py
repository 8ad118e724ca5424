"""Table profiling: row counts, column types, null counts and value ranges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import NumericType

from curbside.functions.names import column_named
from curbside.sinks.tables import create_table_statement


@dataclass(frozen=True)
class TableProfile:
    """Column statistics (one row per column) and the matching ``CREATE TABLE`` statement."""

    columns: DataFrame
    create_statement: str


def profile_table(df: DataFrame, table_name: str) -> TableProfile:
    """Profile all columns in one pass. Min and max are computed for numeric columns only."""
    profiles = []
    for position, field in enumerate(df.schema, start=1):
        column = column_named(field.name)
        numeric_col = (
            column
            if isinstance(field.dataType, NumericType)
            else lit(None).cast("double")
        )
        profiles.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(position).alias("column_no"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("column_type"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
                F.min(numeric_col).cast("double").alias("min_value"),
                F.max(numeric_col).cast("double").alias("max_value"),
            )
        )
    column_stats = df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
    return TableProfile(column_stats, create_table_statement(table_name, df.schema))
