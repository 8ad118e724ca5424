"""Projections that the optimizer must not inline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Predicate pushdown moves a later filter below ``withColumn`` by inlining the column's
    expression at every reference. Spark cannot do that with the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
