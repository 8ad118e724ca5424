"""Quoting for column names that come from data and may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return col(quoted(name))
