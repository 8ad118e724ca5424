"""Shared DuckDB SQL fragments for the reference queries in each package's ``sql`` module.

The queries are written for clarity, not for scale. Tests compare the Spark jobs' output against
them. They read each dataset through a view of the same name.
"""

from collections.abc import Callable

from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from curbside.functions.text import NULL_MARKERS
from curbside.schemas import SERVICES, ColumnTypes, Service

MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({MISSING_MARKERS_SQL}) THEN {text} END"


def exact(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(18, 2))"


def exact_sum(amount: str) -> str:
    return f"sum({exact(amount)})::DOUBLE"


def union_services(query_fn: Callable[[Service], str]) -> str:
    return " UNION ALL BY NAME ".join(
        f"({query_fn(service)})" for service in SERVICES.values()
    )


def long_key(service: Service) -> str:
    def format_decimal(column: str) -> str:
        return f"rtrim(rtrim({column}::VARCHAR::DECIMAL(38, 18)::VARCHAR, '0'), '.')"

    key_columns = ", ".join(service.identity)
    return f"md5(concat({key_columns}, {format_decimal('fare_amount')}, {format_decimal('trip_distance')}))"


def short_key(service: Service) -> str:
    timestamps = f"{service.pickup} || '+00', {service.dropoff} || '+00'"
    return f"md5(concat(vendorid, {timestamps}, pulocationid, dolocationid))"


def keyed(
    service: Service,
    key_fn: Callable[[Service], str] = short_key,
    predicate: str = "true",
) -> str:
    """Build a subquery of a service's keyed records, with ``kept`` true in each key's first file."""
    return f"""(
        SELECT '{service.name}' AS service, {key_fn(service)} AS unique_row_id, *,
               filename = min(filename) OVER (PARTITION BY unique_row_id) AS kept
        FROM {service.name}_trips WHERE {predicate}
    )"""


def type_name(data_type: DataType) -> str:
    return data_type.simpleString().removesuffix("_ntz").upper()


def is_valid_value(text: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "true"
    if isinstance(data_type, IntegralType):
        pattern = r"-?\d+"
    elif isinstance(data_type, FractionalType):
        pattern = r"-?(\d+\.?\d*|\.\d+)"
    else:
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    is_castable = f"try_cast({text} AS {type_name(data_type)}) IS NOT NULL"
    return f"({text} IS NULL OR (regexp_full_match({text}, '{pattern}') AND {is_castable}))"


def first_invalid_column(service: Service, types: ColumnTypes) -> str:
    """Build an expression that names the first column with an invalid value in ``fields``."""
    cases = " ".join(
        f"WHEN NOT {is_valid_value(f'fields[{position}]', column.dataType)} THEN '{column.name}'"
        for position, column in enumerate(service.schema(types), start=1)
    )
    return f"CASE {cases} END"


ZONES = f"""(
    SELECT locationid,
           {null_if_missing("borough")} AS borough,
           {null_if_missing("zone_name")} AS zone_name,
           {null_if_missing("service_zone")} AS service_zone
    FROM taxi_zones
)"""

ALL_TRIPS = """(
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, *
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, *
    FROM green_trips
)"""

CSV_LINES = """(
    SELECT *, split_part(filename, '_', 1) AS service,
           line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"')
                                  ELSE nullif(field, '') END
           ) AS fields
    FROM trip_csv_lines
)"""
