"""DuckDB reference queries for the expected output of each load job."""

from collections.abc import Callable

from pyspark.sql.types import IntegralType

from curbside import sql
from curbside.schemas import (
    EXACT_TYPES,
    GREEN,
    PUBLISHED_TYPES,
    STRICT_TYPES,
    YELLOW,
    ColumnTypes,
    Service,
)


def merged_csv_files(
    service: Service,
    types: ColumnTypes,
    key_fn: Callable[[Service], str],
    allow_surplus: bool,
) -> str:
    """Build a query for records from valid files, excluding keys seen in an earlier valid file."""
    schema = service.schema(types)
    select_list = ", ".join(
        f"try_cast(fields[{position}] AS {sql.type_name(column.dataType)}) AS {column.name}"
        for position, column in enumerate(schema, start=1)
    )
    return f"""
    WITH accepted AS (
        SELECT file_id, filename, {select_list}
        FROM {sql.CSV_LINES}
        WHERE service = '{service.name}' AND NOT is_header
        QUALIFY bool_and(
            len(fields) {">=" if allow_surplus else "="} {len(schema)}
            AND {sql.first_invalid_column(service, types)} IS NULL
        ) OVER (PARTITION BY file_id)
    )
    SELECT {key_fn(service)} AS unique_row_id, * EXCLUDE (file_id)
    FROM accepted
    QUALIFY file_id = min(file_id) OVER (PARTITION BY unique_row_id)
    """


def csv_month_by_name(service: Service, filename: str) -> str:
    """Build a query for numbered rows of valid ``filename`` files, mapping columns by header."""
    raw_exprs, checks, casts = [], [], []
    for column in service.schema(PUBLISHED_TYPES):
        name, expr = column.name, column.name
        if isinstance(column.dataType, IntegralType):
            expr = rf"regexp_replace(regexp_replace({name}, '^-?\.0+$', '0'), '(\d)\.0*$', '\1')"
        field = f"fields[list_position(names, '{name}')]"
        raw_exprs.append(f"{sql.null_if_missing(field)} AS {name}")
        checks.append(sql.is_valid_value(expr, column.dataType))
        casts.append(f"try_cast({expr} AS {sql.type_name(column.dataType)}) AS {name}")
    return f"""
    WITH lines AS (FROM {sql.CSV_LINES} WHERE filename = '{filename}'),
    headers AS (
        SELECT file_id, [lower(name) FOR name IN fields] AS names FROM lines WHERE is_header
    ),
    records AS (
        SELECT file_id, line_id, len(fields) <= len(names) AS fits, {", ".join(raw_exprs)}
        FROM lines JOIN headers USING (file_id)
        WHERE NOT is_header AND line_text <> ''
    ),
    accepted AS (
        FROM records QUALIFY bool_and(fits AND {" AND ".join(checks)}) OVER (PARTITION BY file_id)
    )
    SELECT row_number() OVER (ORDER BY file_id, line_id) - 1 AS row_index, {", ".join(casts)}
    FROM accepted
    """


def typed_columns(service: Service, types: ColumnTypes) -> str:
    return ", ".join(
        f"{column.name}::VARCHAR::{sql.type_name(column.dataType)} AS {column.name}"
        for column in service.schema(types)
    )


def _backfill_query(
    service: Service, types: ColumnTypes, key_fn: Callable[[Service], str]
) -> str:
    select_list = typed_columns(service, types)
    keyed_sql = sql.keyed(
        service, key_fn, "filename[-11:-5] BETWEEN '2019-01' AND '2020-12'"
    )
    return f"SELECT unique_row_id, filename, {select_list} FROM {keyed_sql} WHERE kept"


def _with_pickup_date(service: Service, trips_sql: str) -> str:
    utc_cols = ", ".join(
        f"timezone('UTC', {c}) AS {c}" for c in (service.pickup, service.dropoff)
    )
    return f"""
    SELECT t.* REPLACE ({utc_cols}), t.{service.pickup}::DATE AS pickup_date FROM ({trips_sql}) t
    """


INGEST_PARQUET_MONTH = """
SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_index, * EXCLUDE (record_id)
FROM green_month_trips
"""

HEAD_ROWS = f"SELECT * FROM ({INGEST_PARQUET_MONTH}) ORDER BY row_index LIMIT 5"

EXPORT_TRIPS_TO_DATABASE = "SELECT * FROM green_month_trips"

APPEND_MONTHLY_FILES = """
WITH placed AS (
    SELECT filename, record_id,
           row_number() OVER (PARTITION BY filename ORDER BY record_id) - 1 AS place
    FROM yellow_trips
)
SELECT filename, place // 100000 AS batch_no, min(place) AS start_row, max(place) + 1 AS end_row,
       count(*) AS row_count, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       (sum(count(*)) OVER (ORDER BY filename, batch_no))::BIGINT AS table_rows
FROM placed
GROUP BY filename, batch_no
"""

MERGE_PARTITIONED_YELLOW = _with_pickup_date(
    YELLOW, merged_csv_files(YELLOW, EXACT_TYPES, sql.short_key, allow_surplus=True)
)

MERGE_PARTITIONED_GREEN = _with_pickup_date(
    GREEN, merged_csv_files(GREEN, EXACT_TYPES, sql.short_key, allow_surplus=True)
)

BACKFILL_STAGED = _backfill_query(YELLOW, STRICT_TYPES, sql.long_key)

BACKFILL_PARTITIONED = _with_pickup_date(
    GREEN, _backfill_query(GREEN, EXACT_TYPES, sql.short_key)
)

RETRACT_MONTHLY_FILE = f"""
WITH records AS (
    SELECT *, filename = 'green_tripdata_2019-03.csv' AS retracted,
           min(filename) FILTER (NOT retracted) OVER (PARTITION BY unique_row_id) AS first_other
    FROM {sql.keyed(GREEN)}
)
SELECT if(retracted, 'removed', 'restored') AS row_action, unique_row_id, filename,
       lpep_pickup_datetime::DATE AS pickup_date,
       COLUMNS(['fare_amount', 'tip_amount', 'total_amount'])::VARCHAR::DECIMAL(38, 9)
FROM records
WHERE if(retracted, kept, filename = first_other AND NOT kept)
"""

UPSERT_TRIP_CORRECTIONS = f"""
SELECT record_id, unique_row_id, filename, min(filename) OVER same_key AS first_filename,
       count(DISTINCT filename) OVER same_key AS file_count, fare_amount, tip_amount, total_amount
FROM {sql.keyed(GREEN)}
WINDOW same_key AS (PARTITION BY unique_row_id)
QUALIFY filename = max(filename) OVER same_key
"""
