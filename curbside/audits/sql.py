"""Equivalent DuckDB SQL for each audit."""

from pyspark.sql.types import DoubleType, LongType

from curbside import sql
from curbside.schemas import (
    CHARGE_COLUMNS,
    EXACT_TYPES,
    GREEN,
    STRICT_TYPES,
    YELLOW,
    Service,
)

MONTHLY_FILE_COVERAGE = """
WITH services(service, due_hour) AS (VALUES ('yellow', 10), ('green', 9)),
schedule AS (
    SELECT service, TIMESTAMP '2019-01-01' + to_months(unnest(range(24))::INT) + to_hours(due_hour)
        AS due_at
    FROM services
),
named AS (
    SELECT service, strftime(due_at, '%Y-%m') AS file_month,
           service || strftime(due_at, '_tripdata_%Y-%m.csv') AS filename,
           service || strftime(due_at, '_tripdata_%Y_%m') AS month_table, due_at
    FROM schedule
)
SELECT named.*, count(DISTINCT file_id) AS file_count, count(line_id) - file_count AS data_lines,
       file_count = 0 AS is_missing
FROM named LEFT JOIN trip_csv_lines USING (filename)
GROUP BY 1, 2, 3, 4, 5
"""

CSV_FILE_PREVIEW = f"""
SELECT file_id, filename,
       (row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1)::INT AS row_index, fields
FROM {sql.CSV_LINES}
WHERE NOT is_header AND line_text <> ''
QUALIFY row_index < 100
"""

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS {sql.CSV_LINES},
header_fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM lines WHERE is_header
),
cells AS (
    SELECT h.*, line_id, {sql.null_if_missing("fields[column_no]")} AS cell
    FROM header_fields h
    LEFT JOIN lines ON lines.file_id = h.file_id AND NOT is_header AND line_text <> ''
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(line_id) = 0 THEN 'string'
            WHEN bool_and(cell IS NOT NULL AND {sql.is_valid_value("cell", LongType())}) THEN 'bigint'
            WHEN bool_and({sql.is_valid_value("cell", DoubleType())}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) - count(cell) AS missing_count
FROM cells
GROUP BY 1, 2, 3
"""


def _validation(service: Service) -> str:
    column_count = len(service.columns)
    has_type_error = f"len(fields) >= {column_count} AND {sql.first_invalid_column(service, EXACT_TYPES)} IS NOT NULL"
    return f"""
    SELECT file_id, filename, count(*) FILTER (NOT is_header) AS data_lines,
           count(*) FILTER (NOT is_header AND len(fields) < {column_count}) AS short_lines,
           count(*) FILTER (NOT is_header AND len(fields) > {column_count}) AS surplus_lines,
           count(*) FILTER (NOT is_header AND {has_type_error}) AS mistyped_lines,
           short_lines + surplus_lines = 0
               AND bool_and(is_header OR {sql.first_invalid_column(service, STRICT_TYPES)} IS NULL)
               AS strict_ok,
           short_lines + mistyped_lines = 0 AS tolerant_ok
    FROM {sql.CSV_LINES}
    WHERE service = '{service.name}'
    GROUP BY 1, 2
    """


CSV_FILE_VALIDATION = sql.union_services(_validation)

CSV_LINE_QUARANTINE = sql.union_services(lambda service: f"""
    SELECT line_id, file_id,
           CASE sign(len(fields) - {len(service.columns)})
               WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value'
           END AS reason,
           CASE WHEN reason = 'bad_value' THEN {sql.first_invalid_column(service, STRICT_TYPES)} END
               AS bad_column,
           len(fields)::INT AS field_count, line_text
    FROM {sql.CSV_LINES}
    WHERE service = '{service.name}' AND NOT is_header
      AND (reason <> 'bad_value' OR bad_column IS NOT NULL)
    """)

CSV_HEADER_DRIFT = sql.union_services(lambda service: f"""
    WITH positions AS (
        SELECT file_id, filename, fields, {list(service.columns)} AS declared,
               unnest(range(greatest(len(fields), len(declared))))::INT + 1 AS column_no
        FROM {sql.CSV_LINES}
        WHERE service = '{service.name}' AND is_header
    )
    SELECT file_id, filename, column_no, declared[column_no] AS expected_name,
           fields[column_no] AS found_name,
           CASE WHEN found_name IS NULL THEN 'missing'
                WHEN list_contains(declared, lower(found_name)) THEN 'moved'
                WHEN expected_name IS NULL THEN 'added'
                ELSE 'renamed' END AS drift
    FROM positions
    WHERE lower(found_name) IS DISTINCT FROM expected_name
    """)


def _profile(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, {position} AS column_no, '{name}' AS column_name,
               replace(replace(lower(typeof(min({name}))), 'varchar', 'string'),
                       'timestamp', 'timestamp_ntz') AS column_type,
               count(*) AS row_count, count(*) - count({name}) AS null_count,
               if(column_type IN ('bigint', 'double'), try_cast(min({name}) AS DOUBLE), NULL)
                   AS min_value,
               if(column_type IN ('bigint', 'double'), try_cast(max({name}) AS DOUBLE), NULL)
                   AS max_value
        FROM {table}
        """ for position, name in enumerate(columns, start=1))


TABLE_PROFILE = f"""
{_profile("yellow_trips", ("record_id", "filename", *YELLOW.columns))}
UNION ALL {_profile("green_trips", ("record_id", "filename", *GREEN.columns))}
UNION ALL {_profile("green_month_trips", ("record_id", *GREEN.columns, "district_fee"))}
"""

TRIP_FINGERPRINTS = f"""
SELECT record_id, filename, {sql.long_key(YELLOW)} AS key_seven, {sql.short_key(YELLOW)} AS key_five
FROM yellow_trips
"""

PREVIEW_NEW_ROWS = f"""
SELECT record_id, unique_row_id, if(kept, 'insert', 'ignore') AS merge_action,
       if(kept, NULL, min(filename) OVER (PARTITION BY unique_row_id)) AS known_from
FROM {sql.keyed(YELLOW, sql.long_key)}
QUALIFY filename = max(filename) OVER ()
"""

MERGE_AUDIT_BY_FILE = sql.union_services(lambda service: f"""
    SELECT service, filename, count(*) AS staged_rows,
           count(*) FILTER (by_long.kept) AS inserted_long,
           count(*) FILTER (NOT by_long.kept) AS ignored_long,
           count(*) FILTER (by_short.kept) AS inserted_short,
           count(*) FILTER (NOT by_short.kept) AS ignored_short
    FROM {sql.keyed(service, sql.long_key)} by_long
    JOIN {sql.keyed(service)} by_short USING (service, filename, record_id)
    GROUP BY 1, 2
    """)

DUPLICATE_KEY_REPORT = f"""
SELECT unique_row_id, filename, count(*) AS copies,
       count(DISTINCT row({", ".join(YELLOW.columns)})) AS variants,
       {sql.exact_sum("total_amount")} AS net_amount
FROM {sql.keyed(YELLOW)}
WHERE kept
GROUP BY 1, 2
HAVING copies > 1
"""

FINGERPRINT_COLLISIONS = f"""
WITH trips AS (
    SELECT unique_row_id, count(*) AS records, min(filename) AS filename, bool_or(kept) AS kept
    FROM {sql.keyed(YELLOW)}
    GROUP BY unique_row_id, {", ".join(YELLOW.identity)}
)
SELECT unique_row_id, count(*) AS identities, sum(records)::BIGINT AS record_count,
       min(filename) AS first_filename, sum(if(kept, 0, records))::BIGINT AS lost_records
FROM trips
GROUP BY 1
HAVING identities > 1
"""

IGNORED_CORRECTIONS = f"""
WITH records AS (
    SELECT record_id, filename, unique_row_id, kept, {sql.exact("fare_amount")} AS fare,
           {sql.exact("tip_amount")} AS tip, {sql.exact("total_amount")} AS total
    FROM {sql.keyed(YELLOW)}
),
originals AS (SELECT DISTINCT ON (unique_row_id) * FROM records WHERE kept ORDER BY record_id)
SELECT resent.record_id, resent.filename, originals.record_id AS kept_record_id,
       originals.filename AS kept_filename, (resent.fare - originals.fare)::DOUBLE AS fare_change,
       (resent.tip - originals.tip)::DOUBLE AS tip_change,
       (resent.total - originals.total)::DOUBLE AS total_change
FROM records resent JOIN originals USING (unique_row_id)
WHERE NOT EXISTS (
    FROM records same
    WHERE same.kept AND same.unique_row_id = resent.unique_row_id
      AND same.fare IS NOT DISTINCT FROM resent.fare AND same.tip IS NOT DISTINCT FROM resent.tip
      AND same.total IS NOT DISTINCT FROM resent.total
)
"""

DAY_PARTITION_INVENTORY = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       count(DISTINCT filename) AS file_count, min(filename) AS first_filename,
       max(filename) AS last_filename
FROM {sql.keyed(YELLOW)}
WHERE kept
GROUP BY 1
"""

OUT_OF_MONTH_PICKUPS = f"""
SELECT service, filename, strftime(pickup, '%Y-%m') AS pickup_month,
       date_diff('month', strptime(filename[-11:-5], '%Y-%m'), pickup)::INT AS month_offset,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY service, filename) AS file_share
FROM {sql.ALL_TRIPS}
GROUP BY 1, 2, 3, 4
QUALIFY month_offset IS DISTINCT FROM 0
"""

CODE_RANGE_AUDIT = f"""
WITH trips AS {sql.ALL_TRIPS},
codes(service, filename, column_name, found_value, documented) AS (
    SELECT service, filename, 'vendorid', vendorid::VARCHAR, vendorid IN (1, 2) FROM trips
    UNION ALL
    SELECT service, filename, 'ratecodeid', ratecodeid, ratecodeid BETWEEN 1 AND 6 FROM trips
    UNION ALL
    SELECT service, filename, 'payment_type', payment_type, payment_type BETWEEN 1 AND 6 FROM trips
    UNION ALL
    SELECT 'green', filename, 'trip_type', trip_type, trip_type IN (1, 2) FROM green_trips
    UNION ALL
    SELECT service, filename, 'store_and_fwd_flag', store_and_fwd_flag,
           store_and_fwd_flag IN ('Y', 'N', 'TRUE', 'FALSE')
    FROM trips
)
SELECT service, column_name, found_value, count(*) AS trip_count, min(filename) AS first_filename
FROM codes
WHERE documented IS NOT TRUE
GROUP BY ALL
"""

_CHARGES = " + ".join(sql.exact(f"coalesce({name}, 0)") for name in CHARGE_COLUMNS)

FARE_TOTAL_RECONCILIATION = f"""
SELECT service, filename, vendorid, count(*) AS trip_count,
       count(*) FILTER (gap IS NULL) AS unchecked_count,
       count(*) FILTER (gap <> 0) AS mismatch_count,
       coalesce(sum(gap), 0)::DOUBLE AS net_gap, coalesce(max(abs(gap)), 0)::DOUBLE AS max_gap
FROM (SELECT *, {sql.exact("total_amount")} - ({_CHARGES}) AS gap FROM {sql.ALL_TRIPS})
GROUP BY 1, 2, 3
"""

UNMATCHED_ZONE_IDS = f"""
WITH ends AS (
    SELECT service, total_amount, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pulocationid, dolocationid]) AS locationid
    FROM {sql.ALL_TRIPS}
)
SELECT service, trip_end, locationid, count(*) AS trip_count,
       {sql.exact_sum("total_amount")} AS total_amount
FROM ends ANTI JOIN taxi_zones USING (locationid)
GROUP BY 1, 2, 3
"""
