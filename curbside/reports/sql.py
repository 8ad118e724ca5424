"""DuckDB SQL for the reports with exact results."""

from curbside.schemas import GREEN, YELLOW
from curbside.sql import ALL_TRIPS, ZONES, exact, exact_sum, union_services, keyed

_ZONE_JOINS = f"""
JOIN {ZONES} origin ON pulocationid = origin.locationid
JOIN {ZONES} destination ON dolocationid = destination.locationid
"""

SHORT_TRIP_COUNT = """
SELECT count(*) AS trip_count
FROM green_month_trips
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND trip_distance <= 1
"""

DAILY_DISTANCE_SUMMARY = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       count(*) FILTER (trip_distance <= 1) AS short_trips,
       {exact_sum("trip_distance")} AS total_distance, max(trip_distance) AS longest_distance,
       first(record_id ORDER BY trip_distance DESC, record_id) AS longest_record_id
FROM green_month_trips
WHERE trip_distance < 160
GROUP BY ALL
"""

TOP_DISTANCE_DAY = f"""
SELECT pickup_date, total_distance
FROM ({DAILY_DISTANCE_SUMMARY})
ORDER BY total_distance DESC, pickup_date NULLS LAST
LIMIT 1
"""

TOP_PICKUP_ZONE = f"""
SELECT zone_name AS pickup_zone, {exact_sum("total_amount")} AS total_amount
FROM green_month_trips JOIN {ZONES} ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST
LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE = f"""
SELECT destination.zone_name AS dropoff_zone, max(tip_amount) AS max_tip
FROM green_month_trips {_ZONE_JOINS}
WHERE origin.zone_name = 'Upper Velmoor' AND strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11'
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST
LIMIT 1
"""

DAILY_TOP_PICKUP_ZONES = f"""
WITH totals AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, zone_name AS pickup_zone,
           {exact_sum("total_amount")} AS total_amount, count(*) AS trip_count
    FROM yellow_trips JOIN {ZONES} ON pulocationid = locationid
    WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT pickup_date, (row_number() OVER best_first)::INT AS zone_rank, * EXCLUDE (pickup_date)
FROM totals
WINDOW best_first AS (PARTITION BY pickup_date ORDER BY total_amount DESC, pickup_zone NULLS LAST)
QUALIFY zone_rank <= 3
"""

MONTHLY_TOP_TIP_ROUTES = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, origin.zone_name AS pickup_zone,
       destination.zone_name AS dropoff_zone, tip_amount AS max_tip
FROM yellow_trips {_ZONE_JOINS}
WHERE tpep_pickup_datetime IS NOT NULL AND tip_amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pickup_month, pickup_zone ORDER BY tip_amount DESC, dropoff_zone NULLS LAST
) = 1
"""

BOROUGH_FLOW_MATRIX = f"""
SELECT service, origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) AS trip_count, {exact_sum("total_amount")} AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY service, origin.borough) AS origin_share
FROM {ALL_TRIPS} {_ZONE_JOINS}
GROUP BY 1, 2, 3
"""

TRIPS_WITH_ZONES = f"""
SELECT service, record_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
       origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone,
       trip_distance, tip_amount, total_amount
FROM {ALL_TRIPS} {_ZONE_JOINS}
"""

GREEN_YEAR_COUNT = f"""
SELECT count(unique_row_id) AS trip_count
FROM {keyed(GREEN)}
WHERE kept AND year(lpep_pickup_datetime) = 2020
"""

STORED_YEAR_COUNT = GREEN_YEAR_COUNT

YELLOW_YEAR_COUNT = f"""
SELECT count(*) AS count_of_rows
FROM {keyed(YELLOW)}
WHERE kept AND year(tpep_pickup_datetime) = 2020
"""

YEAR_OVER_YEAR_TRIPS = union_services(lambda service: f"""
    SELECT '{service.name}' AS service, month_no::INT AS month_no,
           count(*) FILTER (year({service.pickup}) = 2019) AS trips_2019,
           count(*) FILTER (year({service.pickup}) = 2020) AS trips_2020,
           (trips_2020 - trips_2019) / nullif(trips_2019, 0) AS change_ratio
    FROM range(1, 13) months(month_no)
    LEFT JOIN {keyed(service)} ON kept AND month({service.pickup}) = month_no
    GROUP BY months.month_no
    """)

MONTHLY_ZONE_REVENUE = union_services(lambda service: f"""
    SELECT service, strftime({service.pickup}, '%Y-%m') AS pickup_month, zone_name AS pickup_zone,
           count(*) AS trip_count, {exact_sum("total_amount")} AS total_amount,
           {exact_sum("tip_amount")} AS tip_amount
    FROM {keyed(service)} JOIN {ZONES} ON pulocationid = locationid
    WHERE kept AND {service.pickup} IS NOT NULL
    GROUP BY 1, 2, 3
    """)

HOURLY_DEMAND_PROFILE = """
WITH timed AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS seconds
    FROM yellow_trips
)
SELECT pulocationid, isodow(pickup)::INT AS weekday_no, hour(pickup)::INT AS pickup_hour,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share,
       median(seconds) FILTER (seconds > 0) AS median_seconds
FROM timed
WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_TRIP_TREND = f"""
WITH services AS (SELECT unnest(['yellow', 'green']) AS service),
calendar AS (SELECT service, DATE '2019-01-01' + unnest(range(731))::INT AS day FROM services),
days AS (
    SELECT calendar.service, day AS pickup_date, count(pickup) AS trip_count
    FROM calendar LEFT JOIN {ALL_TRIPS} t ON t.service = calendar.service AND pickup::DATE = day
    GROUP BY ALL
)
SELECT *,
       avg(trip_count) OVER (PARTITION BY service ORDER BY pickup_date ROWS 6 PRECEDING)
           AS avg_7_days,
       (sum(trip_count) OVER (PARTITION BY service, year(pickup_date) ORDER BY pickup_date))::BIGINT
           AS year_to_date
FROM days
"""

PAYMENT_TIP_SUMMARY = f"""
SELECT service, strftime(pickup, '%Y-%m') AS pickup_month, payment_type, count(*) AS trip_count,
       count(*) FILTER (tip_amount > 0) AS tipped_trips, avg({exact("fare_amount")}) AS avg_fare,
       {exact_sum("coalesce(tip_amount, 0)")} / {exact_sum("fare_amount")} AS tip_rate,
       max(coalesce(tip_amount, 0)) AS max_tip
FROM {ALL_TRIPS}
WHERE pickup IS NOT NULL AND fare_amount > 0
GROUP BY 1, 2, 3
"""

APPROX_BUSIEST_ROUTES = """
SELECT pulocationid, dolocationid, count(*) AS approx_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY approx_trips * 1000 >= total_trips
"""
