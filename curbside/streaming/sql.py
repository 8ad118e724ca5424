"""DuckDB reference queries for the final output of each streaming job."""

from curbside import sql
from curbside.feeds.sql import BRAND_PRICES

SCHEDULED_MERGE_STAGED = sql.union_services(lambda service: f"""
    SELECT service, unique_row_id, filename, {service.pickup} AS pickup_datetime, tip_amount,
           total_amount
    FROM {sql.keyed(service, sql.long_key)}
    WHERE kept
    """)

STREAM_DAILY_ZONE_TOTALS = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, zone_name AS pickup_zone, count(*) AS trip_count,
       {sql.exact_sum("total_amount")} AS total_amount, max(tip_amount) AS max_tip
FROM yellow_trips JOIN {sql.ZONES} ON pulocationid = locationid
GROUP BY 1, 2
"""

STREAM_YEARLY_TRIP_COUNTS = f"""
SELECT service, year(pickup)::INT AS pickup_year, count(*) AS record_count,
       count(DISTINCT row(vendorid, pickup, dropoff, pulocationid, dolocationid)) AS distinct_trips
FROM {sql.ALL_TRIPS}
GROUP BY 1, 2
"""

STREAM_BRAND_PRICES = BRAND_PRICES
