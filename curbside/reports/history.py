"""Reports on merged trip history: the records left after merging all files on the short key.

These reports read the source records directly, so the merged table does not need to exist.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, try_divide, when

from curbside.functions.filenames import file_month_number
from curbside.functions.keys import KEY_COL, key_time_within, short_key_parts
from curbside.functions.money import from_hundredths, to_hundredths
from curbside.functions.times import month_label, month_of, within
from curbside.operators.merging import arrival_totals
from curbside.operators.zones import PICKUP, join_zones
from curbside.periods import Period
from curbside.schemas import Service


def count_merged_trips(
    records: DataFrame, service: Service, period: Period
) -> DataFrame:
    """Count the merged trips picked up in ``period``, across all source files."""
    merged = _aggregate_merged_by_month(
        records.filter(key_time_within(service, period)), service
    )
    return merged.agg(coalesce(F.sum("trips"), lit(0)).alias("trip_count"))


def count_stored_trips(stored_trips: DataFrame, period: Period) -> DataFrame:
    """Count rows with a non-null key in ``period``, pruning other pickup date partitions."""
    period_trips = stored_trips.filter(within(col("pickup_date"), period))
    return period_trips.agg(count(KEY_COL).alias("trip_count"))


def year_over_year(records: DataFrame, service: Service, year: int) -> DataFrame:
    """Compare merged trip counts with the previous year, one row for each of the 12 months."""
    prev_col = f"trips_{year - 1}"
    curr_col = f"trips_{year}"
    both_years = records.filter(
        key_time_within(service, Period.of_years(year - 1, year))
    )
    counts = (
        _aggregate_merged_by_month(both_years, service)
        .groupBy(month("month").alias("month_no"))
        .agg(
            F.sum(when(F.year("month") < year, col("trips"))).alias(prev_col),
            F.sum(when(F.year("month") == year, col("trips"))).alias(curr_col),
        )
    )
    months = records.sparkSession.tvf.explode(lit(list(range(1, 13)))).toDF("month_no")
    change_ratio = try_divide(col(curr_col) - col(prev_col), prev_col)
    return (
        months.join(counts, "month_no", "left")
        .fillna(0)
        .select(
            lit(service.name).alias("service"), "*", change_ratio.alias("change_ratio")
        )
    )


def zone_revenue_by_month(
    records: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Aggregate merged trip counts, revenue and tips by pickup month and zone name."""
    amount_cols = ("total_amount", "tip_amount")
    cent_sums = {name: F.sum(to_hundredths(name)) for name in amount_cols}
    by_zone_id = (
        _aggregate_merged_by_month(records, service, "pulocationid", totals=cent_sums)
        .groupBy("month", "pulocationid")
        .agg(*[F.sum(name).alias(name) for name in ("trips", *amount_cols)])
    )
    return (
        join_zones(by_zone_id, zones, PICKUP)
        .groupBy(month_label("month").alias("pickup_month"), "pickup_zone")
        .agg(
            F.sum("trips").alias("trip_count"),
            *[from_hundredths(F.sum(name)).alias(name) for name in amount_cols],
        )
        .select(lit(service.name).alias("service"), "*")
    )


def _aggregate_merged_by_month(
    records: DataFrame,
    service: Service,
    *group_by: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate merged records into ``trips`` and ``totals`` by merge key and pickup ``month``.

    Null pickup times are filtered after the merge, as those records can still win a key conflict.
    """
    key = short_key_parts(service)
    keyed = records.withColumns(
        {
            **key,
            "arrival": file_month_number(col("filename")),
            "month": month_of(service.pickup),
        }
    )
    aggs = [
        expr.alias(name)
        for name, expr in {"trips": count("*"), **(totals or {})}.items()
    ]
    grouped = arrival_totals(keyed, list(key), "arrival", ["month", *group_by], *aggs)
    return grouped.filter(col("kept") & col("month").isNotNull())
