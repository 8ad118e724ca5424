"""Data quality checks for invalid dates, codes, totals and zone ids that load without errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from curbside.functions.filenames import file_month_number, month_number
from curbside.functions.money import exact_sum, from_hundredths, to_hundredths
from curbside.functions.times import month_label, month_of
from curbside.operators.zones import ZONE_ID
from curbside.schemas import CHARGE_COLUMNS, DOCUMENTED_VALUES, Service


def find_out_of_month_pickups(all_trips: DataFrame) -> DataFrame:
    """Report each file's count and share of out-of-month or null pickups, by pickup month."""
    month_offset = month_number(col("month")) - file_month_number(col("filename"))
    file_total = F.sum("count").over(Window.partitionBy("service", "filename"))
    return (
        all_trips.groupBy(
            "service", "filename", month_of("pickup_datetime").alias("month")
        )
        .count()
        .select(
            "service",
            "filename",
            month_label("month").alias("pickup_month"),
            month_offset.alias("month_offset"),
            col("count").alias("trip_count"),
            (col("count") / file_total).alias("file_share"),
        )
        .filter(~col("month_offset").eqNullSafe(0))
    )


def undocumented_codes(records: DataFrame, service: Service) -> DataFrame:
    """Find null or undocumented values in code columns, with the first file each appears in."""
    code_cols = [name for name in DOCUMENTED_VALUES if name in service.columns]
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("found_value"),
            col(name)
            .isin(*DOCUMENTED_VALUES[name])
            .eqNullSafe(True)
            .alias("documented"),
        )
        for name in code_cols
    ]
    # Code combinations have low cardinality, so aggregate before exploding them.
    return (
        records.groupBy("filename", *code_cols)
        .count()
        .select("filename", "count", inline(array(*checks)))
        .filter(~col("documented"))
        .groupBy(lit(service.name).alias("service"), "column_name", "found_value")
        .agg(
            F.sum("count").alias("trip_count"),
            F.min("filename").alias("first_filename"),
        )
    )


def reconcile_fare_totals(all_trips: DataFrame) -> DataFrame:
    """Reconcile billed totals against the sum of itemized charges, per file and vendor."""
    total_charges = sum(
        coalesce(to_hundredths(name), lit(0)) for name in CHARGE_COLUMNS
    )
    discrepancy = col("gap")
    return (
        all_trips.withColumn(
            "gap", coalesce(to_hundredths("total_amount") - total_charges, lit(0))
        )
        .groupBy("service", "filename", "vendorid")
        .agg(
            count("*").alias("trip_count"),
            count_if(isnull("total_amount")).alias("unchecked_count"),
            count_if(discrepancy != 0).alias("mismatch_count"),
            from_hundredths(F.sum(discrepancy)).alias("net_gap"),
            from_hundredths(F.max(F.abs(discrepancy))).alias("max_gap"),
        )
    )


def find_unmatched_zone_ids(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and revenue for each zone id missing from the lookup, including null."""
    endpoints = [
        struct(lit(endpoint).alias("trip_end"), col(column).alias("locationid"))
        for endpoint, column in ZONE_ID.items()
    ]
    zone_totals = (
        all_trips.select("service", "total_amount", inline(array(*endpoints)))
        .groupBy("service", "trip_end", "locationid")
        .agg(
            count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_amount"),
        )
    )
    # Avoid an anti join: Spark would push it below the aggregation, where a busy zone is a hot key.
    zone_lookup = zones.select("locationid", lit(True).alias("listed"))
    return (
        zone_totals.join(zone_lookup, "locationid", "left")
        .filter(isnull("listed"))
        .select(*zone_totals.columns)
    )
