import math
from datetime import date

import numpy as np
import pytest

from curbside.periods import Month, Period
from curbside.reports import distances, estimates, network, queries, zones
from curbside.schemas import GREEN, YELLOW
from curbside.sources.datasets import union_services, read_trips
from curbside.sources.zones import read_zones
from curbside.sql import ALL_TRIPS
from tests.builders import trips
from tests.support import assert_rows_equal, duck, get_query_plan, collect_sorted_rows

JANUARY = Period.of_month(Month(2020, 1))
KNOWN_PICKUP_ZONE_FILTER = "pulocationid IN (SELECT locationid FROM taxi_zones)"
KNOWN_ZONES_FILTER = f"{KNOWN_PICKUP_ZONE_FILTER} AND {KNOWN_PICKUP_ZONE_FILTER.replace('pulocationid', 'dolocationid')}"

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large_data", "awkward_data"], indirect=True
)


@pytest.fixture
def lookup(spark, awkward_data):
    return read_zones(spark, awkward_data)


def test_short_trips_include_one_mile_and_non_positive_distances(spark):
    trips_df = trips(
        spark, *[{"trip_distance": miles} for miles in (1.0, 0.0, -2.0, 1.01, None)]
    )
    assert_rows_equal(distances.count_short_trips(trips_df, YELLOW, JANUARY), [(3,)])


def test_top_distance_days_ranks_by_total_distance_not_longest_trip(spark):
    other_day = {"pickup": "2020-01-01 08:00:00"}
    trips_df = trips(
        spark,
        {},
        {},
        {**other_day, "trip_distance": 4.0},
        {**other_day, "trip_distance": 160.0},
    )
    assert_rows_equal(
        distances.top_distance_days(trips_df, YELLOW), [(date(2020, 1, 15), 5.0)]
    )


def test_top_pickup_zones_groups_by_name_and_sorts_null_totals_first(spark, lookup):
    totals = {1: 15.0, 2: 10.0, 3: 10.0, 4: 7.5, 5: 7.5, 12: None, 999: 100.0}
    trips_df = trips(
        spark,
        *[
            {"pulocationid": zone_id, "total_amount": total}
            for zone_id, total in totals.items()
        ],
    )
    assert zones.top_pickup_zones(trips_df, lookup, YELLOW, JANUARY, k=9).collect() == [
        ("upper velmoor", None),
        ('Quay, "Old"', 20.0),
        ("Upper Velmoor", 15.0),
        (None, 15.0),
    ]


def test_pickup_zone_name_requires_exact_match(spark, lookup):
    similar_name_trips = [
        {"pulocationid": zone_id, "dolocationid": 1, "tip_amount": 50.0}
        for zone_id in (12, 23)
    ]
    trips_df = trips(spark, {}, *similar_name_trips)
    top_df = zones.top_tip_dropoff_zones(
        trips_df, lookup, YELLOW, JANUARY, "Upper Velmoor"
    )
    assert_rows_equal(top_df, [('Quay, "Old"', 1.0)])


@pytest.mark.parametrize(
    "query",
    [
        queries.short_trip_count,
        queries.top_pickup_zone,
        queries.green_year_count,
        queries.daily_trip_trend,
    ],
)
def test_queries_use_predicate_pushdown_and_column_pruning(spark, small_data, query):
    plan = get_query_plan(query(spark, small_data))
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "mta_tax" not in plan
    assert "Python" not in plan


@parametrize_datasets
def test_approx_distinct_trips_are_within_five_percent(spark, data_dir):
    exact_counts = duck(data_dir).sql(f"""
        SELECT service, period, count(*),
               count(DISTINCT row(vendorid, pickup, dropoff, pulocationid, dolocationid))
        FROM (SELECT *, unnest([strftime(pickup, '%Y-%m'), 'all']) AS period FROM {ALL_TRIPS})
        GROUP BY ALL
    """)
    approx_counts = collect_sorted_rows(queries.approx_distinct_trips(spark, data_dir))
    assert approx_counts == [
        (*row[:3], pytest.approx(row[3], 0.05))
        for row in collect_sorted_rows(exact_counts.to_arrow_table())
    ]


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(
    spark, large_data
):
    trips_df = union_services(
        read_trips(spark, large_data, YELLOW), trips(spark, service=GREEN)
    )
    expected, actual = (
        collect_sorted_rows(estimates.distinct_trips_by_month(df).drop("record_count"))
        for df in (trips_df, trips_df.union(trips_df).repartition(5))
    )
    assert expected == actual


@parametrize_datasets
def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = duck(data_dir).sql("""
        SELECT pulocationid, name, list(value ORDER BY value)
        FROM (UNPIVOT yellow_trips ON trip_distance, fare_amount, tip_amount)
        GROUP BY ALL
    """)
    sorted_values = {
        (zone, measure): values for zone, measure, values in groups.fetchall()
    }
    for zone, measure, count, *quantiles in queries.approx_trip_quantiles(
        spark, data_dir
    ).collect():
        values = sorted_values.pop((zone, measure))
        assert count == len(values)
        for rank, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor((rank - 0.005) * count)
            high = math.ceil((rank + 0.005) * count)
            assert estimate in values[max(low - 1, 0) : high]
    assert not sorted_values


def test_sample_is_uniform_and_independent_of_row_order(
    spark, medium_data, monkeypatch
):
    sample = collect_sorted_rows(
        queries.sample_trips_by_file(spark, medium_data).select("record_id")
    )
    record_quartiles = duck(medium_data).sql("""
        SELECT record_id, filename,
               ntile(4) OVER (PARTITION BY filename ORDER BY record_id) AS quarter
        FROM yellow_trips
    """)
    sample_pdf = (
        record_quartiles.df()
        .set_index("record_id")
        .loc[[record_id for (record_id,) in sample]]
    )
    assert sample_pdf.index.is_unique
    assert sample_pdf["filename"].value_counts().tolist() == [100] * 25
    assert sample_pdf["quarter"].value_counts(normalize=True).between(0.2, 0.3).all()

    monkeypatch.setattr(estimates, "SHORTLIST_FACTOR", 0.5)
    shuffled_df = read_trips(spark, medium_data, YELLOW).repartition(3)
    assert (
        collect_sorted_rows(estimates.sample_per_file(shuffled_df).select("record_id"))
        == sample
    )


def test_sample_includes_all_rows_of_small_file(spark):
    assert_rows_equal(
        estimates.sample_per_file(trips(spark, {}, {})).select("record_id"),
        [(1,), (2,)],
    )


@parametrize_datasets
def test_flow_ranks_match_power_iteration(spark, data_dir):
    zone_ids = [
        zone_id
        for (zone_id,) in duck(data_dir)
        .sql("SELECT locationid FROM taxi_zones")
        .fetchall()
    ]
    weights = np.zeros((len(zone_ids), len(zone_ids)))
    routes_sql = f"SELECT pulocationid, dolocationid, count(*) FROM {ALL_TRIPS} WHERE {KNOWN_ZONES_FILTER}"
    for origin, destination, count in (
        duck(data_dir).sql(f"{routes_sql} GROUP BY ALL").fetchall()
    ):
        weights[zone_ids.index(origin), zone_ids.index(destination)] = count
    transition_matrix = np.array(
        [row / row.sum() if row.any() else row + 1 / len(zone_ids) for row in weights]
    )
    ranks = np.full(len(zone_ids), 1 / len(zone_ids))
    for _ in range(300):
        ranks = 0.15 / len(zone_ids) + 0.85 * ranks @ transition_matrix

    expected = zip(
        zone_ids, ranks, weights.sum(axis=1), weights.sum(axis=0), strict=True
    )
    assert_rows_equal(queries.zone_flow_rank(spark, data_dir), expected)


def test_travel_times_match_floyd_warshall(spark, medium_data):
    edges = duck(medium_data).sql(f"""
        SELECT pulocationid, dolocationid, median(epoch(dropoff) - epoch(pickup))
        FROM {ALL_TRIPS}
        WHERE dropoff > pickup AND pulocationid <> dolocationid AND {KNOWN_ZONES_FILTER}
        GROUP BY ALL HAVING count(*) >= 3
    """)
    direct_times = {
        (origin, destination): seconds
        for origin, destination, seconds in edges.fetchall()
    }
    size = max(map(max, direct_times)) + 1
    shortest_times = np.full((size, size), np.inf)
    for route, seconds in direct_times.items():
        shortest_times[route] = seconds
    for via in range(size):
        shortest_times = np.minimum(
            shortest_times, shortest_times[:, [via]] + shortest_times[[via], :]
        )

    reachable_pairs = [
        (a, b) for a, b in np.argwhere(np.isfinite(shortest_times)).tolist() if a != b
    ]
    expected = [
        (*route, shortest_times[route], direct_times.get(route))
        for route in reachable_pairs
    ]
    assert_rows_equal(queries.zone_travel_times(spark, medium_data), expected)


def test_edge_requires_three_trips_with_positive_duration(spark, lookup):
    onward_trip = {"pulocationid": 2, "dolocationid": 3}
    return_trip = {"pulocationid": 3, "dolocationid": 1}
    slower_trip = {**onward_trip, "dropoff": "2020-01-15 08:10:01"}
    yellow_df = trips(
        spark,
        {},
        {},
        {},
        onward_trip,
        onward_trip,
        return_trip,
        return_trip,
        {**return_trip, "dropoff": None},
    )
    trips_df = union_services(
        yellow_df, trips(spark, slower_trip, slower_trip, service=GREEN)
    )
    expected = [(1, 2, 600.0, 600.0), (2, 3, 600.5, 600.5), (1, 3, 1200.5, None)]
    assert_rows_equal(network.travel_times(trips_df, lookup), expected)
