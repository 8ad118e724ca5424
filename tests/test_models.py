from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from curbside.models import queries
from curbside.models.fares import predict_fares
from curbside.models.forecast import forecast_boroughs
from curbside.models.tipping import predict_tipping
from curbside.periods import Month, Period
from curbside.schemas import YELLOW
from curbside.sources.zones import read_zones
from curbside.sql import ZONES
from tests.builders import trips
from tests.support import assert_matches_sql, duck

SCORING_FILTER = "filename >= 'yellow_tripdata_2020-01'"
PLAUSIBLE_TRIP_FILTER = """tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND trip_distance < 160
    AND fare_amount > 0 AND fare_amount <= 500"""
CARD_PAYMENT_FILTER = (
    "payment_type = 1 AND tpep_pickup_datetime IS NOT NULL AND tip_amount >= 0"
)


@pytest.mark.parametrize("data_dir", ["small_data", "awkward_data"], indirect=True)
def test_scores_all_eligible_held_out_records(spark, data_dir):
    fares_df = queries.predict_trip_fare(spark, data_dir)
    assert_matches_sql(
        fares_df.where(col("predicted_fare").between(0, 500)).drop("predicted_fare"),
        f"SELECT record_id, fare_amount FROM yellow_trips WHERE {SCORING_FILTER} AND {PLAUSIBLE_TRIP_FILTER}",
        data_dir,
    )
    tips_df = queries.predict_card_tipping(spark, data_dir)
    assert_matches_sql(
        tips_df.where(col("tip_probability").between(0, 1)).drop("tip_probability"),
        "SELECT record_id, tip_amount > 0 AS tipped "
        f"FROM yellow_trips WHERE {SCORING_FILTER} AND {CARD_PAYMENT_FILTER}",
        data_dir,
    )


def test_fare_predictions_beat_mean_baseline_on_held_out_files(spark, medium_data):
    baseline_sql = f"SELECT avg(fare_amount) FROM yellow_trips WHERE NOT {SCORING_FILTER} AND {PLAUSIBLE_TRIP_FILTER}"
    [(mean_fare,)] = duck(medium_data).sql(baseline_sql).fetchall()
    scored_pdf = queries.predict_trip_fare(spark, medium_data).toPandas()
    mae = (scored_pdf["predicted_fare"] - scored_pdf["fare_amount"]).abs().mean()
    assert mae <= 0.3 * (mean_fare - scored_pdf["fare_amount"]).abs().mean()


def test_fare_prediction_has_no_target_leakage(spark):
    training_rows = [
        {"file": "2019-06", "trip_distance": 1.0 * n, "fare_amount": 3.0 + 2 * n}
        for n in range(1, 9)
    ]
    scoring_rows = [
        {"trip_distance": 4.0, "fare_amount": fare} for fare in (1.0, 400.0)
    ]
    predictions = predict_fares(
        trips(spark, *training_rows, *scoring_rows), YELLOW, Month(2020, 1)
    ).collect()
    assert [row.predicted_fare for row in predictions] == pytest.approx(
        [11, 11], abs=0.05
    )


@pytest.mark.parametrize("data_dir", ["medium_data", "large_data"], indirect=True)
def test_tip_model_meets_auc_and_calibration_thresholds_on_held_out_files(
    spark, data_dir
):
    scored_pdf = queries.predict_card_tipping(spark, data_dir).toPandas()
    tipped = scored_pdf["tipped"]
    probability = scored_pdf["tip_probability"]
    auc = (probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2) / (~tipped).sum()
    assert auc >= 0.75
    assert probability.mean() == pytest.approx(tipped.mean(), abs=0.02)


def test_tip_model_handles_single_class_training_data(spark, awkward_data):
    trips_df = trips(
        spark, {"file": "2019-06"}, {"pulocationid": None, "trip_distance": None}
    )
    zones_df = read_zones(spark, awkward_data)
    (prediction,) = predict_tipping(
        trips_df, zones_df, YELLOW, Month(2020, 1)
    ).collect()
    assert prediction.tip_probability > 0.5


def test_forecast_beats_historical_mean_baseline(spark, large_data):
    daily_trips = duck(large_data).sql(f"""
        SELECT borough, tpep_pickup_datetime::DATE AS day, count(*) AS trips
        FROM yellow_trips JOIN {ZONES} ON pulocationid = locationid
        WHERE borough IS NOT NULL
        GROUP BY ALL
    """)
    counts = {(borough, day): count for borough, day, count in daily_trips.fetchall()}
    means = dict(
        daily_trips.filter("year(day) IN (2019, 2020)")
        .aggregate("borough, sum(trips) / 731")
        .fetchall()
    )

    rows = queries.forecast_borough_demand(spark, large_data).collect()

    assert len({row[:2] for row in rows}) == len(rows) == 31 * len(means)
    assert all(row.actual_trips == counts.get(row[:2], 0) for row in rows)
    total_abs_error = sum(abs(row.forecast_trips - row.actual_trips) for row in rows)
    assert total_abs_error <= 0.4 * sum(
        abs(means[row.borough] - row.actual_trips) for row in rows
    )


def test_forecast_does_not_train_on_data_after_history_period(spark, awkward_data):
    history = Period(date(2020, 1, 1), date(2020, 1, 15))
    daily_trips = [
        {"pickup": str(history.start + timedelta(days))} for days in range(history.days)
    ]
    future_trips = [{}] * 5
    new_borough_trip = {"pulocationid": 3}
    null_borough_trip = {
        **daily_trips[0],
        "pulocationid": 4,
    }
    trips_df = trips(
        spark, *daily_trips, *future_trips, new_borough_trip, null_borough_trip
    )
    zones_df = read_zones(spark, awkward_data)
    forecast_df = forecast_boroughs(
        trips_df, zones_df, YELLOW, history, Period.of_day(history.end)
    )
    assert forecast_df.collect() == [("North", history.end, 5, pytest.approx(1.0))]


def test_forecast_is_robust_to_single_outlier_day(spark, awkward_data):
    history = Period.of_years(2019)
    daily_trips = [
        {"pickup": str(history.start + timedelta(days))} for days in range(history.days)
    ]
    trips_df = trips(spark, *daily_trips, *[daily_trips[-1]] * 500)
    zones_df = read_zones(spark, awkward_data)
    horizon = Period.of_month(Month(2020, 1))
    forecast_rows = forecast_boroughs(
        trips_df, zones_df, YELLOW, history, horizon
    ).collect()
    assert [row.forecast_trips for row in forecast_rows] == pytest.approx(
        [1] * 31, abs=0.15
    )
